"""Refresh the serving tables for the sales dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import dashboard
from tillhouse.analytics.inventory import reorder_alerts
from tillhouse.analytics.products import PRODUCT_KEYS
from tillhouse.analytics.reports import product_leaderboard
from tillhouse.analytics.stores import store_performance
from tillhouse.operators.frames import create_small_df
from tillhouse.operators.ordering import top_n
from tillhouse.schemas import FORECAST_SCHEMA
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.csv_files import ForecastNotFound, read_forecast
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import store
from tillhouse.warehouse import Warehouse

log = logging.getLogger(__name__)

TOP_PRODUCTS = 10
REORDER_ALERTS = 15


def load_forecast_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read the forecast, or log a warning and return an empty DataFrame if it is missing."""
    try:
        return read_forecast(spark, path)
    except ForecastNotFound as exc:
        log.warning("%s. The forecast panel stays empty.", exc)
        return create_small_df(spark, FORECAST_SCHEMA)


def refresh_dashboard(wh: Warehouse, forecast_path: str, output_dir: str) -> DataFrame:
    """Overwrite each panel's table and return the sales panels as one feed.

    The forecast is copied unchanged. A missing forecast does not block the other panels.
    """
    spark = wh.sales.sparkSession
    # All five sales panels share two scans of the sales table: one by order and one by product.
    materialized_wh, leaderboard = run_concurrently(
        spark,
        lambda: wh.with_stored("takings"),
        lambda: materialize(
            product_leaderboard(wh, dashboard.CATEGORY_MIX_PRODUCTS), "leaders"
        ),
    )
    panels = {
        "kpi": dashboard.dashboard_kpis(materialized_wh),
        "monthly": dashboard.monthly_sales_and_profit(materialized_wh),
        "top_products": top_n(leaderboard, TOP_PRODUCTS, "revenue", *PRODUCT_KEYS),
        "category_mix": dashboard.category_mix(leaderboard),
        "stores": store_performance(materialized_wh),
        "reorder": reorder_alerts(wh, REORDER_ALERTS),
        "forecast": load_forecast_panel(spark, forecast_path),
    }
    stored = map_concurrently(
        spark, lambda name: store(panels[name], output_dir, name), panels
    )
    return dashboard.dashboard_feed(dict(zip(panels, stored)))
