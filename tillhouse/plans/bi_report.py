"""Refresh the tables for all pages of the BI report, using a single slicer selection."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.categories import subcategory_revenue
from tillhouse.analytics.customers import customer_scorecard
from tillhouse.analytics.inventory import products_to_reorder
from tillhouse.analytics.measures import revenue_breakdown
from tillhouse.analytics.slicers import Slicers, slice_sales, slice_stock
from tillhouse.analytics.stores import store_month_matrix
from tillhouse.analytics.time_measures import executive_overview
from tillhouse.functions.money import coalesce_zero, ratio, total
from tillhouse.operators.frames import union_all
from tillhouse.plans.dashboard import load_forecast_panel
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import store
from tillhouse.warehouse import Warehouse


def _aggregate_kpis(monthly: DataFrame) -> DataFrame:
    """Roll up the monthly overview. Order counts are additive because each order has one date."""
    revenue = total("revenue")
    revenue_last_year = total("revenue_last_year")
    orders = F.sum("orders")
    return monthly.agg(
        revenue.alias("revenue"),
        total("profit").alias("profit"),
        orders.alias("orders"),
        ratio(revenue, orders).alias("avg_order_value"),
        revenue_last_year.alias("revenue_last_year"),
        ratio(coalesce_zero(revenue) - revenue_last_year, revenue_last_year).alias(
            "revenue_growth"
        ),
    )


def _cells(df: DataFrame, *keys: str) -> DataFrame:
    measures = [
        F.col(name).cast("double").alias(name)
        for name in df.columns
        if name not in keys
    ]
    return df.unpivot(list(keys), measures, "figure", "amount")


def _build_feed(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the visuals into one feed with columns ``visual, label, detail, amount``."""

    def to_feed(df: DataFrame, visual: Column, *columns: Column | str) -> DataFrame:
        projected = df.select(visual, *columns).toDF(
            "visual", "label", "detail", "amount"
        )
        return projected.withColumn("amount", F.col("amount").cast("double"))

    null_detail = F.lit(None).cast("string")
    customer_cols = ("customer_name", "customer_tier")
    monthly = _cells(
        tables["monthly"].select("month", "revenue", "profit"), "month"
    ).dropna()
    matrix = _cells(tables["matrix"], "store_name").dropna()
    return union_all(
        [
            to_feed(
                _cells(tables["kpi"]), F.lit("kpi"), "figure", null_detail, "amount"
            ),
            to_feed(
                monthly,
                F.lit("monthly"),
                F.date_format("month", "yyyy-MM"),
                "figure",
                "amount",
            ),
            to_feed(
                tables["treemap"],
                F.lit("treemap"),
                "category",
                "sub_category",
                "revenue",
            ),
            to_feed(
                tables["breakdown"], F.col("dimension"), "label", null_detail, "revenue"
            ),
            to_feed(
                tables["customers"],
                F.lit("customer_revenue"),
                *customer_cols,
                "total_revenue",
            ),
            to_feed(
                tables["customers"],
                F.lit("customer_orders"),
                *customer_cols,
                "total_orders",
            ),
            to_feed(
                matrix,
                F.lit("matrix"),
                "store_name",
                F.right("figure", F.lit(2)),
                "amount",
            ),
            to_feed(
                tables["reorder"],
                F.lit("reorder"),
                "product_id",
                "product_name",
                "total_stock",
            ),
        ]
    )


def refresh_bi_report(
    wh: Warehouse, forecast_path: str, output_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Overwrite each visual's table and return all except the forecast as one feed.

    Only the store and category slicers apply to inventory. The forecast is not filtered, and a
    missing forecast does not block the other visuals.
    """
    spark = wh.sales.sparkSession
    filtered = slice_sales(wh, slicers)
    visuals = {
        "monthly": lambda: executive_overview(wh, slicers),
        "treemap": lambda: subcategory_revenue(filtered),
        "breakdown": lambda: revenue_breakdown(filtered),
        "customers": lambda: customer_scorecard(filtered),
        "matrix": lambda: store_month_matrix(filtered),
        "reorder": lambda: products_to_reorder(slice_stock(wh, slicers)),
        "forecast": lambda: load_forecast_panel(spark, forecast_path),
    }
    stored = map_concurrently(
        spark, lambda name: store(visuals[name](), output_dir, name), visuals
    )
    tables = dict(zip(visuals, stored))
    return _build_feed(
        tables | {"kpi": store(_aggregate_kpis(tables["monthly"]), output_dir, "kpi")}
    )
