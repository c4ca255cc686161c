"""Queries for overall sales and breakdowns by geography, payment method and discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import sales
from tillhouse.plans.report_pack import ORDER_PERIOD
from tillhouse.queries.fragments import (
    LINES_CTE,
    MARGIN,
    ORDER_VALUE,
    ORDERS,
    PROFIT,
    PROFIT_PER_LINE,
    REVENUE,
)
from tillhouse.sources.tables import open_warehouse
from tillhouse.sources.views import register_sales_view


def sales_full_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales to orders, customers, stores and products, and register as ``vw_sales_full``."""
    return register_sales_view(open_warehouse(spark, data_dir))


SALES_FULL_VIEW_SQL = f"WITH {LINES_CTE} SELECT * EXCLUDE (store_region) FROM lines"


def overall_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall revenue, profit, order count and average order value."""
    return sales.overall_kpis(open_warehouse(spark, data_dir))


OVERALL_KPIS_SQL = f"""WITH {LINES_CTE}
SELECT {REVENUE} AS total_revenue, {PROFIT} AS total_profit, {ORDERS} AS total_orders,
       {ORDER_VALUE} AS avg_order_value
FROM lines"""


def region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by customer region."""
    return sales.region_revenue(open_warehouse(spark, data_dir))


REGION_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT region, {REVENUE} AS revenue, {ORDERS} AS orders FROM lines GROUP BY ALL
ORDER BY revenue DESC, region"""


def state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer state."""
    return sales.state_revenue(open_warehouse(spark, data_dir))


STATE_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT state, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY revenue DESC, state"""


def top_cities(spark: SparkSession, data_dir: str, n: int = 15) -> DataFrame:
    """Return the top ``n`` customer cities by revenue."""
    return sales.top_cities(open_warehouse(spark, data_dir), n)


TOP_CITIES_SQL = f"""WITH {LINES_CTE}
SELECT city, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY revenue DESC, city LIMIT 15"""


def payment_method_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count by payment method."""
    return sales.payment_method_revenue(open_warehouse(spark, data_dir))


PAYMENT_METHOD_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT payment_method, {REVENUE} AS revenue, {ORDERS} AS orders FROM lines GROUP BY ALL
ORDER BY revenue DESC, payment_method"""


def discount_band_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, average profit per line item and margin by discount band."""
    return sales.discount_band_impact(open_warehouse(spark, data_dir))


DISCOUNT_BAND_IMPACT_SQL = f"""WITH {LINES_CTE}
SELECT CASE WHEN discount = 0 THEN 'No Discount' WHEN discount <= 0.1 THEN '1-10%'
            WHEN discount <= 0.2 THEN '11-20%' ELSE '20%+' END AS discount_band,
       count(*) AS line_items, {REVENUE} AS revenue, {PROFIT_PER_LINE} AS avg_profit,
       {MARGIN} AS margin_pct
FROM lines GROUP BY ALL
ORDER BY discount_band"""


def orders_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start: str = ORDER_PERIOD[0],
    end: str = ORDER_PERIOD[1],
) -> DataFrame:
    """Return all order headers dated between ``start`` and ``end``, inclusive."""
    return sales.orders_in_date_range(open_warehouse(spark, data_dir), start, end)


ORDERS_IN_DATE_RANGE_SQL = f"""
SELECT * FROM wh_orders WHERE order_date BETWEEN '{ORDER_PERIOD[0]}' AND '{ORDER_PERIOD[1]}'"""
