"""Overall sales KPIs and revenue breakdowns by location, payment method and discount band."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import (
    DISCOUNT_BANDS,
    discount_band_label,
    discount_band_number,
)
from tillhouse.functions.money import (
    amount_per,
    coalesce_zero,
    percent,
    profit,
    revenue,
)
from tillhouse.operators.frames import DateLike, filter_by_order_date
from tillhouse.operators.ordering import top_n
from tillhouse.schemas import ORDERS
from tillhouse.warehouse import Warehouse


def _revenue_and_orders(df: DataFrame, group_key: str) -> DataFrame:
    totals = df.groupBy(group_key).agg(
        revenue().alias("revenue"), F.sum("orders").alias("orders")
    )
    return totals.orderBy(F.desc("revenue"), F.asc_nulls_last(group_key))


def overall_kpis(wh: Warehouse) -> DataFrame:
    """Return overall revenue, profit, order count and average order value in a single row."""
    order_count = coalesce_zero(F.sum("orders"))
    return wh.by_customer.agg(
        revenue().alias("total_revenue"),
        profit().alias("total_profit"),
        order_count.alias("total_orders"),
        amount_per(revenue(), order_count).alias("avg_order_value"),
    )


def region_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue and order count by customer region, highest revenue first."""
    return _revenue_and_orders(wh.by_customer, "region")


def state_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue by customer state, highest first. Null states form a separate group."""
    return _revenue_and_orders(wh.by_customer, "state").drop("orders")


def top_cities(wh: Warehouse, n: int = 15) -> DataFrame:
    """Return the top ``n`` customer cities by revenue, grouped by name regardless of state."""
    city_totals = wh.by_customer.groupBy("city").agg(revenue().alias("revenue"))
    return top_n(city_totals, n, "revenue", "city")


def payment_method_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue and order count by payment method, highest revenue first."""
    return _revenue_and_orders(
        wh.by_order.withColumn("orders", F.lit(1)), "payment_method"
    )


def discount_band_impact(wh: Warehouse) -> DataFrame:
    """Return revenue, average profit per line and margin by discount band.

    Sales lines with a null discount are assigned to the highest discount band.
    """
    band = F.coalesce(
        discount_band_number(F.col("discount")), F.lit(len(DISCOUNT_BANDS))
    )
    band_stats = wh.lines.groupBy(discount_band_label(band).alias("discount_band")).agg(
        F.count("*").alias("line_items"),
        revenue().alias("revenue"),
        amount_per(profit(), F.count("*")).alias("avg_profit"),
        percent(profit(), revenue()).alias("margin_pct"),
    )
    return band_stats.orderBy("discount_band")


def orders_in_date_range(wh: Warehouse, start: DateLike, end: DateLike) -> DataFrame:
    """Return order headers from ``start`` to ``end`` inclusive, with or without sales lines."""
    return filter_by_order_date(wh.orders, start, end).select(*ORDERS.columns)
