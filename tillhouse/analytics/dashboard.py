"""Sales dashboard panels. Each drops a sale only if it has no match in a table the panel needs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.reports import product_leaderboard
from tillhouse.functions.dates import month_label
from tillhouse.functions.money import (
    coalesce_zero,
    percent,
    profit,
    revenue,
    total,
    units,
)
from tillhouse.operators.frames import union_all
from tillhouse.operators.timeseries import resample_monthly
from tillhouse.schemas import MONEY
from tillhouse.warehouse import Warehouse

CATEGORY_MIX_PRODUCTS = 50

# Maps each KPI card label to its source column.
_KPI_CARDS = {
    "revenue": "total_revenue",
    "profit": "total_profit",
    "orders": "total_orders",
    "units": "total_units_sold",
    "order_value": "average_order_value",
    "margin_pct": "margin_pct",
}

# Maps each panel to the source columns for the feed's label, detail and amount.
_FEED_COLUMNS = {
    "kpi": ("card", None, "figure"),
    "monthly": ("month", "measure", "figure"),
    "top_products": ("product_name", "category", "revenue"),
    "category_mix": ("category", None, "revenue"),
    "stores": ("store_id", "store_name", "revenue"),
    "reorder": ("product_name", "store_id", "stock_quantity"),
}


def dashboard_kpis(wh: Warehouse) -> DataFrame:
    """Return a single row of KPIs over all sales rows. Undefined values default to 0.

    Average order value rounds half to even; margin rounds half away from zero to one decimal place.
    """
    order_count = F.sum("orders")
    avg_order_value = F.bround(F.try_divide(revenue(), order_count), 2).cast(MONEY)
    return wh.takings.agg(
        coalesce_zero(revenue()).alias("total_revenue"),
        coalesce_zero(profit()).alias("total_profit"),
        coalesce_zero(order_count).alias("total_orders"),
        coalesce_zero(units()).alias("total_units_sold"),
        coalesce_zero(avg_order_value).alias("average_order_value"),
        coalesce_zero(percent(profit(), revenue(), places=1)).alias("margin_pct"),
    )


def overall_margin(wh: Warehouse) -> DataFrame:
    """Return the profit margin percentage to one decimal place, or 0 if there is no revenue."""
    return wh.sales.agg(
        coalesce_zero(percent(profit(), revenue(), places=1)).alias("margin_pct")
    )


def fill_monthly_totals(sales: DataFrame) -> DataFrame:
    """Sum revenue and profit by ``yyyy-MM``, filling gaps between the first and last month."""
    monthly_totals = resample_monthly(
        sales, "order_date", {"revenue": revenue(), "profit": profit()}
    )
    return monthly_totals.withColumn("month", month_label("month")).orderBy("month")


def monthly_sales_and_profit(wh: Warehouse) -> DataFrame:
    """Return monthly revenue and profit for a line chart, with 0 for months without sales."""
    return fill_monthly_totals(wh.takings.filter(F.col("order_date").isNotNull()))


def category_mix(leaderboard: DataFrame) -> DataFrame:
    """Sum a product leaderboard's revenue by category."""
    return leaderboard.groupBy("category").agg(total("revenue").alias("revenue"))


def top_product_category_mix(
    wh: Warehouse, n: int = CATEGORY_MIX_PRODUCTS
) -> DataFrame:
    """Return revenue by category for the top ``n`` products."""
    return category_mix(product_leaderboard(wh, n))


def dashboard_feed(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into one ``panel, label, detail, amount`` table for a generic front end."""
    kpi_columns = [
        F.col(column).cast(MONEY).alias(label) for label, column in _KPI_CARDS.items()
    ]
    long_format_panels = {
        **panels,
        "kpi": panels["kpi"].unpivot([], kpi_columns, "card", "figure"),
        "monthly": panels["monthly"].unpivot(
            "month", ["revenue", "profit"], "measure", "figure"
        ),
    }
    return union_all(
        long_format_panels[panel].select(
            F.lit(panel).alias("panel"),
            F.col(label).alias("label"),
            (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"),
            F.col(amount).cast(MONEY).alias("amount"),
        )
        for panel, (label, detail, amount) in _FEED_COLUMNS.items()
    )
