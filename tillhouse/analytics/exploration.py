"""Chart data for exploratory analysis of a cleaned extract. Null amounts are treated as 0."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import discount_band_label, discount_band_number
from tillhouse.functions.dates import MONTH_NAMES, day_type, month_label
from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.distributions import density_curve, histogram
from tillhouse.operators.frames import union_all

SPEND_BINS = 50
PROFIT_BINS = 60

NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "discount",
    "sales_amount",
    "cost_amount",
    "profit_amount",
    "margin_pct",
)


def _revenue_by(flat: DataFrame, label: Column) -> DataFrame:
    grouped = flat.filter(label != "").groupBy(label.alias("label"))
    return grouped.agg(coalesce_zero(F.sum("sales_amount")).alias("revenue"))


def _sort_by_revenue(df: DataFrame, descending: bool = True) -> DataFrame:
    # Round so that floating-point summation order cannot affect tie-breaking.
    sort_key = F.round("revenue", 6)
    return df.orderBy(sort_key.desc() if descending else sort_key.asc(), "label")


def eda_overview(flat: DataFrame) -> DataFrame:
    """Summarise the extract's row count, date range, revenue, profit and order count in one row."""
    return flat.agg(
        F.count("*").alias("row_count"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        coalesce_zero(F.sum("sales_amount")).alias("total_revenue"),
        coalesce_zero(F.sum("profit_amount")).alias("total_profit"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def eda_monthly_trend(flat: DataFrame) -> DataFrame:
    """Return revenue for each month present in the data, in chronological order."""
    return _revenue_by(flat, month_label("order_date")).orderBy("label")


def eda_category_revenue(flat: DataFrame) -> DataFrame:
    """Return revenue by category, highest first."""
    return _sort_by_revenue(_revenue_by(flat, F.col("category")))


def eda_region_revenue(flat: DataFrame) -> DataFrame:
    """Return revenue by customer region, highest first."""
    return _sort_by_revenue(_revenue_by(flat, F.col("region")))


def eda_store_revenue(flat: DataFrame) -> DataFrame:
    """Return revenue by store name, highest first."""
    return _sort_by_revenue(_revenue_by(flat, F.col("store_name")))


def eda_top_products(flat: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` product names by revenue."""
    return _sort_by_revenue(_revenue_by(flat, F.col("product_name"))).limit(n)


def eda_bottom_products(flat: DataFrame, n: int = 10) -> DataFrame:
    """Return the bottom ``n`` product names by revenue."""
    return _sort_by_revenue(
        _revenue_by(flat, F.col("product_name")), descending=False
    ).limit(n)


def calendar_month_seasonality(flat: DataFrame) -> DataFrame:
    """Return revenue by calendar month across all years, with null for months without rows."""
    months = flat.sparkSession.tvf.posexplode(F.lit(list(MONTH_NAMES))).toDF(
        "place", "label"
    )
    monthly_revenue = months.join(
        _revenue_by(flat, F.col("month_name")), "label", "left"
    )
    return monthly_revenue.orderBy("place").drop("place")


def eda_weekend_revenue(flat: DataFrame) -> DataFrame:
    """Return weekday and weekend revenue."""
    return _revenue_by(flat, day_type(F.col("is_weekend")))


# Each function returns label and revenue columns, excluding rows with a null or empty label.
REVENUE_CHARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "month": eda_monthly_trend,
    "category": eda_category_revenue,
    "region": eda_region_revenue,
    "store": eda_store_revenue,
    "top_product": eda_top_products,
    "bottom_product": eda_bottom_products,
    "season": calendar_month_seasonality,
    "day_type": eda_weekend_revenue,
}

# Extract columns required by the revenue charts.
CHART_COLUMNS = (
    "order_date",
    "month_name",
    "is_weekend",
    "region",
    "store_name",
    "product_name",
    "category",
    "sales_amount",
)


def _customer_spend(flat: DataFrame) -> DataFrame:
    customer_sales = flat.filter(F.col("customer_id").isNotNull())
    return customer_sales.groupBy("customer_id").agg(
        coalesce_zero(F.sum("sales_amount")).alias("spend")
    )


def customer_spend_histogram(flat: DataFrame, bins: int = SPEND_BINS) -> DataFrame:
    """Compute a histogram of total spend per customer."""
    return histogram(_customer_spend(flat), "spend", bins, "customers")


def profit_histogram(flat: DataFrame, bins: int = PROFIT_BINS) -> DataFrame:
    """Compute a histogram of profit per sales line."""
    return histogram(flat, "profit_amount", bins, "line_items")


def density_curves(flat: DataFrame, points: int = 200) -> DataFrame:
    """Compute density curves to overlay on the spend and profit histograms."""
    curves = {
        "customer_spend": density_curve(
            _customer_spend(flat), "spend", SPEND_BINS, points
        ),
        "line_profit": density_curve(flat, "profit_amount", PROFIT_BINS, points),
    }
    return union_all(
        curve.select(F.lit(name).alias("series"), "*") for name, curve in curves.items()
    )


def margin_by_discount_band(flat: DataFrame) -> DataFrame:
    """Return the unweighted mean line margin per discount band, excluding invalid discounts."""
    banded = flat.withColumn("band_order", discount_band_number(F.col("discount")))
    band_stats = (
        banded.filter(F.col("band_order").isNotNull())
        .groupBy("band_order")
        .agg(
            F.count("*").alias("line_items"),
            F.avg("margin_pct").alias("avg_margin_pct"),
        )
    )
    label = discount_band_label(F.col("band_order")).alias("discount_band")
    return band_stats.select(label, "*").orderBy("band_order")
