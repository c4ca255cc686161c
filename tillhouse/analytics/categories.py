"""Revenue and profit by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import amount_per, percent, profit, revenue
from tillhouse.warehouse import Warehouse


def _category_totals(wh: Warehouse) -> DataFrame:
    return wh.by_product.groupBy("category").agg(
        revenue().alias("revenue"),
        profit().alias("profit"),
        percent(profit(), revenue()).alias("margin_pct"),
        amount_per(profit(), F.sum("line_items")).alias("avg_profit_per_line"),
    )


def category_performance(wh: Warehouse) -> DataFrame:
    """Return category revenue, profit, margin, profit per line and share, highest revenue first."""
    total_revenue = F.sum("revenue").over(Window.partitionBy())
    shares_df = _category_totals(wh).withColumn(
        "pct_of_total", percent(F.col("revenue"), total_revenue)
    )
    return shares_df.orderBy(F.desc("revenue"), "category")


def category_revenue_share(wh: Warehouse) -> DataFrame:
    """Return each category's percentage of total revenue, highest first."""
    return category_performance(wh).select("category", "revenue", "pct_of_total")


def category_profitability(wh: Warehouse) -> DataFrame:
    """Return each category's profit, profit per line and margin, highest profit first."""
    totals_df = _category_totals(wh).withColumnRenamed("profit", "total_profit")
    result_df = totals_df.select(
        "category", "total_profit", "avg_profit_per_line", "margin_pct"
    )
    return result_df.orderBy(F.desc("total_profit"), "category")


def category_profit_view(wh: Warehouse) -> DataFrame:
    """Return each category's revenue and profit for the ``vw_category_profit`` view."""
    return _category_totals(wh).select("category", "revenue", "profit")


def subcategory_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue by sub-category, highest first within each category."""
    totals_df = wh.by_product.groupBy("category", "sub_category").agg(
        revenue().alias("revenue")
    )
    return totals_df.orderBy("category", F.desc("revenue"), "sub_category")


def category_hierarchy_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue at both category and sub-category level, for a treemap or drill-down."""
    grouping_sets = [["category", "sub_category"], ["category"]]
    level = F.when(F.grouping("sub_category") == 1, "category").otherwise(
        "sub_category"
    )
    totals_df = wh.by_product.groupingSets(
        grouping_sets, "category", "sub_category"
    ).agg(level.alias("level"), revenue().alias("revenue"))
    return totals_df.select("level", "category", "sub_category", "revenue")
