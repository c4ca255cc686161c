"""Queries on product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import categories
from tillhouse.analytics.slicers import Slicers, slice_sales
from tillhouse.queries.fragments import (
    LINES_CTE,
    MARGIN,
    PROFIT,
    PROFIT_PER_LINE,
    REVENUE,
    rounded_divide_sql,
)
from tillhouse.sources.tables import open_warehouse
from tillhouse.sources.views import CATEGORY_VIEW, register_views, run_sql

_SHARE = rounded_divide_sql("100 * sum(sales_amount)", "sum(sum(sales_amount)) OVER ()")


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit, margin, profit per line and revenue share by category."""
    return categories.category_performance(open_warehouse(spark, data_dir))


CATEGORY_PERFORMANCE_SQL = f"""WITH {LINES_CTE}
SELECT category, {REVENUE} AS revenue, {PROFIT} AS profit, {MARGIN} AS margin_pct,
       {PROFIT_PER_LINE} AS avg_profit_per_line, {_SHARE} AS pct_of_total
FROM lines GROUP BY category
ORDER BY revenue DESC, category"""


def category_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories sorted by total profit, highest first."""
    return categories.category_profitability(open_warehouse(spark, data_dir))


CATEGORY_PROFITABILITY_SQL = f"""WITH {LINES_CTE}
SELECT category, {PROFIT} AS total_profit, {PROFIT_PER_LINE} AS avg_profit_per_line,
       {MARGIN} AS margin_pct
FROM lines GROUP BY category
ORDER BY total_profit DESC, category"""


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's percentage of total revenue."""
    return categories.category_revenue_share(open_warehouse(spark, data_dir))


CATEGORY_REVENUE_SHARE_SQL = f"""WITH {LINES_CTE}
SELECT category, {REVENUE} AS revenue, {_SHARE} AS pct_of_total FROM lines GROUP BY category
ORDER BY revenue DESC, category"""


def category_profit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse's SQL views and query the category profit view."""
    register_views(open_warehouse(spark, data_dir))
    sql = "SELECT * FROM IDENTIFIER(:view) ORDER BY profit DESC, category"
    return run_sql(spark, sql, {"view": CATEGORY_VIEW})


CATEGORY_PROFIT_VIEW_SQL = f"""WITH {LINES_CTE}
SELECT category, {REVENUE} AS revenue, {PROFIT} AS profit FROM lines GROUP BY ALL
ORDER BY profit DESC, category"""


def subcategory_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sub-categories sorted by revenue within each category."""
    return categories.subcategory_revenue(open_warehouse(spark, data_dir))


SUBCATEGORY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT category, sub_category, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY category, revenue DESC, sub_category"""


def category_hierarchy_revenue(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Return revenue at both category and sub-category level, for a treemap."""
    filtered_sales = slice_sales(open_warehouse(spark, data_dir), slicers)
    return categories.category_hierarchy_revenue(filtered_sales)


CATEGORY_HIERARCHY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT 'sub_category' AS level, category, sub_category, {REVENUE} AS revenue FROM lines GROUP BY ALL
UNION ALL
SELECT 'category', category, NULL, {REVENUE} FROM lines GROUP BY category"""
