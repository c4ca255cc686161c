"""Queries for product revenue rankings and margin analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import products
from tillhouse.queries.fragments import (
    LINES_CTE,
    MARGIN,
    REVENUE,
    UNITS,
    rounded_divide_sql,
)
from tillhouse.sources.tables import open_warehouse


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue."""
    return products.top_products(open_warehouse(spark, data_dir), n)


TOP_PRODUCTS_SQL = f"""WITH {LINES_CTE}
SELECT product_name, category, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY revenue DESC, product_name, category LIMIT 10"""


def bottom_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the bottom ``n`` products by revenue, excluding products with no sales."""
    return products.bottom_products(open_warehouse(spark, data_dir), n)


BOTTOM_PRODUCTS_SQL = f"""WITH {LINES_CTE}
SELECT product_name, category, {REVENUE} AS revenue, {UNITS} AS units_sold FROM lines GROUP BY ALL
ORDER BY revenue, product_name, category LIMIT 10"""


def top_products_per_category(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` products by revenue in each category, including ties."""
    return products.top_products_per_category(open_warehouse(spark, data_dir), k)


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""WITH {LINES_CTE},
totals AS (SELECT category, product_name, {REVENUE} AS revenue FROM lines GROUP BY ALL)
SELECT *, 1 + (SELECT count(*) FROM totals rival
               WHERE rival.category = own.category AND rival.revenue > own.revenue)
          AS rank_in_category
FROM totals own WHERE rank_in_category <= 5
ORDER BY category, rank_in_category, product_name"""


def product_rank(
    spark: SparkSession, data_dir: str, names: tuple[str, ...] = ()
) -> DataFrame:
    """Rank all product names by revenue, optionally filtering the result to ``names``."""
    return products.product_rank(open_warehouse(spark, data_dir), names=names)


PRODUCT_RANK_SQL = f"""WITH {LINES_CTE}
SELECT product_name, {REVENUE} AS revenue, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM lines GROUP BY product_name"""


def low_margin_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with a margin below 10%."""
    return products.low_margin_products(open_warehouse(spark, data_dir))


LOW_MARGIN_PRODUCTS_SQL = f"""WITH {LINES_CTE}
SELECT product_name, category, {MARGIN} AS avg_margin_pct FROM lines GROUP BY ALL
HAVING sum(sales_amount) > 0 AND 10 * sum(profit_amount) < sum(sales_amount)
ORDER BY avg_margin_pct, product_name, category"""


def margin_leakage_products(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the ``n`` lowest-margin products with an average discount above 15%."""
    return products.margin_leakage_products(open_warehouse(spark, data_dir), n=n)


MARGIN_LEAKAGE_PRODUCTS_SQL = f"""WITH {LINES_CTE}
SELECT product_name,
       {rounded_divide_sql("100 * sum(discount)", "count(discount)", 1)}::DECIMAL(10, 1) AS avg_discount_pct,
       {MARGIN} AS margin_pct
FROM lines GROUP BY product_name HAVING sum(discount) > 0.15 * count(discount)
ORDER BY margin_pct, product_name LIMIT 10"""


def discontinuation_candidates(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the low-margin products among the bottom ``n`` by revenue."""
    return products.discontinuation_candidates(open_warehouse(spark, data_dir), n)


DISCONTINUATION_CANDIDATES_SQL = f"""WITH {LINES_CTE},
weakest AS (
    SELECT product_name, category, {REVENUE} AS revenue, {UNITS} AS units_sold,
           {MARGIN} AS avg_margin_pct, sum(profit_amount) AS profit
    FROM lines GROUP BY ALL ORDER BY revenue, product_name, category LIMIT 10)
SELECT * EXCLUDE (profit) FROM weakest WHERE revenue > 0 AND 10 * profit < revenue"""
