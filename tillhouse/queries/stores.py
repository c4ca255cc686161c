"""Store comparison queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import stores
from tillhouse.analytics.slicers import Slicers, slice_sales
from tillhouse.queries.fragments import (
    LINES_CTE,
    MARGIN,
    ORDERS,
    PROFIT,
    REVENUE,
    rounded_divide_sql,
)
from tillhouse.sources.tables import open_warehouse

STORE_TOTALS_CTE = f"""takings AS (
    SELECT store_id, store_name, region, {REVENUE} AS revenue, {PROFIT} AS profit,
           {ORDERS} AS total_orders
    FROM wh_sales JOIN wh_orders USING (order_id) JOIN wh_stores USING (store_id) GROUP BY ALL)"""

_RANKED_STORES_CTE = f"""{LINES_CTE},
totals AS (SELECT store_id, store_name, region, {REVENUE} AS revenue FROM lines GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank,
           (sum(revenue) OVER (PARTITION BY region))::DECIMAL(22, 2) AS region_revenue
    FROM totals)"""

_MONTH_PIVOT_COLUMNS = ", ".join(
    f"(sum(sales_amount) FILTER (month = {month}))::DECIMAL(22, 2) AS month_{month:02d}"
    for month in range(1, 13)
)


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank (store, customer region) pairs by revenue and include each region's total."""
    return stores.store_ranking(open_warehouse(spark, data_dir))


STORE_RANKING_SQL = f"""WITH {_RANKED_STORES_CTE} SELECT * FROM ranked
ORDER BY revenue_rank, store_id, region"""


def store_vs_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's revenue per customer region with that region's total across stores."""
    return stores.store_vs_region(open_warehouse(spark, data_dir))


STORE_VS_REGION_SQL = f"""WITH {_RANKED_STORES_CTE}
SELECT store_id, store_name, region, revenue AS store_revenue, region_revenue FROM ranked
ORDER BY revenue DESC, store_id, region"""


def lowest_margin_stores(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return the ``n`` stores with the lowest profit margin."""
    return stores.lowest_margin_stores(open_warehouse(spark, data_dir), n)


LOWEST_MARGIN_STORES_SQL = f"""WITH {LINES_CTE}
SELECT store_id, store_name, {REVENUE} AS revenue, {PROFIT} AS profit, {MARGIN} AS margin_pct
FROM lines GROUP BY ALL
ORDER BY margin_pct, store_id LIMIT 3"""


def store_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by store name and category."""
    return stores.store_category_revenue(open_warehouse(spark, data_dir))


STORE_CATEGORY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT store_name, category, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY store_name, revenue DESC, category"""


def store_month_matrix(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Pivot revenue for a heat map, with stores as rows and calendar months as columns."""
    return stores.store_month_matrix(
        slice_sales(open_warehouse(spark, data_dir), slicers)
    )


STORE_MONTH_MATRIX_SQL = f"WITH {LINES_CTE} SELECT store_name, {_MONTH_PIVOT_COLUMNS} FROM lines GROUP BY ALL"


def store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, profit and orders per store, and revenue vs. its own region's average."""
    return stores.store_vs_peer_average(open_warehouse(spark, data_dir))


STORE_PERFORMANCE_SQL = f"""WITH {STORE_TOTALS_CTE},
peers AS (
    SELECT region, {rounded_divide_sql("sum(revenue)", "count(*)")} AS peer_avg_revenue
    FROM takings GROUP BY region)
SELECT *, (revenue - peer_avg_revenue)::DECIMAL(22, 2) AS revenue_vs_peers
FROM takings JOIN peers USING (region)
ORDER BY revenue DESC, store_id"""
