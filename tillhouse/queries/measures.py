"""Queries for the BI report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import measures, time_measures
from tillhouse.analytics.slicers import Slicers, slice_sales
from tillhouse.plans.bi_report import refresh_bi_report
from tillhouse.plans.forecast import FORECAST_FILE
from tillhouse.queries.fragments import LINES_CTE, ORDERS, PROFIT, REVENUE, TIER, UNITS
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import open_warehouse

# Reporting calendar bounds. Daily reports exclude sales before FIRST_DAY.
FIRST_DAY, LAST_DAY = "2023-01-01", "2025-12-31"

_MEASURES = f"""{REVENUE} AS total_revenue, {PROFIT} AS total_profit, {ORDERS} AS total_orders,
       {UNITS} AS total_units, total_revenue / total_orders AS avg_order_value,
       total_profit / nullif(total_revenue, 0) AS profit_margin"""

_GROWTH = "(coalesce(revenue, 0) - revenue_last_year) / nullif(revenue_last_year, 0)"

_FULL_DATE_RANGE = (
    "(SELECT min(order_date) FROM wh_orders)",
    "(SELECT max(order_date) FROM wh_orders)",
)


def _date_spine_sql(group_column: str) -> str:
    return f"""{LINES_CTE},
calendar AS (
    SELECT {group_column},
           unnest(generate_series(DATE '{FIRST_DAY}', DATE '{LAST_DAY}', INTERVAL 1 DAY))::DATE
               AS day
    FROM (SELECT DISTINCT {group_column} FROM lines)),
sold AS (SELECT {group_column}, order_date AS day, {REVENUE} AS revenue FROM lines GROUP BY ALL),
days AS (SELECT * FROM calendar LEFT JOIN sold USING ({group_column}, day))"""


def core_measures(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("year", "category")
) -> DataFrame:
    """Compute the six core measures, grouped by the given columns."""
    return measures.evaluate_measures(open_warehouse(spark, data_dir), by)


CORE_MEASURES_SQL = f"""WITH {LINES_CTE}
SELECT year, category, {_MEASURES} FROM lines GROUP BY year, category"""


def revenue_tier(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("customer_id", "year")
) -> DataFrame:
    """Assign a revenue tier to each group, by default per customer and year."""
    return measures.revenue_tier(open_warehouse(spark, data_dir), by)


REVENUE_TIER_SQL = f"""WITH {LINES_CTE}
SELECT customer_id, year, {REVENUE} AS total_revenue, {TIER} AS tier FROM lines
GROUP BY customer_id, year"""


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a cube of the six core measures over customer region, store and category."""
    return measures.measure_cube(open_warehouse(spark, data_dir))


MEASURE_CUBE_SQL = f"""WITH {LINES_CTE}
SELECT region, store_name, category, {_MEASURES}
FROM lines GROUP BY CUBE (region, store_name, category) HAVING count(*) > 0"""


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts by month and category, with all subtotals."""
    return measures.approx_distinct_orders(open_warehouse(spark, data_dir))


def executive_overview(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = Slicers(),
    grain: str = "month",
) -> DataFrame:
    """Return KPIs and year-over-year growth per period, filtered by the slicers."""
    return time_measures.executive_overview(
        open_warehouse(spark, data_dir), slicers, grain
    )


def overview_sql(start_expr: str, end_expr: str, sales_filter: str) -> str:
    """Build the overview SQL for sales matching ``sales_filter`` between two date expressions."""
    return f"""WITH {LINES_CTE},
kept AS (SELECT * EXCLUDE (month) FROM lines WHERE {sales_filter}),
months AS (
    SELECT unnest(generate_series(date_trunc('month', {start_expr}), {end_expr}, INTERVAL 1 MONTH))::DATE
        AS month),
selected AS (
    SELECT date_trunc('month', order_date)::DATE AS month, {REVENUE} AS revenue,
           {PROFIT} AS profit, {ORDERS} AS orders
    FROM kept WHERE order_date BETWEEN {start_expr} AND {end_expr} GROUP BY ALL),
year_before AS (
    SELECT (date_trunc('month', order_date) + INTERVAL 1 YEAR)::DATE AS month,
           {REVENUE} AS revenue_last_year
    FROM kept WHERE order_date + INTERVAL 1 YEAR BETWEEN {start_expr} AND {end_expr} GROUP BY ALL)
SELECT month, revenue, profit, orders, revenue / orders AS avg_order_value, revenue_last_year,
       {_GROWTH} AS revenue_growth
FROM months LEFT JOIN selected USING (month) LEFT JOIN year_before USING (month)
ORDER BY month"""


EXECUTIVE_OVERVIEW_SQL = overview_sql(*_FULL_DATE_RANGE, "true")


def daily_revenue_vs_last_year(
    spark: SparkSession, data_dir: str, start: str = FIRST_DAY, end: str = LAST_DAY
) -> DataFrame:
    """Compare each category's revenue on every calendar day with the same date a year earlier."""
    wh = open_warehouse(spark, data_dir)
    return time_measures.revenue_growth_yoy(
        wh, start, end, "day", ["category"], since=start
    )


DAILY_REVENUE_VS_LAST_YEAR_SQL = f"""WITH {_date_spine_sql("category")},
compared AS (
    SELECT own.*, earlier.revenue AS revenue_last_year
    FROM days own LEFT JOIN days earlier
      ON earlier.category = own.category AND earlier.day = own.day - INTERVAL 1 YEAR)
SELECT *, {_GROWTH} AS revenue_growth FROM compared"""


def revenue_month_to_date(
    spark: SparkSession, data_dir: str, start: str = FIRST_DAY, end: str = LAST_DAY
) -> DataFrame:
    """Return month-to-date revenue per store and calendar day."""
    wh = open_warehouse(spark, data_dir)
    return time_measures.revenue_month_to_date(wh, start, end, ["store_id"])


REVENUE_MONTH_TO_DATE_SQL = f"""WITH {_date_spine_sql("store_id")}
SELECT *, (sum(revenue) OVER (PARTITION BY store_id, date_trunc('month', day) ORDER BY day))
              ::DECIMAL(22, 2) AS revenue_mtd
FROM days"""


def rolling_3m_daily_average(
    spark: SparkSession, data_dir: str, start: str = FIRST_DAY, end: str = LAST_DAY
) -> DataFrame:
    """Return the trailing three-month average of daily revenue per store and calendar day."""
    wh = open_warehouse(spark, data_dir)
    return time_measures.rolling_3m_daily_average(
        wh, start, end, "day", ["store_id"], since=start
    )


ROLLING_3M_DAILY_AVERAGE_SQL = f"""WITH {_date_spine_sql("store_id")}
SELECT own.store_id, own.day, count(other.revenue) AS selling_days,
       avg(other.revenue) AS avg_daily_revenue
FROM days own JOIN days other
  ON other.store_id = own.store_id AND other.day <= own.day
 AND other.day > if(own.day = last_day(own.day), last_day(own.day - INTERVAL 3 MONTH),
                    own.day - INTERVAL 3 MONTH)
GROUP BY ALL"""


def sliced_revenue_breakdown(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Apply the slicers and break down revenue for the map, pie and bar visuals."""
    return measures.revenue_breakdown(
        slice_sales(open_warehouse(spark, data_dir), slicers)
    )


_BREAKDOWN_CTE = f"""parts(dimension, label, revenue) AS (
    SELECT 'store_region', store_region, {REVENUE} FROM kept GROUP BY ALL
    UNION ALL SELECT 'region', region, {REVENUE} FROM kept GROUP BY ALL
    UNION ALL SELECT 'state', state, {REVENUE} FROM kept GROUP BY ALL
    UNION ALL SELECT 'store_name', store_name, {REVENUE} FROM kept GROUP BY ALL
    UNION ALL (SELECT 'product_name', product_name, {REVENUE} AS revenue FROM kept GROUP BY ALL
               ORDER BY revenue DESC, product_name LIMIT 10))"""


def breakdown_sql(sales_filter: str) -> str:
    """Build the revenue breakdown SQL for sales matching ``sales_filter``."""
    return f"""WITH {LINES_CTE}, kept AS (SELECT * FROM lines WHERE {sales_filter}), {_BREAKDOWN_CTE}
SELECT *, revenue / (SELECT nullif(sum(sales_amount), 0) FROM kept) AS share FROM parts"""


SLICED_REVENUE_BREAKDOWN_SQL = breakdown_sql("true")


def bi_report_refresh(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers()
) -> DataFrame:
    """Write the data for all report visuals using the given slicers and return the report feed."""
    wh = open_warehouse(spark, data_dir)
    forecast_path = f"{data_dir}/{FORECAST_FILE}"
    return refresh_bi_report(
        wh, forecast_path, create_scratch_folder(spark, "bi-report"), slicers
    )


def bi_report_sql(
    start_expr: str, end_expr: str, sales_filter: str, inventory_filter: str
) -> str:
    """Build the BI report SQL for a date range, applying the sales and inventory filters."""
    return f"""WITH {LINES_CTE},
kept AS (SELECT * FROM lines WHERE order_date BETWEEN {start_expr} AND {end_expr} AND {sales_filter}), {_BREAKDOWN_CTE},
kpi AS (
    SELECT {REVENUE} AS revenue, {PROFIT} AS profit, {ORDERS} AS orders,
           (SELECT {REVENUE} FROM lines
            WHERE order_date + INTERVAL 1 YEAR BETWEEN {start_expr} AND {end_expr} AND {sales_filter})
               AS revenue_last_year
    FROM kept),
names AS (
    SELECT customer_name, {TIER} AS tier, {REVENUE} AS revenue, {ORDERS} AS orders
    FROM kept GROUP BY customer_name ORDER BY revenue DESC, customer_name LIMIT 20),
feed(visual, label, detail, amount) AS (
    SELECT 'kpi', unnest(['revenue', 'profit', 'orders', 'avg_order_value', 'revenue_last_year',
                          'revenue_growth']), NULL,
           unnest([revenue, profit, orders, revenue / orders, revenue_last_year, {_GROWTH}])
    FROM (SELECT * REPLACE (nullif(orders, 0) AS orders) FROM kpi)
    UNION ALL SELECT 'monthly', strftime(order_date, '%Y-%m'), 'revenue', {REVENUE}
              FROM kept GROUP BY ALL
    UNION ALL SELECT 'monthly', strftime(order_date, '%Y-%m'), 'profit', {PROFIT}
              FROM kept GROUP BY ALL
    UNION ALL SELECT 'treemap', category, sub_category, {REVENUE} FROM kept GROUP BY ALL
    UNION ALL SELECT dimension, label, NULL, revenue FROM parts
    UNION ALL SELECT 'customer_revenue', customer_name, tier, revenue FROM names
    UNION ALL SELECT 'customer_orders', customer_name, tier, orders FROM names
    UNION ALL SELECT 'matrix', store_name, strftime(order_date, '%m'), {REVENUE}
              FROM kept GROUP BY ALL
    UNION ALL SELECT 'reorder', product_id, product_name, sum(stock_quantity)
              FROM wh_inventory JOIN wh_products USING (product_id)
                   LEFT JOIN wh_stores USING (store_id)
              WHERE {inventory_filter} GROUP BY ALL HAVING sum(stock_quantity) < sum(reorder_level))
SELECT visual, label, detail, amount::DOUBLE AS amount FROM feed"""


BI_REPORT_REFRESH_SQL = bi_report_sql(*_FULL_DATE_RANGE, "true", "true")
