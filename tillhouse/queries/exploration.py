"""Exploratory data analysis (EDA) queries on a cleaned extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import exploration
from tillhouse.operators import distributions
from tillhouse.operators.frames import ensure_min_partitions
from tillhouse.plans.explore import explore_extract
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import flat_sales

_SPEND = """SELECT coalesce(sum(sales_amount), 0) AS value FROM flat_sales
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""
_PROFITS = (
    "SELECT profit_amount AS value FROM flat_sales WHERE profit_amount IS NOT NULL"
)


def _histogram_sql(values_sql: str, bins: int, count_alias: str) -> str:
    return f"""WITH sample AS ({values_sql}),
span AS (
    SELECT if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS low,
           max(value) + margin AS high
    FROM sample HAVING count(*) > 0),
bins AS (SELECT *, unnest(range(1, {bins + 1}))::INT AS bin FROM span),
placed AS (
    SELECT least(floor((value - (SELECT low FROM span)) / (SELECT high - low FROM span) * {bins})
                 + 1, {bins}) AS place
    FROM sample)
SELECT bin, low + (bin - 1) * (high - low) / {bins} AS lower_edge,
       low + bin * (high - low) / {bins} AS upper_edge, count(place) AS {count_alias}
FROM bins LEFT JOIN placed ON place = bin GROUP BY ALL
ORDER BY bin"""


def eda_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned extract's row count, date range, revenue, profit and order count."""
    return exploration.eda_overview(flat_sales(spark, data_dir))


EDA_OVERVIEW_SQL = """
SELECT count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date,
       coalesce(sum(sales_amount), 0) AS total_revenue,
       coalesce(sum(profit_amount), 0) AS total_profit, count(DISTINCT order_id) AS total_orders
FROM flat_sales"""


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the EDA job on the cleaned extract and return the data for all its charts."""
    extract_path = export_csv(
        ensure_min_partitions(flat_sales(spark, data_dir).drop("line_no"))
    )
    return explore_extract(spark, extract_path, create_scratch_folder(spark, "charts"))


EDA_REPORT_SQL = """
WITH labelled AS (
    SELECT unnest(['month', 'category', 'region', 'store', 'product', 'season', 'day_type'])
               AS chart,
           unnest([strftime(order_date, '%Y-%m'), category, region, store_name, product_name,
                   month_name, if(is_weekend, 'Weekend', 'Weekday')]) AS label,
           coalesce(sales_amount, 0) AS amount
    FROM flat_sales),
totals AS (
    SELECT chart, label, sum(amount) AS revenue FROM labelled WHERE label <> '' GROUP BY ALL),
seasons AS (SELECT 'season' AS chart, strftime(make_date(2001, range, 1), '%b') AS label
            FROM range(1, 13))
SELECT * FROM totals WHERE chart NOT IN ('product', 'season')
UNION ALL SELECT * FROM seasons LEFT JOIN totals USING (chart, label)
UNION ALL (SELECT 'top_product', label, revenue FROM totals WHERE chart = 'product'
           ORDER BY round(revenue, 6) DESC, label LIMIT 10)
UNION ALL (SELECT 'bottom_product', label, revenue FROM totals WHERE chart = 'product'
           ORDER BY round(revenue, 6), label LIMIT 10)"""


def customer_spend_histogram(
    spark: SparkSession, data_dir: str, bins: int = exploration.SPEND_BINS
) -> DataFrame:
    """Return a histogram of total spend per customer."""
    return exploration.customer_spend_histogram(flat_sales(spark, data_dir), bins)


CUSTOMER_SPEND_HISTOGRAM_SQL = _histogram_sql(_SPEND, 50, "customers")


def profit_histogram(
    spark: SparkSession, data_dir: str, bins: int = exploration.PROFIT_BINS
) -> DataFrame:
    """Return a histogram of profit per sales line."""
    return exploration.profit_histogram(flat_sales(spark, data_dir), bins)


PROFIT_HISTOGRAM_SQL = _histogram_sql(_PROFITS, 60, "line_items")


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return kernel density estimates of customer spend and line profit, scaled to bin counts."""
    return exploration.density_curves(flat_sales(spark, data_dir))


DENSITY_CURVES_SQL = f"""
WITH samples AS (
    SELECT 'customer_spend' AS series, 50 AS bins, value FROM ({_SPEND})
    UNION ALL SELECT 'line_profit', 60, value FROM ({_PROFITS})),
shapes AS (
    SELECT series, min(value) AS low, max(value) - min(value) AS span, span / bins AS bin_width,
           stddev_samp(value) * pow(count(*), -0.2) AS bandwidth
    FROM samples GROUP BY series, bins HAVING span > 0),
points AS (SELECT *, unnest(range(1, 201))::INT AS point FROM shapes),
grid AS (SELECT *, low + (point - 1) * span / 199 AS x FROM points),
curves AS (
    SELECT series, point, x,
           sum(exp(-pow((x - value) / bandwidth, 2) / 2) * bin_width / bandwidth / sqrt(2 * pi()))
               AS height
    FROM grid JOIN samples USING (series) GROUP BY ALL)
SELECT series, point, x, if(height < 1e-6, 0, height) AS height FROM curves"""


def margin_by_discount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean line margin by discount band."""
    return exploration.margin_by_discount_band(flat_sales(spark, data_dir))


MARGIN_BY_DISCOUNT_BAND_SQL = """
WITH bands(discount_band, band_order, above, up_to) AS (
    VALUES ('No Discount', 1, -0.01, 0), ('1-10%', 2, 0, 0.1), ('11-20%', 3, 0.1, 0.2),
           ('20%+', 4, 0.2, 1))
SELECT discount_band, band_order, count(*) AS line_items, avg(margin_pct) AS avg_margin_pct
FROM flat_sales JOIN bands ON discount > above::DOUBLE AND discount <= up_to::DOUBLE GROUP BY ALL
ORDER BY band_order"""


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations between the seven numeric columns of the cleaned extract."""
    sales_df = flat_sales(spark, data_dir)
    return distributions.correlation_matrix(sales_df, exploration.NUMERIC_COLUMNS)


CORRELATION_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
FROM flat_sales WHERE {a} IS NOT NULL AND {b} IS NOT NULL"""
    for a in exploration.NUMERIC_COLUMNS
    for b in exploration.NUMERIC_COLUMNS
)
