"""Queries that clean the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import RAW_COLUMNS
from tillhouse.operators.frames import ensure_min_partitions
from tillhouse.plans import clean
from tillhouse.queries.fragments import DISTINCT_ROWS_CTES
from tillhouse.schemas import CLEAN_SALES_SCHEMA
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import raw_sales

_CONSTANT_FILLS = """coalesce(customer_name, 'Unknown Customer') AS customer_name,
        coalesce(payment_method, 'Unknown') AS payment_method, coalesce(discount, 0) AS discount"""

_DERIVED_CTES = """recomputed AS (
    SELECT *, round_even(quantity * unit_price * (1 - discount) * 100, 0) / 100 AS sales_recalc
    FROM filled),
fences AS (
    SELECT category, quantile_cont(sales_recalc, 0.25) AS q1,
           quantile_cont(sales_recalc, 0.75) AS q3,
           round(greatest(0, q1 - 1.5 * (q3 - q1)), 6) AS below,
           round(q3 + 1.5 * (q3 - q1), 6) AS above,
           least(below, above) AS low, greatest(below, above) AS high
    FROM recomputed GROUP BY category),
capped AS (
    SELECT * REPLACE (
        if(sales_recalc IS NULL OR category IS NULL, NULL,
           least(greatest(sales_recalc, low), high)) AS sales_amount,
        round_even(quantity * unit_price * 0.68::DOUBLE * 100, 0) / 100 AS cost_amount)
    FROM recomputed LEFT JOIN fences USING (category)),
derived AS (
    SELECT * REPLACE (round_even((sales_amount - cost_amount) * 100, 0) / 100 AS profit_amount),
           year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           strftime(order_date, '%b') AS month_name, quarter(order_date)::INT AS order_quarter,
           dayname(order_date) AS weekday_name, isodow(order_date) >= 6 AS is_weekend
    FROM capped)"""

_MARGIN = "round_even(profit_amount / nullif(sales_amount, 0) * 100 * 100, 0) / 100"

CLEANED_CTES = f"""{DISTINCT_ROWS_CTES},
commonest AS (
    SELECT state, city AS usual_city FROM distinct_rows WHERE city IS NOT NULL GROUP BY state, city
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, city) = 1),
filled AS (
    SELECT distinct_rows.* REPLACE (
        {_CONSTANT_FILLS}, coalesce(city, usual_city, 'Unknown') AS city,
        coalesce(quantity, (SELECT median(quantity) FROM distinct_rows)) AS quantity)
    FROM distinct_rows LEFT JOIN commonest USING (state)),
{_DERIVED_CTES},
cleaned AS (SELECT *, if(sales_amount > 0, {_MARGIN}, 0) AS margin_pct FROM derived)"""


def clean_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw extract and return its 28-column output table."""
    extract_path = export_csv(ensure_min_partitions(raw_sales(spark, data_dir)))
    return clean.clean_extract(
        spark, extract_path, create_scratch_folder(spark, "cleaned"), multiline=True
    )


CLEAN_SALES_EXTRACT_SQL = f"""WITH {CLEANED_CTES}
SELECT {", ".join(CLEAN_SALES_SCHEMA.names)} FROM cleaned"""


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of input and output rows, repairs, dropped rows, nulls and capped outliers."""
    return clean.report_quality(
        raw_sales(spark, data_dir), create_scratch_folder(spark, "quality")
    )


_NULL_COUNTS = ", ".join(f"count(*) - count({name})" for name in RAW_COLUMNS)

DATA_QUALITY_REPORT_SQL = f"""WITH {CLEANED_CTES},
gaps AS (SELECT unnest({RAW_COLUMNS}) AS column_name, unnest([{_NULL_COUNTS}]) AS n FROM distinct_rows),
counters(step, n) AS (
    SELECT 'rows_in', count(*) FROM raw
    UNION ALL SELECT 'columns_in', 21
    UNION ALL SELECT 'negative_quantities', count(*) FROM raw
              WHERE regexp_matches(quantity, '^[^0-9]*-0*[1-9]')
    UNION ALL SELECT 'bad_dates', count(*) - count(order_date) FROM repaired
    UNION ALL SELECT 'duplicates_removed', count(order_date) - (SELECT count(*) FROM distinct_rows)
              FROM repaired
    UNION ALL SELECT 'nulls_after_fill', list_sum([{_NULL_COUNTS}]) FROM filled
    UNION ALL SELECT 'outliers_capped', count(*) FROM capped
              WHERE sales_recalc < low OR sales_recalc > high
    UNION ALL SELECT 'rows_out', count(*) FROM cleaned
    UNION ALL SELECT 'columns_out', 28)
SELECT step, '*' AS column_name, n::BIGINT AS value FROM counters
UNION ALL SELECT 'nulls_before_fill', column_name, n FROM gaps WHERE n > 0"""


def clean_sales_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply basic cleaning for exploration, keeping both the capped and uncapped amounts."""
    return clean.clean_for_exploration(
        raw_sales(spark, data_dir), create_scratch_folder(spark, "cleaned")
    )


CLEAN_SALES_BASIC_SQL = f"""WITH {DISTINCT_ROWS_CTES},
filled AS (SELECT * REPLACE ({_CONSTANT_FILLS}, coalesce(city, 'Unknown') AS city) FROM distinct_rows),
{_DERIVED_CTES}
SELECT {", ".join(RAW_COLUMNS)}, sales_recalc, order_year, order_month, order_quarter,
       weekday_name, {_MARGIN} AS margin_pct
FROM derived"""
