"""Queries that profile the raw extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import profiling
from tillhouse.operators.cleaning import extract_quantity, repair_sign
from tillhouse.queries.fragments import QUANTITY, RAW_CTE
from tillhouse.schemas import RAW_SALES_SCHEMA
from tillhouse.sources.tables import raw_sales

RAW_NUMERIC_COLUMNS = (
    "quantity",
    "unit_price",
    "discount",
    "sales_amount",
    "cost_amount",
    "profit_amount",
)


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null count of each column."""
    return profiling.profile_nulls(raw_sales(spark, data_dir))


PROFILE_RAW_COLUMNS_SQL = f"WITH {RAW_CTE}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type,
       count(*) FILTER ({field.name} IS NULL) AS null_count, count(*) AS row_count FROM raw"""
    for field in RAW_SALES_SCHEMA
)


def count_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows in the raw extract."""
    return profiling.count_duplicates(raw_sales(spark, data_dir))


COUNT_DUPLICATE_ROWS_SQL = f"""WITH {RAW_CTE},
counts AS (
    SELECT (SELECT count(*) FROM raw) AS total_rows, count(*) AS distinct_rows
    FROM (SELECT DISTINCT * FROM raw))
SELECT *, total_rows - distinct_rows AS duplicate_rows FROM counts"""


def describe_raw_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric columns after parsing quantity strings."""
    parsed_df = (
        raw_sales(spark, data_dir).transform(extract_quantity).transform(repair_sign)
    )
    return profiling.describe_numeric(parsed_df, RAW_NUMERIC_COLUMNS)


DESCRIBE_RAW_NUMBERS_SQL = (
    f"WITH numbers AS (SELECT * REPLACE ({QUANTITY} AS quantity) FROM raw_sales)\n"
    + "\nUNION ALL\n".join(
        f"""SELECT '{name}' AS column_name, count({name}) AS value_count, avg({name}) AS mean,
       stddev_samp({name}) AS stddev, min({name}) AS minimum, quantile_cont({name}, 0.25) AS p25,
       quantile_cont({name}, 0.5) AS p50, quantile_cont({name}, 0.75) AS p75,
       max({name}) AS maximum FROM numbers"""
        for name in RAW_NUMERIC_COLUMNS
    )
)


def approx_raw_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts for all columns and quartiles for numeric columns in one pass."""
    return profiling.approx_profile(raw_sales(spark, data_dir))


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales amount outlier bounds per category to screen for data entry errors."""
    return profiling.approx_outlier_bounds(
        raw_sales(spark, data_dir), "sales_amount", "category"
    )
