"""Jobs that clean a raw extract and write the cleaned CSV and its data quality report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.cleaning import Cleaning, clean_sales_basic, quality_report
from tillhouse.session import run_concurrently
from tillhouse.sources.csv_files import read_raw_sales, write_and_read_csv
from tillhouse.sources.scratch import release
from tillhouse.sources.tables import store

CLEANED_TABLE = "cleaned_sales"
CLEANED_BASIC_TABLE = "cleaned_sales_basic"
QUALITY_REPORT = "quality_report"
BROKEN_RECORDS = "broken_records"


def clean_extract(
    spark: SparkSession,
    extract_path: str,
    output_dir: str,
    approximate: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Clean a CSV extract, overwrite the cleaned table and quality report, and return the table.

    Malformed records (wrong field count) are quarantined unchanged. The report counts them as
    having no valid date.
    """
    pipeline = Cleaning.of(
        read_raw_sales(spark, extract_path, multiline), approximate=approximate
    )
    cleaned_df, *_ = run_concurrently(
        spark,
        lambda: write_and_read_csv(pipeline.table(), output_dir, CLEANED_TABLE),
        lambda: write_quality_report(pipeline.report(), output_dir),
        lambda: store(pipeline.broken_records(), output_dir, BROKEN_RECORDS),
    )
    release(pipeline.distinct)
    return cleaned_df


def write_quality_report(report: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the quality report as a single CSV file, since it has only a few dozen metrics."""
    return write_and_read_csv(report.coalesce(1), output_dir, QUALITY_REPORT)


def report_quality(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Write the quality report for an extract without writing the cleaned rows."""
    return write_quality_report(quality_report(raw_df), output_dir)


def clean_for_exploration(raw_df: DataFrame, output_dir: str) -> DataFrame:
    """Apply basic cleaning, overwrite the output table and return it."""
    return write_and_read_csv(
        clean_sales_basic(raw_df), output_dir, CLEANED_BASIC_TABLE
    )
