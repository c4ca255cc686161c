"""Scheduled incremental load of a cleaned extract into the warehouse and its monthly summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.cleaning import UNKNOWN_CUSTOMER
from tillhouse.plans.merge import revise_customers, revise_products, revise_sales
from tillhouse.plans.summary import SUMMARY_KEYS, MonthlySummary
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.csv_files import read_flat_sales
from tillhouse.sources.revisions import revising
from tillhouse.sources.tables import open_warehouse

SUMMARY_FOLDER = "monthly_summary"


def update_warehouse(
    spark: SparkSession, extract_path: str, warehouse_dir: str, multiline: bool = True
) -> DataFrame:
    """Merge the extract's customers, new products, orders and lines, and refresh the summary.

    All four tables are committed in one version and the merge is idempotent, so an interrupted run
    is safe to retry. Returns the summary with a ``revenue_before`` column, null for new rows.
    """
    summary = MonthlySummary(spark, f"{warehouse_dir}/{SUMMARY_FOLDER}")
    extract_df, _ = run_concurrently(
        spark,
        lambda: read_flat_sales(spark, extract_path, multiline),
        lambda: summary.refresh(open_warehouse(spark, warehouse_dir)),
    )
    previous_revenue_df = summary.read().select(
        *SUMMARY_KEYS, F.col("revenue").alias("revenue_before")
    )

    filled_df = extract_df.fillna({"customer_name": UNKNOWN_CUSTOMER})
    with revising(spark, warehouse_dir) as revision:
        merge_steps = (revise_customers, revise_products, revise_sales)
        map_concurrently(spark, lambda step: step(revision, filled_df), merge_steps)
    summary.refresh(open_warehouse(spark, warehouse_dir))
    return summary.read().join(previous_revenue_df, SUMMARY_KEYS, "left")
