"""CLI job entry points. Each job opens its inputs and delegates to the library.

Parameters without defaults become positional arguments and the rest become options. The CLI prints
the first rows of the returned DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.analytics.slicers import Slicers
from tillhouse.forecasting.features import MIN_SERIES_MONTHS
from tillhouse.forecasting.recursion import HORIZON
from tillhouse.plans import merge
from tillhouse.plans.bi_report import refresh_bi_report
from tillhouse.plans.clean import clean_extract, clean_for_exploration, report_quality
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.explore import explore_extract
from tillhouse.plans.forecast import forecast_series, forecast_total_revenue
from tillhouse.plans.load import load_csv_folder
from tillhouse.plans.normalize import normalize_extract
from tillhouse.plans.partition import partition_sales
from tillhouse.plans.rebuild import monthly_control_totals, rebuild_warehouse
from tillhouse.plans.report_pack import ORDER_PERIOD, run_report_pack
from tillhouse.plans.summary import MonthlySummary
from tillhouse.plans.sync import sync_database
from tillhouse.plans.update import update_warehouse
from tillhouse.sources import csv_files
from tillhouse.sources.jdbc import Database
from tillhouse.sources.tables import open_warehouse, list_stored_tables
from tillhouse.sources.views import register_views, run_sql
from tillhouse.streaming import ingest, sales, stock
from tillhouse.streaming.runtime import FileStreamSource

# Spark config entries with this prefix, such as the user and password, become JDBC options.
JDBC_CONF_PREFIX = "spark.tillhouse.jdbc."


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _read_raw_sales(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    if _is_parquet(path):
        return spark.read.schema(schemas.RAW_SALES_SCHEMA).parquet(path)
    return csv_files.read_raw_sales(spark, path, multiline)


def _read_flat_sales(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    if _is_parquet(path):
        return spark.read.schema(schemas.FLAT_SALES_SCHEMA).parquet(path)
    return csv_files.read_flat_sales(spark, path, multiline)


def _read_with_schema(
    spark: SparkSession, path: str, schema: StructType, multiline: bool = False
) -> DataFrame:
    if _is_parquet(path):
        return spark.read.schema(schema).parquet(path)
    return csv_files.read_csv(spark, path, schema, multiline=multiline)


def clean(
    spark: SparkSession,
    extract: str,
    output_dir: str,
    approximate: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Clean a raw CSV extract and write the cleaned table and a data quality report."""
    return clean_extract(spark, extract, output_dir, approximate, multiline)


def clean_basic(
    spark: SparkSession, extract: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Apply basic cleaning to a raw extract for exploratory analysis."""
    return clean_for_exploration(_read_raw_sales(spark, extract, multiline), output_dir)


def quality_report(
    spark: SparkSession, extract: str, output_dir: str, multiline: bool = False
) -> DataFrame:
    """Report the changes that cleaning would make to a raw extract."""
    return report_quality(_read_raw_sales(spark, extract, multiline), output_dir)


def normalize(
    spark: SparkSession,
    extract: str,
    store_master: str,
    output_dir: str,
    multiline: bool = True,
) -> DataFrame:
    """Normalize a cleaned CSV extract into load files."""
    return normalize_extract(spark, extract, store_master, output_dir, multiline)


def load(
    spark: SparkSession,
    load_dir: str,
    warehouse_dir: str,
    strict: bool = False,
    loaded_at: str = "",
    multiline: bool = True,
) -> DataFrame:
    """Validate a directory of CSV load files and overwrite the warehouse with the valid rows."""
    load_time = datetime.fromisoformat(loaded_at) if loaded_at else None
    return load_csv_folder(spark, load_dir, warehouse_dir, strict, load_time, multiline)


def rebuild(
    spark: SparkSession,
    extract: str,
    store_master: str,
    warehouse_dir: str,
    multiline: bool = False,
) -> DataFrame:
    """Rebuild and publish the warehouse from a raw extract, resuming any interrupted run."""
    raw_df = _read_raw_sales(spark, extract, multiline)
    stores_df = _read_with_schema(
        spark, store_master, schemas.STORES.schema, multiline=True
    )
    return monthly_control_totals(rebuild_warehouse(raw_df, stores_df, warehouse_dir))


def upsert_customers(
    spark: SparkSession, extract: str, warehouse_dir: str, multiline: bool = True
) -> DataFrame:
    """Upsert customers from a cleaned extract into the warehouse."""
    merged_df = merge.upsert_customers(
        _read_flat_sales(spark, extract, multiline), warehouse_dir
    )
    return merged_df.groupBy("action").count()


def merge_sales(
    spark: SparkSession, extract: str, warehouse_dir: str, multiline: bool = True
) -> DataFrame:
    """Merge orders and sales lines from a cleaned extract into the warehouse."""
    return merge.merge_sales(_read_flat_sales(spark, extract, multiline), warehouse_dir)


def upsert_inventory(
    spark: SparkSession, shelf_counts: str, warehouse_dir: str
) -> DataFrame:
    """Upsert stock counts into the warehouse's inventory snapshot."""
    updates_df = _read_with_schema(spark, shelf_counts, schemas.STOCK_UPDATES_SCHEMA)
    return merge.upsert_inventory(updates_df, warehouse_dir).groupBy("action").count()


def update(
    spark: SparkSession, extract: str, warehouse_dir: str, multiline: bool = True
) -> DataFrame:
    """Update customers, products, sales and the monthly summary from a cleaned CSV extract."""
    return update_warehouse(spark, extract, warehouse_dir, multiline)


def partition(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    """Partition orders and sales by month to enable partition pruning in reports."""
    return partition_sales(open_warehouse(spark, warehouse_dir), warehouse_dir)


def refresh_summary(
    spark: SparkSession, warehouse_dir: str, output_dir: str, batches: int = 1
) -> DataFrame:
    """Refresh the summary by month, store and category from the warehouse."""
    summary = MonthlySummary(spark, output_dir)
    summary.refresh(open_warehouse(spark, warehouse_dir), batches)
    return summary.read()


def sync(
    spark: SparkSession, warehouse_dir: str, jdbc_url: str, connections: int = 8
) -> DataFrame:
    """Overwrite the warehouse tables in a relational database over JDBC and verify the copy."""
    options = {
        name.removeprefix(JDBC_CONF_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(JDBC_CONF_PREFIX)
    }
    wh = open_warehouse(spark, warehouse_dir)
    tables = list_stored_tables(spark, warehouse_dir)
    return sync_database(wh, Database(jdbc_url, options, connections), tables)


def report_pack(
    spark: SparkSession,
    warehouse_dir: str,
    output_dir: str,
    orders_from: str = ORDER_PERIOD[0],
    orders_to: str = ORDER_PERIOD[1],
) -> DataFrame:
    """Run the 40 standard business reports and write the results."""
    wh = open_warehouse(spark, warehouse_dir)
    return run_report_pack(wh, output_dir, (orders_from, orders_to))


def dashboard(
    spark: SparkSession, warehouse_dir: str, forecast: str, output_dir: str
) -> DataFrame:
    """Refresh the dashboard tables."""
    return refresh_dashboard(open_warehouse(spark, warehouse_dir), forecast, output_dir)


def bi_report(
    spark: SparkSession,
    warehouse_dir: str,
    forecast: str,
    output_dir: str,
    slicers: Slicers = Slicers(),
) -> DataFrame:
    """Refresh all BI report tables, optionally filtered by any of the five slicers."""
    return refresh_bi_report(
        open_warehouse(spark, warehouse_dir), forecast, output_dir, slicers
    )


def sql(
    spark: SparkSession, warehouse_dir: str, text: str, bind: Sequence[str] = ()
) -> DataFrame:
    """Run SQL on warehouse tables and views, binding each name=value to the :name parameter."""
    register_views(
        open_warehouse(spark, warehouse_dir), list_stored_tables(spark, warehouse_dir)
    )
    return run_sql(spark, text, dict(pair.split("=", 1) for pair in bind))


def explore(
    spark: SparkSession,
    extract: str,
    output_dir: str,
    statistics: bool = True,
    multiline: bool = True,
) -> DataFrame:
    """Write the tables for exploratory charts of a cleaned CSV extract."""
    return explore_extract(spark, extract, output_dir, statistics, multiline)


def forecast(
    spark: SparkSession,
    extract: str,
    output_dir: str,
    horizon: int = HORIZON,
    multiline: bool = True,
) -> DataFrame:
    """Forecast total monthly revenue from a cleaned CSV extract."""
    return forecast_total_revenue(spark, extract, output_dir, horizon, multiline)


def forecast_by(
    spark: SparkSession,
    extract: str,
    output_dir: str,
    keys: Sequence[str] = ("store_id",),
    model: str = "forest",
    min_months: int = MIN_SERIES_MONTHS,
    horizon: int = HORIZON,
    multiline: bool = True,
) -> DataFrame:
    """Forecast each series in a cleaned extract using linear, linear_per_series or forest."""
    sales_df = _read_flat_sales(spark, extract, multiline)
    return forecast_series(
        sales_df, keys, output_dir, model, min_months, horizon
    ).forecast


def stream_ingest(
    spark: SparkSession,
    inbox: str,
    output_dir: str,
    file_format: str = "csv",
    every: str = "",
    multiline: bool = False,
) -> DataFrame:
    """Ingest raw sales files as they arrive."""
    source = FileStreamSource(inbox, file_format, multiline=multiline)
    ingest.ingest_raw_sales(spark, source, output_dir, every).awaitTermination()
    return ingest.read_ingested_sales(spark, output_dir)


def stream_months(
    spark: SparkSession,
    orders_inbox: str,
    sales_inbox: str,
    output_dir: str,
    file_format: str = "csv",
    every: str = "",
) -> DataFrame:
    """Update monthly revenue and profit from streams of orders and sales lines."""
    orders_src = FileStreamSource(orders_inbox, file_format)
    sales_src = FileStreamSource(sales_inbox, file_format)
    sales.start_monthly_sales_stream(
        spark, orders_src, sales_src, output_dir, every
    ).awaitTermination()
    return sales.get_monthly_sales_table(spark, output_dir).read()


def stream_stores(
    spark: SparkSession,
    warehouse_dir: str,
    inbox: str,
    output_dir: str,
    file_format: str = "csv",
    every: str = "",
) -> DataFrame:
    """Update store totals from a stream of sales lines."""
    wh = open_warehouse(spark, warehouse_dir)
    source = FileStreamSource(inbox, file_format)
    sales.start_store_performance_stream(
        wh, source, output_dir, every
    ).awaitTermination()
    return sales.get_store_performance_table(spark, output_dir).read()


def stream_tiers(
    spark: SparkSession,
    warehouse_dir: str,
    inbox: str,
    output_dir: str,
    file_format: str = "csv",
    every: str = "",
) -> DataFrame:
    """Update each customer's spend and tier from a stream of sales lines."""
    wh = open_warehouse(spark, warehouse_dir)
    source = FileStreamSource(inbox, file_format)
    sales.start_customer_tiers_stream(wh, source, output_dir, every).awaitTermination()
    return sales.get_customer_tiers_table(spark, output_dir).read()


def stream_alerts(
    spark: SparkSession,
    warehouse_dir: str,
    inbox: str,
    output_dir: str,
    file_format: str = "csv",
    every: str = "",
) -> DataFrame:
    """Update reorder alerts from a stream of stock counts."""
    wh = open_warehouse(spark, warehouse_dir)
    source = FileStreamSource(inbox, file_format)
    stock.start_reorder_alerts_stream(wh, source, output_dir, every).awaitTermination()
    return stock.get_reorder_alerts_table(spark, output_dir).read()


JOBS = (
    clean,
    clean_basic,
    quality_report,
    normalize,
    load,
    rebuild,
    upsert_customers,
    merge_sales,
    upsert_inventory,
    update,
    partition,
    refresh_summary,
    sync,
    report_pack,
    dashboard,
    bi_report,
    sql,
    explore,
    forecast,
    forecast_by,
    stream_ingest,
    stream_months,
    stream_stores,
    stream_tiers,
    stream_alerts,
)
