"""Read and write Parquet tables: the warehouse, source extracts and job outputs.

A data folder stores each table as ``<name>.parquet``. Jobs that modify the warehouse add a version
to the folder. A table is read from the latest version that contains it, along with any files from
older versions listed in that version's manifest.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import create_small_df
from tillhouse.schemas import (
    DATE,
    MONTH_PARTITION_COLUMNS,
    ORDERS,
    SALES,
    TABLES,
    Table,
)
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.versions import Versions
from tillhouse.warehouse import Warehouse


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with an explicit schema."""
    return spark.read.schema(schema).parquet(f"{folder}/{name}.parquet")


def raw_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw point-of-sale extract."""
    return read_table(spark, folder, "raw_sales", schemas.RAW_SALES_SCHEMA)


def flat_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the cleaned sales extract, with each row's position in ``line_no``."""
    return read_table(spark, folder, "flat_sales", schemas.FLAT_SALES_SCHEMA)


def load_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the unvalidated records of the six load files, in load order."""
    return read_table(spark, folder, "load_lines", schemas.LOAD_LINES_SCHEMA)


def stock_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stock count updates, in arrival order."""
    return read_table(spark, folder, "stock_updates", schemas.STOCK_UPDATES_SCHEMA)


def store(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite ``<folder>/<name>.parquet`` with ``df`` and read it back."""
    df.write.parquet(f"{folder}/{name}.parquet", mode="overwrite")
    return read_table(df.sparkSession, folder, name, df.schema)


def _find_table_folder(
    spark: SparkSession, folders: Sequence[str], table: Table
) -> str | None:
    name = f"{table.stored_name}.parquet"
    return next(
        (folder for folder in folders if files.exists(spark, f"{folder}/{name}")), None
    )


def list_stored_tables(spark: SparkSession, folder: str) -> list[Table]:
    """List the tables in ``folder``. A warehouse built only from sales has no inventory table."""
    folders = [*Versions(spark, folder).snapshot().paths(), folder]
    if stored_tables := [
        table for table in TABLES if _find_table_folder(spark, folders, table)
    ]:
        return stored_tables
    raise FileNotFoundError(f"{folder} holds no warehouse tables")


def get_manifest_path(version_path: str, table: Table) -> str:
    """Return the path of the manifest listing the files a table reuses from older versions."""
    return f"{version_path}/{table.stored_name}.carried"


def read_files(
    spark: SparkSession, folder: str, table: Table, paths: Sequence[str]
) -> DataFrame:
    """Read a table's files from any versions, given their paths relative to ``folder``."""
    if not paths:
        return create_small_df(spark, table.schema)
    reader = spark.read.options(basePath=folder, ignoreInvalidPartitionPaths="true")
    return reader.schema(table.schema).parquet(*(f"{folder}/{path}" for path in paths))


def open_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Open a snapshot of the warehouse in ``folder``. Versions committed later are not visible.

    When partitioned by month, orders include the partition column ``order_month`` and sales
    include ``sale_month``, the month of the corresponding order.
    """
    snapshot = Versions(spark, folder).snapshot()
    folders = [*snapshot.paths(), folder]

    def load_table(table: Table) -> DataFrame:
        table_folder = _find_table_folder(spark, folders, table)
        if table_folder is None:
            raise FileNotFoundError(f"{folder} holds no {table.name} table")
        manifest_path = get_manifest_path(table_folder, table)
        if not files.exists(spark, manifest_path):
            return read_table(spark, table_folder, table.stored_name, table.schema)
        current_path = f"{posixpath.basename(table_folder)}/{table.stored_name}.parquet"
        reused_paths = [row.value for row in spark.read.text(manifest_path).collect()]
        return read_files(spark, folder, table, [current_path, *reused_paths])

    return Warehouse(load_table, snapshot)


def write_partitioned_by_month(df: DataFrame, path: str, month_col: str) -> None:
    """Overwrite the table at ``path``, partitioned by ``month_col``."""
    # Rebalancing avoids small files while still splitting months too large for a single task.
    df.hint("rebalance", month_col).write.partitionBy(month_col).parquet(
        path, mode="overwrite"
    )


def with_sale_month(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each sale's order month as ``sale_month``, or null if the order is missing."""
    order_months = orders.select(
        "order_id", month_start("order_date").alias("sale_month")
    )
    return sales.select(*SALES.columns).join(order_months, "order_id", "left")


def month_partition_expr(table: Table) -> Column:
    """Return the month partition expression for orders or sales. Sales require ``sale_month``."""
    month = (
        month_start("order_date") if table is ORDERS else F.col("sale_month").cast(DATE)
    )
    return month.alias(MONTH_PARTITION_COLUMNS[table])


def write_table(df: DataFrame, folder: str, table: Table) -> None:
    """Write a warehouse table directly to ``folder``.

    Orders and sales are partitioned by month, so sales must include ``sale_month``.
    """
    if table not in MONTH_PARTITION_COLUMNS:
        store(df.select(*table.columns), folder, table.stored_name)
        return
    output_df = df.select(*table.columns, month_partition_expr(table))
    write_partitioned_by_month(
        output_df,
        f"{folder}/{table.stored_name}.parquet",
        MONTH_PARTITION_COLUMNS[table],
    )


def write_tables(wh: Warehouse, folder: str, tables: Sequence[Table] = TABLES) -> None:
    """Write the given tables concurrently, directly to ``folder``."""
    if SALES in tables:
        wh = wh.replace(sales=with_sale_month(wh.sales, wh.orders))
    spark = wh.table(tables[0]).sparkSession
    map_concurrently(
        spark, lambda table: write_table(wh.table(table), folder, table), tables
    )


def write_warehouse(
    wh: Warehouse, folder: str, tables: Sequence[Table] = TABLES
) -> Warehouse:
    """Atomically replace the given tables in ``folder`` and return the stored warehouse."""
    if (ORDERS in tables) != (SALES in tables):
        raise ValueError(
            "sales are stored under their orders' months, so write both or neither"
        )
    spark = wh.table(tables[0]).sparkSession
    with Versions(spark, folder).writing() as version_path:
        write_tables(wh, version_path, tables)
    return open_warehouse(spark, folder)
