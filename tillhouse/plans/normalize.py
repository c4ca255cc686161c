"""Normalize a cleaned CSV extract into the warehouse's load files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, NumericType

from tillhouse.operators import modelling
from tillhouse.operators.frames import union_all
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, SALES, STORES, Field, Table
from tillhouse.session import map_concurrently
from tillhouse.sources import csv_files


def _format_for_load(field: Field) -> Column:
    """Format numeric fields in plain decimal notation at the warehouse column's scale.

    Values that overflow the warehouse type are still written, for the load to reject and report.
    """
    value = F.col(field.name)
    if isinstance(field.dtype, NumericType):
        decimal_value = value.try_cast(
            DecimalType(38, getattr(field.dtype, "scale", 0))
        )
        value = F.coalesce(decimal_value.cast("string"), value.cast("string"))
    return value.alias(field.name)


def normalize_extract(
    spark: SparkSession,
    extract_path: str,
    stores_path: str,
    output_dir: str,
    multiline: bool = True,
) -> DataFrame:
    """Overwrite the five load files and return the row and null counts of each written file."""
    flat = csv_files.read_flat_sales(spark, extract_path, multiline)
    table_dfs = {
        CUSTOMERS: modelling.build_customers(flat),
        STORES: modelling.build_stores(csv_files.read_store_master(spark, stores_path)),
        PRODUCTS: modelling.build_products(flat),
        ORDERS: modelling.build_orders(flat),
        # Preserve the extract's row order, since the load assigns sale IDs in file order.
        SALES: flat.orderBy("line_no"),
    }

    def write_load_file(table: Table) -> DataFrame:
        df = table_dfs[table].select(*map(_format_for_load, table.load_fields))
        written = csv_files.write_and_read_csv(df, output_dir, table.name)
        return written.agg(
            F.lit(table.name).alias("file_name"),
            F.count("*").alias("row_count"),
            sum(F.count("*") - F.count(name) for name in written.columns).alias(
                "null_cells"
            ),
        )

    return union_all(map_concurrently(spark, write_load_file, table_dfs))
