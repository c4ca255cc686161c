"""SQL views over the warehouse for ad hoc queries and BI tools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.categories import category_profit_view
from tillhouse.schemas import TABLES, Table
from tillhouse.warehouse import Warehouse, sales_full

SALES_VIEW = "vw_sales_full"
CATEGORY_VIEW = "vw_category_profit"


def _register_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def register_sales_view(wh: Warehouse) -> DataFrame:
    """Create or replace the denormalized sales temp view and return it as a DataFrame."""
    return _register_view(sales_full(wh), SALES_VIEW)


def register_category_view(wh: Warehouse) -> DataFrame:
    """Create or replace the category profit temp view and return it as a DataFrame."""
    return _register_view(category_profit_view(wh), CATEGORY_VIEW)


def register_views(wh: Warehouse, tables: Sequence[Table] = TABLES) -> None:
    """Register each table (e.g. as both ``sales`` and ``wh_sales``) and the two derived views."""
    for table in tables:
        for name in (table.name, table.stored_name):
            wh.table(table).createOrReplaceTempView(name)
    register_sales_view(wh)
    register_category_view(wh)


def load_warehouse_from_catalog(spark: SparkSession) -> Warehouse:
    """Return a warehouse backed by the session catalog's tables, such as ``wh_sales``."""
    return Warehouse(lambda table: spark.table(table.stored_name))


def run_sql(
    spark: SparkSession, query: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run SQL against the registered views. ``:name`` parameters are bound, never interpolated."""
    return spark.sql(query, args=dict(parameters or {}))
