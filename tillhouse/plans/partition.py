"""Partition externally written orders and sales by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import revenue
from tillhouse.schemas import DATE, ORDERS, SALES
from tillhouse.sources.tables import write_warehouse
from tillhouse.warehouse import Warehouse


def partition_sales(wh: Warehouse, warehouse_dir: str) -> DataFrame:
    """Atomically overwrite orders and sales, and return monthly totals of the written sales.

    Sales with no matching order go to the null partition, so the totals reconcile with the source.
    """
    sales = write_warehouse(wh, warehouse_dir, [ORDERS, SALES]).sales
    # An empty table has no partition directories from which to infer the partition column.
    month = F.col("sale_month") if "sale_month" in sales.columns else F.lit(None)
    return sales.groupBy(month.cast(DATE).alias("month")).agg(
        F.count("*").alias("line_items"),
        F.count_distinct("order_id").alias("orders"),
        revenue().alias("revenue"),
        F.min("sale_id").alias("first_sale_id"),
        F.max("sale_id").alias("last_sale_id"),
    )
