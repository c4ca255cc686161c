"""Inventory queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import inventory
from tillhouse.queries.fragments import LINES_CTE, UNITS
from tillhouse.sources.tables import open_warehouse

_STOCK_CTE = """stock AS (
    SELECT product_id, sum(stock_quantity)::BIGINT AS total_stock,
           sum(reorder_level)::BIGINT AS total_reorder_level
    FROM wh_inventory GROUP BY product_id)"""


def inventory_status(
    spark: SparkSession, data_dir: str, store_id: str = ""
) -> DataFrame:
    """Return current stock with product details, optionally filtered by store."""
    return inventory.inventory_status(open_warehouse(spark, data_dir), store_id)


INVENTORY_STATUS_SQL = """
SELECT inventory_id, product_name, category, store_id, stock_quantity, reorder_level
FROM wh_inventory JOIN wh_products USING (product_id)"""


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory records below their reorder level, lowest stock first."""
    return inventory.reorder_list(open_warehouse(spark, data_dir))


REORDER_LIST_SQL = """
SELECT product_name, store_id, stock_quantity, reorder_level
FROM wh_inventory JOIN wh_products USING (product_id) WHERE stock_quantity < reorder_level
ORDER BY stock_quantity, product_name, store_id, reorder_level"""


def reorder_alerts(spark: SparkSession, data_dir: str, limit: int = 15) -> DataFrame:
    """Return the reorder list entries with the lowest stock."""
    return inventory.reorder_alerts(open_warehouse(spark, data_dir), limit)


REORDER_ALERTS_SQL = f"{REORDER_LIST_SQL} LIMIT 15"


def out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-stock products by store."""
    return inventory.out_of_stock(open_warehouse(spark, data_dir))


OUT_OF_STOCK_SQL = """
SELECT product_name, store_name
FROM wh_inventory JOIN wh_products USING (product_id) JOIN wh_stores USING (store_id)
WHERE stock_quantity = 0"""


def fast_movers_vs_stock(
    spark: SparkSession, data_dir: str, months: int = 3, n: int = 10
) -> DataFrame:
    """Compare recent best sellers with their stock across all stores to prioritize reorders."""
    return inventory.fast_movers_vs_stock(open_warehouse(spark, data_dir), months, n)


FAST_MOVERS_VS_STOCK_SQL = f"""WITH {LINES_CTE}, {_STOCK_CTE},
recent AS (SELECT * FROM lines QUALIFY order_date >= max(order_date) OVER () - INTERVAL 3 MONTH),
sold AS (SELECT product_id, product_name, {UNITS} AS units FROM recent GROUP BY ALL)
SELECT product_name, units AS units_sold_last_period,
       coalesce(sum(total_stock), 0)::BIGINT AS current_total_stock
FROM sold LEFT JOIN stock USING (product_id) GROUP BY ALL
ORDER BY units DESC, product_name LIMIT 10"""


def low_stock_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each stocked product as ``Reorder`` or ``OK`` based on its stock across all stores."""
    return inventory.low_stock_flag(open_warehouse(spark, data_dir))


LOW_STOCK_FLAG_SQL = f"""WITH {_STOCK_CTE}
SELECT *, if(total_stock < total_reorder_level, 'Reorder', 'OK') AS stock_flag FROM stock"""


def products_to_reorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose stock across all stores is below their total reorder level."""
    return inventory.products_to_reorder(open_warehouse(spark, data_dir))


PRODUCTS_TO_REORDER_SQL = f"""WITH {_STOCK_CTE}
SELECT product_id, product_name, total_stock, total_reorder_level
FROM stock JOIN wh_products USING (product_id) WHERE total_stock < total_reorder_level"""
