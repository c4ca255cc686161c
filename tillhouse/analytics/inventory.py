"""Stock level and reorder priority reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import subtract_months
from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.frames import apply_optional_filters
from tillhouse.operators.ordering import top_n
from tillhouse.warehouse import Warehouse

STORE_STOCK_COLUMNS = ("store_id", "stock_quantity", "reorder_level")


def inventory_status(wh: Warehouse, store_id: str | None = None) -> DataFrame:
    """Return current stock with product details, optionally filtered by store."""
    inventory = apply_optional_filters(wh.inventory, store_id=store_id).join(
        wh.products, "product_id"
    )
    return inventory.select(
        "inventory_id", "product_name", "category", *STORE_STOCK_COLUMNS
    )


def reorder_list(wh: Warehouse) -> DataFrame:
    """Return inventory rows below their reorder level, lowest stock first."""
    low_stock = wh.inventory.filter(F.col("stock_quantity") < F.col("reorder_level"))
    enriched = low_stock.join(wh.products, "product_id").select(
        "product_name", *STORE_STOCK_COLUMNS
    )
    return enriched.orderBy(
        "stock_quantity", "product_name", "store_id", "reorder_level"
    )


def reorder_alerts(wh: Warehouse, limit: int | None = None) -> DataFrame:
    """Return the reorder list, optionally limited to the rows with the lowest stock."""
    return reorder_list(wh) if limit is None else reorder_list(wh).limit(limit)


def out_of_stock(wh: Warehouse) -> DataFrame:
    """Return out-of-stock products by store."""
    zero_stock = wh.inventory.filter(F.col("stock_quantity") == 0)
    enriched = zero_stock.join(wh.stores, "store_id").join(wh.products, "product_id")
    return enriched.select("product_name", "store_name")


def fast_movers_vs_stock(wh: Warehouse, months: int = 3, n: int = 10) -> DataFrame:
    """Return the top sellers in the data's last ``months`` months, with stock across all stores.

    Products with the same name and units sold are grouped into one row and their stock is summed.
    """
    latest_date = wh.latest_line_date()
    recent_sales = wh.between(
        latest_date and subtract_months(latest_date, months)
    ).by_product
    stock = wh.inventory.groupBy("product_id").agg(
        F.sum("stock_quantity").alias("stock")
    )
    sales_with_stock = (
        recent_sales.join(stock, "product_id", "left")
        .groupBy("product_name", F.col("quantity").alias("units_sold_last_period"))
        .agg(coalesce_zero(F.sum("stock")).alias("current_total_stock"))
    )
    return top_n(sales_with_stock, n, "units_sold_last_period", "product_name")


def low_stock_flag(wh: Warehouse, by: Sequence[str] = ("product_id",)) -> DataFrame:
    """Flag each group ``Reorder`` if total stock is below its total reorder level, else ``OK``."""
    total_stock = F.sum("stock_quantity")
    total_reorder_level = F.sum("reorder_level")
    return wh.inventory.groupBy(*by).agg(
        total_stock.alias("total_stock"),
        total_reorder_level.alias("total_reorder_level"),
        F.when(total_stock < total_reorder_level, "Reorder")
        .otherwise("OK")
        .alias("stock_flag"),
    )


def products_to_reorder(wh: Warehouse) -> DataFrame:
    """Return products to reorder based on totals across all stores, not on any single store."""
    low_stock = low_stock_flag(wh).filter(F.col("stock_flag") == "Reorder")
    return low_stock.join(wh.products, "product_id").select(
        "product_id", "product_name", "total_stock", "total_reorder_level"
    )
