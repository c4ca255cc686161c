"""Split a cleaned extract into dimension and fact tables.

Rows for the same customer, product or order can conflict. The first in file order takes
precedence. File order is defined by the unique ``order_by`` column, so results do not depend on
partitioning. Rows with a null key produce no row in that dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import round_cents
from tillhouse.functions.parsing import cast_or_null
from tillhouse.operators.ordering import assign_surrogate_key
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, SALES, STORES, Table


def _first_non_null_by_key(
    df: DataFrame, key: str, columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first non-null value of each column per key."""
    first_values = [
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col(order_by))).alias(name)
        for name in columns
    ]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*first_values)


def cast_to_table_types(df: DataFrame, table: Table) -> DataFrame:
    """Cast the load columns of ``table`` to their schema types; overflowing values become null."""
    cast_exprs = {
        field.name: cast_or_null(F.col(field.name), field.dtype)
        for field in table.load_fields
    }
    return df.withColumns(cast_exprs)


def build_customers(extract_df: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Build each customer from their first row, even if later rows are more complete."""
    first_row = F.min_by(F.struct(*CUSTOMERS.columns[1:]), order_by).alias("first")
    non_null_key_df = extract_df.filter(F.col("customer_id").isNotNull())
    return (
        non_null_key_df.groupBy("customer_id")
        .agg(first_row)
        .select("customer_id", "first.*")
    )


def build_stores(store_master: DataFrame) -> DataFrame:
    """Build the store dimension from the store master, using the warehouse's column names.

    Stores are never derived from sales, where ``region`` is the customer's region.
    """
    renamed_df = store_master.toDF(*(name.lower() for name in store_master.columns))
    return renamed_df.select(*STORES.columns)


def build_products(extract_df: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Build each product from its first non-null attributes and its median unit cost."""
    attributes = [
        name for name in PRODUCTS.columns if name not in ("product_id", "unit_cost")
    ]
    unit_cost = round_cents(F.try_divide("cost_amount", "quantity")).alias("per_unit")
    median_costs = exact_quantiles(
        extract_df.select("product_id", unit_cost),
        "per_unit",
        {"unit_cost": 0.5},
        ["product_id"],
    )
    products = _first_non_null_by_key(extract_df, "product_id", attributes, order_by)
    return products.join(median_costs, "product_id", "left").select(*PRODUCTS.columns)


def build_orders(extract_df: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Build each order header from its first non-null date, customer, store and payment method."""
    return _first_non_null_by_key(extract_df, "order_id", ORDERS.columns[1:], order_by)


def build_sales(extract_df: DataFrame, order_by: str = "line_no") -> DataFrame:
    """Build a typed sales line per row, numbered from 1 in file order, without validation."""
    sales_lines = extract_df.select(
        order_by, *(field.name for field in SALES.load_fields)
    )
    numbered_df = assign_surrogate_key(sales_lines, "sale_id", order_by)
    return cast_to_table_types(numbered_df, SALES).select(*SALES.columns)
