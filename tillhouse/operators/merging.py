"""Compute the changes needed to upsert an incoming batch into the warehouse tables.

Each merge first reduces the batch to a change set tagged with an ``action``, so a hot customer or
product-store key is aggregated to one row before the join with the target table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import coalesce_zero
from tillhouse.functions.parsing import cast_or_null
from tillhouse.functions.rules import first_violated_rule, first_validation_error
from tillhouse.operators.cleaning import UNKNOWN_CUSTOMER
from tillhouse.operators.frames import flag_key_exists, scalar_aggregate
from tillhouse.operators.loading import get_rejected_rows
from tillhouse.operators.modelling import build_products, build_sales
from tillhouse.operators.ordering import assign_surrogate_key
from tillhouse.schemas import (
    CUSTOMERS,
    DEFAULT_REORDER_LEVEL,
    ORDERS,
    PRODUCTS,
    SALES,
    TEXT,
)
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

SHELF = ["product_id", "store_id"]

_NEEDED_FOR_A_SALE = (
    "order_id",
    "customer_id",
    "store_id",
    "product_id",
    "sales_amount",
)


def with_merge_actions(merged_df: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Add the merge ``action`` to each row of a merged table, defaulting to ``unchanged``."""
    joined_df = merged_df.join(changes.select(key, "action"), key, "left")
    return joined_df.fillna({"action": "unchanged"})


def _max_id(df: DataFrame, key: str) -> Column:
    return scalar_aggregate(df, coalesce_zero(F.max(key)))


def get_customer_changes(customers: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return the new (``inserted``) and changed (``updated``) customers in a cleaned extract.

    Attributes come from each customer's latest sale that passes the customer table's rules. The
    placeholder for a missing name never overwrites an existing name.
    """
    attributes = CUSTOMERS.columns[1:]
    violations = {
        field.name: first_violated_rule(field, F.col(field.name))
        for field in CUSTOMERS.fields
    }
    latest = F.max_by(F.struct(*attributes), F.struct("order_date", "line_no"))
    incoming_df = (
        extract_df.filter(first_validation_error(violations).isNull())
        .groupBy("customer_id")
        .agg(latest.alias("sent"))
    )
    existing_df = customers.select("customer_id", F.struct(*attributes).alias("stored"))

    incoming_name = F.col("sent.customer_name")
    non_placeholder_name = F.nullif(incoming_name, F.lit(UNKNOWN_CUSTOMER))
    merged_name = F.coalesce(
        non_placeholder_name, "stored.customer_name", incoming_name
    )
    action = F.when(F.col("stored").isNull(), "inserted").otherwise("updated")
    return (
        incoming_df.join(existing_df, "customer_id", "left")
        .withColumn("merged", F.col("sent").withField("customer_name", merged_name))
        .filter(~F.col("merged").eqNullSafe(F.col("stored")))
        .select("customer_id", "merged.*", action.alias("action"))
    )


def validate_new_products(products: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Return the extract's new products, with a rejection ``reason`` for invalid ones."""
    source_columns = [name for name in PRODUCTS.columns if name != "unit_cost"]
    sales_lines = extract_df.select(
        "line_no", *source_columns, "cost_amount", "quantity"
    )
    # Spark does not split a skewed join whose shuffle is reused by an aggregation. Materializing
    # the join allows the split and ensures it runs only once.
    unmatched_df = materialize(
        sales_lines.join(products, "product_id", "left_anti"), "unlisted-lines"
    )
    violations = {
        field.name: first_violated_rule(field, F.col(field.name))
        for field in PRODUCTS.fields
    }
    return build_products(unmatched_df).withColumn(
        "reason", first_validation_error(violations)
    )


def validate_extract_rows(extract_df: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` for a missing required value or type overflow; null if valid."""
    missing_errors = {
        name: F.when(F.col(name).isNull(), "required") for name in _NEEDED_FOR_A_SALE
    }
    overflow_errors = {
        field.name: F.when(
            value.isNotNull() & cast_or_null(value, field.dtype).isNull(), "type"
        )
        for field in SALES.load_fields
        if field.dtype != TEXT
        for value in [F.col(field.name)]
    }
    return extract_df.withColumn(
        "reason",
        F.coalesce(
            first_validation_error(missing_errors),
            first_validation_error(overflow_errors),
        ),
    )


def get_order_changes(orders: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Build each order's header from its first extract row, marked ``inserted`` or ``replaced``.

    ``previous_date`` holds the existing order date of a replaced order.
    """
    first_row = F.min_by(F.struct(*ORDERS.columns[1:]), "line_no").alias("first")
    headers = (
        extract_df.groupBy("order_id").agg(first_row).select("order_id", "first.*")
    )
    existing_df = orders.select("order_id", F.col("order_date").alias("previous_date"))
    action = F.when(F.col("previous_date").isNull(), "inserted").otherwise("replaced")
    return headers.join(existing_df, "order_id", "left").withColumn("action", action)


def build_new_sales_lines(sales: DataFrame, extract_df: DataFrame) -> DataFrame:
    """Build typed sales lines with IDs that start after the highest existing ``sale_id``."""
    return build_sales(extract_df).withColumn(
        "sale_id", F.col("sale_id") + _max_id(sales, "sale_id")
    )


def _stock_update_violations() -> dict[str, Column]:
    stock = F.col("stock_quantity")
    return {
        "last_updated": F.when(F.col("last_updated").isNull(), "required"),
        "stock_quantity": F.when(stock.isNull(), "required").when(stock < 0, "range"),
    }


def get_invalid_stock_updates(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Return the invalid stock updates that a merge skips, each with its rejection ``reason``."""
    foreign_key_violations = {
        "product_id": F.when(~F.col("listed_product"), "unlisted"),
        "store_id": F.when(~F.col("listed_store"), "unlisted"),
    }
    flagged_df = flag_key_exists(updates, warehouse.stores, "store_id", "listed_store")
    flagged_df = flag_key_exists(
        flagged_df, warehouse.products, "product_id", "listed_product"
    )
    reason = first_validation_error(
        {**foreign_key_violations, **_stock_update_violations()}
    )
    return get_rejected_rows(
        flagged_df.select(*updates.columns, reason.alias("reason"))
    )


def get_latest_stock_counts(updates: DataFrame) -> DataFrame:
    """Return the latest valid count per product and store; ties go to the highest ``update_id``.

    A max aggregate is unaffected by late or duplicate updates, in both batch and streaming.
    """
    update_struct = F.struct(
        "last_updated", "update_id", "stock_quantity", "reorder_level"
    )
    valid_df = updates.filter(
        first_validation_error(_stock_update_violations()).isNull()
    )
    return (
        valid_df.groupBy(*SHELF)
        .agg(F.max(update_struct).alias("count"))
        .select(*SHELF, "count.*")
    )


def get_inventory_changes(warehouse: Warehouse, latest_counts: DataFrame) -> DataFrame:
    """Return the rows to upsert for stock counts that are missing from or newer than the snapshot.

    Unknown products and stores are excluded. ``inventory_id`` is null for a product-store pair
    that is not yet in the snapshot.
    """
    existing_df = warehouse.inventory.select(
        "inventory_id",
        *SHELF,
        F.col("reorder_level").alias("stored_level"),
        F.col("last_updated").alias("stored_time"),
    )
    needs_upsert = F.col("stored_time").isNull() | (
        F.col("stored_time") < F.col("last_updated")
    )
    reorder_level = F.coalesce(
        "reorder_level", "stored_level", F.lit(DEFAULT_REORDER_LEVEL)
    )
    return (
        latest_counts.join(existing_df, SHELF, "left")
        .filter(needs_upsert)
        .join(warehouse.stores.select("store_id"), "store_id")
        .join(warehouse.products.select("product_id", "product_name"), "product_id")
        .withColumn("reorder_level", reorder_level)
        .drop("stored_level", "stored_time")
    )


def assign_inventory_ids(inventory: DataFrame, changes: DataFrame) -> DataFrame:
    """Mark inventory changes as ``updated`` or ``inserted``, and assign new IDs to inserts."""
    is_existing = F.col("inventory_id").isNotNull()
    inserts = assign_surrogate_key(
        changes.filter(~is_existing).drop("inventory_id"),
        "inventory_id",
        order_by="update_id",
        after=_max_id(inventory, "inventory_id"),
    )
    updates = changes.filter(is_existing).withColumn("action", F.lit("updated"))
    return updates.unionByName(inserts.withColumn("action", F.lit("inserted")))
