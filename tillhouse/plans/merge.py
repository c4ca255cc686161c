"""Incremental jobs that merge changes into existing warehouse tables.

Each job publishes one new version of ``warehouse_dir`` containing the merged tables, the changes
and any quarantined rows. Publishing is atomic, so an interrupted job leaves no partial update, and
a rerun creates no duplicates. Pass ``source_dir`` to merge into a copy of that directory's tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import coalesce_zero, revenue
from tillhouse.operators import merging
from tillhouse.operators.loading import accepted, get_rejected_rows
from tillhouse.operators.modelling import cast_to_table_types
from tillhouse.schemas import CUSTOMERS, INVENTORY, ORDERS, PRODUCTS, SALES
from tillhouse.session import run_concurrently
from tillhouse.sources.revisions import Revision, revising
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import open_warehouse, store, with_sale_month
from tillhouse.warehouse import aggregate_sales_lines

QUARANTINE_TABLE = "rejected_rows"
REJECTED_PRODUCTS_TABLE = "rejected_products"


def revise_customers(revision: Revision, flat: DataFrame) -> DataFrame:
    """Upsert a cleaned extract's customers into an open revision and return the changes."""
    changes = merging.get_customer_changes(revision.before.customers, flat)
    changes = revision.record_changes(CUSTOMERS, changes)
    revision.replace_rows(CUSTOMERS, changes.select(CUSTOMERS.key), changes)
    return changes


def revise_products(revision: Revision, flat: DataFrame) -> None:
    """Insert valid new products and quarantine invalid ones. Existing products are not updated."""
    validated = materialize(
        merging.validate_new_products(revision.before.products, flat), "products"
    )
    store(get_rejected_rows(validated), revision.path, REJECTED_PRODUCTS_TABLE)
    inserts = cast_to_table_types(accepted(validated), PRODUCTS).withColumn(
        "action", F.lit("inserted")
    )
    inserts = revision.record_changes(PRODUCTS, inserts)
    revision.replace_rows(PRODUCTS, inserts.select(PRODUCTS.key), inserts)


def revise_sales(revision: Revision, flat: DataFrame) -> DataFrame:
    """Upsert the extract's orders with all their lines and return the changed order headers."""
    wh = revision.before
    validated = merging.validate_extract_rows(flat)
    valid_df = accepted(validated)
    headers = revision.record_changes(
        ORDERS, merging.get_order_changes(wh.orders, valid_df)
    )
    order_keys = headers.select(ORDERS.key)
    lines = with_sale_month(merging.build_new_sales_lines(wh.sales, valid_df), headers)
    run_concurrently(
        flat.sparkSession,
        lambda: revision.replace_rows(ORDERS, order_keys, headers),
        lambda: revision.replace_rows(SALES, order_keys, lines),
        lambda: store(get_rejected_rows(validated), revision.path, QUARANTINE_TABLE),
    )
    return headers


def upsert_customers(
    flat: DataFrame, warehouse_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Upsert a cleaned extract's customers; return the stored table with each row's ``action``."""
    spark = flat.sparkSession
    with revising(spark, warehouse_dir, source_dir) as revision:
        changes = revise_customers(revision, flat)
    stored = open_warehouse(spark, warehouse_dir)
    return merging.with_merge_actions(stored.customers, changes, CUSTOMERS.key)


def upsert_inventory(
    updates: DataFrame, warehouse_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Upsert stock counts into the snapshot; return the stored table with each row's ``action``."""
    spark = updates.sparkSession
    with revising(spark, warehouse_dir, source_dir) as revision:
        wh = revision.before
        upserts, _ = run_concurrently(
            spark,
            lambda: materialize(
                merging.get_inventory_changes(
                    wh, merging.get_latest_stock_counts(updates)
                ),
                "news",
            ),
            lambda: store(
                merging.get_invalid_stock_updates(wh, updates),
                revision.path,
                QUARANTINE_TABLE,
            ),
        )
        changes = revision.record_changes(
            INVENTORY, merging.assign_inventory_ids(wh.inventory, upserts)
        )
        revision.replace_rows(INVENTORY, changes.select(INVENTORY.key), changes)
    stored = open_warehouse(spark, warehouse_dir)
    return merging.with_merge_actions(stored.inventory, changes, INVENTORY.key)


def merge_sales(
    flat: DataFrame, warehouse_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Insert a cleaned extract's new orders and replace corrected ones, with all their lines.

    Returns a monthly summary of the merged tables: total orders, orders inserted and replaced by
    this extract, total line items and revenue.
    """
    spark = flat.sparkSession
    with revising(spark, warehouse_dir, source_dir) as revision:
        headers = revise_sales(revision, flat)

    stored = open_warehouse(spark, warehouse_dir)
    orders = merging.with_merge_actions(stored.orders, headers, ORDERS.key)
    order_totals = orders.join(
        aggregate_sales_lines(stored.sales, "order_id"), "order_id", "left"
    )
    monthly = order_totals.groupBy(month_start("order_date").alias("month")).agg(
        F.count("*").alias("orders"),
        F.count_if(F.col("action") == "inserted").alias("inserted_orders"),
        F.count_if(F.col("action") == "replaced").alias("replaced_orders"),
        coalesce_zero(F.sum("line_items")).alias("line_items"),
        coalesce_zero(revenue()).alias("revenue"),
    )
    return monthly.orderBy("month")
