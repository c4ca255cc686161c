"""Streaming reorder alerts from stock count updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.merging import (
    SHELF,
    get_latest_stock_counts,
    get_inventory_changes,
)
from tillhouse.schemas import (
    INT,
    TIMESTAMP_NTZ,
    STOCK_UPDATES_SCHEMA,
    TEXT,
    build_schema,
)
from tillhouse.sources.tables import store
from tillhouse.streaming.live_table import INITIAL_STATE_BATCH_ID, LiveTable
from tillhouse.streaming.runtime import FileStreamSource, start
from tillhouse.warehouse import Warehouse

_ALERTS_SCHEMA = build_schema(
    product_id=TEXT,
    store_id=TEXT,
    product_name=TEXT,
    stock_quantity=INT,
    reorder_level=INT,
    last_updated=TIMESTAMP_NTZ,
)


def get_reorder_alerts_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of product-store pairs whose stock is below the reorder level."""
    return LiveTable(spark, folder, _ALERTS_SCHEMA, key=SHELF)


def start_reorder_alerts_stream(
    wh: Warehouse, updates: FileStreamSource, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Initialize alerts from the inventory snapshot, then raise and clear them as updates arrive.

    The state holds the latest count per product and store, so late or duplicate updates have no
    effect.
    """
    spark = wh.inventory.sparkSession
    table = get_reorder_alerts_table(spark, output_dir)
    is_low_stock = F.col("stock_quantity") < F.col("reorder_level")
    table.replace(
        wh.inventory.filter(is_low_stock).join(wh.products, "product_id"),
        INITIAL_STATE_BATCH_ID,
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch: state is only updated for partitions that are evaluated, and a
        # join may skip one of its inputs.
        stock_counts = store(batch, f"{output_dir}/_last_batch", "counts")
        table.upsert(
            get_inventory_changes(wh, stock_counts).withColumn(
                "removed", ~is_low_stock
            ),
            batch_id,
        )

    return start(
        get_latest_stock_counts(updates.stream(spark, STOCK_UPDATES_SCHEMA)),
        process_batch,
        output_dir,
        every,
    )
