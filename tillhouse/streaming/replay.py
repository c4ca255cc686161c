"""Replay a stored table through a streaming job, for backfills or batch parity checks."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.streaming.runtime import FileStreamSource

NUM_BATCHES = 3


def replay(df: DataFrame, batches: int = NUM_BATCHES) -> FileStreamSource:
    """Create a file source that streams all rows of ``df``, unchanged, in ``batches`` batches.

    Each input partition assigns its rows to batches round-robin, so an order's line items and
    duplicate rows are spread across batches without a shuffle. The input is read once per batch
    and must have a deterministic row order, as file scans do. Materialize the result of a join or
    aggregation before replaying it.
    """
    if batches < 1:
        raise ValueError(f"batches must be 1 or more, not {batches}")
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, 'replay')}/inbox"
    for batch_index in range(batches):
        batch = df.filter(F.monotonically_increasing_id() % batches == batch_index)
        batch.write.parquet(path, mode="append")
    num_files = sum(name.startswith("part-") for name in files.list_names(spark, path))
    return FileStreamSource(path, "parquet", math.ceil(num_files / batches))
