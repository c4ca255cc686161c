"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning on later reads, and has a
known size, so Spark can choose a broadcast join before shuffling any data.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], None]] = (
    WeakKeyDictionary()
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def _generate_scratch_path(spark: SparkSession, label: str) -> str:
    return (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/tillhouse-{label}-{uuid.uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that exists for the lifetime of the application."""
    folder = _generate_scratch_path(spark, label)
    files.make_temporary_folder(spark, folder)
    return folder


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to temporary Parquet files and read it back to avoid recomputation on reuse."""
    spark = df.sparkSession
    folder = _generate_scratch_path(spark, label)
    cleanup = files.make_temporary_folder(spark, folder)
    df.write.parquet(folder, mode="append")
    materialized_df = spark.read.schema(df.schema).parquet(folder)
    _cleanup_callbacks[materialized_df] = cleanup
    return materialized_df


def release(df: DataFrame) -> None:
    """Delete the files backing a :func:`materialize` result. No-op for any other DataFrame."""
    if cleanup := _cleanup_callbacks.pop(df, None):
        cleanup()
