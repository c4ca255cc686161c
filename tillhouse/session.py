"""SparkSession setup for the CLI, and helpers for running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # A best-selling product or the walk-in customer can account for a third of all rows.
    # Splitting such a skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when partitions are small enough, to avoid sorting both sides.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce the partitions of DataFrames cached in a streaming micro-batch.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # The JVM won't JIT-compile larger methods, so such stages are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Jobs have hundreds of stages. These two settings let jobs and micro-batches reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    app_name: str = "tillhouse", config_overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; the launcher sets master and resources."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**SPARK_CONFIG, **(config_overrides or {})}
    ).getOrCreate()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so independent jobs share the cluster.

    Results preserve the order of ``items``. The jobs inherit the caller's job group and tags, and
    the first failure is raised after all of them have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables concurrently. See :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)
