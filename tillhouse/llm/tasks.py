"""Helpers for running Python on executors in Arrow batches of a few megabytes."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import tillhouse
from tillhouse.sources import files
from tillhouse.sources.scratch import create_scratch_folder

Batches = Iterator[pa.RecordBatch]

# Hash arrays are ten times the size of the text, so Spark's default batches use too much memory.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def _prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, and ship this package to the workers."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    package_dir = Path(tillhouse.__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_path in package_dir.rglob("*.py"):
            archive.write(source_path, source_path.relative_to(package_dir.parent))
    path = f"{create_scratch_folder(spark, 'source')}/tillhouse-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``function`` to each partition's iterator of Arrow batches."""
    _prepare_workers(df.sparkSession)

    def apply(batches: Batches) -> Batches:
        yield from function(batches)
        # Workers are reused across tasks, so an idle one would otherwise retain its peak memory.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply, schema)


def map_rows(
    df: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Flat-map rows with ``function``, which takes a row's values and yields zero or more rows."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns))
            if results := [result for row in rows for result in function(*row)]:
                yield pa.record_batch(
                    list(map(pa.array, zip(*results), arrow_schema.types)), arrow_schema
                )

    return map_batches(df, apply, schema)


def make_batch_udf(
    spark: SparkSession, function: Callable[..., Iterable], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with one Arrow array per input column."""
    _prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))
    return F.arrow_udf(
        lambda *columns: pa.array(function(*columns), arrow_type), result_type
    )


def make_row_udf(
    spark: SparkSession, function: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``function`` with the values of each row."""

    def apply(*columns: pa.Array) -> list:
        return list(map(function, *(column.to_pylist() for column in columns)))

    return make_batch_udf(spark, apply, result_type)


def make_array_udf(
    spark: SparkSession, function: Callable[[np.ndarray], object], result_type: str
) -> Callable[..., Column]:
    """Create a UDF that passes each numeric array to ``function`` as an ndarray; nulls stay null."""

    def apply(arrays: pa.ListArray) -> list:
        return [
            function(row.values.to_numpy()) if row.is_valid else None for row in arrays
        ]

    return make_batch_udf(spark, apply, result_type)
