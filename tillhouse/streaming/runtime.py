"""File sources and query startup helpers for the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillhouse.sources.csv_files import read_csv

# RocksDB keeps streaming state on disk instead of the heap; only the changelog is checkpointed.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class FileStreamSource:
    """A streaming source over a folder of CSV or Parquet files, with a limit on files per batch.

    ``multiline`` allows line breaks in quoted CSV fields, but limits reads to one task per file.
    """

    path: str
    file_format: str = "parquet"
    files_per_batch: int = 256
    multiline: bool = False

    def stream(
        self, spark: SparkSession, schema: StructType, strict: bool = True
    ) -> DataFrame:
        """Return a streaming DataFrame with an explicit schema. CSV is parsed as in batch jobs.

        Every CSV header must match that of the files present at startup, or the schema's field
        names if there were none. A header mismatch fails the stream.
        """
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == "csv":
            return read_csv(spark, self.path, schema, strict, self.multiline, reader)
        return reader.format(self.file_format).schema(schema).load(self.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block and unpersist it on exit.

    The cache is populated eagerly so that Spark knows its size when planning joins.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start or resume a query that passes each batch's new or updated rows to ``process_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes the
    available files and stops. State store settings already on the session take precedence.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    missing_keys = [key for key in STATE_STORE_CONFIG if conf.get(key, None) is None]
    for key in missing_keys:
        conf.set(key, STATE_STORE_CONFIG[key])
    try:
        return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()
    finally:
        for key in missing_keys:
            conf.unset(key)
