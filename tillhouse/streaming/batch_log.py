"""An append-only Parquet sink for streaming micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse.operators.frames import (
    fits_broadcast,
    create_small_df,
    prune_by_batch_keys,
)
from tillhouse.sources.versions import Versions

FAN_IN = 8


@dataclass(frozen=True)
class BatchLog:
    """An append-only log that commits each batch atomically and exactly once, by batch ID.

    A stream can use the log as its state. What a batch reads is unaffected by partial writes from
    an earlier attempt, so retries are idempotent.

    Every 8th batch also compacts the last 8 into one run, range-partitioned by ``key``, every 64th
    the last 64, and so on. Half a million batches can then be read from at most 43 folders, whose
    paths are derived from the batch ID without any listing. Batches must be appended in order,
    with no gaps.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: str

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._versions.is_committed(batch_id)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, unless an earlier attempt already committed it."""
        if self.has(batch_id):
            return
        with self._versions.writing(batch_id):
            # Sorting keeps min/max ranges narrow, which enables data skipping in later batches.
            sorted_df = df.select(*self.schema.names).sortWithinPartitions(self.key)
            sorted_df.write.parquet(self._path(batch_id, 1), mode="overwrite")
            if (run_length := _run_length(batch_id)) > 1:
                prior_paths = self._runs(batch_id + 1 - run_length, batch_id)
                compacted_df = self._scan([self._path(batch_id, 1), *prior_paths]).sort(
                    self.key
                )
                compacted_df.write.parquet(
                    self._path(batch_id, run_length), mode="overwrite"
                )

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.before(max(self._versions.committed(), default=-1) + 1)

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``."""
        return self._scan(self._runs(0, batch_id))

    def of(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self._scan([self._path(batch_id, 1)])

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.folder)

    def _path(self, last_batch_id: int, run_length: int) -> str:
        return f"{self._versions.path(last_batch_id)}/last_{run_length}"

    def _runs(self, start: int, stop: int) -> list[str]:
        paths = []
        while stop > start:
            run_length = _run_length(stop - 1)
            paths.append(self._path(stop - 1, run_length))
            stop -= run_length
        return paths

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def _run_length(batch_id: int) -> int:
    """Return the number of batches in the longest run ending at ``batch_id``."""
    length = 1
    while (batch_id + 1) % (length * FAN_IN) == 0:
        length *= FAN_IN
    return length


def filter_history_by_batch_keys(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    *extra_keys: str,
    span: DataFrame | None = None,
) -> DataFrame:
    """Filter ``history``, which is clustered by ``key``, to rows whose keys appear in ``batch``.

    Outer and anti joins cannot broadcast the batch. This semi join can, which avoids shuffling a
    large history whenever the batch is small.

    For an uncached batch, pass its ``key`` values as ``span``. The batch is then read here only if
    it can be broadcast. Otherwise the join would not avoid a shuffle, so all rows in the batch's
    key range are returned.
    """
    pruned_history = prune_by_batch_keys(history, batch if span is None else span, key)
    if span is not None and not fits_broadcast(batch.select(key, *extra_keys)):
        return pruned_history
    return pruned_history.join(batch, [key, *extra_keys], "left_semi")


def exclude_seen_keys(batch: DataFrame, history: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of ``batch`` whose keys are not in ``history``."""
    return batch.join(
        filter_history_by_batch_keys(history.select(*keys), batch, *keys),
        list(keys),
        "left_anti",
    )


def deduplicate_batch(
    batch: DataFrame, history: DataFrame, *keys: str, span: DataFrame | None = None
) -> DataFrame:
    """Like :func:`exclude_seen_keys`, but also deduplicate by key within the batch.

    Rows with equal keys must be exact duplicates. Deduplicating on the join keys rather than on
    all columns lets both steps share one shuffle of the batch. Each task shuffles at most one copy
    of a duplicated row.
    """
    seen_keys = filter_history_by_batch_keys(
        history.select(*keys), batch, *keys, span=span
    )
    return batch.dropDuplicates(list(keys)).join(seen_keys, list(keys), "left_anti")
