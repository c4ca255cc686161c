"""A versioned Parquet sink that supports streaming overwrites and upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tillhouse.operators.frames import create_small_df, union_all
from tillhouse.schemas import extend_schema
from tillhouse.sources import files
from tillhouse.sources.tables import read_table, store
from tillhouse.sources.versions import Versions

# Batch ID for the initial state written before the stream starts.
INITIAL_STATE_BATCH_ID = -1

_SNAPSHOT, _CHANGES = "snapshot", "changes"


@dataclass(frozen=True)
class LiveTable:
    """A ``foreachBatch`` sink that commits each batch atomically and exactly once.

    Small tables are overwritten by every batch. For large tables, a batch writes only the changed
    rows, and the changes are compacted into a new snapshot every ``fold_every`` batches.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    key: Sequence[str] = ()
    fold_every: int = 16

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.before(max(self._versions.committed(), default=0))

    def before(self, batch_id: int) -> DataFrame:
        """Read the table as it was before ``batch_id``, skipping versions before its snapshot."""
        return self._folded(*self._since_last_snapshot(batch_id))

    def rows_for(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Like :meth:`before`, but filter to the batch's keys before any shuffle."""
        snapshot, change_sets = self._since_last_snapshot(batch_id)
        snapshot, *change_sets = (
            df.join(batch, list(self.key), "left_semi")
            for df in (snapshot, *change_sets)
        )
        return self._folded(snapshot, change_sets)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``."""
        if not self._has(batch_id):
            with self._versions.writing(batch_id + 1) as version_path:
                store(df.select(*self.schema.names), version_path, _SNAPSHOT)

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, deleting keys for which the optional ``removed`` column is true."""
        if self._has(batch_id):
            return
        if "removed" not in changes.columns:
            changes = changes.withColumn("removed", F.lit(False))
        version = batch_id + 1
        with self._versions.writing(version) as version_path:
            store(changes.select(*self.schema.names, "removed"), version_path, _CHANGES)
            if version % self.fold_every == 0:
                snapshot, change_sets = self._since_last_snapshot(batch_id)
                compacted_df = self._folded(
                    snapshot, [self._changes(version), *change_sets]
                )
                store(compacted_df, version_path, _SNAPSHOT)

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.folder)

    def _has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed.

        A failure between this table's commit and Spark's replays a batch that is already stored.
        """
        return self._versions.is_committed(batch_id + 1)

    def _changes(self, version: int) -> DataFrame:
        schema = extend_schema(self.schema, removed=BooleanType())
        changes = read_table(self.spark, self._versions.path(version), _CHANGES, schema)
        return changes.withColumn("version", F.lit(version))

    def _since_last_snapshot(
        self, max_version: int
    ) -> tuple[DataFrame, list[DataFrame]]:
        change_sets = []
        for version in takewhile(
            self._versions.is_committed, range(max_version, -1, -1)
        ):
            version_path = self._versions.path(version)
            if files.exists(self.spark, f"{version_path}/{_SNAPSHOT}.parquet"):
                return (
                    read_table(self.spark, version_path, _SNAPSHOT, self.schema),
                    change_sets,
                )
            change_sets.append(self._changes(version))
        return create_small_df(self.spark, self.schema), change_sets

    def _folded(
        self, snapshot: DataFrame, change_sets: Sequence[DataFrame]
    ) -> DataFrame:
        if not change_sets:
            return snapshot
        columns = self.schema.names
        key_cols = list(self.key)
        changes = union_all(change_sets)
        latest_change_expr = F.max_by(F.struct(*columns, "removed"), "version").alias(
            "newest"
        )
        latest_changes = (
            changes.groupBy(*key_cols).agg(latest_change_expr).select("newest.*")
        )
        unchanged_df = snapshot.join(changes, key_cols, "left_anti").select(*columns)
        return unchanged_df.union(
            latest_changes.filter(~F.col("removed")).select(*columns)
        )
