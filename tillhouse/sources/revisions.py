"""Copy-on-write row replacement that avoids full table rewrites.

Corrections mostly affect recent orders, which span only a few files. Only files that contain a
replaced key are rewritten; the new version references the rest in a manifest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.frames import create_small_df
from tillhouse.schemas import MONTH_PARTITION_COLUMNS, SALES, TEXT, Table, build_schema
from tillhouse.sources import files, tables
from tillhouse.sources.scratch import materialize, release
from tillhouse.sources.versions import Versions
from tillhouse.warehouse import Warehouse

_VERSIONED_PATH_PATTERN = re.compile(r".*/(v[0-9]+/wh_[a-z]+\.parquet/.+)")


@dataclass(frozen=True)
class Revision:
    """A warehouse version being written to ``path``, with the previous snapshot in ``before``."""

    before: Warehouse
    warehouse_dir: str
    path: str
    in_place: bool

    def record_changes(self, table: Table, changes_df: DataFrame) -> DataFrame:
        """Write this version's change data for downstream consumers of a table, and read it back."""
        return tables.store(changes_df, self.path, _changes_table_name(table))

    def replace_rows(
        self, table: Table, keys_df: DataFrame, new_rows_df: DataFrame
    ) -> None:
        """Write the table, deleting rows that match ``keys_df`` and inserting ``new_rows_df``.

        New sales rows must include ``sale_month``. An unpartitioned sales table is fully rewritten.
        """
        existing_df = self.before.table(table)
        if table is SALES and "sale_month" not in existing_df.columns:
            existing_df = tables.with_sale_month(existing_df, self.before.orders)
        elif versioned_files := self._own_files(existing_df):
            if table in MONTH_PARTITION_COLUMNS:
                self._replace_by_month(table, versioned_files, keys_df, new_rows_df)
                return
            existing_df = self._carry_over(
                table, versioned_files, _find_matching_row_files(existing_df, keys_df)
            )

        retained_df = existing_df.join(keys_df, keys_df.columns, "left_anti")
        tables.write_table(
            retained_df.unionByName(new_rows_df, allowMissingColumns=True),
            self.path,
            table,
        )

    def _replace_by_month(
        self,
        table: Table,
        versioned_files: set[str],
        keys_df: DataFrame,
        new_rows_df: DataFrame,
    ) -> None:
        """Drop replaced rows in the same shuffle that partitions the output by month.

        Each replaced key is shuffled to its existing month partition as a delete marker. An anti
        join would shuffle the retained rows by key and then need a second shuffle by month.
        """
        month_expr = tables.month_partition_expr(table)
        shuffle_keys = [MONTH_PARTITION_COLUMNS[table], *keys_df.columns]
        replaced_df = materialize(
            _find_matching_row_files(self.before.table(table), keys_df, month_expr),
            "replaced",
        )
        candidates_df = (
            self._carry_over(table, versioned_files, replaced_df)
            .unionByName(
                new_rows_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
            )
            .select(*table.columns, month_expr, "is_new")
        )
        delete_markers_df = replaced_df.select(
            *shuffle_keys, F.lit(True).alias("is_marker")
        )
        merged_df = (
            candidates_df.unionByName(delete_markers_df, allowMissingColumns=True)
            .repartitionByRange(*shuffle_keys)
            .withColumn(
                "markers", F.count("is_marker").over(Window.partitionBy(*shuffle_keys))
            )
            .filter(F.col("is_new") | (F.col("markers") == 0))
            .select(*table.columns, MONTH_PARTITION_COLUMNS[table])
        )
        path = f"{self.path}/{table.stored_name}.parquet"
        merged_df.write.partitionBy(MONTH_PARTITION_COLUMNS[table]).parquet(
            path, mode="overwrite"
        )
        release(replaced_df)

    def _carry_over(
        self, table: Table, versioned_files: set[str], replaced_df: DataFrame
    ) -> DataFrame:
        """Write a manifest of unchanged files and return the rows of the files to rewrite."""
        path_rows = replaced_df.select("file_path").distinct().collect()
        touched_files = {
            _VERSIONED_PATH_PATTERN.fullmatch(row.file_path)[1] for row in path_rows
        }
        spark = replaced_df.sparkSession
        unchanged_files = sorted(versioned_files - touched_files)
        manifest_df = create_small_df(
            spark, build_schema(file=TEXT), [(file,) for file in unchanged_files]
        )
        manifest_df.coalesce(1).write.text(tables.get_manifest_path(self.path, table))
        return tables.read_files(
            spark, self.warehouse_dir, table, sorted(touched_files)
        )

    def _own_files(self, existing_df: DataFrame) -> set[str]:
        """Return the table's data files in this warehouse's versions; empty if stored elsewhere."""
        matches = map(
            _VERSIONED_PATH_PATTERN.fullmatch,
            existing_df.inputFiles() if self.in_place else (),
        )
        return {match[1] for match in matches if match}


def _changes_table_name(table: Table) -> str:
    return f"{table.name}_changes"


def read_table_changes(
    spark: SparkSession, version_path: str, table: Table
) -> DataFrame | None:
    """Read a version's change data for a table, or return None if it did not revise the table."""
    path = f"{version_path}/{_changes_table_name(table)}.parquet"
    return spark.read.parquet(path) if files.exists(spark, path) else None


def _find_matching_row_files(
    existing_df: DataFrame, keys_df: DataFrame, *extra_cols: Column
) -> DataFrame:
    """Return the key, ``extra_cols`` and ``file_path`` of each row that matches ``keys_df``."""
    row_files_df = existing_df.select(
        *keys_df.columns, *extra_cols, "_metadata.file_path"
    )
    return row_files_df.join(keys_df, keys_df.columns, "left_semi")


@contextmanager
def revising(
    spark: SparkSession, warehouse_dir: str, source_dir: str | None = None
) -> Iterator[Revision]:
    """Open the next version of a warehouse and publish it if the block succeeds.

    With ``source_dir``, the revised tables start as full copies of those in that folder.
    """
    base_snapshot = tables.open_warehouse(spark, source_dir or warehouse_dir)
    with Versions(spark, warehouse_dir).writing() as path:
        yield Revision(base_snapshot, warehouse_dir, path, in_place=source_dir is None)
