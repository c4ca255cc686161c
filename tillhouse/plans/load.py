"""Bulk load the six raw load files into the warehouse, enforcing all its constraints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.frames import union_all
from tillhouse.operators.integrity import IntegrityError, Layouts
from tillhouse.operators.loading import (
    REJECTION_REASONS,
    accepted,
    validate_lines,
    parse_lines,
    get_rejected_rows,
)
from tillhouse.operators.ordering import assign_surrogate_key
from tillhouse.schemas import INVENTORY, TIMESTAMP_NTZ, TABLES, Table
from tillhouse.session import map_concurrently
from tillhouse.sources.csv_files import read_load_files
from tillhouse.sources.scratch import materialize, release
from tillhouse.sources.tables import store, write_warehouse
from tillhouse.warehouse import Warehouse

QUARANTINE_TABLE = "rejected_lines"


def _validate_tables(
    lines: DataFrame, tables: Sequence[Table], layouts: Layouts | None
) -> dict[Table, DataFrame]:
    """Validate tables in dependency order so that rejections cascade from parent to child."""

    def parse(table: Table) -> DataFrame:
        df = parse_lines(lines, table, layouts)
        # The duplicate key check scans the rows again, so materialize them to avoid parsing twice.
        return materialize(df, f"parsed-{table.name}") if table.natural_key else df

    parsed = dict(zip(tables, map_concurrently(lines.sparkSession, parse, tables)))
    validated: dict[Table, DataFrame] = {}

    def validate(table: Table) -> DataFrame:
        parent_dfs = {parent: accepted(validated[parent]) for parent in table.parents}
        validated_df = materialize(
            validate_lines(parsed[table], table, parent_dfs), table.name
        )
        release(parsed[table])
        return validated_df

    while pending := [table for table in tables if table not in validated]:
        ready = [table for table in pending if not set(table.parents) & set(pending)]
        validated.update(
            zip(ready, map_concurrently(lines.sparkSession, validate, ready))
        )
    return validated


def _with_generated_columns(
    validated: DataFrame, table: Table, loaded_at: datetime
) -> DataFrame:
    """Return the accepted rows, adding a surrogate key and load timestamp where applicable."""
    df = accepted(validated)
    if table.has_serial_key:
        df = assign_surrogate_key(df, table.key, "line_no")
    if table is INVENTORY:
        df = df.withColumn(
            "last_updated", F.lit(loaded_at.isoformat()).cast(TIMESTAMP_NTZ)
        )
    return df


def _reconcile_row_counts(
    validated: Mapping[Table, DataFrame], stored: Warehouse
) -> DataFrame:
    """Count input, rejected and loaded rows per file. ``loaded`` comes from the stored table."""
    placeholder_row = stored.stores.sparkSession.range(0, 1, numPartitions=1)
    outcome = F.col("outcome")
    outcomes = union_all(
        df.select(F.lit(table.name).alias("file_name"), label.alias("outcome"))
        for table, validated_df in validated.items()
        for df, label in (
            (validated_df, F.coalesce("reason", F.lit("accepted"))),
            (stored.table(table), F.lit("stored")),
            (placeholder_row, F.lit("listed even if empty")),
        )
    )
    return outcomes.groupBy("file_name").agg(
        F.count_if(outcome.isin("accepted", *REJECTION_REASONS)).alias("lines_in"),
        *(F.count_if(outcome == reason).alias(reason) for reason in REJECTION_REASONS),
        F.count_if(outcome == "stored").alias("loaded"),
    )


def load_warehouse(
    lines: DataFrame,
    warehouse_dir: str,
    layouts: Layouts | None = None,
    strict: bool = False,
    loaded_at: datetime | None = None,
    tables: Sequence[Table] = TABLES,
) -> DataFrame:
    """Overwrite the warehouse tables with the valid lines and return a row count reconciliation.

    Rejected lines are quarantined with their reason. If ``strict``, any rejection fails the load
    before any table changes. Tables are published atomically, so an interrupted load changes none
    and is safe to rerun. ``loaded_at`` (default: now) sets the inventory's ``last_updated``.
    """
    validated = _validate_tables(lines, tables, layouts)
    rejected_df = union_all(
        get_rejected_rows(df).select(
            F.lit(table.name).alias("file_name"),
            "line_no",
            "reason",
            "detail",
            "csv_line",
        )
        for table, df in validated.items()
    )
    quarantine = store(rejected_df, warehouse_dir, QUARANTINE_TABLE)
    if strict and not quarantine.isEmpty():
        raise IntegrityError(
            f"{quarantine.count()} lines cannot load; see {warehouse_dir}/{QUARANTINE_TABLE}.parquet"
        )

    loaded_at = loaded_at or datetime.now()
    wh = Warehouse(
        lambda table: _with_generated_columns(validated[table], table, loaded_at)
    )
    return _reconcile_row_counts(validated, write_warehouse(wh, warehouse_dir, tables))


def load_csv_folder(
    spark: SparkSession,
    load_dir: str,
    warehouse_dir: str,
    strict: bool = False,
    loaded_at: datetime | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Load a directory's ``<table>.csv`` files. Inventory is unchanged if its file is missing."""
    lines, layouts = read_load_files(spark, load_dir, multiline)
    tables = [table for table in TABLES if table.name in layouts]
    return load_warehouse(lines, warehouse_dir, layouts, strict, loaded_at, tables)
