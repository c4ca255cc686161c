"""Small helpers for combining and filtering DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tillhouse.functions.parsing import empty_to_null
from tillhouse.schemas import CORRUPT_RECORD_COLUMN

DateLike = date | str

MAX_IN_LIST_KEYS = 32


def create_small_df(
    spark: SparkSession, schema: StructType, rows: Sequence[tuple] = ()
) -> DataFrame:
    """Create a small or empty DataFrame via Arrow, so reading it starts no Python workers."""
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan to the default parallelism if it would otherwise leave cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def scalar_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of ``df`` as a scalar subquery, computed once."""
    return df.agg(aggregate).scalar()


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column, matching CSV semantics."""
    string_columns = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: empty_to_null(F.col(name)) for name in string_columns})


def null_nans(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since some exports write NaN for missing values."""
    double_columns = [name for name, dtype in df.dtypes if dtype == "double"]
    return df.withColumns({name: F.nanvl(name, F.lit(None)) for name in double_columns})


def ensure_broken_record_column(df: DataFrame) -> DataFrame:
    """Add a null ``broken_record`` column if it is missing, as it is for non-CSV sources."""
    if CORRUPT_RECORD_COLUMN in df.columns:
        return df
    return df.withColumn(CORRUPT_RECORD_COLUMN, F.lit(None).cast("string"))


def flag_key_exists(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_column: str
) -> DataFrame:
    """Flag whether each row's ``key`` exists in ``lookup_df``, which must be unique on ``key``."""
    lookup_keys = lookup_df.select(key, F.lit(True).alias(flag_column))
    return df.join(lookup_keys, key, "left").select(
        *df.columns, F.col(flag_column).isNotNull().alias(flag_column)
    )


def prune_by_batch_keys(
    history_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter ``history_df`` to rows that may match the batch's keys, using predicate pushdown.

    IDs and dates increase over time, so Parquet statistics skip all but the recent files. For keys
    that do not, the result is the same but the scan is slower. The lowest and highest keys go in an
    IN list, so a few late-arriving or orphaned rows do not widen the range filter for the rest.
    """
    key_col = F.col(key)
    batch_keys = batch_df.select(key).dropna()
    extremes_df = union_all(
        batch_keys.orderBy(order).limit(MAX_IN_LIST_KEYS)
        for order in (key_col.asc(), key_col.desc())
    )
    extreme_keys = sorted(row[key] for row in extremes_df.collect())
    predicate = key_col.isin(extreme_keys)
    if len(extreme_keys) == 2 * MAX_IN_LIST_KEYS:
        predicate |= key_col.between(
            *extreme_keys[MAX_IN_LIST_KEYS - 1 : MAX_IN_LIST_KEYS + 1]
        )
    return history_df.filter(predicate)


def apply_optional_filters(df: DataFrame, **filters: str | None) -> DataFrame:
    """Apply an equality filter per keyword argument, skipping ``None`` and empty values."""
    for column, value in filters.items():
        if value:
            df = df.filter(F.col(column) == value)
    return df


def as_date(value: DateLike | None) -> date | None:
    """Convert a date or ISO string to a date; return ``None`` for a missing or empty value."""
    if not value:
        return None
    return date.fromisoformat(value) if isinstance(value, str) else value


def prune_month_partitions(
    df: DataFrame, month_column: str, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Prune partitions outside the date range if the table is partitioned by ``month_column``."""
    if start and month_column in df.columns:
        df = df.filter(F.col(month_column) >= as_date(start).replace(day=1))
    if end and month_column in df.columns:
        df = df.filter(F.col(month_column) <= as_date(end))
    return df


def filter_by_order_date(
    orders: DataFrame, start: DateLike | None, end: DateLike | None
) -> DataFrame:
    """Filter orders to dates from ``start`` to ``end``; both bounds are inclusive and optional."""
    if start:
        orders = orders.filter(F.col("order_date") >= as_date(start))
    if end:
        orders = orders.filter(F.col("order_date") <= as_date(end))
    return prune_month_partitions(orders, "order_month", start, end)
