"""Top-k, ranking and row numbering without a single-partition global sort."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a sort key to its bucket ID. Must be monotonically non-decreasing.
BucketFn = Callable[[Column], Column]

BUCKETS_PER_LOG_UNIT = 1024


def magnitude_block(value: Column) -> Column:
    """Assign log-scale buckets about 0.1% wide, distributing amounts of any size without sampling.

    All amounts below a trillion fit in 30,000 buckets, and a bucket near 10,000 holds at most
    a thousand distinct amounts in cents, regardless of row count.
    """
    number = value.cast("double")
    return F.floor(F.signum(number) * F.log1p(F.abs(number)) * BUCKETS_PER_LOG_UNIT)


def _bucket_by_shift(bits: int) -> BucketFn:
    return lambda key: F.shiftright(key, bits)


def top_n(df: DataFrame, n: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the ``n`` rows with the highest measure; ties go to the smaller key, nulls last."""
    return df.orderBy(
        F.desc_nulls_last(measure), *map(F.asc_nulls_last, tie_breakers)
    ).limit(n)


def bottom_n(df: DataFrame, n: int, measure: str, *tie_breakers: str) -> DataFrame:
    """Return the ``n`` rows with the lowest measure; ties go to the smaller key, nulls last."""
    return df.orderBy(*map(F.asc_nulls_last, (measure, *tie_breakers))).limit(n)


def with_cumulative_weight(
    df: DataFrame,
    key: str,
    weight: Column,
    bucket_fns: Sequence[BucketFn],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each group's ``weight_total`` and its exclusive prefix sum by key, ``weight_before``.

    ``key`` must be unique and non-null within a group. The first bucket function partitions the
    keys into buckets, which are sorted in parallel. Bucket offsets are computed recursively on the
    much smaller table of bucket weights, using the remaining functions. Buckets depend only on the
    key, so task retries are deterministic.
    """

    def exclusive_prefix_sum(*partition_columns: str) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(key)
        return (
            F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - weight
        )

    if not bucket_fns:
        group_weight = F.sum(weight).over(Window.partitionBy(*by))
        return df.withColumns(
            {"weight_before": exclusive_prefix_sum(*by), "weight_total": group_weight}
        )

    bucket_fn, *remaining_fns = bucket_fns
    bucket_id = bucket_fn(F.col(key)).alias("block_number")
    bucket_weights = df.groupBy(*by, bucket_id).agg(F.sum(weight).alias("block_weight"))
    # A struct join key matches null group values and lets the join and window share a shuffle.
    bucket_offsets = with_cumulative_weight(
        bucket_weights, "block_number", F.col("block_weight"), remaining_fns, by
    ).select(
        F.struct(*by, "block_number").alias("block"), "weight_before", "weight_total"
    )
    return (
        df.withColumn("block", F.struct(*by, bucket_id))
        .join(bucket_offsets, "block")
        .withColumn(
            "weight_before", F.col("weight_before") + exclusive_prefix_sum("block")
        )
        .drop("block")
    )


def assign_surrogate_key(
    df: DataFrame,
    key_column: str,
    order_by: str,
    after: Column | int = 0,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive IDs per group from ``after + 1``, ordered by a unique integer column."""
    cumulative_df = with_cumulative_weight(
        df, order_by, F.lit(1), [_bucket_by_shift(13), _bucket_by_shift(20)], by
    )
    return cumulative_df.select(
        (F.col("weight_before") + after + 1).alias(key_column), *df.columns
    )


def rank_descending(
    df: DataFrame, rank_column: str, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Rank rows by a non-null measure in descending order; ties share a rank and leave a gap.

    Only distinct values are sorted, so tied rows add no sorting cost.
    """
    value_counts = df.groupBy(*by, measure).agg(F.count("*").alias("tied"))
    cumulative_df = with_cumulative_weight(
        value_counts, measure, F.col("tied"), [magnitude_block], by
    )
    higher_count = F.col("weight_total") - F.col("weight_before") - F.col("tied")
    join_key = F.struct(*by, measure).alias("standing")
    ranks = cumulative_df.select(join_key, (higher_count + 1).alias(rank_column))
    return df.select("*", join_key).join(ranks, "standing").drop("standing")
