"""Size-balanced sharding by range partitioning on sampled splitters.

Keys are sampled in proportion to record size, and the sample's quantiles split the key space into
many more ranges than there are shards. Exact range sizes are then computed, and each oversized
range is resampled and split again. Finally, consecutive ranges are assigned to shards.

Sampling is hash-based, so the same records always produce the same shards.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_sort_key, unique_column_name
from tillhouse.llm.tasks import make_row_udf
from tillhouse.operators.frames import create_small_df
from tillhouse.schemas import INT, LONG, build_schema
from tillhouse.sources.scratch import materialize, release

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 24

# A key group is split only if its size exceeds the largest record by this fraction of a shard.
GROUP_SKEW_TOLERANCE = 0.04

# A (key, tie-breaker) boundary. A range runs from its splitter (inclusive) to the next (exclusive).
Splitter = tuple[bytes, float]


def _with_range_id(
    df: DataFrame, output_col: str, splitters: Sequence[Splitter], *sort_cols: Column
) -> DataFrame:
    """Add the zero-based id of the range containing each row's key and tie-breaker."""
    if not splitters:
        return df.withColumn(output_col, F.lit(0))
    range_id_udf = make_row_udf(
        df.sparkSession, lambda *key: bisect_right(splitters, key), "int"
    )
    return df.withColumn(output_col, range_id_udf(*sort_cols))


def _collect_range_stats(ranged_df: DataFrame) -> list[Row]:
    sort_key = F.struct("key", "tie")
    stats_df = ranged_df.groupBy("range").agg(
        F.sum("size").alias("size"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
    )
    return sorted(stats_df.collect())


def _sample_splitters(
    ranged_df: DataFrame, oversized: list[Row], limit: float
) -> Iterator[Splitter]:
    """Yield splitters for oversized ranges from the quantiles of a size-weighted sample.

    The target range size is half of ``limit``. A range with multiple keys is split only between
    keys. Its last record is always a boundary, which guarantees progress even with a poor sample.
    """
    interval = limit / 2 / SAMPLES_PER_RANGE
    uniform_hash = F.shiftrightunsigned(F.xxhash64("key", "tie", "range"), 11) / 2.0**53
    sampled = ranged_df.filter(
        f"range IN ({', '.join(str(stats.range) for stats in oversized)})"
    )
    sampled = sampled.filter(uniform_hash * interval < F.col("size")).groupBy(
        "range", "key", "tie"
    )
    samples = defaultdict(list)
    for row in sampled.agg(
        F.sum(F.greatest("size", F.lit(math.ceil(interval))))
    ).collect():
        samples[row.range].append(tuple(row)[1:])

    for stats in oversized:
        is_single_key = stats.first.key == stats.last.key
        sample = sorted([*samples[stats.range], (*stats.last, 0)])
        cum_weights = np.cumsum([weight for *_, weight in sample])
        quantiles = np.linspace(
            0, cum_weights[-1], math.ceil(2 * stats.size / limit) + 1
        )[1:-1]
        prev_splitter = None
        for key, tie, _ in (
            sample[i] for i in [*np.searchsorted(cum_weights, quantiles), -1]
        ):
            splitter = (bytes(key), tie if is_single_key else -math.inf)
            yield splitter
            if splitter == prev_splitter:
                # Isolate a heavy key or record that spans two quantiles in its own range.
                yield (bytes(key), tie + 1 if is_single_key else math.inf)
            prev_splitter = splitter


def _plan_ranges(
    keys_df: DataFrame, num_shards: int, ranges_per_shard: int
) -> tuple[list[Splitter], list[Row]]:
    """Refine splitters until no splittable range is oversized and return them with range stats."""
    splitters = []
    while True:
        ranged_df = _with_range_id(
            keys_df, "range", splitters, F.col("key"), F.col("tie")
        )
        range_stats = _collect_range_stats(ranged_df)
        shard_size = sum(stats.size for stats in range_stats) / num_shards
        limit = shard_size / ranges_per_shard
        max_record_size = max((stats.largest for stats in range_stats), default=0)
        group_limit = max_record_size + GROUP_SKEW_TOLERANCE * shard_size
        oversized = [
            stats
            for stats in range_stats
            if stats.first != stats.last
            and stats.size
            > (group_limit if stats.first.key == stats.last.key else limit)
        ]
        if not oversized:
            return splitters, range_stats
        splitters = sorted(
            {*splitters, *_sample_splitters(ranged_df, oversized, limit)}
        )


def _assign_ranges_to_shards(
    range_stats: list[Row], num_shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (range id, shard, first slot), choosing the shard by each range's byte midpoint."""
    total_size = sum(stats.size for stats in range_stats)
    byte_offset = 0
    row_counts = [0] * num_shards
    for stats in range_stats:
        shard = (2 * byte_offset + stats.size) * num_shards // (2 * total_size)
        yield stats.range, shard, row_counts[shard]
        byte_offset += stats.size
        row_counts[shard] += stats.rows


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    size: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot``, a contiguous row index within the shard.

    Records are ordered bytewise by ``key``, a string or binary column, then by ``doc_id``. Records
    with equal keys share a shard unless the group is too large. Null keys are treated as empty and
    sizes are clamped to at least 1. Only rows with the same key and id are guaranteed to stay
    together. Each range is sorted by a single task and holds at most ``1 / ranges_per_shard`` of a
    shard, or one key group.
    """
    if min(num_shards, ranges_per_shard) < 1:
        raise ValueError("shards and ranges_per_shard must be at least 1")
    key = F.coalesce(key.cast("binary"), F.lit(b""))
    size = F.greatest(size.cast("long"), F.lit(1))
    keys_df = materialize(
        df.select(key, doc_sort_key(), size).toDF("key", "tie", "size"), "keys"
    )
    splitters, range_stats = _plan_ranges(keys_df, num_shards, ranges_per_shard)
    release(keys_df)

    range_col, shard_col, offset_col = (
        unique_column_name(df, name) for name in ("part", "dealt", "first_slot")
    )
    schema = build_schema(**{range_col: INT, shard_col: INT, offset_col: LONG})
    plan_df = create_small_df(
        df.sparkSession, schema, [*_assign_ranges_to_shards(range_stats, num_shards)]
    )
    # Safe to broadcast: the plan has one row per range, bounded by the parameters, not data size.
    joined_df = _with_range_id(df, range_col, splitters, key, doc_sort_key()).join(
        F.broadcast(plan_df), range_col
    )
    row_num = F.row_number().over(
        Window.partitionBy(range_col).orderBy(key, doc_sort_key(), size)
    )
    sharded_df = joined_df.withColumns(
        {"shard": F.col(shard_col), "slot": F.col(offset_col) + row_num - 1}
    )
    return sharded_df.drop(range_col, shard_col, offset_col)


def text_size() -> Column:
    """Return the UTF-8 byte length of a document's text, plus one for the trailing separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def text_shuffle_key() -> Column:
    """Return a hash key that orders documents pseudo-randomly, keeping identical texts adjacent."""
    return F.unhex(F.md5(F.coalesce("text", F.lit(""))))


def write_shards(docs_df: DataFrame, path: str, num_shards: int) -> None:
    """Write shuffled documents to new ``<path>/shard=<n>`` partitions, each file sorted by slot."""
    sharded_df = assign_shards(docs_df, num_shards, text_shuffle_key(), text_size())
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
