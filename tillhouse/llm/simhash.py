"""Near-duplicate detection with SimHash and pigeonhole blocking (Manku, Jain and Das Sarma, 2007).

When fingerprints that differ in at most ``d`` bits are split into ``d + 3`` blocks, at least three
blocks match exactly. Bucketing by every combination of three blocks therefore puts them in a common
bucket, where their Hamming distance is verified. Oversized buckets are split recursively on the
bits that are not yet part of the bucket key. No link is lost, and no pairwise comparison involves
more than ``bucket_size`` fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import LINK_SCHEMA, connected_components, label_components
from tillhouse.llm.corpus import (
    doc_id,
    doc_sort_key,
    text_key,
    whole_text,
    with_join_keys,
)
from tillhouse.llm.hot_keys import skew_aware_join, salted_join
from tillhouse.llm.tasks import map_rows, make_row_udf
from tillhouse.sources.scratch import materialize, release

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 2048

SHINGLE_SEED = 42
SHARED_BLOCKS = 3
SHINGLE_BATCH_SIZE = 1 << 15
ALL_BITS = -1


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle
    counts. A text shorter than ``shingle_words`` is one shingle, and one with no words hashes to 0.
    """
    words = text.lower().split()
    size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(size)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def build_block_masks(free_mask: int, max_distance: int) -> list[int]:
    """Split ``free_mask`` into blocks and return a mask per combination of blocks that may differ."""
    bits = [1 << position for position in range(64) if free_mask >> position & 1]
    num_blocks = min(max_distance + SHARED_BLOCKS, len(bits))
    blocks = [sum(bits[offset::num_blocks]) for offset in range(num_blocks)]
    return [
        _to_signed_int64(sum(subset)) for subset in combinations(blocks, max_distance)
    ]


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("free"))
    return exploded.withColumn("shared", F.expr("fingerprint & ~free"))


def _bucket_levels(
    fingerprints: DataFrame, max_distance: int, limit: int
) -> Iterator[DataFrame]:
    """Yield, per level, the materialized members of buckets with a ``count`` of at least two.

    Buckets with more than ``limit`` members are split again in the next level.
    """
    bucket_keys = ["free", "shared"]
    split_mask_udf = make_row_udf(
        fingerprints.sparkSession,
        lambda mask: build_block_masks(mask, max_distance),
        "array<long>",
    )
    masks = F.lit(build_block_masks(ALL_BITS, max_distance)).cast("array<long>")
    members = _assign_buckets(fingerprints, masks)
    while True:
        bucket_sizes = members.groupBy(*bucket_keys).count().filter("count > 1")
        members = materialize(
            salted_join(members, bucket_sizes, bucket_keys), "buckets"
        )
        yield members
        oversized = members.filter(F.col("count") > limit)
        if oversized.isEmpty():
            return
        members = _assign_buckets(oversized, split_mask_udf("free")).distinct()


def link_near_duplicates(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Link distinct fingerprints into the same components as all near-duplicate pairs would form.

    Each bucket emits only a spanning forest of its pairs, so it has fewer links than members.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError("bucket_size must be at least 2 to the power of max_distance")

    def link_bucket(members: list[int]):
        nodes = np.array(sorted(members), np.int64)
        bits = nodes.view(np.uint64)
        close_pairs = np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)
        roots = nodes[label_components(len(nodes), *close_pairs)]
        return [
            link for link in zip(nodes.tolist(), roots.tolist()) if link[0] != link[1]
        ]

    levels = list(_bucket_levels(fingerprints, max_distance, bucket_size))
    buckets = [
        level.filter(F.col("count") <= bucket_size)
        .groupBy("free", "shared")
        .agg(F.collect_list("fingerprint").alias("members"))
        for level in levels
    ]
    members = reduce(DataFrame.union, buckets).select("members")
    links = materialize(map_rows(members, link_bucket, LINK_SCHEMA), "links")
    for level in levels:
        release(level)
    return links


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    return map_rows(
        docs.select(
            doc_id(), text_key().alias("text_key"), whole_text().cast("binary")
        ),
        lambda key, checksum, text: [(key, checksum, simhash(text, shingle_words))],
        "doc_id long, text_key long, fingerprint long",
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_size: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate by fingerprint and add ``root``, the minimum fingerprint in its component."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs), "fingerprints"
    )
    links = link_near_duplicates(
        distinct.select("fingerprint"), max_distance, bucket_size
    )
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    release(links)
    clustered = distinct.join(roots, "fingerprint", "left")
    return clustered.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size``.

    Fingerprints are longs. A component holds all documents transitively linked by fingerprints at
    most ``max_distance`` bits apart. Its ID is its minimum ``doc_id``, null only if no member has
    one. Texts with no words all have fingerprint 0 and are grouped like any other duplicates.
    """
    fingerprints = materialize(_compute_fingerprints(docs, shingle_words), "simhash")
    agg_exprs = F.min("doc_id").alias("least_id"), F.count("*").alias("copies")
    clustered = materialize(
        _cluster_fingerprints(fingerprints, max_distance, bucket_size, *agg_exprs),
        "groups",
    )
    components = clustered.groupBy("root").agg(
        F.min("least_id").alias("component_id"),
        F.sum("copies").alias("component_size"),
        F.count("*").alias("variants"),
    )
    components = materialize(components, "components")
    labelled = materialize(
        skew_aware_join(clustered, components, "root", "variants"), "named-groups"
    )
    release(clustered)
    release(components)
    doc_components = skew_aware_join(fingerprints, labelled, "fingerprint", "copies")
    return doc_components.select(
        "doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep exactly one row per component: the one with the lowest ID, even if that ID repeats."""
    first_doc = F.min(F.struct(doc_sort_key().alias("order"), "text_key")).alias(
        "first"
    )
    clustered = _cluster_fingerprints(
        _compute_fingerprints(docs, shingle_words), max_distance, bucket_size, first_doc
    )
    representatives = clustered.groupBy("root").agg(F.min("first").alias("first"))
    keyed_docs, keys = with_join_keys(docs)
    # Duplicate rows are reduced before the only shuffle of the texts, which the join then reuses.
    deduplicated = keyed_docs.dropDuplicates(keys)
    return deduplicated.join(representatives.select("first.*").toDF(*keys), keys).drop(
        *keys
    )
