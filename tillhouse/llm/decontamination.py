"""Detect benchmark items in a corpus, allowing for word substitutions, insertions and deletions.

Every item-sized window of every text is looked up by its CGK keys, and each candidate is verified
by exact edit distance; see :mod:`tillhouse.llm.edit_search`. Case and punctuation are ignored.
The benchmark is broadcast in blocks of bounded size, so the search shuffles no document text. Each
block after the first costs one more corpus scan, which materializes only its matches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import doc_id, whole_text, with_join_keys
from tillhouse.llm.edit_search import ItemIndex
from tillhouse.llm.tasks import make_batch_udf
from tillhouse.operators.frames import union_all
from tillhouse.sources.scratch import materialize

MATCHES_TYPE = "array<struct<item_id long, edits int, start int, end int>>"

# Approximate index overhead of one item's keys, in equivalent bytes of item text.
ITEM_OVERHEAD_BYTES = 200


@dataclass(frozen=True)
class SearchConfig:
    """Match threshold, target recall and block size for the contamination search.

    A passage matches if its word-level edit distance to a full item is at most ``edit_rate`` edits
    per word. Hash tables are added until simulated passages at that threshold reach the target
    ``recall``. Closer matches have higher recall, and exact matches are always found. Each pass
    over the corpus covers about ``block_bytes`` of benchmark text.
    """

    edit_rate: float = 0.2
    recall: float = 0.99
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 1 and 0 < self.recall <= 1 and self.block_bytes > 0
        ):
            raise ValueError(
                "edit_rate and recall must be fractions, and block_bytes positive"
            )


def _match_block(items: DataFrame, config: SearchConfig) -> Column:
    spark = items.sparkSession
    rows = items.orderBy("item_id", "text").collect()
    index = ItemIndex([row.text for row in rows], config.edit_rate, config.recall)
    index_bc = spark.sparkContext.broadcast(([row.item_id for row in rows], index))

    def find_matches(texts):
        item_ids, index = index_bc.value
        results = index.search(texts.to_pylist())
        return [
            [(item_ids[i], *passage) for i, *passage in matches] for matches in results
        ]

    return make_batch_udf(spark, find_matches, MATCHES_TYPE)(whole_text())


def _iter_block_matches(benchmark: DataFrame, config: SearchConfig) -> Iterator[Column]:
    """Yield a column of per-document matches for each benchmark block (always at least one)."""
    items = benchmark.select(F.col("item_id").cast("long"), whole_text()).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + ITEM_OVERHEAD_BYTES)).first()[0] or 1
    )
    num_blocks = math.ceil(total_bytes / config.block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
    return (
        _match_block(items.filter(block_id == i), config) for i in range(num_blocks)
    )


def _materialize_matches(
    docs: DataFrame, join_keys: list[str], block_matches: Iterator[Column]
) -> list[DataFrame]:
    """Materialize each block's matches in turn, as rows of document join keys and a ``match``."""
    return [
        materialize(
            docs.select(*join_keys, F.explode(matches).alias("match")), "matches"
        )
        for matches in block_matches
    ]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the benchmark ``matches`` for each document.

    ``benchmark`` has ``item_id`` and ``text``. Each match holds the item id, the number of
    ``edits``, and the ``start`` and ``end`` code point offsets of the closest passage (the first on
    a tie). Items are deduplicated, and an item with no words never matches.
    """
    block_matches = _iter_block_matches(benchmark, config)
    keyed_docs, join_keys = with_join_keys(docs.select(doc_id(), "text"))
    report = keyed_docs.select(
        "doc_id", *join_keys, next(block_matches).alias("matches")
    )
    if match_dfs := _materialize_matches(keyed_docs, join_keys, block_matches):
        extra_matches = (
            union_all(match_dfs)
            .groupBy(*join_keys)
            .agg(F.collect_set("match").alias("more"))
        )
        all_matches = F.coalesce(F.concat("matches", "more"), "matches")
        report = report.join(extra_matches, join_keys, "left").withColumn(
            "matches", all_matches
        )
    return report.select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.sort_array(F.array_distinct("matches")).alias("matches"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark item."""
    block_matches = _iter_block_matches(benchmark, config)
    keyed_docs, join_keys = with_join_keys(docs)
    clean_docs = keyed_docs.filter(F.size(next(block_matches)) == 0)
    if match_dfs := _materialize_matches(keyed_docs, join_keys, block_matches):
        clean_docs = clean_docs.join(
            union_all(match_dfs).select(*join_keys).distinct(), join_keys, "left_anti"
        )
    return clean_docs.drop(*join_keys)
