"""Tests for shard balance, ordering and completeness."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, with_extra_columns
from tillhouse.llm.sharding import (
    assign_shards,
    text_shuffle_key,
    text_size,
    write_shards,
)


def shard_by_text(docs, num_shards: int):
    return assign_shards(docs, num_shards, text_shuffle_key(), text_size())


def assert_contiguous_slots(sharded_pdf) -> None:
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.fixture(scope="module")
def lopsided(spark):
    """Skewed corpus: a third of rows share one text; the rest form small groups of uneven byte size."""
    text_expr = "if(id % 3 = 0, repeat('hot', 90), repeat(id DIV 6 || ' ', 1 + pow(id DIV 6 % 13, 2)))"
    return spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )


def test_balances_bytes_and_splits_only_the_hot_key(lopsided):
    sharded_pdf = (
        shard_by_text(lopsided, 16).withColumn("bytes", text_size()).toPandas()
    )
    shard_sizes = sharded_pdf.groupby("shard").bytes.sum()
    assert sorted(sharded_pdf.doc_id) == list(range(30_000)) and list(
        shard_sizes.index
    ) == list(range(16))
    assert (
        0.95 < shard_sizes.min() / shard_sizes.mean()
        and shard_sizes.max() / shard_sizes.mean() < 1.05
    )
    shards_per_text = sharded_pdf.groupby("text").shard.nunique()
    assert list(shards_per_text[shards_per_text > 1].index) == ["hot" * 90]
    assert_contiguous_slots(sharded_pdf)


def test_shards_by_key_range_regardless_of_input_partitioning(lopsided):
    baseline, repartitioned = (
        collect_rows(
            assign_shards(docs, 5, F.col("text"), F.lit(None)).orderBy("shard", "slot")
        )
        for docs in (lopsided, lopsided.repartition(7))
    )
    assert (
        baseline == repartitioned == sorted(baseline, key=lambda row: (row[1], row[0]))
    )


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(spark):
    sharded_df = shard_by_text(
        documents(spark, EDGE_CASE_ROWS).withColumn("slot", F.lit("stale")), 16
    )
    assert_rows(sharded_df.drop("shard", "slot"), with_extra_columns(EDGE_CASE_ROWS))
    assert_contiguous_slots(sharded_df.select("shard", "slot").toPandas())


def test_empty_input_returns_no_rows(spark):
    assert shard_by_text(documents(spark, []), 16).isEmpty()


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(100)]
    write_shards(documents(spark, rows), f"{tmp_path}/out", 3)
    assert len(list(tmp_path.glob("out/shard=*"))) == 3
    assert_rows(spark.read.parquet(f"{tmp_path}/out").select("doc_id", "text"), rows)
