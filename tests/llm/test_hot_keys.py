"""Test skew-aware and salted joins against a plain join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows, collect_rows
from tillhouse.llm.components import connected_components
from tillhouse.llm.hot_keys import skew_aware_join, salted_join

ROW_COUNT = 9_000


@pytest.fixture(scope="module")
def lopsided(spark):
    """Build a DataFrame where a third of the rows share a key, with AQE and auto-broadcast off."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    ids_df = session.range(0, ROW_COUNT, numPartitions=8)
    return ids_df.selectExpr("id", "if(id % 3 = 0, -1, id DIV 2) AS key")


def max_rows_per_task(joined_df) -> int:
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("count").alias("rows")
    )
    return max(partition.rows for partition in partition_counts_df.collect())


@pytest.mark.parametrize("hot_keys", [0, 7, ROW_COUNT])
def test_skew_aware_join_matches_plain_join_with_tied_hot_keys(lopsided, hot_keys):
    lookup_df = lopsided.groupBy("key").count()
    joined_df = skew_aware_join(lopsided, lookup_df, "key", "count", hot_keys)
    assert_rows(joined_df, collect_rows(lopsided.join(lookup_df, "key")))


def test_skew_aware_join_spreads_hot_key_across_partitions(lopsided):
    lookup_df = lopsided.groupBy("key").count()
    assert max_rows_per_task(lopsided.join(lookup_df, "key")) >= ROW_COUNT / 3
    assert (
        max_rows_per_task(
            skew_aware_join(lopsided, lookup_df, "key", "count", hot_keys=1)
        )
        < ROW_COUNT / 8
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize(
    "listed", ["key % 5 != 0", "key > 0"], ids=["hot key", "no hot key"]
)
def test_salted_join_matches_plain_join(lopsided, how, listed):
    left_df = lopsided.withColumn("key", F.expr("if(id % 7 = 0, NULL, key)"))
    lookup_df = lopsided.groupBy("key").count().filter(listed)
    assert_rows(
        salted_join(left_df, lookup_df, ["key"], how),
        collect_rows(left_df.join(lookup_df, "key", how)),
    )


def test_salted_join_spreads_unknown_hot_key_across_partitions(lopsided):
    lookup_df = lopsided.groupBy("key").count()
    assert (
        max_rows_per_task(salted_join(lopsided, lookup_df, ["key"], "left"))
        < ROW_COUNT / 5
    )


def test_connected_components_resolves_large_star_graph_to_root(lopsided):
    edges_df = lopsided.filter("id > 0").selectExpr(
        "id AS node", "least(id - 1, 20) AS root"
    )
    assert_rows(
        connected_components(edges_df), [(node, 0) for node in range(1, ROW_COUNT)]
    )
