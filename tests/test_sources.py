"""Tests for Parquet and database round trips and SQL view registration."""

from __future__ import annotations

import pytest

from tests.builders import day, warehouse
from tests.comparing import assert_rows, collect_rows
from tillhouse.schemas import STORES, TABLES
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize, release
from tillhouse.sources.tables import open_warehouse, write_warehouse
from tillhouse.sources.views import register_views, run_sql


@pytest.fixture
def odd_warehouse(spark):
    return warehouse(
        spark,
        {
            "customer_name": " 😀" * 50,
            "city": None,
            "state": "",
            "order_date": "1500-03-01",
        },
        {"discount": None, "sales_amount": "9999999999.99", "payment_method": None},
        inventory=[
            {"last_updated": "2025-03-30 02:30:00.123456"},
            {"last_updated": None},
        ],
    )


def test_new_version_replaces_only_its_tables_and_isolates_readers(
    spark, odd_warehouse, tmp_path
):
    original = write_warehouse(odd_warehouse, str(tmp_path))
    write_warehouse(
        original.replace(stores=original.stores.limit(0)), str(tmp_path), [STORES]
    )
    for spec in TABLES:
        assert_rows(
            original.table(spec).select(*spec.columns),
            collect_rows(odd_warehouse.table(spec)),
        )
    latest = open_warehouse(spark, str(tmp_path))
    assert (latest.stores.count(), latest.sales.count()) == (0, 2)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert materialized_df.count() == 3
    assert all(
        checkpoint_dir.removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_release_deletes_only_intermediate_tables(spark, odd_warehouse, tmp_path):
    stores_df = write_warehouse(odd_warehouse, str(tmp_path), [STORES]).stores
    materialized_df = materialize(stores_df, "stores")
    paths = [df.inputFiles()[0] for df in (stores_df, materialized_df)]
    for df in (stores_df, materialized_df, materialized_df):
        release(df)
    assert [files.exists(spark, path) for path in paths] == [True, False]


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("caller", "nightly")
    results = map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("caller")), range(20)
    )
    sc.setLocalProperty("caller", None)
    assert results == [(n, "nightly") for n in range(20)]


def test_views_are_replaced_and_parameters_are_bound(spark):
    register_views(warehouse(spark, {}))
    register_views(warehouse(spark, {"category": "It's", "sales_amount": 7}))
    revenue_sql = "SELECT revenue FROM vw_category_profit WHERE category = :name"
    assert collect_rows(run_sql(spark, revenue_sql, {"name": "It's"})) == [(7,)]
    assert collect_rows(run_sql(spark, revenue_sql, {"name": "' OR true --"})) == []
    join_sql = "SELECT orders.order_date FROM wh_sales JOIN orders USING (order_id)"
    assert collect_rows(run_sql(spark, join_sql)) == [(day("2024-01-05"),)]
