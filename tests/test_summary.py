"""Tests for monthly summary correctness after new sales, merges, loads, rebuilds and failures."""

from __future__ import annotations

import pytest

from tests.builders import (
    Stop,
    day,
    flat_sales,
    load_lines,
    raw_sales,
    stopping_at,
    warehouse,
)
from tests.comparing import assert_rows, collect_rows, shuffles_of_writes
from tests.test_loading import VALID_LINES
from tillhouse.plans import merge
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.partition import partition_sales
from tillhouse.plans.rebuild import rebuild_warehouse
from tillhouse.plans.summary import MonthlySummary, summarise
from tillhouse.plans.update import update_warehouse
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.tables import open_warehouse, write_warehouse

JANUARY, FEBRUARY, MARCH, APRIL = (day(f"2024-0{month}-01") for month in range(1, 5))

SUMMARY = [
    (JANUARY, "S1", "Pantry", 2, 1, 2, 200, 64),
    (FEBRUARY, "S1", "Pantry", 1, 1, 1, 100, 32),
]


@pytest.fixture
def summary(spark, tmp_path):
    return MonthlySummary(spark, f"{tmp_path}/summary")


@pytest.fixture
def folder(tmp_path):
    return f"{tmp_path}/wh"


@pytest.fixture
def growing(spark):
    """Return a warehouse factory where O1's second line arrives after a later month's order."""
    late_line = {"order_id": "O1", "sale_id": 30}
    wh = warehouse(
        spark, {"sale_id": 10}, {"sale_id": 20, "order_date": "2024-02-01"}, late_line
    )
    return lambda max_sale_id: wh.replace(
        sales=wh.sales.filter(f"sale_id <= {max_sale_id}")
    )


def test_refresh_rewrites_only_partitions_with_new_sales(summary, growing):
    assert summary.read().isEmpty() and summary.current_through() is None
    summary.refresh(growing(20))
    files_before = set(summary.read().inputFiles())

    for _ in range(2):
        summary.refresh(growing(30))
    assert collect_rows(summary.read().orderBy("month")) == SUMMARY
    assert summary.current_through() == 30
    (unchanged_file,) = files_before & set(summary.read().inputFiles())
    assert "month=2024-02-01" in unchanged_file


def test_amounts_are_shuffled_only_by_product_and_order(
    spark, summary, growing, monkeypatch
):
    with shuffles_of_writes(spark, monkeypatch, summary.folder) as shuffles:
        summary.refresh(growing(30))
    assert collect_rows(summary.read().orderBy("month")) == SUMMARY
    order_shuffles = [set(columns) for columns in shuffles if "order_id" in columns]
    assert (
        sum(bool(columns & {"sales_amount", "sum"}) for columns in order_shuffles) == 2
    )


def test_interrupted_refresh_does_not_double_count(summary, growing, monkeypatch):
    with stopping_at(monkeypatch, "_committed/v00000002"), pytest.raises(Stop):
        summary.refresh(growing(30), batches=3)
    assert summary.current_through() == 16
    summary.refresh(growing(30))
    assert collect_rows(summary.read().orderBy("month")) == SUMMARY


def test_refresh_detects_replaced_sales_even_with_same_row_count(spark, summary):
    summary.refresh(warehouse(spark, {}))
    summary.refresh(warehouse(spark, {"order_id": "O7", "order_date": "2024-03-09"}))
    assert collect_rows(summary.read(), "month", "revenue") == [(MARCH, 100)]
    summary.refresh(warehouse(spark))
    assert summary.read().isEmpty()


def test_rebuild_or_load_triggers_full_refresh(spark, summary, folder):
    stores_df = warehouse(spark, {}).stores
    march_sale = {"order_id": "O2", "order_date": "2024-03-01"}
    summary.refresh(rebuild_warehouse(raw_sales(spark, march_sale), stores_df, folder))
    rebuilt_wh = rebuild_warehouse(raw_sales(spark, {}, march_sale), stores_df, folder)
    summary.refresh(rebuilt_wh)
    assert_rows(
        summary.read().select("month", "revenue"), [(JANUARY, 100), (MARCH, 100)]
    )

    load_warehouse(load_lines(spark, **VALID_LINES), folder)
    summary.refresh(open_warehouse(spark, folder))
    assert collect_rows(summary.read()) == [(FEBRUARY, "S1", "Pantry", 1, 1, 2, 3, 2)]


def test_order_moved_to_new_month_is_removed_from_old_partition(spark, summary, folder):
    summary.refresh(
        write_warehouse(warehouse(spark, {}, {"order_date": "2024-02-02"}), folder)
    )
    files_before = set(summary.read().inputFiles())
    updated_sale = {"order_id": "O2", "order_date": "2024-04-04", "sales_amount": 7}
    merge.merge_sales(flat_sales(spark, updated_sale), folder)
    merged_wh = open_warehouse(spark, folder)
    summary.refresh(merged_wh)
    assert_rows(summary.read().select("month", "revenue"), [(JANUARY, 100), (APRIL, 7)])
    assert_rows(summary.read(), collect_rows(summarise(merged_wh)))
    (unchanged_file,) = files_before & set(summary.read().inputFiles())
    assert "month=2024-01-01" in unchanged_file


def test_update_resolves_orphaned_rows_and_recovers_from_failure(
    spark, folder, monkeypatch
):
    orphans = [
        {"order_date": "2024-02-02", "customer_id": "C2"},
        {"order_date": "2024-03-03", "product_id": "P2"},
    ]
    write_warehouse(
        warehouse(spark, {}, *orphans, customers=[{}], products=[{}]), folder
    )
    sale = {"order_id": "O9", "order_date": "2024-04-04", "customer_id": "C2"}
    sale |= {"customer_name": "Ann\nLee", "category": "Toys"}
    invalid_product = {"product_id": "P3", "unit_price": -1}
    flat_df = flat_sales(spark, sale | {"product_id": "P2"}, sale | invalid_product)
    extract = export_csv(flat_df.select(flat_df.columns[:0:-1]))

    with stopping_at(monkeypatch, "wh/_committed"), pytest.raises(Stop):
        update_warehouse(spark, extract, folder)
    summary_df = update_warehouse(spark, extract, folder)
    assert_rows(
        summary_df.select("month", "category", "revenue", "revenue_before"),
        [
            (JANUARY, "Pantry", 100, 100),
            (FEBRUARY, "Pantry", 100, None),
            (MARCH, "Toys", 100, None),
            (APRIL, "Toys", 100, None),
        ],
    )
    assert ("Ann\nLee",) in collect_rows(
        open_warehouse(spark, folder).customers, "customer_name"
    )
    rejected_df = spark.read.parquet(f"{folder}/v00000003/rejected_products.parquet")
    assert collect_rows(rejected_df, "product_id", "reason") == [
        ("P3", "unit_price: range")
    ]


def test_sales_without_matching_order_go_to_null_partition(spark, folder):
    wh = warehouse(spark, {}, {"order_id": "LOST"}, {"order_id": "O1"}, orders=[{}])
    assert_rows(
        partition_sales(wh, folder),
        [(JANUARY, 2, 1, 200, 1, 3), (None, 1, 1, 100, 2, 2)],
    )
