"""Tests for merges and upserts into a stored warehouse."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import Stop, day, flat_sales, stopping_at, table, warehouse
from tests.comparing import assert_rows, collect_rows, shuffles_of_writes
from tillhouse.operators.merging import validate_new_products
from tillhouse.plans import merge
from tillhouse.schemas import STOCK_UPDATES_SCHEMA
from tillhouse.sources.tables import open_warehouse, write_warehouse


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


def test_upsert_customers_uses_latest_valid_row(spark, folder):
    existing_customers = [
        {"customer_id": f"C{number}", "state": None} for number in range(1, 5)
    ]
    write_warehouse(warehouse(spark, customers=existing_customers), folder)
    source_df = flat_sales(
        spark,
        {"customer_id": "C1", "order_date": "2024-03-01", "city": "Beta"},
        {"customer_id": "C1", "order_date": "2024-02-01", "city": "Older"},
        {"customer_id": "C1", "order_date": "2024-04-01", "city": "x" * 51},
        {"customer_id": "C2", "customer_name": "Unknown Customer", "state": None},
        {"customer_id": "C3", "region": None},
        {"customer_id": "C5", "customer_name": "Unknown Customer"},
    )
    expected = [
        ("C1", "Ann", "Beta", "East1", "North", "updated"),
        *(
            (f"C{number}", "Ann", "Alpha", None, "North", "unchanged")
            for number in (2, 3, 4)
        ),
        ("C5", "Unknown Customer", "Alpha", "East1", "North", "inserted"),
    ]
    assert_rows(merge.upsert_customers(source_df, folder), expected)
    rerun_df = merge.upsert_customers(source_df, folder)
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in expected])


def test_upsert_inventory_handles_late_duplicate_and_invalid_updates(spark, folder):
    inventory = [
        {"inventory_id": 5, "product_id": "P1", "reorder_level": 20},
        {"inventory_id": 6, "product_id": "P2"},
        {"inventory_id": 9, "product_id": "P3", "last_updated": None},
    ]
    products = [{"product_id": f"P{number}"} for number in range(1, 5)]
    write_warehouse(warehouse(spark, inventory=inventory, products=products), folder)
    newer_fields = {"last_updated": "2025-12-02 08:00", "reorder_level": None}
    updates = [
        {"update_id": 2, "stock_quantity": 7, **newer_fields},
        {"update_id": 2, "stock_quantity": 7, **newer_fields},
        {"update_id": 1, "stock_quantity": 8, **newer_fields},
        {"update_id": 3, "stock_quantity": -1, "last_updated": "2025-12-09 08:00"},
        {"update_id": 4, "product_id": "P2", "stock_quantity": 1},
        {"update_id": 5, "product_id": "P3", "stock_quantity": 2},
        {"update_id": 6, "product_id": "P4", "stock_quantity": 0, **newer_fields},
        {"update_id": 7, "product_id": None},
        {"update_id": 8, "store_id": "S9"},
    ]
    updates_df = table(spark, STOCK_UPDATES_SCHEMA, updates)
    expected = [
        (5, "P1", 7, 20, "updated"),
        (6, "P2", 100, 50, "unchanged"),
        (9, "P3", 2, 50, "updated"),
        (10, "P4", 0, 50, "inserted"),
    ]
    assert_rows(
        merge.upsert_inventory(updates_df, folder).drop("store_id", "last_updated"),
        expected,
    )
    rejected_df = spark.read.parquet(f"{folder}/v00000002/rejected_rows.parquet")
    reasons = [
        (3, "stock_quantity: range"),
        (7, "product_id: unlisted"),
        (8, "store_id: unlisted"),
    ]
    assert_rows(rejected_df.select("update_id", "reason"), reasons)

    rerun_df = merge.upsert_inventory(updates_df, folder).drop(
        "store_id", "last_updated"
    )
    assert_rows(rerun_df, [(*row[:-1], "unchanged") for row in expected])


def test_merge_replaces_corrected_order_atomically_without_duplicates(
    spark, folder, monkeypatch
):
    initial_wh = warehouse(
        spark,
        {"order_id": "O1", "sale_id": 1},
        {"order_id": "O2", "sale_id": 4},
        {"order_id": "O2", "sale_id": 8},
        orders=[{"order_id": order_id} for order_id in ("O1", "O2", "EMPTY")],
    )
    write_warehouse(initial_wh, folder)
    source_df = flat_sales(
        spark,
        {"order_id": "O2", "order_date": "2024-09-09", "sales_amount": None},
        {"order_id": "O2", "order_date": "2024-02-10", "sales_amount": 1.005},
        {"order_id": "O3", "order_date": "2024-02-11", "sales_amount": 5},
        {"order_id": "O3", "order_date": "2024-01-01", "sales_amount": 5},
    )
    with stopping_at(monkeypatch, "_committed"), pytest.raises(Stop):
        merge.merge_sales(source_df, folder)
    assert open_warehouse(spark, folder).sales.count() == 3

    january = day("2024-01-01")
    february = day("2024-02-01")
    first_summary = collect_rows(merge.merge_sales(source_df, folder))
    assert first_summary == [
        (january, 2, 0, 0, 1, 100),
        (february, 2, 1, 1, 3, Decimal("11.01")),
    ]
    ids_df = open_warehouse(spark, folder).sales.select("sale_id", "order_id")
    assert_rows(ids_df, [(1, "O1"), (9, "O2"), (10, "O3"), (11, "O3")])

    rerun_summary = collect_rows(merge.merge_sales(source_df, folder))
    assert rerun_summary == [first_summary[0], (february, 2, 0, 2, 3, Decimal("11.01"))]


def test_merge_rewrites_only_affected_files(spark, tmp_path):
    warehouse_dir = f"{tmp_path}/with space"
    monthly_sales = [
        {"order_id": f"O{n}", "order_date": f"2024-0{n}-01"} for n in (1, 2, 3)
    ]
    write_warehouse(warehouse(spark, *monthly_sales), warehouse_dir)
    for order_id in ("O2", "O3"):
        correction = {
            "order_id": order_id,
            "order_date": "2024-04-01",
            "sales_amount": 1,
        }
        merge.merge_sales(flat_sales(spark, correction), warehouse_dir)

    wh = open_warehouse(spark, warehouse_dir)
    january = day("2024-01-01")
    april = day("2024-04-01")
    lines_df = wh.lines.select("order_id", "order_month", "sales_amount")
    assert_rows(lines_df, [("O1", january, 100), ("O2", april, 1), ("O3", april, 1)])
    for df in (wh.orders, wh.sales):
        for order_id, path in collect_rows(df, "order_id", "_metadata.file_path"):
            assert f"/v0000000{order_id[1]}/" in path


def test_merge_shuffles_retained_lines_only_once(spark, folder, monkeypatch):
    write_warehouse(warehouse(spark, {}, {}, {"order_id": "O2"}), folder)
    with shuffles_of_writes(spark, monkeypatch, "wh_sales") as shuffles:
        merge.merge_sales(flat_sales(spark, {"order_id": "O2"}), folder)
    ids_df = open_warehouse(spark, folder).sales.select("sale_id", "order_id")
    assert_rows(ids_df, [(1, "O1"), (4, "O2")])
    assert sum({"sale_id", "sale_month"} <= set(columns) for columns in shuffles) == 1


def test_late_arriving_order_replaces_its_orphaned_lines(spark, folder):
    orphans = [{"order_id": order_id} for order_id in ("LATE", "LOST", "LATE")]
    write_warehouse(warehouse(spark, {}, *orphans, orders=[{}]), folder)
    merge.merge_sales(
        flat_sales(spark, {"order_id": "LATE", "order_date": "2024-02-10"}), folder
    )
    assert_rows(
        open_warehouse(spark, folder).sales.select("sale_id", "order_id", "sale_month"),
        [
            (1, "O1", day("2024-01-01")),
            (3, "LOST", None),
            (5, "LATE", day("2024-02-01")),
        ],
    )


def test_validate_new_products_shuffles_only_product_columns(spark, monkeypatch):
    source_df = flat_sales(spark, {}, {"product_id": "P2", "quantity": 2})
    with shuffles_of_writes(spark, monkeypatch, "unlisted-lines") as shuffles:
        validated_df = validate_new_products(warehouse(spark, {}).products, source_df)
    assert_rows(
        validated_df, [("P2", "Tea", "Pantry", "Teas", 100.0, 34.0, "Leaf Ltd", None)]
    )
    shuffled_cols = set().union(*shuffles)
    assert "product_name" in shuffled_cols and not shuffled_cols & {
        "order_id",
        "customer_name",
        "city",
    }


def test_merge_rejects_row_with_numeric_overflow(spark, folder):
    write_warehouse(warehouse(spark, {}), folder)
    source_df = flat_sales(
        spark, {"discount": 100}, {"order_id": "O2", "cost_amount": None}
    )
    assert collect_rows(merge.merge_sales(source_df, folder)) == [
        (day("2024-01-01"), 2, 1, 0, 2, 200)
    ]
    rejected_df = spark.read.parquet(f"{folder}/v00000002/rejected_rows.parquet")
    assert collect_rows(rejected_df, "order_id", "reason") == [("O1", "discount: type")]
