"""Tests for building dimensions and facts from conflicting rows, and the jobs that write them."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import (
    Stop,
    day,
    flat_sales,
    raw_sales,
    stopping_at,
    table,
    warehouse,
)
from tests.comparing import assert_rows, collect_rows, scans_run
from tillhouse.operators import modelling
from tillhouse.operators.cleaning import Cleaning
from tillhouse.plans.normalize import normalize_extract
from tillhouse.plans.rebuild import monthly_control_totals, rebuild_warehouse
from tillhouse.schemas import STORES
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.tables import store, list_stored_tables, write_warehouse


def test_build_customers_takes_all_columns_from_first_row(spark):
    first_row = {"line_no": 3, "customer_name": "Unknown Customer", "state": None}
    flat_df = flat_sales(
        spark, {"line_no": 9}, first_row, {"line_no": 1, "customer_id": None}
    )
    assert collect_rows(modelling.build_customers(flat_df)) == [
        ("C1", "Unknown Customer", "Alpha", None, "North")
    ]


def test_build_orders_takes_first_non_null_value_per_column(spark):
    flat_df = flat_sales(
        spark,
        {"order_date": "2024-05-01", "customer_id": None, "store_id": None},
        {"order_date": "2024-01-01", "customer_id": "C2", "store_id": None},
        {"customer_id": "C3", "store_id": None},
    )
    assert collect_rows(modelling.build_orders(flat_df.repartition(3))) == [
        ("O1", day("2024-05-01"), "C2", None, "Cash")
    ]


def test_unit_cost_is_unrounded_median_of_rounded_costs(spark):
    flat_df = flat_sales(
        spark,
        {"cost_amount": 10, "quantity": 3},
        {"cost_amount": 3.34},
        {"cost_amount": 99, "quantity": 0},
        {"cost_amount": None},
        {"product_id": "P2", "quantity": 0},
    )
    costs_df = modelling.build_products(flat_df).select("product_id", "unit_cost")
    assert_rows(costs_df, [("P1", 3.335), ("P2", None)])


def test_build_sales_assigns_ids_in_file_order_and_casts_to_schema(spark):
    flat_df = flat_sales(
        spark,
        {"line_no": 2**40, "quantity": 1.5, "sales_amount": 1.005},
        {"line_no": 7, "quantity": 0, "sales_amount": 1e10, "order_id": None},
    )
    sales_df = modelling.build_sales(flat_df).select(
        "sale_id", "order_id", "quantity", "sales_amount"
    )
    assert_rows(sales_df, [(1, None, 0, None), (2, "O1", 2, Decimal("1.01"))])


def test_store_master_column_names_are_case_insensitive(spark):
    stores_df = table(spark, STORES.schema, [{}]).toDF(
        "Store_ID", "Store_Name", "Region"
    )
    assert modelling.build_stores(stores_df).columns == STORES.columns


def test_load_files_use_fixed_point_notation_and_keep_out_of_range_values(
    spark, tmp_path
):
    overflow_row = {"quantity": 1.5, "sales_amount": 2e11}
    flat_df = flat_sales(spark, overflow_row, {"order_id": "", "discount": 0.1}).drop(
        "line_no"
    )
    extract_path = export_csv(flat_df)
    stores_path = export_csv(table(spark, STORES.schema, [{}]))
    for _ in range(2):
        counts = collect_rows(
            normalize_extract(spark, extract_path, stores_path, str(tmp_path))
        )
    assert ("sales", 2, 1) in counts and ("orders", 1, 0) in counts
    (part_file,) = (tmp_path / "sales.csv").glob("part-*")
    assert part_file.read_text().splitlines() == [
        "order_id,product_id,quantity,discount,sales_amount,cost_amount,profit_amount",
        "O1,P1,2,0.00,200000000000.00,68.00,32.00",
        ",P1,1,0.10,100.00,68.00,32.00",
    ]


JANUARY_TOTALS = [(day("2024-01-01"), 2, 1, 2, 200, 64)]


@pytest.fixture
def delivery(spark, tmp_path):
    invalid_rows = [{"store_id": "S9"}, {"region": None}, {"customer_name": "x" * 101}]
    raw_df = raw_sales(
        spark, {"order_date": "2024-02-01"}, {"order_date": "2024-01-31"}, *invalid_rows
    )
    stores_df = table(spark, STORES.schema, [{}])
    return store(raw_df, str(tmp_path), "raw"), store(
        stores_df, str(tmp_path), "store master"
    )


def test_rebuild_uses_earliest_order_date_and_quarantines_invalid_rows(
    spark, delivery, tmp_path
):
    wh = rebuild_warehouse(*delivery, f"{tmp_path}/wh")
    assert collect_rows(monthly_control_totals(wh)) == JANUARY_TOTALS
    assert spark.table("vw_sales_full").count() == 2
    rejected_df = spark.read.parquet(f"{tmp_path}/wh/v00000001/rejected_rows.parquet")
    reasons = [
        ("store_id: unlisted",),
        ("region: required",),
        ("customer_name: length",),
    ]
    assert_rows(rejected_df.select("reason"), reasons)


def test_rebuild_computes_orders_only_once(spark, delivery, tmp_path):
    with scans_run(spark) as scans:
        wh = rebuild_warehouse(*delivery, f"{tmp_path}/wh")
    cleaned_sales_scans = [
        scan for scan in scans if "flat_sales" in scan and "IsNull(reason)" in scan
    ]
    assert (
        sum("order_id" in scan and "order_date" in scan for scan in cleaned_sales_scans)
        == 1
    )
    assert collect_rows(wh.sales, "sale_month") == [(day("2024-01-01"),)] * 2


def test_control_totals_on_stored_warehouse_skip_orders_scan(spark, tmp_path):
    lines = [{"order_id": order_id} for order_id in ("O1", "O1", "O2", "MISSING", None)]
    orders = [{}, {"order_id": "O2", "order_date": "2024-03-31"}, {"order_id": "EMPTY"}]
    in_memory_wh = warehouse(spark, *lines, orders=orders)
    stored_wh = write_warehouse(in_memory_wh, str(tmp_path))
    expected = [*JANUARY_TOTALS, (day("2024-03-01"), 1, 1, 1, 100, 32)]
    with scans_run(spark) as scans:
        assert collect_rows(monthly_control_totals(stored_wh)) == expected
    assert len(scans) == 1
    assert collect_rows(monthly_control_totals(in_memory_wh)) == expected
    filtered_wh = stored_wh.replace(orders=stored_wh.orders.filter("order_id = 'O1'"))
    assert collect_rows(monthly_control_totals(filtered_wh)) == JANUARY_TOTALS


def test_interrupted_rebuild_resumes_without_rerunning_cleaning(
    spark, delivery, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "_stages/model"), pytest.raises(Stop):
        rebuild_warehouse(*delivery, f"{tmp_path}/wh")
    with pytest.raises(FileNotFoundError):
        list_stored_tables(spark, f"{tmp_path}/wh")

    monkeypatch.delattr(Cleaning, "of")
    wh = rebuild_warehouse(*delivery, f"{tmp_path}/wh")
    assert collect_rows(monthly_control_totals(wh)) == JANUARY_TOTALS


def test_interrupted_rebuild_restarts_when_input_changes(
    spark, delivery, tmp_path, monkeypatch
):
    with stopping_at(monkeypatch, "_stages/model"), pytest.raises(Stop):
        rebuild_warehouse(*delivery, f"{tmp_path}/wh")
    raw_df = store(raw_sales(spark, {"order_id": "O7"}), str(tmp_path), "raw")
    wh = rebuild_warehouse(raw_df, delivery[1], f"{tmp_path}/wh")
    assert collect_rows(wh.orders, "order_id") == [("O7",)]
