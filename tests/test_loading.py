"""Tests for validation and bulk loading. The invalid records are synthetic."""

from __future__ import annotations

import pytest

from tests.builders import day, load_lines, settings
from tests.comparing import assert_rows, collect_rows
from tillhouse.plans.load import load_csv_folder, load_warehouse
from tillhouse.schemas import SALES, TABLES
from tillhouse.sources.tables import open_warehouse

VALID_LINES = {
    "customers": ['C1,"Lee, ""Ann""",,,North'],
    "stores": ["S1,Corner,North"],
    "products": ["P1,Tea,Pantry,Teas,1.005,0,"],
    "orders": ["O1,2024-02-29,C1,S1,"],
    "sales": ["O1,P1,2,,3,1,2"],
    "inventory": ["P1,S1,0,-5"],
}

DIRTY_LINES = {
    "customers": [
        "C1,,,,North",
        "C1,Ann,,,North",
        '"C1",Bob,,,North',
        f"C2,{'😀' * 101},,,North",
    ],
    "stores": ["S1,Corner,North", "", "S2,Depot"],
    "products": [
        "P1," + "😀" * 150 + ",Pantry,Teas,1,1,",
        "P2,Tea,Pantry,Teas,-1,1e2,",
    ],
    "orders": ["O1,2024-01-05,C1,S1,", "O2,2024-01-05,C2,S1,", "O2,2024-01-05,C1,S1,"],
    "sales": [
        "O1,P1,1,1.004,1,1,0",
        "O2,P1,1,0,1,1,0",
        "O1,P1,0,1.005,1,1,0",
        "O1,P1,5,0,1,1,0",
    ],
    "inventory": ["P1,S1,1,50", "P1,S1,2,50", "P2,S1,1,50", ",S1,1,50", ",S1,1,50"],
    "notes": ["not a load file"],
}


def test_rejections_cascade_and_row_counts_reconcile(spark, tmp_path):
    assert_rows(
        load_warehouse(load_lines(spark, **DIRTY_LINES), str(tmp_path)),
        [
            ("customers", 4, 2, 1, 0, 1),
            ("stores", 3, 2, 0, 0, 1),
            ("products", 2, 1, 0, 0, 1),
            ("orders", 3, 0, 1, 1, 1),
            ("sales", 4, 1, 0, 1, 2),
            ("inventory", 5, 2, 1, 1, 1),
        ],
    )
    wh = open_warehouse(spark, str(tmp_path))
    assert collect_rows(wh.customers, "customer_name") == [("Ann",)]
    assert_rows(wh.sales.select("sale_id", "quantity"), [(1, 1), (2, 5)])
    rejected_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/rejected_lines.parquet")
    )
    assert len(rejected_rows) == 14
    assert ("sales", 140, "orphan", "order_id", "O2,P1,1,0,1,1,0") in rejected_rows
    assert (
        "sales",
        150,
        "invalid",
        "quantity: range",
        "O1,P1,0,1.005,1,1,0",
    ) in rejected_rows


def test_load_accepts_reordered_columns_and_applies_defaults(spark, tmp_path):
    csv_by_table = {
        "customers": "Customer_ID,Customer_Name,Region\r\nC1,Ann,North\r\n",
        "stores": "region,store_id,store_name\nNorth,S1,Corner\n",
        "products": (
            "product_id,product_name,category,sub_category,unit_price,unit_cost\nP1,a,b,c,1,1"
        ),
        "orders": "order_id,order_date,customer_id,store_id\nO1,2024-01-05,C1,S1\n",
        "sales": (
            "order_id,product_id,quantity,sales_amount,cost_amount,profit_amount\n?\nO1,P1,1,3,1,2"
        ),
        "inventory": "product_id,store_id,stock_quantity\nP1,S1,7\n",
    }
    for name, text in csv_by_table.items():
        (tmp_path / f"{name}.csv").write_text(text, newline="")
    load_csv_folder(spark, str(tmp_path), f"{tmp_path}/wh")

    wh = open_warehouse(spark, f"{tmp_path}/wh")
    assert collect_rows(wh.lines, "store_name", "city", "discount") == [
        ("Corner", None, 0)
    ]
    assert collect_rows(wh.inventory, "reorder_level") == [(50,)]
    rejected_df = spark.read.parquet(f"{tmp_path}/wh/rejected_lines.parquet")
    assert collect_rows(rejected_df) == [("sales", 2, "invalid", "*: shape", "?")]
