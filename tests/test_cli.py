"""End-to-end tests that chain jobs through the CLI, as an operator would run them."""

from __future__ import annotations

import logging

import pytest

from tests.builders import raw_sales, warehouse
from tests.comparing import collect_rows
from tillhouse.cli import main
from tillhouse.sources.csv_files import write_csv
from tillhouse.sources.tables import write_warehouse


@pytest.fixture
def run(spark, tmp_path):
    """Provide a CLI runner that expands ``~`` to a temporary directory and returns the result rows."""

    def run_command(*args: str) -> list[tuple]:
        main([arg.replace("~", str(tmp_path)) for arg in (*args, "--save", "~")])
        return collect_rows(spark.read.csv(f"{tmp_path}/result.csv", header=True))

    return run_command


def test_load_and_rebuild_produce_same_kpis_from_raw_csv(spark, tmp_path, run):
    second_order = {
        "order_id": "O2",
        "quantity": "3 units",
        "customer_name": 'Lee, "Ann"',
    }
    write_csv(
        raw_sales(spark, {}, {}, second_order, {"order_date": "never"}),
        str(tmp_path),
        "raw",
    )
    (tmp_path / "stores.csv").write_text(
        "Store_ID,Store_Name,Region\nS1,Corner,North\n"
    )
    expected_kpis = [("400.00", "128.00", "2", "200.00")]

    run("clean", "~/raw.csv", "~/clean")
    run("normalize", "~/clean/cleaned_sales.csv", "~/stores.csv", "~/load")
    run("load", "~/load", "~/loaded", "--strict")
    assert run("query", "overall-kpis", "~/loaded") == expected_kpis

    run("rebuild", "~/raw.csv", "~/stores.csv", "~/rebuilt")
    run("merge-sales", "~/clean/cleaned_sales.csv", "~/rebuilt")
    assert run("query", "overall-kpis", "~/rebuilt") == expected_kpis
    sql = "SELECT quantity FROM vw_sales_full WHERE order_id = :id"
    assert run("sql", "~/rebuilt", sql, "--bind", "id=O2") == [("3",)]


def test_dashboard_exports_forecast_or_warns_when_missing(spark, tmp_path, run, caplog):
    write_warehouse(warehouse(spark, {}), f"{tmp_path}/wh")
    (tmp_path / "forecast.csv").write_text("Date,Revenue\n2026-01-01,5.5\n")
    run("dashboard", "~/wh", "~/forecast.csv", "~/panels")
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/panels/forecast.parquet"), "revenue"
    ) == [(5.5,)]

    with caplog.at_level(logging.WARNING):
        feed_rows = run("dashboard", "~/wh", "~/nowhere.csv", "~/panels")
    assert ("kpi", "revenue", None, "100.00") in feed_rows
    assert "No forecast is stored" in caplog.text
    assert spark.read.parquet(f"{tmp_path}/panels/forecast.parquet").isEmpty()


def test_reports_apply_filters_only_when_specified(spark, tmp_path, run):
    lines = [
        {"customer_id": f"C{n}", "product_id": f"P{n}", "product_name": f"Tea {n}"}
        for n in range(60)
    ]
    lines[0] |= {"region": "South", "category": "Toys", "customer_name": "Bob"}
    write_warehouse(warehouse(spark, *lines, inventory=[{}]), f"{tmp_path}/wh")
    expected_counts = {
        "search-sales": 50,
        "list-products": 60,
        "list-customers": 60,
        "inventory-status": 1,
        "product-leaderboard": 10,
        "sliced-revenue-breakdown": 15,
    }
    results = {name: run("query", name, "~/wh") for name in expected_counts}
    assert {name: len(rows) for name, rows in results.items()} == expected_counts
    assert results["search-sales"][0][0] == "O1"
    assert run("query", "executive-overview", "~/wh")[0][:2] == (
        "2024-01-01",
        "6000.00",
    )

    options = (
        "--start 2024-01-01 --regions South --stores Corner --categories Toys".split()
    )
    scorecard = run(
        "query", "customer-scorecard", "~/wh", *options, "--customer-search", "bo"
    )
    assert scorecard == [("Bob", "100.00", "1", "Bronze")]


def test_invalid_argument_exits_with_message_instead_of_traceback(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("query", "product-leaderboard", "~", "--limit", "0")
    assert exc_info.value.code == 1
    assert "limit must be from 1 to 100" in capsys.readouterr().err
