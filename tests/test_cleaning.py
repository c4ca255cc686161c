"""Tests for sales cleaning, with synthetic dirty data and hand-computed expected values."""

from __future__ import annotations

import pytest

from tests.builders import raw_sales
from tests.comparing import assert_rows, collect_rows, scans_run
from tillhouse.operators.cleaning import (
    Cleaning,
    clean_sales,
    clean_sales_basic,
    quality_report,
)
from tillhouse.plans.clean import clean_extract
from tillhouse.schemas import CLEAN_SALES_SCHEMA
from tillhouse.sources.csv_files import read_clean_sales, write_csv

COLUMNS = (
    "order_id",
    "order_date",
    "state",
    "city",
    "quantity",
    "discount",
    "sales_amount",
)
EXTRACT = [
    ("O1", "2024-01-05", "East1", "Alpha", "1", 0.0, 100),
    ("O2", "2024-01-06", "East1", "Beta", "2 units", 0.1, 180),
    ("O2", "2024-01-06", "East1", "Beta", "-2", 0.1, 180),
    ("O3", "2024-1-7", "East1", None, "1", None, 100),
    ("O4", "2025-02-30", "East1", "Beta", "1", 0.0, 100),
    ("O5", "2024-03-01", "East2", "", "abc", 0.2, 80),
    ("O6", "2024-03-02", "East3", "Gamma", "50", 0.0, 5000),
]


@pytest.fixture
def raw(spark):
    return raw_sales(spark, *(dict(zip(COLUMNS, row)) for row in EXTRACT))


def test_clean_sales_applies_every_step(raw):
    columns = (
        "order_id",
        "city",
        "quantity",
        "sales_amount",
        "cost_amount",
        "profit_amount",
    )
    assert_rows(
        clean_sales(raw).select(*columns, "margin_pct", "weekday_name"),
        [
            ("O1", "Alpha", 1.0, 100.0, 68.0, 32.0, 32.0, "Friday"),
            ("O2", "Beta", 2.0, 180.0, 136.0, 44.0, 24.44, "Saturday"),
            ("O3", "Alpha", 1.0, 100.0, 68.0, 32.0, 32.0, "Sunday"),
            ("O5", "Unknown", 1.5, 120.0, 102.0, 18.0, 15.0, "Friday"),
            ("O6", "Gamma", 50.0, 300.0, 3400.0, -3100.0, -1033.33, "Saturday"),
        ],
    )


def test_quality_report_metrics(raw):
    assert_rows(
        quality_report(raw),
        [
            ("rows_in", "*", 7),
            ("columns_in", "*", 21),
            ("negative_quantities", "*", 1),
            ("bad_dates", "*", 1),
            ("duplicates_removed", "*", 1),
            ("nulls_before_fill", "city", 2),
            ("nulls_before_fill", "quantity", 1),
            ("nulls_before_fill", "discount", 1),
            ("nulls_after_fill", "*", 0),
            ("outliers_capped", "*", 1),
            ("rows_out", "*", 5),
            ("columns_out", "*", 28),
        ],
    )


def test_basic_cleaning_does_not_impute_city_or_quantity(raw):
    columns = (
        "order_id",
        "city",
        "quantity",
        "sales_recalc",
        "sales_amount",
        "margin_pct",
    )
    assert_rows(
        clean_sales_basic(raw).filter("order_id > 'O2'").select(*columns),
        [
            ("O3", "Unknown", 1.0, 100.0, 100.0, 32.0),
            ("O5", "Unknown", None, None, None, None),
            ("O6", "Gamma", 50.0, 5000.0, 3312.5, -2.64),
        ],
    )


def test_keeps_rows_that_become_duplicates_only_after_cleaning(spark):
    raw_df = raw_sales(spark, {}, {"sales_amount": 10_000}, {"discount": None})
    cleaned_rows = collect_rows(clean_sales(raw_df))
    assert len(cleaned_rows) == 3 and len(set(cleaned_rows)) == 1


def test_missing_price_or_category_gives_null_uncapped_amount(spark):
    pipeline = Cleaning.of(raw_sales(spark, {}, {"unit_price": None}, {"category": ""}))
    amounts_df = pipeline.table().select("sales_amount", "cost_amount", "margin_pct")
    assert_rows(amounts_df, [(100.0, 68.0, 32.0), (None, None, 0.0), (None, 68.0, 0.0)])
    metrics = {row.step: row.value for row in pipeline.report().collect()}
    assert (metrics["outliers_capped"], metrics["nulls_after_fill"]) == (0, 2)


def test_negative_quantity_count_includes_dropped_rows_and_excludes_negative_zero(
    spark,
):
    null_date_row = {"quantity": "-1", "order_date": None}
    report_df = quality_report(
        raw_sales(spark, null_date_row, null_date_row, {"quantity": "-0"})
    )
    metrics = {row.step: row.value for row in report_df.collect()}
    assert (
        metrics.items()
        >= {"negative_quantities": 2, "bad_dates": 2, "rows_out": 1}.items()
    )


def test_quantity_stays_null_when_median_is_undefined(spark):
    pipeline = Cleaning.of(raw_sales(spark, {"quantity": "a few"}))
    assert collect_rows(pipeline.table(), "quantity", "sales_amount") == [(None, None)]
    assert ("nulls_after_fill", "*", 1) in collect_rows(pipeline.report())


def test_city_mode_imputation_ignores_missing_cities_and_states(spark):
    locations = [("East1", None)] * 2 + [
        ("East1", "Beta"),
        ("East2", None),
        (None, "Alpha"),
        ("", ""),
    ]
    rows = [
        dict(order_id=n, state=state, city=city)
        for n, (state, city) in enumerate(locations)
    ]
    cleaned_rows = (
        clean_sales(raw_sales(spark, *rows, *rows)).orderBy("order_id").collect()
    )
    assert [row.city for row in cleaned_rows] == ["Beta"] * 3 + [
        "Unknown",
        "Alpha",
        "Unknown",
    ]


def test_capped_outlier_count_includes_rows_with_null_state_or_city(spark):
    inliers = [{"order_id": f"O{n}"} for n in range(12)]
    outliers = [
        {"quantity": "90", column: None} for column in ("state", "city", "order_id")
    ]
    report_rows = collect_rows(
        quality_report(raw_sales(spark, *inliers, *outliers, *outliers))
    )
    assert {("outliers_capped", "*", 3), ("rows_out", "*", 15)} <= set(report_rows)


@pytest.mark.parametrize("rows_in", [0, 2])
def test_quality_report_handles_extract_without_valid_dates(spark, rows_in):
    report_df = quality_report(raw_sales(spark, *[{"order_date": None}] * rows_in))
    assert [row.value for row in report_df.collect()] == [
        rows_in,
        21,
        0,
        rows_in,
        0,
        0,
        0,
        0,
        28,
    ]


def test_job_runs_no_extra_full_scans_for_report_or_corrupt_records(
    spark, raw, tmp_path
):
    with scans_run(spark) as scans:
        clean_extract(spark, write_csv(raw, str(tmp_path), "raw"), f"{tmp_path}/out")
    distinct_row_scans = [scan for scan in scans if "distinct-rows" in scan]
    # One scan each for the median, the quartiles, the city mode per state and the cleaned table.
    assert (
        sum("IsNotNull(broken_record)" not in scan for scan in distinct_row_scans) == 4
    )


def test_approximate_cleaning_uses_observed_values(raw):
    cleaned_df = Cleaning.of(raw, approximate=True).table()
    assert collect_rows(cleaned_df.filter("order_id = 'O5'"), "quantity") in (
        [(1.0,)],
        [(2.0,)],
    )


def test_job_rerun_overwrites_table_and_report(spark, raw, tmp_path):
    for extract_df, rows_out in ((raw, 5), (raw.limit(1), 1)):
        clean_extract(
            spark, write_csv(extract_df, str(tmp_path), "raw"), f"{tmp_path}/out"
        )
        assert (
            read_clean_sales(spark, f"{tmp_path}/out/cleaned_sales.csv").count()
            == rows_out
        )
        (report_file,) = (tmp_path / "out/quality_report.csv").glob("part-*")
        assert f"rows_out,*,{rows_out}" in report_file.read_text().splitlines()
    part_file = next((tmp_path / "out/cleaned_sales.csv").glob("part-*"))
    assert part_file.read_text().splitlines()[0] == ",".join(CLEAN_SALES_SCHEMA.names)
