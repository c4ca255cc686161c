"""Tests for BI measures, covering slicers, date gaps and leap days."""

from __future__ import annotations

import pytest

from tests.builders import day, warehouse
from tests.comparing import collect_rows
from tillhouse.analytics import measures, time_measures
from tillhouse.analytics.slicers import Slicers, slice_sales


def make_sales_warehouse(spark, sales_by_date: dict[str, int]):
    return warehouse(
        spark, *({"order_date": d, "sales_amount": x} for d, x in sales_by_date.items())
    )


@pytest.fixture
def leap_years(spark):
    sales_by_date = {
        "2023-02-28": 1,
        "2024-02-28": 10,
        "2024-02-29": 100,
        "2025-03-01": 1000,
    }
    return make_sales_warehouse(spark, sales_by_date)


def test_order_count_is_non_additive_across_categories(spark):
    wh = warehouse(
        spark, {}, {"order_id": "O1", "product_id": "P2", "category": "Toys"}, {}
    )
    order_counts = {
        row[:3]: row.total_orders for row in measures.measure_cube(wh).collect()
    }
    assert [
        order_counts[None, None, category] for category in ("Pantry", "Toys", None)
    ] == [2, 1, 2]
    assert collect_rows(measures.evaluate_measures(wh)) == [
        (300, 96, 2, 3, 150.0, 0.32)
    ]
    with pytest.raises(ValueError, match="unknown measures"):
        measures.evaluate_measures(wh, measures=["footfall"])


@pytest.mark.parametrize(
    "slicers",
    [
        Slicers(start="2024-02-01"),
        Slicers(regions=["South", "West"]),
        Slicers(stores=["Depot"]),
        Slicers(categories=["Toys"]),
        Slicers(customer_search="É%"),
    ],
)
def test_each_slicer_filters_independently(spark, slicers):
    matching_sale = {
        "order_date": "2024-02-01",
        **{"customer_id": "C2", "customer_name": "René% ", "region": "South"},
        **{
            "store_id": "S2",
            "store_name": "Depot",
            "product_id": "P2",
            "category": "Toys",
        },
    }
    wh = warehouse(spark, {"customer_name": "Renée"}, matching_sale)
    assert collect_rows(slice_sales(wh, slicers).lines, "order_id") == [("O2",)]


def test_top_n_shares_are_relative_to_total_revenue(spark):
    jam_sale = {"product_id": "P2", "product_name": "Jam", "sales_amount": 300}
    wh = warehouse(spark, {"state": None}, jam_sale)
    breakdown = collect_rows(
        measures.revenue_breakdown(wh, {"product_name": 1, "state": None})
    )
    assert breakdown == [("product_name", "Jam", 300, 0.75), ("state", None, 400, 1.0)]


@pytest.mark.parametrize(
    ("start", "end", "grain", "last_year"),
    [
        ("2024-02-28", "2024-02-29", "day", [1, 1]),
        ("2025-02-28", "2025-03-01", "day", [10, None]),
        ("2024-02-01", "2024-02-29", "month", [1]),
        ("2025-02-01", "2025-02-28", "month", [110]),
        ("2025-02-02", "2025-03-31", "month", [10, None]),
        ("2025-01-01", "2025-04-01", "quarter", [110, None]),
        ("2023-01-01", "2026-12-31", "year", [None, 1, 110, 1000]),
    ],
)
def test_prior_year_includes_leap_day_only_for_full_february(
    leap_years, start, end, grain, last_year
):
    periods_df = time_measures.revenue_last_year(leap_years, start, end, grain).orderBy(
        grain
    )
    assert [row.revenue_last_year for row in periods_df.collect()] == last_year


def test_overview_includes_empty_months_and_prior_year_outside_date_filter(leap_years):
    overview_df = time_measures.executive_overview(
        leap_years, Slicers("2025-01-10", "2025-03-01")
    )
    assert collect_rows(overview_df) == [
        (day("2025-01-01"), None, None, None, None, None, None),
        (day("2025-02-01"), None, None, None, None, 110, -1.0),
        (day("2025-03-01"), 1000, 32, 1, 1000.0, None, None),
    ]


def test_overview_defaults_to_full_order_date_range(spark):
    wh = make_sales_warehouse(spark, {"2024-11-30": 1, "2025-01-01": 2})
    assert collect_rows(time_measures.executive_overview(wh), "revenue") == [
        (1,),
        (None,),
        (2,),
    ]
    assert time_measures.executive_overview(warehouse(spark)).isEmpty()


def test_yoy_excludes_sales_before_calendar_start_but_keeps_their_series(spark):
    wh = make_sales_warehouse(spark, {"2022-12-31": 5})
    date_range = ("2023-12-31", "2023-12-31")
    yoy_df = time_measures.revenue_growth_yoy(
        wh, *date_range, "day", ["category"], since="2023-01-01"
    )
    assert collect_rows(yoy_df) == [("Pantry", day("2023-12-31"), None, None, None)]


def test_month_to_date_carries_over_gaps_and_resets_monthly(spark):
    wh = make_sales_warehouse(
        spark, {"2024-01-02": 5, "2024-01-31": 7, "2024-02-02": 1}
    )
    mtd_df = time_measures.revenue_month_to_date(
        wh, "2024-01-30", "2024-02-03"
    ).orderBy("day")
    assert [row.revenue_mtd for row in mtd_df.collect()] == [5, 12, None, 1, 1]


def test_rolling_average_skips_days_without_sales_and_aligns_to_month_ends(spark):
    wh = make_sales_warehouse(
        spark,
        {"2024-01-30": 100, "2024-01-31": 200, "2024-03-10": 600, "2024-04-30": 0},
    )
    averages_df = time_measures.rolling_3m_daily_average(wh, "2024-01-01", "2024-08-01")
    by_day = {f"{row.day:%m-%d}": row[1:] for row in averages_df.collect()}
    assert [by_day[d] for d in ("01-29", "04-29", "04-30", "07-29", "07-30")] == [
        (0, None),
        (3, 300.0),
        (2, 300.0),
        (1, 0.0),
        (0, None),
    ]
    march_df = time_measures.rolling_3m_daily_average(
        wh, "2024-03-01", "2024-03-31", "month"
    )
    assert collect_rows(march_df) == [(day("2024-03-01"), 3, 300.0)]
