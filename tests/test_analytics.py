"""Edge-case tests for analytics queries and reports, with hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from tests.builders import day, flat_sales, warehouse
from tests.comparing import assert_rows, collect_rows
from tillhouse.analytics import (
    customers,
    dashboard,
    exploration,
    inventory,
    products,
    reports,
    sales,
    stores,
    trends,
)


def make_product_line(name: str, **overrides) -> dict:
    return {"product_id": name, "product_name": name, **overrides}


def test_rollups_exclude_orphaned_line_items_at_every_grain(spark):
    orphaned_lines = [{"product_id": "P9"}, {"customer_id": "C9"}, {"store_id": "S9"}]
    rows = [{}, {"order_id": "O1"}, {"order_id": "LOST"}, *orphaned_lines]
    wh = warehouse(spark, *rows, customers=[{}], stores=[{}], products=[{}])
    wh = wh.replace(orders=wh.orders.filter("order_id <> 'LOST'"))
    order_category_df = wh.by_order_and("category")
    for rollup_df in (
        wh.by_order,
        order_category_df,
        wh.by_day,
        wh.by_customer,
        wh.by_product,
    ):
        assert collect_rows(rollup_df, "sales_amount", "quantity") == [(200, 2)]
    assert collect_rows(sales.overall_kpis(wh)) == [(200, 64, 1, 200)]
    assert collect_rows(stores.store_performance(wh), "revenue") == [(400,)]
    assert collect_rows(dashboard.dashboard_kpis(wh), "total_revenue") == [(600,)]


def test_empty_sales_return_zeros_on_dashboard_and_null_overall_kpis(spark):
    assert collect_rows(dashboard.dashboard_kpis(warehouse(spark))) == [(0,) * 6]
    assert collect_rows(sales.overall_kpis(warehouse(spark))) == [(None, None, 0, None)]


def test_dashboard_rounds_half_even_and_overall_kpis_round_half_up(spark):
    wh = warehouse(spark, {"sales_amount": 0.02}, {"sales_amount": 0.03})
    assert dashboard.dashboard_kpis(wh).first().average_order_value == Decimal("0.02")
    assert sales.overall_kpis(wh).first().avg_order_value == Decimal("0.03")


def test_month_without_sales_is_omitted_from_trends_and_zero_filled_on_dashboard(spark):
    wh = warehouse(
        spark, {"sales_amount": 380}, {"sales_amount": 420, "order_date": "2024-03-31"}
    )
    assert collect_rows(trends.monthly_revenue_trend(wh)) == [
        (2024, 1, "Jan", 380, None, None, 380, 380),
        (2024, 3, "Mar", 420, 380, Decimal("10.53"), 400, 800),
    ]
    months = collect_rows(dashboard.monthly_sales_and_profit(wh), "month", "revenue")
    assert months == [("2024-01", 380), ("2024-02", 0), ("2024-03", 420)]


def test_ranking_uses_customer_region_and_peer_average_uses_store_region(spark):
    wh = warehouse(
        spark,
        {"sales_amount": 100},
        {"sales_amount": 50, "customer_id": "C2", "region": "South"},
        {"sales_amount": 300, "store_id": "S2"},
    )
    assert collect_rows(stores.store_ranking(wh).drop("store_name")) == [
        ("S2", "North", 300, 1, 400),
        ("S1", "North", 100, 2, 400),
        ("S1", "South", 50, 3, 50),
    ]
    peers_df = stores.store_vs_peer_average(wh).select(
        "peer_avg_revenue", "revenue_vs_peers"
    )
    assert collect_rows(peers_df) == [(225, 75), (225, -75)]


def test_ties_share_rank_and_name_filter_preserves_ranks(spark):
    amounts = dict(zip("abcdefg", (9, 8, 7, 6, 5, 5, 4)))
    wh = warehouse(
        spark, *(make_product_line(name, sales_amount=x) for name, x in amounts.items())
    )
    top_ranks = collect_rows(products.top_products_per_category(wh), "rank_in_category")
    assert top_ranks == [(1,), (2,), (3,), (4,), (5,), (5,)]
    assert collect_rows(products.product_rank(wh, names=["g"])) == [("g", 4, 7)]
    assert collect_rows(products.product_rank(wh, ["region"], ["f"])) == [
        ("North", "f", 5, 5)
    ]


def test_thresholds_are_exclusive_and_use_unrounded_values(spark):
    wh = warehouse(
        spark,
        make_product_line("on it", sales_amount=0.3, profit_amount=0.03, discount=0.15),
        make_product_line(
            "just over", sales_amount=1000, profit_amount=99.99, discount=0.16
        ),
        make_product_line("free", sales_amount=0, profit_amount=-5, discount=1),
        make_product_line("unstated", discount=None),
    )
    assert collect_rows(products.low_margin_products(wh)) == [
        ("just over", "Pantry", 10)
    ]
    assert collect_rows(products.discontinuation_candidates(wh, n=3)) == []
    leakage_rows = collect_rows(products.margin_leakage_products(wh))
    assert leakage_rows == [("just over", 16, 10), ("free", 100, None)]


def test_null_discount_falls_in_highest_band(spark):
    wh = warehouse(spark, *({"discount": x} for x in (0, 0.1, 0.2, 0.21, None)))
    bands = collect_rows(sales.discount_band_impact(wh), "discount_band", "line_items")
    assert bands == [("1-10%", 1), ("11-20%", 1), ("20%+", 2), ("No Discount", 1)]


def test_churn_cutoff_is_relative_to_latest_sale_and_clamped_to_month_end(spark):
    last_order_dates = {"C1": "2025-02-27", "C2": "2025-02-28", "C3": "2025-08-31"}
    wh = warehouse(
        spark,
        *({"customer_id": c, "order_date": d} for c, d in last_order_dates.items()),
    )
    assert collect_rows(customers.churn_risk_customers(wh), "customer_id") == [("C1",)]


@pytest.mark.parametrize(
    ("cents", "above"), [((1, 2, 3), 1), ((1, 2, 2), 2), ((2, 2, 3), 1)]
)
def test_above_average_is_strict_and_unrounded(spark, cents, above):
    lines = [
        {"customer_id": f"C{n}", "sales_amount": x / 100} for n, x in enumerate(cents)
    ]
    assert customers.above_average_customers(warehouse(spark, *lines)).count() == above


def test_customer_can_be_new_and_returning_in_same_month(spark):
    same_day_orders = [{"customer_id": "C2"}] * 2
    wh = warehouse(spark, {}, {"order_date": "2024-01-20"}, *same_day_orders)
    assert collect_rows(customers.new_vs_returning_customers(wh)) == [
        (day("2024-01-01"), 2, 1)
    ]


def test_reorders_are_per_store_and_low_stock_flag_aggregates_all_stores(spark):
    inventory_rows = [
        {"store_id": f"S{x}", "stock_quantity": x} for x in (0, 49, 50, 400)
    ]
    wh = warehouse(spark, inventory=inventory_rows)
    assert collect_rows(inventory.reorder_list(wh), "stock_quantity") == [(0,), (49,)]
    assert collect_rows(inventory.out_of_stock(wh)) == [("Tea", "Corner")]
    assert collect_rows(inventory.low_stock_flag(wh)) == [("P1", 499, 200, "OK")]
    row_counts = [
        inventory.inventory_status(wh, store).count()
        for store in (None, "", "S0", "s0")
    ]
    assert row_counts == [4, 4, 1, 0]


def test_fast_movers_include_cutoff_date_and_group_by_product_name(spark):
    wh = warehouse(
        spark,
        {"product_id": "P1", "order_date": "2025-05-31", "quantity": 2},
        {"product_id": "P2", "order_date": "2025-02-28", "quantity": 2},
        {"product_id": "P2", "order_date": "2025-02-27", "quantity": 9},
        make_product_line("Jam", order_date="2025-04-01"),
        inventory=[{"product_id": "P1"}, {"product_id": "P2"}],
    )
    assert collect_rows(inventory.fast_movers_vs_stock(wh)) == [
        ("Tea", 2, 200),
        ("Jam", 1, 0),
    ]


def test_pages_are_disjoint_and_complete(spark):
    lines = [
        {"quantity": n, "order_date": f"2024-01-0{1 + n // 5}"} for n in range(1, 8)
    ]
    wh = warehouse(spark, *lines)
    pages = [
        [
            row.quantity
            for row in reports.search_sales(wh, "", page=page, page_size=3).collect()
        ]
        for page in (1, 2, 3, 4)
    ]
    assert pages == [[5, 6, 7], [1, 2, 3], [4], []]
    single_day_df = reports.search_sales(
        wh, start_date="2024-01-02", end_date=day("2024-01-02")
    )
    assert single_day_df.count() == 3


@pytest.mark.parametrize(
    ("report", "arguments"),
    [
        (reports.search_sales, {"page": 0}),
        (reports.search_sales, {"page_size": 0}),
        (reports.search_sales, {"page_size": 501}),
        (reports.search_sales, {"start_date": "yesterday"}),
        (reports.product_leaderboard, {"limit": 101}),
        (reports.customer_leaderboard, {"limit": 0}),
    ],
)
def test_invalid_arguments_raise_value_error(spark, report, arguments):
    with pytest.raises(ValueError):
        report(warehouse(spark), **arguments)


def test_charts_skip_empty_labels_but_always_show_twelve_months(spark):
    unlabelled_row = {"category": "", "order_date": "2024-03-01", "sales_amount": None}
    sales_df = flat_sales(spark, {}, {"order_date": "2023-01-01"}, unlabelled_row)
    assert collect_rows(exploration.eda_category_revenue(sales_df)) == [
        ("Pantry", 200.0)
    ]
    months = collect_rows(exploration.calendar_month_seasonality(sales_df))
    assert (
        months[:3] == [("Jan", 200.0), ("Feb", None), ("Mar", 0.0)]
        and len(months) == 12
    )


def test_floating_point_error_does_not_break_ties(spark):
    amounts = [("b", 0.1), ("b", 0.2), ("a", 0.3)]
    sales_df = flat_sales(
        spark, *(make_product_line(name, sales_amount=x) for name, x in amounts)
    )
    assert_rows(exploration.eda_top_products(sales_df, 1), [("a", 0.3)])
