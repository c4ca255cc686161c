"""Check each simple report against hand-calculated results for five synthetic sales lines.

The data covers ties, a customer with a null city, null and unknown payment methods, a store with
zero revenue, and duplicate customer, store and product names.
"""

from __future__ import annotations

from decimal import Decimal
from functools import partial

import pytest

from tests.builders import day, flat_sales, warehouse
from tests.comparing import assert_rows
from tillhouse.analytics import (
    categories,
    customers,
    dashboard,
    exploration,
    inventory,
    measures,
    products,
    reports,
    sales,
    stores,
    trends,
)

ORDERS = {
    "O1": (
        "2024-01-05",
        "C1",
        "Ann",
        "Alpha",
        "East1",
        "North",
        "S1",
        "Corner",
        "Cash",
    ),
    "O2": ("2024-01-06", "C2", "Ann", None, None, "South", "S2", "Corner", None),
    "O3": (
        "2024-10-07",
        "C1",
        "Ann",
        "Alpha",
        "East1",
        "North",
        "S1",
        "Corner",
        "Unknown",
    ),
    "O4": ("2025-01-05", "C3", "Bob", "Beta", "East1", "North", "S3", "Depot", "Cash"),
}
SALES = [
    ("O1", "P1", "Tea", "Pantry", "Teas", 1, 100, 30),
    ("O1", "P2", "Ball", "Toys", "Games", 2, 50, 5),
    ("O2", "P3", "Tea", "Pantry", "Herbs", 3, 200, 20),
    ("O3", "P4", "Tea", "Toys", "Games", 4, 50, -10),
    ("O4", "P5", "Gift", "Promo", "Free", 5, 0, -7),
]
COLUMNS = (
    """order_id product_id product_name category sub_category quantity sales_amount
    profit_amount order_date customer_id customer_name city state region store_id store_name
    payment_method""".split()
)
LINES = [dict(zip(COLUMNS, sale + ORDERS[sale[0]])) for sale in SALES]

ONE_SIXTH_PCT = Decimal("16.67")

EXPECTED_ORDERED = {
    partial(products.top_products, n=2): [("Tea", "Pantry", 300), ("Ball", "Toys", 50)],
    partial(products.bottom_products, n=2): [
        ("Gift", "Promo", 0, 5),
        ("Ball", "Toys", 50, 2),
    ],
    partial(reports.product_leaderboard, limit=2): [
        ("Tea", "Pantry", 300, 4),
        ("Ball", "Toys", 50, 2),
    ],
    categories.category_performance: [
        ("Pantry", 300, 50, ONE_SIXTH_PCT, 25, 75),
        ("Toys", 100, -5, -5, -2.5, 25),
        ("Promo", 0, -7, None, -7, 0),
    ],
    categories.category_profitability: [
        ("Pantry", 50, 25, ONE_SIXTH_PCT),
        ("Toys", -5, -2.5, -5),
        ("Promo", -7, -7, None),
    ],
    categories.category_revenue_share: [
        ("Pantry", 300, 75),
        ("Toys", 100, 25),
        ("Promo", 0, 0),
    ],
    categories.subcategory_revenue: [
        ("Pantry", "Herbs", 200),
        ("Pantry", "Teas", 100),
        ("Promo", "Free", 0),
        ("Toys", "Games", 100),
    ],
    sales.region_revenue: [("North", 200, 3), ("South", 200, 1)],
    sales.state_revenue: [("East1", 200), (None, 200)],
    partial(sales.top_cities, n=2): [("Alpha", 200), (None, 200)],
    sales.payment_method_revenue: [
        (None, 200, 1),
        ("Cash", 150, 2),
        ("Unknown", 50, 1),
    ],
    trends.monthly_revenue: [
        (2024, 1, "Jan", 350),
        (2024, 10, "Oct", 50),
        (2025, 1, "Jan", 0),
    ],
    trends.quarterly_revenue: [(2024, 1, 350), (2024, 4, 50), (2025, 1, 0)],
    trends.yearly_revenue: [(2024, 400), (2025, 0)],
    trends.day_of_week_revenue: [
        ("Saturday", 200),
        ("Friday", 150),
        ("Monday", 50),
        ("Sunday", 0),
    ],
    partial(customers.top_customers, n=2): [
        ("C1", "Ann", 200, 2),
        ("C2", "Ann", 200, 1),
    ],
    partial(reports.customer_leaderboard, limit=1): [("C1", "Ann", "North", 200, 2)],
    partial(customers.top_customers_by_order_value, n=2): [
        ("C2", "Ann", 200),
        ("C1", "Ann", 100),
    ],
    partial(customers.customer_tiers, thresholds={"Gold": 201, "Silver": 200}): [
        ("C1", "Ann", 200, 2, day("2024-10-07"), "Silver"),
        ("C2", "Ann", 200, 1, day("2024-01-06"), "Silver"),
        ("C3", "Bob", 0, 1, day("2025-01-05"), "Bronze"),
    ],
    customers.customer_scorecard: [("Ann", 400, 3, "Bronze"), ("Bob", 0, 1, "Bronze")],
    stores.lowest_margin_stores: [
        ("S2", "Corner", 200, 20, 10),
        ("S1", "Corner", 200, 25, 12.5),
        ("S3", "Depot", 0, -7, None),
    ],
    stores.store_category_revenue: [
        ("Corner", "Pantry", 300),
        ("Corner", "Toys", 100),
        ("Depot", "Promo", 0),
    ],
}

EXPECTED_UNORDERED = {
    trends.weekend_vs_weekday: [("Weekday", 200, 2), ("Weekend", 200, 2)],
    trends.festive_season_revenue: [("Festive (Oct-Dec)", 50), ("Rest of Year", 350)],
    customers.customer_order_span: [
        ("C1", "Ann", day("2024-01-05"), day("2024-10-07")),
        ("C2", "Ann", day("2024-01-06"), day("2024-01-06")),
        ("C3", "Bob", day("2025-01-05"), day("2025-01-05")),
    ],
    partial(reports.list_products, category="Promo"): [
        ("P5", "Gift", "Promo", "Free", 100, 68, "Leaf Ltd")
    ],
    partial(reports.list_products, category="promo"): [],
    partial(reports.list_customers, region="South"): [
        ("C2", "Ann", None, None, "South")
    ],
    dashboard.overall_margin: [(9.5,)],
    partial(dashboard.top_product_category_mix, n=2): [("Pantry", 300), ("Toys", 50)],
    partial(measures.revenue_tier, by=["store_name"], thresholds={"Gold": 400}): [
        ("Corner", 400, "Gold"),
        ("Depot", 0, "Bronze"),
    ],
    categories.category_hierarchy_revenue: [
        ("category", "Pantry", None, 300),
        ("category", "Promo", None, 0),
        ("category", "Toys", None, 100),
        ("sub_category", "Pantry", "Herbs", 200),
        ("sub_category", "Pantry", "Teas", 100),
        ("sub_category", "Promo", "Free", 0),
        ("sub_category", "Toys", "Games", 100),
    ],
    stores.store_month_matrix: [
        ("Corner", 350, *[None] * 8, 50, None, None),
        ("Depot", 0, *[None] * 11),
    ],
}

EXPECTED_CHARTS = {
    exploration.eda_overview: [(5, day("2024-01-05"), day("2025-01-05"), 400, 38, 4)],
    exploration.eda_monthly_trend: [("2024-01", 350), ("2024-10", 50), ("2025-01", 0)],
    exploration.eda_region_revenue: [("North", 200), ("South", 200)],
    exploration.eda_store_revenue: [("Corner", 400), ("Depot", 0)],
    partial(exploration.eda_bottom_products, n=2): [("Gift", 0), ("Ball", 50)],
}


def name_of(report) -> str:
    return getattr(report, "func", report).__name__


@pytest.fixture(scope="module")
def wh(spark):
    return warehouse(spark, *LINES)


@pytest.mark.parametrize("report", EXPECTED_ORDERED | EXPECTED_UNORDERED, ids=name_of)
def test_report(wh, report):
    assert_rows(
        report(wh),
        (EXPECTED_ORDERED | EXPECTED_UNORDERED)[report],
        ordered=report in EXPECTED_ORDERED,
    )


@pytest.mark.parametrize("chart", EXPECTED_CHARTS, ids=name_of)
def test_chart(spark, chart):
    assert_rows(chart(flat_sales(spark, *LINES)), EXPECTED_CHARTS[chart], ordered=True)


def test_weekend_chart_handles_weekend_only_sales(spark):
    assert_rows(
        exploration.eda_weekend_revenue(flat_sales(spark, LINES[2])), [("Weekend", 200)]
    )


def test_margins_are_averaged_unweighted_in_right_closed_bands(spark):
    margins = [(0, 30), (0.05, 10), (0.1, 20), (0.21, -4), (1.5, 99)]
    df = flat_sales(
        spark, *({"discount": discount, "margin_pct": pct} for discount, pct in margins)
    )
    bands = {
        row[0]: row[-1] for row in exploration.margin_by_discount_band(df).collect()
    }
    assert bands == {"No Discount": 30, "1-10%": 15, "20%+": -4}


def test_same_name_products_are_reordered_separately_only_below_reorder_level(spark):
    stock = [("P1", "S1", 0), ("P1", "S2", 100), ("P2", "S1", 49), ("P3", "S1", 1)]
    inventory_rows = [
        dict(zip(["product_id", "store_id", "stock_quantity"], row)) for row in stock
    ]
    reorder_df = inventory.products_to_reorder(
        warehouse(spark, inventory=inventory_rows)
    )
    assert_rows(reorder_df, [("P2", "Tea", 49, 50), ("P3", "Tea", 1, 50)])
