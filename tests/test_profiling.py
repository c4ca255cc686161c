"""Tests for profiling edge cases and the accuracy of approximate statistics."""

from __future__ import annotations

import math

import pytest

from tests.builders import raw_sales, warehouse
from tests.comparing import assert_rows, connect, executed_plan, collect_rows
from tillhouse.analytics.measures import approx_distinct_orders
from tillhouse.operators import profiling
from tillhouse.operators.quantiles import QUARTILES
from tillhouse.queries import measures
from tillhouse.queries import profiling as queries
from tillhouse.queries.fragments import LINES_CTE, RAW_CTE


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def raw(data_dir):
    with connect(data_dir) as connection:
        return connection.sql(f"WITH {RAW_CTE} FROM raw").df()


def assert_near_quantile(estimate: float, values, fraction: float) -> None:
    sorted_values, n = sorted(values), len(values)
    low = math.floor((fraction - 0.001) * n)
    high = math.ceil((fraction + 0.001) * n) + 1
    assert sorted_values[max(low, 1) - 1] <= estimate <= sorted_values[min(high, n) - 1]


def assert_near_count(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(3, 0.05 * exact)


def test_empty_string_counts_as_null_but_whitespace_does_not(spark):
    df = raw_sales(spark, {"city": ""}, {"city": None}, {"city": " "})
    assert ("city", "string", 2, 3) in collect_rows(profiling.profile_nulls(df))
    assert collect_rows(profiling.count_duplicates(df)) == [(3, 2, 1)]
    assert ("city", 1, 1, None, None, None) in collect_rows(
        profiling.approx_profile(df)
    )


@pytest.mark.parametrize("approximate", [False, True])
def test_describe_numeric_handles_single_value_and_all_null_columns(spark, approximate):
    df = raw_sales(spark, {"discount": None})
    assert_rows(
        profiling.describe_numeric(df, ["unit_price", "discount"], approximate),
        [("unit_price", 1, 100.0, None, *[100.0] * 5), ("discount", 0, *[None] * 7)],
    )


def test_mean_and_stddev_are_stable_for_large_offsets_and_constant_values(spark):
    prices = [1e12 + step for step in (1, 1, 1, 2, 3, 3, 3)]
    df = raw_sales(spark, *({"unit_price": price, "discount": 0.1} for price in prices))
    stats_df = profiling.describe_numeric(df, ["unit_price", "discount"])
    assert sorted(collect_rows(stats_df, "mean", "stddev")) == [
        (0.1, 0.0),
        (1e12 + 2, 1.0),
    ]


@pytest.mark.parametrize("approximate", [False, True])
def test_describe_numeric_scans_table_once(spark, data_root, approximate):
    df = spark.read.parquet(f"{data_root}/sf0.001/raw_sales.parquet")
    stats_df = profiling.describe_numeric(df, ["unit_price", "discount"], approximate)
    assert executed_plan(stats_df).count("FileScan") == 1


def test_outliers_exclude_boundary_values_and_missing_categories(spark):
    amounts = [{"sales_amount": amount} for amount in (5, 5, 5, 5, 5, 5, 500, None)]
    df = raw_sales(spark, *amounts, {"category": ""}, {"category": None})
    bounds_df = profiling.approx_outlier_bounds(df, "sales_amount", "category")
    assert collect_rows(bounds_df) == [("Pantry", 7, 5.0, 5.0, 5.0, 5.0, 1)]


def test_multi_category_order_counts_once_in_subtotal(spark):
    wh = warehouse(
        spark, {}, {"order_id": "O1", "product_id": "P2", "category": "Toys"}
    )
    assert (None, None, 2, 1, 1) in collect_rows(approx_distinct_orders(wh))


def test_approx_profile_is_within_tolerance(spark, data_dir, raw):
    profile = queries.approx_raw_profile(spark, data_dir).collect()
    assert [row.column_name for row in profile] == list(raw.columns)
    for row in profile:
        values = raw[row.column_name].dropna()
        assert row.value_count == len(values)
        assert_near_count(row.approx_distinct, values.nunique())
        for name, fraction in QUARTILES.items():
            if values.dtype == float:
                assert_near_quantile(row[name], values, fraction)
            else:
                assert row[name] is None


def test_approx_outlier_bounds_are_within_tolerance_with_exact_counts(
    spark, data_dir, raw
):
    amounts = dict(
        list(raw.dropna(subset="sales_amount").groupby("category").sales_amount)
    )
    bounds = queries.approx_outlier_bounds(spark, data_dir).collect()
    assert sorted(row.category for row in bounds) == sorted(amounts)
    for row in bounds:
        values = amounts[row.category]
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        assert (row.lower_bound, row.upper_bound) == (
            max(0, row.q1 - iqr_margin),
            row.q3 + iqr_margin,
        )
        assert row.value_count == len(values)
        assert row.outliers == (~values.between(row.lower_bound, row.upper_bound)).sum()


def test_approx_order_and_customer_counts_are_within_tolerance(spark, data_dir):
    with connect(data_dir) as connection:
        exact = connection.sql(
            f"""WITH {LINES_CTE}, dated AS (SELECT *, make_date(year, month, 1) AS first_day FROM lines)
            SELECT first_day, category, count(*), count(DISTINCT order_id),
                   count(DISTINCT customer_id)
            FROM dated GROUP BY CUBE (first_day, category)"""
        ).fetchall()
    estimates = {
        row[:2]: row
        for row in measures.approx_distinct_orders(spark, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for month, category, lines, orders, customers in exact:
        estimate = estimates[month, category]
        assert estimate.line_items == lines
        assert_near_count(estimate.approx_orders, orders)
        assert_near_count(estimate.approx_customers, customers)
