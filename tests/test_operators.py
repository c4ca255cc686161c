"""Tests for generic operators against brute-force NumPy and Python reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.comparing import assert_rows, collect_rows
from tillhouse.operators.distributions import (
    correlation_matrix,
    density_curve,
    histogram,
)
from tillhouse.operators.frames import create_small_df
from tillhouse.operators.ordering import (
    assign_surrogate_key,
    top_n,
    bottom_n,
    rank_descending,
)
from tillhouse.operators.quantiles import exact_quantiles
from tillhouse.operators.regression import fit_least_squares, fit_least_squares_by_group
from tillhouse.operators.timeseries import (
    build_date_dimension,
    fill_gaps,
    resample_monthly,
)
from tillhouse.schemas import DATE, DOUBLE, LONG, TEXT, build_schema


@pytest.fixture
def random():
    return np.random.default_rng(7)


def make_grouped_df(spark, groups: dict):
    rows = [(name, value) for name, values in groups.items() for value in values]
    return create_small_df(spark, build_schema(g=TEXT, x=DOUBLE), rows).repartition(5)


def test_top_n_breaks_ties_by_key_with_nulls_last(spark):
    df = make_grouped_df(
        spark, {"b": [1.0], None: [1.0], "a": [1.0], "B": [1.0], "z": [None]}
    )
    assert collect_rows(top_n(df, 4, "x", "g"), "g") == [
        ("B",),
        ("a",),
        ("b",),
        (None,),
    ]
    assert collect_rows(bottom_n(df, 5, "x", "g"), "g")[-1] == ("z",)


def test_surrogate_keys_are_sequential_for_dense_and_sparse_positions(spark, random):
    dense = range(-20_000, 20_000, 3)
    sparse = random.integers(-(2**63), 2**63 - 1, 500).tolist()
    positions = sorted({*dense, *sparse, -(2**63), 2**63 - 1})
    df = create_small_df(
        spark, build_schema(position=LONG), [(p,) for p in positions]
    ).repartition(7)
    assert_rows(
        assign_surrogate_key(df, "id", "position", after=10), enumerate(positions, 11)
    )


def test_ranks_are_equal_for_ties_and_leave_gaps_per_group(spark, random):
    groups = {
        "a": np.round(random.normal(0, 3, 400), 1).tolist(),
        None: [5.0, 5.0, 4.0, 1e300],
    }
    expected = [
        (name, value, 1 + sum(other > value for other in values))
        for name, values in groups.items()
        for value in values
    ]
    assert_rows(
        rank_descending(make_grouped_df(spark, groups), "rank", "x", ["g"]), expected
    )


def test_exact_quantiles_match_numpy(spark, random):
    groups = {
        "single": [3.0],
        "pair": [1.0, 2.0],
        "signs": random.normal(0, 1000, 501).tolist(),
        "one block": (1e6 + random.random(300)).tolist(),
        "hot value": [7.0] * 900 + random.random(400).tolist(),
        "magnitudes": [-1e300, -1e-300, 0.0, 1e-300, 1.0, 1e300],
        None: [1.0, 5.0, 6.0],
    }
    probabilities = {"least": 0.0, "q1": 0.25, "q2": 0.5, "p90": 0.9, "most": 1.0}
    df = make_grouped_df(
        spark, {**groups, "only nulls": [None], "pair": [1.0, None, 2.0]}
    )
    expected = [
        (name, *np.quantile(xs, list(probabilities.values())))
        for name, xs in groups.items()
    ]
    assert_rows(exact_quantiles(df, "x", probabilities, ["g"]), expected)


@pytest.mark.parametrize(
    "values", [[0.0, 5.0, 10.0], [4.0, 4.0], [-3.5, 0.1, 0.2, 99.0]]
)
def test_histogram_matches_numpy(spark, values):
    counts, edges = np.histogram(values, 4)
    expected = zip(range(1, 5), edges, edges[1:], counts)
    assert_rows(
        histogram(make_grouped_df(spark, {"a": [*values, None]}), "x", 4),
        expected,
        ordered=True,
    )


def test_density_curve_matches_brute_force_gaussian_kde(spark, random):
    values = np.concatenate([np.round(random.normal(0, 1, 3000), 2), [400.0]])
    grid = np.linspace(values.min(), 400, 50)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2) / np.sqrt(
        2 * np.pi
    )
    heights = kernels.sum(axis=1) / bandwidth * np.ptp(values) / 10
    expected = zip(range(1, 51), grid, np.where(heights < 1e-6, 0, heights))
    assert_rows(
        density_curve(make_grouped_df(spark, {"a": values.tolist()}), "x", 10, 50),
        expected,
    )


def test_zero_variance_density_and_all_null_histogram_are_empty(spark):
    assert density_curve(make_grouped_df(spark, {"a": [2.0, 2.0]}), "x", 10).isEmpty()
    assert histogram(make_grouped_df(spark, {"a": [None]}), "x", 10).isEmpty()


def test_correlations_use_complete_pairs_and_are_null_for_zero_variance(spark):
    rows = list(
        zip(
            [1.0, 2.0, 4.0, 9.0],
            [2.0, 1.0, 7.0, None],
            [0.1, 0.1, 0.1, 5.0],
            [None] * 4,
        )
    )
    df = create_small_df(
        spark, build_schema(a=DOUBLE, b=DOUBLE, c=DOUBLE, d=DOUBLE), rows
    ).repartition(3)
    corr = {
        a + b: value for a, b, value in correlation_matrix(df, df.columns).collect()
    }
    assert len(corr) == 16
    assert (
        corr["ab"]
        == corr["ba"]
        == pytest.approx(np.corrcoef([1, 2, 4], [2, 1, 7])[0, 1])
    )
    assert (corr["aa"], corr["cc"], corr["bc"], corr["ad"], corr["dd"]) == (
        1.0,
        1.0,
        None,
        None,
        None,
    )


def test_fill_gaps_drops_out_of_range_rows_but_keeps_their_series(spark):
    days = [
        day(text) for text in ("2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01")
    ]
    in_range = ("a", days[1], 1.0)
    out_of_range = [("a", day("2024-03-05"), 2.0), ("b", day("2020-01-01"), 3.0)]
    totals_df = create_small_df(
        spark, build_schema(g=TEXT, day=DATE, x=DOUBLE), [in_range, *out_of_range]
    )
    filled_df = fill_gaps(
        totals_df, "day", "day", ["g"], F.lit(days[0]), F.lit(days[-1])
    )
    gaps = [(g, d, None) for g in "ab" for d in days if (g, d) != in_range[:2]]
    assert_rows(filled_df, [in_range, *gaps])


def test_resample_monthly_uses_per_group_start_and_shared_end(spark):
    rows = [
        ("a", "2024-01-31", 1.0),
        ("a", "2024-01-01", 2.0),
        ("b", "2024-02-10", None),
    ]
    parsed_rows = [
        (g, day(text), x) for g, text, x in [*rows, (None, "2024-03-03", 9.0)]
    ]
    df = create_small_df(spark, build_schema(g=TEXT, day=DATE, x=DOUBLE), parsed_rows)
    monthly_df = resample_monthly(df, "day", {"x": F.sum("x")}, ["g"])
    expected = [
        ("a", 1, 3.0),
        ("a", 2, 0.0),
        ("a", 3, 0.0),
        ("b", 2, 0.0),
        ("b", 3, 0.0),
    ]
    assert_rows(monthly_df.withColumn("month", F.month("month")), expected)


def test_date_dimension_includes_start_and_end_dates(spark):
    days = collect_rows(build_date_dimension(spark, "2024-01-01", "2024-12-31"))
    assert len(days) == 366
    assert days[-1] == (day("2024-12-31"), 2024, 12, "Dec", 4, "Tuesday", False)
    with pytest.raises(ValueError, match="cannot start"):
        build_date_dimension(spark, "2024-01-02", "2024-01-01")


def fit_minimum_norm(x: np.ndarray, y: np.ndarray) -> list[float]:
    slopes = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-11)[0]
    return [y.mean() - x.mean(axis=0) @ slopes, *slopes]


def test_least_squares_matches_numpy_including_rank_deficient_designs(spark, random):
    trend = np.arange(20.0)
    noise = random.normal(0, 1, (3, 20))
    designs = {
        "full rank": np.column_stack([trend, noise[0], 1e6 + 1e5 * noise[1]]),
        "collinear": np.column_stack([trend, 1000 * trend + 5, noise[1]]),
        "constant feature": np.column_stack([trend, np.full(20, 0.1), np.zeros(20)]),
        "two rows": np.array([[3.0, 4.0, 2e5], [4.0, 5.0, 3e5]]),
        "one row": np.array([[3.0, 4.0, 2e5]]),
    }
    labels = {
        name: x.sum(axis=1) + 50 * noise[2, : len(x)] for name, x in designs.items()
    }
    rows = [
        (name, *x, y) for name in designs for x, y in zip(designs[name], labels[name])
    ]
    schema = build_schema(g=TEXT, a=DOUBLE, b=DOUBLE, c=DOUBLE, y=DOUBLE)
    df = create_small_df(spark, schema, rows).repartition(3)

    coefficients = dict(collect_rows(fit_least_squares_by_group(df, "abc", "y", ["g"])))
    for name, x in designs.items():
        expected = pytest.approx(fit_minimum_norm(x, labels[name]), rel=1e-6, abs=1e-6)
        assert coefficients[name] == expected, name
        assert (
            fit_least_squares(df.filter(F.col("g") == name), "abc", "y") == expected
        ), name
    with pytest.raises(ValueError, match="no rows"):
        fit_least_squares(df.limit(0), "abc", "y")
