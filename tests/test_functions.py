"""Tests for column expressions, focusing on edge cases where engines tend to differ."""

from __future__ import annotations

import csv
import io
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import day, table
from tillhouse.functions import bands, dates, money, parsing
from tillhouse.schemas import (
    AMOUNT,
    DATE,
    DOUBLE,
    FRACTION,
    INT,
    MONEY,
    TEXT,
    build_schema,
)


def evaluate(spark, column_fn, dtype, values) -> list:
    df = table(spark, build_schema(x=dtype), [{"x": value} for value in values])
    return [row[0] for row in df.select(column_fn(F.col("x"))).collect()]


def assert_maps(spark, column_fn, dtype, expected: dict) -> None:
    assert dict(zip(expected, evaluate(spark, column_fn, dtype, expected))) == expected


def test_round_cents_matches_numpy(spark):
    values = [1.015, 0.125, 8.345, -0.125, 2.675, *(np.arange(2000) / 200)]
    assert evaluate(spark, money.round_cents, DOUBLE, values) == list(
        np.round(values, 2)
    )


def test_decimal_ratios_round_half_away_from_zero(spark):
    halves = {
        "0.01": Decimal("0.01"),
        "-0.01": Decimal("-0.01"),
        "0.05": Decimal("0.03"),
    }
    assert_maps(spark, lambda x: money.amount_per(x, F.lit(2)), MONEY, halves)
    percentages = {0: None, 8: Decimal("12.50"), 800: Decimal("0.13")}
    assert_maps(spark, lambda x: money.percent(F.lit(1), x), MONEY, percentages)


def test_first_integer_extracts_first_ascii_digit_sequence(spark):
    expected = {
        "2 units": 2.0,
        "x-3": -3.0,
        "- 3": 3.0,
        "1.7": 1.0,
        "qty: 5 of 12": 5.0,
        "006": 6.0,
        "99999999999": 99999999999.0,
        "٣": None,
        "a few": None,
        None: None,
    }
    assert_maps(spark, parsing.first_integer, TEXT, expected)


def test_loose_date_tolerates_only_missing_zero_padding(spark):
    valid = {"2024-1-7": day("2024-01-07"), "2024-02-29": day("2024-02-29")}
    valid["1500-01-01"] = day("1500-01-01")
    invalid = [
        "2025-02-29",
        "2024-13-01",
        "0000-01-01",
        "24-01-07",
        "2024-01",
        "07/01/2024",
        "",
    ]
    extra_chars = [" 2024-01-07", "2024-01-07\n", "2024-01-07 10:00:00", "2024-001-07"]
    assert_maps(
        spark, parsing.loose_date, TEXT, valid | dict.fromkeys(invalid + extra_chars)
    )


@pytest.mark.parametrize(
    ("dtype", "good", "bad"),
    [
        (
            INT,
            {"-0": 0, "007": 7, "2147483647": 2**31 - 1},
            ["2147483648", "+1", " 1", "1.0"],
        ),
        (
            FRACTION,
            {
                "0.005": Decimal("0.01"),
                "-0.004": 0,
                "0.00" + "4" + "9" * 60: 0,
                "0" * 60 + "1": 1,
            },
            ["99.995", ".5", "5.", "1e1", "1,5", "9" * 60],
        ),
        (
            DATE,
            {"2024-02-29": day("2024-02-29")},
            ["2024-2-29", "2023-02-29", "0000-01-01"],
        ),
    ],
)
def test_parse_strict_parses_valid_values_and_nulls_invalid_ones(
    spark, dtype, good, bad
):
    assert_maps(
        spark, lambda x: parsing.parse_strict(x, dtype), TEXT, good | dict.fromkeys(bad)
    )


def test_cast_or_null_rounds_shortest_decimal_representation(spark):
    amounts = {
        1.005: Decimal("1.01"),
        -1.005: Decimal("-1.01"),
        9999999999.995: None,
        1e300: None,
    }
    assert_maps(spark, lambda x: parsing.cast_or_null(x, AMOUNT), DOUBLE, amounts)
    integers = {1.5: 2, 2.5: 3, -1.5: -2, 0.49999999999999994: 0, 2147483647.5: None}
    assert_maps(spark, lambda x: parsing.cast_or_null(x, INT), DOUBLE, integers)


def three_fields(line):
    return F.transform(
        parsing.split_csv_fields(line, 3), lambda field: parsing.unquote_field(field)
    )


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text('a ,"\\\n\ré😀', max_size=6)] * 3), min_size=20, max_size=40
    )
)
def test_csv_fields_round_trip_through_csv_writer(spark, records):
    def to_csv_line(record) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    parsed = evaluate(spark, three_fields, TEXT, map(to_csv_line, records))
    assert parsed == [[field or None for field in record] for record in records]


def test_malformed_records_parse_to_null(spark):
    # These records are intentionally malformed.
    lines = [
        "",
        "a,b",
        "a,b,c,d",
        'a,b"b,c',
        '"a"x,b,c',
        '"a,b,c',
        ' "a",b,c',
        "a,b,c\n",
    ]
    assert evaluate(spark, three_fields, TEXT, lines) == [None] * len(lines)


def test_long_field_does_not_cause_stack_overflow(spark):
    line = 'a,"' + 'x""' * 200_000 + '",c'
    assert evaluate(spark, three_fields, TEXT, [line]) == [["a", 'x"' * 200_000, "c"]]


def test_spend_tier_thresholds_are_inclusive(spark):
    tiers = {"19999.99": "Bronze", 20000: "Silver", 50000: "Gold", 100000: "Platinum"}
    assert_maps(spark, bands.spend_tier, MONEY, tiers | {None: "Bronze"})


def test_discount_band_upper_bounds_are_inclusive(spark):
    expected = {
        -0.01: None,
        -0.005: 1,
        0: 1,
        0.1: 2,
        0.2: 3,
        0.21: 4,
        1: 4,
        1.01: None,
        None: None,
    }
    assert_maps(spark, bands.discount_band_number, DOUBLE, expected)


def test_weekends_and_seasons(spark):
    weekend_flags = {
        "2024-01-05": False,
        "2024-01-06": True,
        "2024-01-07": True,
        "2024-01-08": False,
    }
    assert_maps(spark, dates.is_weekend, DATE, weekend_flags)
    seasons = {"2024-01-31": "Festive (Dec-Jan)", "2024-02-01": "Rest of Year"}
    assert_maps(spark, lambda x: dates.season(x, (12, 1)), DATE, seasons)
