"""Aggregation, ratio and rounding expressions for monetary amounts.

Flat extracts use doubles and round half to even. The warehouse uses decimals, so its sums are
exact and its ratios round half away from zero. Division by zero always returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY


def round_cents(amount: Column) -> Column:
    """Round a double to cents the way NumPy does: scale, round half to even, scale back.

    ``round`` and ``bround`` use the decimal representation instead, and round 1.015 to 1.02.
    """
    return F.rint(amount * 100) / 100


def total(amount: Column | str) -> Column:
    """Sum a decimal column exactly, casting to ``MONEY`` so re-aggregation preserves the type."""
    return F.sum(amount).cast(MONEY)


def revenue() -> Column:
    """Sum ``sales_amount`` at any warehouse grain."""
    return total("sales_amount")


def profit() -> Column:
    """Sum ``profit_amount`` at any warehouse grain."""
    return total("profit_amount")


def units() -> Column:
    """Sum ``quantity`` at any warehouse grain."""
    return F.sum("quantity")


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as an unrounded double."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def amount_per(amount: Column, count: Column) -> Column:
    """Return ``amount / count`` rounded to cents."""
    return F.round(F.try_divide(amount, count), 2).cast(MONEY)


def percent(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """Return ``numerator / denominator`` as a rounded percentage."""
    return F.round(F.try_divide(numerator * 100, denominator), places).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0 of the same type."""
    return F.coalesce(amount, F.lit(0))
