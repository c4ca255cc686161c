"""Date part and calendar label expressions."""

from __future__ import annotations

from collections.abc import Sequence

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Peak sales season: October to December.
FESTIVE_MONTHS = (10, 11, 12)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def month_label(day: Column | str) -> Column:
    """Format the month as a string that sorts chronologically, such as ``2025-03``."""
    return F.date_format(day, "yyyy-MM")


def weekday_name(day: Column | str) -> Column:
    """Return the full English weekday name, such as ``Monday``."""
    return F.date_format(day, "EEEE")


def is_weekend(day: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(day) >= 5


def day_type(weekend_flag: Column) -> Column:
    """Map a weekend flag to ``Weekend`` or ``Weekday``."""
    return F.when(weekend_flag, "Weekend").otherwise("Weekday")


def season(day: Column | str, festive_months: Sequence[int] = FESTIVE_MONTHS) -> Column:
    """``Festive (Oct-Dec)``, named after its first and last month, or ``Rest of Year``."""
    first = MONTH_NAMES[festive_months[0] - 1]
    last = MONTH_NAMES[festive_months[-1] - 1]
    is_festive = F.month(day).isin(*festive_months)
    return F.when(is_festive, f"Festive ({first}-{last})").otherwise("Rest of Year")


def period_columns(day: Column | str) -> dict[str, Column]:
    """Return the year, month, month name and quarter expressions for a date."""
    return {
        "year": F.year(day),
        "month": F.month(day),
        "month_name": F.monthname(day),
        "quarter": F.quarter(day),
    }


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the target month."""
    year, month = divmod(12 * day.year + day.month - 1 - months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))
