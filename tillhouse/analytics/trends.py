"""Revenue trends and calendar breakdowns.

All queries start from the daily aggregate, so unpartitioned windows are bounded by the number of
calendar days regardless of warehouse size. Periods without sales are omitted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    FESTIVE_MONTHS,
    day_type,
    is_weekend,
    season,
    weekday_name,
)
from tillhouse.functions.money import amount_per, percent, revenue
from tillhouse.schemas import MONEY
from tillhouse.warehouse import Warehouse


def _aggregate_totals(daily_df: DataFrame, *keys: Column | str) -> DataFrame:
    return daily_df.groupBy(*keys).agg(
        revenue().alias("revenue"), F.sum("orders").alias("orders")
    )


def _revenue_by(wh: Warehouse, *keys: Column | str) -> DataFrame:
    return _aggregate_totals(wh.by_day, *keys).drop("orders")


def monthly_revenue_trend(wh: Warehouse, n: int = 3) -> DataFrame:
    """Return monthly revenue with growth, an ``n``-month moving average and a running total.

    Months without sales are skipped, so the previous month is the last one that had sales.
    """
    month_window = Window.orderBy("year", "month")
    rolling_window = month_window.rowsBetween(1 - n, 0)
    cumulative_window = month_window.rowsBetween(Window.unboundedPreceding, 0)
    prev_revenue = F.lag("revenue").over(month_window)
    average = amount_per(
        F.sum("revenue").over(rolling_window), F.count("*").over(rolling_window)
    )
    trend_df = _revenue_by(wh, "year", "month", "month_name").withColumns(
        {
            "prev_month_revenue": prev_revenue,
            "mom_growth_pct": percent(F.col("revenue") - prev_revenue, prev_revenue),
            f"moving_avg_{n}m": average,
            "cumulative_revenue": F.sum("revenue").over(cumulative_window).cast(MONEY),
        }
    )
    return trend_df.orderBy("year", "month")


def monthly_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue by month in chronological order."""
    return _revenue_by(wh, "year", "month", "month_name").orderBy("year", "month")


def month_over_month_growth(wh: Warehouse) -> DataFrame:
    """Return month-over-month revenue growth as a percentage."""
    output_cols = ("year", "month", "revenue", "prev_month_revenue", "mom_growth_pct")
    return monthly_revenue_trend(wh).select(*output_cols)


def moving_average_revenue(wh: Warehouse, n: int = 3) -> DataFrame:
    """Return monthly revenue and its ``n``-month moving average, including partial windows."""
    return monthly_revenue_trend(wh, n).select(
        "year", "month", "revenue", f"moving_avg_{n}m"
    )


def cumulative_revenue(wh: Warehouse) -> DataFrame:
    """Return monthly revenue and its running total since the first sale."""
    return monthly_revenue_trend(wh).select(
        "year", "month", "revenue", "cumulative_revenue"
    )


def quarterly_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue by calendar quarter in chronological order."""
    return _revenue_by(wh, "year", "quarter").orderBy("year", "quarter")


def yearly_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue by calendar year in chronological order."""
    return _revenue_by(wh, "year").orderBy("year")


def quarterly_yearly_revenue(wh: Warehouse) -> DataFrame:
    """Return quarterly revenue with the corresponding yearly total."""
    year_revenue = F.sum("revenue").over(Window.partitionBy("year")).cast(MONEY)
    quarterly_df = _revenue_by(wh, "year", "quarter").withColumn(
        "year_revenue", year_revenue
    )
    return quarterly_df.orderBy("year", "quarter")


def weekend_vs_weekday(wh: Warehouse) -> DataFrame:
    """Return revenue and order counts for weekends and weekdays."""
    return _aggregate_totals(
        wh.by_day, day_type(is_weekend("order_date")).alias("day_type")
    )


def day_of_week_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue by day of the week, highest first."""
    weekday_df = _revenue_by(wh, weekday_name("order_date").alias("weekday"))
    return weekday_df.orderBy(F.desc("revenue"), "weekday")


def festive_season_revenue(
    wh: Warehouse, months: Sequence[int] = FESTIVE_MONTHS
) -> DataFrame:
    """Return revenue for festive and non-festive months, aggregated across all years."""
    return _revenue_by(wh, season("order_date", months).alias("season"))


def calendar_revenue_splits(wh: Warehouse) -> DataFrame:
    """Compute the weekend, day-of-week and festive breakdowns in a single pass over sales."""
    split_exprs = {
        "day_type": day_type(is_weekend("order_date")),
        "weekday": weekday_name("order_date"),
        "season": season("order_date"),
    }
    unpivoted_df = wh.by_day.withColumns(split_exprs).unpivot(
        ["sales_amount", "orders"], list(split_exprs), "split", "label"
    )
    return _aggregate_totals(unpivoted_df, "split", "label")
