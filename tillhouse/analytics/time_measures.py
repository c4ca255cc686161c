"""Time-series measures: year over year, month to date and rolling averages.

Sales lines are first aggregated to one row per series and day, so window partition size depends
on the date range rather than on a store's or category's sales volume. Every series with at least
one sales line gets a row for each requested period, with nulls for periods without sales.

``start`` and ``end`` select the output periods, but the measures still look back before ``start``.
To limit the lookback to the first day of a reporting calendar, pass that date as ``since``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.slicers import Slicers, slice_sales
from tillhouse.functions.dates import month_start, subtract_months
from tillhouse.functions.money import coalesce_zero, profit, ratio, revenue, total
from tillhouse.operators.frames import DateLike, as_date
from tillhouse.operators.timeseries import build_date_dimension, fill_gaps, period_start
from tillhouse.schemas import MONEY
from tillhouse.warehouse import Warehouse

# Possible lengths, in days, of three consecutive months.
_THREE_MONTH_DAY_COUNTS = range(89, 93)


def _daily_totals(
    wh: Warehouse, by: Sequence[str], since: DateLike | None = None
) -> DataFrame:
    order_totals = wh.by_order_and(*by)
    daily_totals = order_totals.groupBy(*by, F.col("order_date").alias("day")).agg(
        revenue().alias("revenue"),
        profit().alias("profit"),
        F.count("*").alias("orders"),
    )
    if not since:
        return daily_totals
    # Null out earlier values instead of dropping the rows, so their series stays in the output.
    is_in_range = F.col("day") >= as_date(since)
    return daily_totals.withColumns(
        {
            name: F.when(is_in_range, F.col(name))
            for name in ("revenue", "profit", "orders")
        }
    )


def _map_days_to_periods(
    calendar: DataFrame, grain: str, first_day: Column, last_day: Column
) -> DataFrame:
    """Map each period to its own dates (flagged ``current``) and their prior-year equivalents."""
    day = F.col("day")
    year_ago = F.add_months(day, -12)
    prior_days = F.array(year_ago)
    if grain != "day":
        # A full February must include the prior year's leap day, which a 12-month shift misses.
        is_full_month = (month_start(day) >= first_day) & (F.last_day(day) <= last_day)
        prior_days = F.when(
            is_full_month, F.array(year_ago, F.last_day(year_ago))
        ).otherwise(prior_days)

    period = period_start(day, grain).alias("period")
    period_days = calendar.select(
        period, F.explode(F.array_append(prior_days, day)).alias("day")
    ).distinct()
    return period_days.withColumn("current", F.col("day") >= F.col("period"))


def year_over_year(
    wh: Warehouse,
    start: DateLike,
    end: DateLike,
    grain: str = "month",
    by: Sequence[str] = (),
    since: DateLike | None = None,
) -> DataFrame:
    """Return revenue, profit, order count and year-over-year growth per period in the date range.

    Prior-year revenue covers the same dates one year earlier, even outside the selected range;
    29 February maps to the 28th. Growth is a fraction: -1 if only the prior year has revenue,
    and null if the prior year has none.
    """
    first_day = F.lit(as_date(start))
    last_day = F.lit(as_date(end))
    first_period = period_start(first_day, grain)
    last_period = period_start(last_day, grain)
    calendar = build_date_dimension(wh.orders.sparkSession, start, end)
    period_days = _map_days_to_periods(calendar, grain, first_day, last_day)

    def current_period_value(column: str) -> Column:
        return F.when(F.col("current"), F.col(column))

    # With grouping keys, a left join preserves every series; unmatched days do not affect totals.
    # Without them, a right join preserves the calendar even if there are no sales.
    joined = _daily_totals(wh, by, since).join(
        period_days, "day", "left" if by else "right"
    )
    period_totals = joined.groupBy(
        *by, F.coalesce("period", first_period).alias(grain)
    ).agg(
        total(current_period_value("revenue")).alias("revenue"),
        total(current_period_value("profit")).alias("profit"),
        F.sum(current_period_value("orders")).alias("orders"),
        total(F.when(~F.col("current"), F.col("revenue"))).alias("revenue_last_year"),
    )
    prior_revenue = F.col("revenue_last_year")
    filled = fill_gaps(period_totals, grain, grain, by, first_period, last_period)
    return filled.withColumn(
        "revenue_growth", ratio(coalesce_zero("revenue") - prior_revenue, prior_revenue)
    )


def revenue_growth_yoy(
    wh: Warehouse,
    start: DateLike,
    end: DateLike,
    grain: str = "month",
    by: Sequence[str] = (),
    since: DateLike | None = None,
) -> DataFrame:
    """Return revenue, prior-year revenue and year-over-year growth per period."""
    return year_over_year(wh, start, end, grain, by, since).drop("profit", "orders")


def revenue_last_year(
    wh: Warehouse,
    start: DateLike,
    end: DateLike,
    grain: str = "month",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return prior-year revenue for the selected dates in each period."""
    return year_over_year(wh, start, end, grain, by).select(
        *by, grain, "revenue_last_year"
    )


def executive_overview(
    wh: Warehouse, slicers: Slicers = Slicers(), grain: str = "month"
) -> DataFrame:
    """Return executive KPIs and year-over-year growth per period, filtered by ``slicers``.

    The date slicer selects the periods and defaults to the full range of order dates. The input
    range is extended only as far back as the prior-year comparison requires.
    """
    start = as_date(slicers.start)
    end = as_date(slicers.end)
    if not (start and end):
        bounds = (
            wh.between(start, end)
            .orders.agg(F.min("order_date"), F.max("order_date"))
            .first()
        )
        start, end = start or bounds[0] or end, end or bounds[1] or start
    if start is None:
        placeholder_date = date.today()
        return executive_overview(
            wh, Slicers(placeholder_date, placeholder_date), grain
        ).limit(0)
    lookback_start = subtract_months(start, 12).replace(day=1)
    filtered_wh = slice_sales(wh, replace(slicers, start=lookback_start, end=end))
    period_totals = year_over_year(filtered_wh, start, end, grain)
    return period_totals.select(
        grain,
        "revenue",
        "profit",
        "orders",
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"),
        "revenue_last_year",
        "revenue_growth",
    ).orderBy(grain)


def revenue_month_to_date(
    wh: Warehouse, start: DateLike, end: DateLike, by: Sequence[str] = ()
) -> DataFrame:
    """Return daily and month-to-date revenue for every day in the date range.

    The running total carries forward on days without sales and is null until the month's first sale.
    """
    first_day = F.lit(as_date(start))
    last_day = F.lit(as_date(end))
    daily_revenue = _daily_totals(wh, by).select(*by, "day", "revenue")
    filled = fill_gaps(
        daily_revenue, "day", "day", by, month_start(first_day), last_day
    )
    mtd_window = Window.partitionBy(*by, month_start("day")).orderBy("day")
    running_totals = filled.withColumn(
        "revenue_mtd", F.sum("revenue").over(mtd_window).cast(MONEY)
    )
    return running_totals.filter(F.col("day") >= first_day)


def rolling_3m_daily_average(
    wh: Warehouse,
    start: DateLike,
    end: DateLike,
    grain: str = "day",
    by: Sequence[str] = (),
    since: DateLike | None = None,
) -> DataFrame:
    """Return the trailing three-month mean revenue per day with sales.

    The window ends on each period's last selected day and covers three full months at month end.
    Window frames cannot vary in length, so the rolling sum is computed as the running total minus
    the running total 89 to 92 days earlier.
    """
    first_day = F.lit(as_date(start))
    last_day = F.lit(as_date(end))
    day = F.col("day")
    window = Window.partitionBy(*by).orderBy("day")
    daily_revenue = _daily_totals(wh, by, since).select(*by, "day", "revenue")
    filled = fill_gaps(
        daily_revenue,
        "day",
        "day",
        by,
        F.date_sub(first_day, max(_THREE_MONTH_DAY_COUNTS)),
        last_day,
    )
    running_totals = filled.withColumns(
        {
            "revenue_so_far": F.sum("revenue").over(window),
            "days_so_far": F.count("revenue").over(window),
        }
    )

    shifted_day = F.add_months(day, -3)
    day_before_window = F.when(
        day == F.last_day(day), F.last_day(shifted_day)
    ).otherwise(shifted_day)
    window_days = F.datediff(day, day_before_window)

    def rolling_sum(cumulative_col: str) -> Column:
        lagged = [
            F.when(window_days == n, F.lag(cumulative_col, n).over(window))
            for n in _THREE_MONTH_DAY_COUNTS
        ]
        return F.col(cumulative_col) - F.coalesce(*lagged, F.lit(0))

    selling_days = rolling_sum("days_so_far")
    averages = running_totals.withColumns(
        {
            "selling_days": selling_days,
            "avg_daily_revenue": ratio(rolling_sum("revenue_so_far"), selling_days),
        }
    )
    period = period_start(day, grain)
    is_period_end = (day == last_day) | (
        period_start(F.date_add(day, 1), grain) != period
    )
    return averages.filter((day >= first_day) & is_period_end).select(
        *by, period.alias(grain), "selling_days", "avg_daily_revenue"
    )
