"""Date dimension, gap filling and resampling for time series."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    is_weekend,
    month_start,
    period_columns,
    weekday_name,
)
from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.frames import DateLike, as_date, scalar_aggregate

_MONTHS_PER_GRAIN = {"month": 1, "quarter": 3, "year": 12}
GRAINS = ("day", *_MONTHS_PER_GRAIN)


def period_start(day: Column, grain: str) -> Column:
    """Truncate ``day`` to the given grain: day, month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return day if grain == "day" else F.trunc(day, grain)


def _grain_interval(grain: str) -> Column:
    if grain == "day":
        return F.expr("INTERVAL 1 DAY")
    return F.make_ym_interval(months=F.lit(_MONTHS_PER_GRAIN[grain]))


def build_date_dimension(
    spark: SparkSession, start: DateLike, end: DateLike
) -> DataFrame:
    """Return one row per ``day`` from ``start`` to ``end`` inclusive, with calendar attributes."""
    first, last = as_date(start), as_date(end)
    if first > last:
        raise ValueError(
            f"the calendar cannot start on {first}, after its end on {last}"
        )
    offsets = spark.range(0, (last - first).days + 1, numPartitions=1)
    days = offsets.select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("day")
    )
    weekday_columns = {
        "weekday_name": weekday_name("day"),
        "is_weekend": is_weekend("day"),
    }
    return days.withColumns({**period_columns("day"), **weekday_columns})


def fill_gaps(
    df: DataFrame,
    period_col: str,
    grain: str,
    keys: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill gaps so each series has exactly one row per period from ``first`` to ``last``.

    ``df`` must have at most one row per series and period start. Added rows have null values. An
    omitted bound defaults to the series' own. Each row is exploded into the periods up to the next
    row, so the input is scanned once, with no join, and a window holds at most one row per period.
    """
    window = Window.partitionBy(*keys).orderBy(period_col)
    period = F.col(period_col)
    step = _grain_interval(grain)
    start = period
    end = F.lead(period).over(window) - step
    if first is not None:
        start = F.when(F.lag(period).over(window).isNull(), first).otherwise(
            F.greatest(period, first)
        )
    end = F.coalesce(end, period) if last is None else F.least(end, last)

    spans = df.withColumns({"span_start": start, "span_end": end})
    span_periods = F.when(
        F.col("span_start") <= F.col("span_end"),
        F.sequence("span_start", "span_end", step),
    )
    value_cols = [name for name in df.columns if name not in (*keys, period_col)]
    return spans.withColumn("covered", F.explode(span_periods)).select(
        *keys,
        F.col("covered").alias(period_col),
        *(
            F.when(F.col("covered") == period, F.col(name)).alias(name)
            for name in value_cols
        ),
    )


def resample_monthly(
    df: DataFrame,
    date_col: str,
    aggregates: Mapping[str, Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the named aggregates per series and ``month``, filling missing months with 0.

    Each series runs from its own first month to the last month of the whole input, so all series
    end in the same month. Rows with a null key are excluded from every series.
    """
    month = month_start(date_col)
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    valid_df = df.dropna(subset=list(keys)) if keys else df
    totals = valid_df.groupBy(*keys, month.alias("month")).agg(*agg_exprs)
    last_month = scalar_aggregate(df, F.max(month)) if keys else None
    filled = fill_gaps(totals, "month", "month", keys, last=last_month)
    return filled.withColumns({name: coalesce_zero(name) for name in aggregates})
