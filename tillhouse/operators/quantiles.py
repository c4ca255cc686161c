"""Exact and approximate quantiles per group, and IQR fences for outlier detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.ordering import magnitude_block, with_cumulative_weight

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The relative rank error of an approximate quantile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def exact_quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group with a column for each quantile in ``fractions``, ignoring nulls.

    A quantile is interpolated linearly at position ``fraction * (n - 1)`` of the sorted values.
    Spark's ``percentile`` holds all of a group's values in the memory of one task. This function
    computes value counts first and ranks them in blocks, so it scales to groups of any size.
    """
    return quantiles_from_counts(value_counts(df, column, by), column, fractions, by)


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return the row count ``n`` of each distinct non-null value per group."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(*by, column)
        .agg(F.count("*").alias("n"))
    )


def quantiles_from_counts(
    counts: DataFrame,
    column: str,
    fractions: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`exact_quantiles` from the output of :func:`value_counts`."""
    ranked = with_cumulative_weight(counts, column, F.col("n"), [magnitude_block], by)
    start_rank = F.col("weight_before")

    def value_at(rank: Column) -> Column:
        contains_rank = (start_rank <= rank) & (rank < start_rank + F.col("n"))
        return F.max(F.when(contains_rank, F.col(column).cast("double")))

    def quantile(fraction: float) -> Column:
        position = (F.col("weight_total") - 1) * fraction
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        weight = F.max(position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(
            lower * (1 - weight) + upper * weight
        )

    return ranked.groupBy(*by).agg(
        *(quantile(p).alias(name) for name, p in fractions.items())
    )


def approx_quantiles(
    df: DataFrame, column: str, fractions: Mapping[str, float], by: Sequence[str] = ()
) -> DataFrame:
    """Approximate :func:`exact_quantiles` in a single pass, using a small sketch per group."""
    sketch = F.percentile_approx(column, list(fractions.values()), SKETCH_ACCURACY)
    estimates = [
        sketch[index].cast("double").alias(name) for index, name in enumerate(fractions)
    ]
    return df.filter(F.col(column).isNotNull()).groupBy(*by).agg(*estimates)


def iqr_fences(
    q1: Column, q3: Column, k: float = 1.5, floor: float = 0.0
) -> tuple[Column, Column]:
    """Return Tukey's fences, ``k`` IQRs beyond the quartiles, clamping the lower to ``floor``."""
    margin = (q3 - q1) * k
    return F.greatest(F.lit(floor), q1 - margin), q3 + margin
