"""Exact and approximate data profiling for incoming extracts. Empty strings are treated as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from tillhouse.functions.money import coalesce_zero
from tillhouse.operators.frames import empty_strings_to_null
from tillhouse.operators.quantiles import (
    QUARTILES,
    SKETCH_ACCURACY,
    approx_quantiles,
    quantiles_from_counts,
    iqr_fences,
    value_counts,
)
from tillhouse.sources.scratch import materialize

# The HyperLogLog sketch uses 2 ** 14 buckets, for a typical error below 1%.
SKETCH_BITS = 14


def _aggregate_column_stats(df: DataFrame, stats: Sequence[Column]) -> DataFrame:
    """Compute all statistics in one aggregation, then expand each struct into a row."""
    return df.agg(F.array(*stats).alias("figures")).select(F.inline("figures"))


def profile_nulls(df: DataFrame) -> DataFrame:
    """Return the data type and null count of each column, computed in a single pass."""
    stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            (F.count("*") - F.count(name)).alias("null_count"),
            F.count("*").alias("row_count"),
        )
        for name, data_type in df.dtypes
    ]
    return _aggregate_column_stats(empty_strings_to_null(df), stats)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return one row with the total, distinct and duplicate row counts. Nulls compare as equal."""
    distinct = (
        empty_strings_to_null(df).groupBy(*df.columns).agg(F.count("*").alias("copies"))
    )
    total_rows = coalesce_zero(F.sum("copies"))
    return distinct.agg(
        total_rows.alias("total_rows"),
        F.count("*").alias("distinct_rows"),
        (total_rows - F.count("*")).alias("duplicate_rows"),
    )


def _describe_exact(values: DataFrame) -> DataFrame:
    """Compute all statistics from the value counts, so Spark can reuse that shuffle."""
    value, n = F.col("value"), F.col("n")
    counts = value_counts(values, "value", ["column_name"])
    # Clamp the mean to [min, max] so rounding cannot give a constant column a nonzero stddev.
    mean = F.least(F.greatest(F.sum(value * n) / F.sum(n), F.min(value)), F.max(value))
    means = counts.groupBy("column_name").agg(mean.alias("mean"))
    sum_of_squares = F.sum(n * (value - F.col("mean")) ** 2)
    moments = (
        counts.join(F.broadcast(means), "column_name")
        .groupBy("column_name", "mean")
        .agg(
            F.sum(n).alias("value_count"),
            F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("stddev"),
            F.min(value).alias("minimum"),
            F.max(value).alias("maximum"),
        )
    )
    quartiles = quantiles_from_counts(counts, "value", QUARTILES, ["column_name"])
    return moments.join(quartiles, "column_name")


def _describe_approx(values: DataFrame) -> DataFrame:
    sketch = F.percentile_approx("value", list(QUARTILES.values()), SKETCH_ACCURACY)
    return values.groupBy("column_name").agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        *(sketch[index].alias(name) for index, name in enumerate(QUARTILES)),
    )


def describe_numeric(
    df: DataFrame, columns: Sequence[str], approximate: bool = False
) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and quartiles of each column.

    Scans the table once and broadcasts at most one row per column.
    """
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    values = numeric_df.unpivot([], list(columns), "column_name", "value")
    stats = _describe_approx(values) if approximate else _describe_exact(values)
    column_names = df.sparkSession.tvf.explode(F.lit(list(columns))).toDF("column_name")
    value_count = coalesce_zero("value_count").alias("value_count")
    return column_names.join(stats, "column_name", "left").select(
        "column_name", value_count, "mean", "stddev", "minimum", *QUARTILES, "maximum"
    )


def approx_profile(df: DataFrame) -> DataFrame:
    """Estimate distinct counts for all columns and quartiles for numeric columns.

    Runs in a single pass and shuffles only fixed-size sketches.
    """

    def build_column_stats(field: StructField) -> Column:
        value = F.col(field.name)
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        quartiles = F.lit(None)
        if isinstance(field.dataType, NumericType):
            quartiles = F.percentile_approx(
                value, list(QUARTILES.values()), SKETCH_ACCURACY
            )
        estimates = quartiles.cast("array<double>")
        return F.struct(
            F.lit(field.name).alias("column_name"),
            F.count(value).alias("value_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_BITS)).alias(
                "approx_distinct"
            ),
            *(estimates[index].alias(name) for index, name in enumerate(QUARTILES)),
        )

    return _aggregate_column_stats(
        empty_strings_to_null(df), [build_column_stats(field) for field in df.schema]
    )


def approx_outlier_bounds(
    df: DataFrame, column: str, by: str, k: float = 1.5
) -> DataFrame:
    """Return approximate quartiles and IQR fences per group, with an exact outlier count.

    Sketch results depend on merge order, so the fences are materialized before outliers are
    counted against them.
    """
    values = empty_strings_to_null(df.select(by, column)).dropna()
    quartiles = approx_quantiles(values, column, {"q1": 0.25, "q3": 0.75}, [by])
    lower, upper = iqr_fences(F.col("q1"), F.col("q3"), k)
    fences = materialize(
        quartiles.withColumns({"lower_bound": lower, "upper_bound": upper}), "fences"
    )
    is_outlier = ~F.col(column).between(F.col("lower_bound"), F.col("upper_bound"))
    # Grouping directly by the join key would prevent Spark from splitting skewed join partitions.
    counts = (
        values.join(fences, by)
        .groupBy(F.struct(*fences.columns).alias("group"))
        .agg(
            F.count("*").alias("value_count"), F.count_if(is_outlier).alias("outliers")
        )
        .select("group.*", "value_count", "outliers")
    )
    return counts.select(
        by, "value_count", "q1", "q3", "lower_bound", "upper_bound", "outliers"
    )
