"""Histograms, density curves and correlations of numeric columns. Nulls are skipped."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.frames import scalar_aggregate, create_small_df
from tillhouse.schemas import DOUBLE, INT, build_schema

# Beyond this many bandwidths the Gaussian kernel is exactly 0 in double precision.
KERNEL_CUTOFF = 39
NEGLIGIBLE_HEIGHT = 1e-6


def _select_non_null_values(df: DataFrame, column: str) -> DataFrame:
    return df.select(F.col(column).cast("double").alias("value")).filter(
        F.col("value").isNotNull()
    )


def histogram(
    df: DataFrame, column: str, bins: int, count_column: str = "count"
) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    Each bin includes its lower edge, and the last also includes its upper edge. If all values are
    equal, the range is widened by 0.5 on each side. Empty or all-null input produces no bins.
    """
    values = _select_non_null_values(df, column)
    min_value = F.min("value")
    max_value = F.max("value")
    padding = F.when(min_value == max_value, 0.5).otherwise(0.0)
    bounds = F.struct(
        (min_value - padding).alias("low"), (max_value + padding).alias("high")
    )
    value_range = scalar_aggregate(values, bounds)
    low = F.col("span.low")
    high = F.col("span.high")
    bin_number = F.col("bin")

    unclamped_bin = (
        F.floor((F.col("value") - low) / (high - low) * bins).cast("int") + 1
    )
    binned_df = values.withColumn("span", value_range).select(
        F.least(F.greatest(unclamped_bin, F.lit(1)), F.lit(bins)).alias("bin"),
        F.lit(1).alias("n"),
    )
    all_bins = df.sparkSession.range(1, bins + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("bin"), F.lit(0).alias("n")
    )
    counts = (
        binned_df.unionByName(all_bins)
        .groupBy("bin")
        .agg(F.sum("n").alias(count_column))
    )

    width = (high - low) / bins
    counts_with_range = counts.withColumn("span", value_range).filter(low.isNotNull())
    return counts_with_range.select(
        "bin",
        (low + (bin_number - 1) * width).alias("lower_edge"),
        F.when(bin_number == bins, high)
        .otherwise(low + bin_number * width)
        .alias("upper_edge"),
        count_column,
    ).orderBy("bin")


def density_curve(
    df: DataFrame, column: str, bins: int, points: int = 200
) -> DataFrame:
    """Compute a Gaussian KDE on a uniform grid, scaled to overlay a histogram with ``bins`` bins.

    The bandwidth follows Scott's rule. Equal values are pre-aggregated, and each kernel is
    evaluated only at grid points where it is nonzero, of which there are fewer as the data grows.
    The result is empty if there are fewer than two distinct values.
    """
    values = _select_non_null_values(df, column)
    n, low, high, stddev = values.agg(
        F.count("*"), F.min("value"), F.max("value"), F.stddev_samp("value")
    ).first()
    if low == high:
        return create_small_df(
            df.sparkSession, build_schema(point=INT, x=DOUBLE, height=DOUBLE)
        )

    bandwidth = stddev * n**-0.2
    step = (high - low) / (points - 1)
    radius = KERNEL_CUTOFF * bandwidth / step
    index = F.col("index")
    x = F.when(index == points - 1, high).otherwise(low + index * step)

    centre = (F.col("value") - low) / step
    support_indices = F.sequence(
        F.greatest(F.floor(centre - radius), F.lit(0)),
        F.least(F.ceil(centre + radius), F.lit(points - 1)),
    )
    distance = (x - F.col("value")) / bandwidth
    kernels = (
        values.groupBy("value").count().withColumn("index", F.explode(support_indices))
    )
    masses = kernels.select(
        index, (F.col("count") * F.exp(-distance * distance / 2)).alias("mass")
    )
    grid = df.sparkSession.range(0, points, numPartitions=1).select("id", F.lit(0.0))

    scale = (high - low) / bins / (bandwidth * math.sqrt(2 * math.pi))
    height = F.sum("mass") * scale
    curve = (
        masses.union(grid)
        .groupBy("index")
        .agg(F.when(height < NEGLIGIBLE_HEIGHT, 0.0).otherwise(height).alias("height"))
    )
    return curve.select((index + 1).cast("int").alias("point"), x.alias("x"), "height")


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair over pairwise-complete rows.

    The coefficient is null if either column is constant. This is detected by comparing min and
    max, since a variance computed in parallel can be nonzero due to floating-point error.
    """
    index_pairs = F.lit(
        [list(pair) for pair in combinations_with_replacement(range(len(columns)), 2)]
    )
    index_a = F.col("places")[0]
    index_b = F.col("places")[1]

    values = df.select(
        F.array(*(F.col(name).cast("double") for name in columns)).alias("numbers")
    )
    value_pairs = values.select(
        "numbers", F.posexplode(index_pairs).alias("pair", "places")
    ).select(
        "pair",
        F.col("numbers")[index_a].alias("a"),
        F.col("numbers")[index_b].alias("b"),
    )
    complete_pairs = value_pairs.filter(F.col("a").isNotNull() & F.col("b").isNotNull())
    all_pairs = df.sparkSession.tvf.posexplode(index_pairs).select(
        F.col("pos").alias("pair")
    )

    both_vary = (F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))
    pearson = F.try_divide(F.covar_pop("a", "b"), F.stddev_pop("a") * F.stddev_pop("b"))
    coefficients = (
        complete_pairs.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("pair")
        .agg(F.when(both_vary, pearson).alias("r"))
        .withColumn("places", index_pairs[F.col("pair")])
    )

    names, r = F.lit(list(columns)), F.col("r")
    symmetric_pairs = F.array_distinct(F.array("places", F.reverse("places")))
    return coefficients.withColumn("places", F.explode(symmetric_pairs)).select(
        names[index_a].alias("column_a"),
        names[index_b].alias("column_b"),
        F.when((index_a == index_b) | (F.abs(r) > 1), F.signum(r))
        .otherwise(r)
        .alias("correlation"),
    )
