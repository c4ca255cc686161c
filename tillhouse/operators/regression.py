"""Ordinary least squares regression for a single model or millions of per-group models.

MLlib's linear regression fits a single model, and picks an arbitrary solution when features are
collinear, as they are for a store with constant monthly sales. This module reduces the rows to the
small R factor of their QR factorisation and solves it by SVD. Unlike the normal equations, this
does not square the condition number, so a nearly linear series keeps its unique solution.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors need NumPy but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Singular values below this threshold, relative to the feature norms, are floating-point noise.
NOISE_TOLERANCE = 1e-13

# Maximum number of R factors collected to the driver, regardless of the partition count.
R_FACTORS_PER_MERGE = 1024


def _augmented_row(features: Sequence[str], label: str) -> Column:
    values = (F.col(name).cast("double") for name in (*features, label))
    return F.array(F.lit(1.0), *values).alias("numbers")


def _compute_r_factor(values: pa.Array, num_cols: int) -> np.ndarray:
    """Return the square R factor of the QR factorisation of the row-major matrix in ``values``."""
    matrix = np.vstack(
        [values.to_numpy().reshape(-1, num_cols), np.zeros((num_cols, num_cols))]
    )
    return np.linalg.qr(matrix, mode="r")


def _solve(r_factor: np.ndarray) -> np.ndarray:
    """Solve for the intercept and slopes. Dropping the first row of R centres the data."""
    norms = np.linalg.norm(r_factor[:, 1:-1], axis=0)
    norms[norms == 0] = 1
    # Scale each feature by its norm: month numbers and revenues differ by many orders of magnitude.
    u, sigma, vt = np.linalg.svd(r_factor[1:-1, 1:-1] / norms)
    basis = vt.T / norms[:, None]
    nonzero = sigma > NOISE_TOLERANCE
    slopes = basis[:, nonzero] @ (r_factor[1:-1, -1] @ u[:, nonzero] / sigma[nonzero])

    # The null space component does not affect the fit; remove it to get the minimum-norm solution.
    null_space = np.linalg.qr(basis[:, ~nonzero])[0]
    slopes -= null_space @ (null_space.T @ slopes)
    return np.append(
        (r_factor[0, -1] - r_factor[0, 1:-1] @ slopes) / r_factor[0, 0], slopes
    )


def fit_least_squares(
    df: DataFrame, features: Sequence[str], label: str
) -> list[float]:
    """Fit one model on any number of rows and return the intercept followed by the slopes.

    An R factor can stand in for its input rows, so partitions are merged by factorising again.
    """
    num_cols = len(features) + 2

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = pa.array([], pa.float64())
        for batch in batches:
            values = pa.concat_arrays([values, batch[0].flatten()])
            values = pa.array(_compute_r_factor(values, num_cols).ravel())
        if len(values):
            yield pa.record_batch([[values.to_pylist()]], ["numbers"])

    r_factors = df.select(_augmented_row(features, label)).mapInArrow(
        reduce_partition, "numbers array<double>"
    )
    groups = r_factors.groupBy(F.pmod(F.hash("numbers"), F.lit(R_FACTORS_PER_MERGE)))
    stacked = groups.agg(F.flatten(F.collect_list("numbers")).alias("numbers")).select(
        "numbers"
    )
    merged = stacked.mapInArrow(reduce_partition, r_factors.schema).toArrow()
    if not merged.num_rows:
        raise ValueError("there are no rows to fit a model on")
    return _solve(
        _compute_r_factor(merged[0].combine_chunks().flatten(), num_cols)
    ).tolist()


def fit_least_squares_by_group(
    df: DataFrame, features: Sequence[str], label: str, keys: Sequence[str]
) -> DataFrame:
    """Fit one model per small group, returning its intercept and slopes as ``coefficients``."""
    num_cols = len(features) + 2

    @F.arrow_udf("array<double>")
    def solve(groups: pa.Array) -> pa.Array:
        return pa.array(
            [_solve(_compute_r_factor(group.values, num_cols)) for group in groups]
        )

    rows = F.flatten(F.sort_array(F.collect_list(_augmented_row(features, label))))
    series = df.groupBy(*keys).agg(rows.alias("numbers"))
    return series.select(*keys, solve("numbers").alias("coefficients"))
