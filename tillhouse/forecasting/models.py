"""Linear baseline and random forest models. Both add a ``prediction`` column to feature rows."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.forecasting.features import FEATURES
from tillhouse.operators.frames import create_small_df
from tillhouse.operators.regression import fit_least_squares, fit_least_squares_by_group
from tillhouse.schemas import DOUBLE, TEXT, build_schema

IMPORTANCE_SCHEMA = build_schema(feature=TEXT, importance=DOUBLE)

# Enough split candidates to distinguish every month in a five-year history.
MAX_BINS = 64


class Model(ABC):
    """A fitted model of monthly revenue."""

    def attach(self, df: DataFrame) -> DataFrame:
        """Add any non-feature columns that :meth:`predict` requires, such as coefficients."""
        return df

    @abstractmethod
    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` to the output of :meth:`attach` without a shuffle."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Return the input with an added ``prediction`` column."""
        return self.predict(self.attach(df)).select(*df.columns, "prediction")


class _LinearModel(Model):
    def predict(self, df: DataFrame) -> DataFrame:
        weights = F.col("coefficients")
        terms = (
            weights[index] * F.col(name) for index, name in enumerate(FEATURES, start=1)
        )
        return df.withColumn("prediction", sum(terms, start=weights[0]))


@dataclass(frozen=True)
class PooledLinearModel(_LinearModel):
    """Linear model with an intercept and coefficients shared by all series."""

    coefficients: list[float]

    def attach(self, df: DataFrame) -> DataFrame:
        return df.withColumn("coefficients", F.lit(self.coefficients))


@dataclass(frozen=True)
class PerSeriesLinearModel(_LinearModel):
    """Linear model with per-series intercepts and coefficients stored in a DataFrame."""

    coefficients: DataFrame
    keys: Sequence[str]

    def attach(self, df: DataFrame) -> DataFrame:
        return df.join(self.coefficients, list(self.keys))


def _assemble_features(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


@dataclass(frozen=True)
class RandomForestModel(Model):
    """Random forest shared by all series. Its trees predict the offset from ``mean``."""

    trees: RandomForestRegressionModel
    mean: float
    least: float
    greatest: float

    def predict(self, df: DataFrame) -> DataFrame:
        revenue = F.col("prediction") + self.mean
        clipped = F.least(F.greatest(revenue, F.lit(self.least)), F.lit(self.greatest))
        # Floating-point error can push an average of training revenues outside their range. Clip
        # only within a small tolerance so that real model errors are not masked.
        tolerance = 1e-6 + 1e-12 * max(abs(self.least), abs(self.greatest))
        corrected = F.when(F.abs(revenue - clipped) <= tolerance, clipped).otherwise(
            revenue
        )
        predictions_df = self.trees.transform(_assemble_features(df))
        return predictions_df.withColumn("prediction", corrected).drop("features")


def fit_linear(train: DataFrame) -> PooledLinearModel:
    """Fit pooled least squares with an intercept, using minimum-norm slopes if rank-deficient."""
    return PooledLinearModel(fit_least_squares(train, FEATURES, "revenue"))


def fit_linear_per_series(
    train: DataFrame, keys: Sequence[str]
) -> PerSeriesLinearModel:
    """Fit the same regression as :func:`fit_linear` independently for each series."""
    return PerSeriesLinearModel(
        fit_least_squares_by_group(train, FEATURES, "revenue", keys), keys
    )


def fit_forest(
    train: DataFrame, trees: int = 300, depth: int = 6, seed: int = 42
) -> RandomForestModel:
    """Fit a bootstrapped random forest regressor that considers all features at every split.

    Bootstrap sampling depends on row position within a partition. Partitioning and sorting by all
    columns makes it deterministic across clusters and after executor loss. With a short history,
    a tree can get an empty sample and predict 0, so the label is mean-centered.
    """
    revenue = F.col("revenue")
    row_count, mean, min_revenue, max_revenue = train.agg(
        F.count("*"), F.avg(revenue), F.min(revenue), F.max(revenue)
    ).first()
    if not row_count:
        raise ValueError("there are no rows to fit a model on")
    # Round because the low-order bits of a floating-point sum depend on summation order.
    df = train.select(
        *(F.round(name, 6).alias(name) for name in FEATURES),
        F.round(revenue - mean, 6).alias("label"),
    )
    # Every task sends split statistics for all trees, so scale partitions sublinearly with rows.
    num_partitions = math.ceil((row_count / 1000) ** (2 / 3))
    sorted_df = df.repartition(num_partitions, *df.columns).sortWithinPartitions(
        *df.columns
    )
    regressor = RandomForestRegressor(
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        featureSubsetStrategy="all",
        maxBins=MAX_BINS,
    )
    return RandomForestModel(
        regressor.fit(_assemble_features(sorted_df)), mean, min_revenue, max_revenue
    )


def feature_importance(spark: SparkSession, forest: RandomForestModel) -> DataFrame:
    """Return normalized impurity-based feature importances in ascending order."""
    importances = zip(FEATURES, forest.trees.featureImportances.toArray().tolist())
    return create_small_df(
        spark, IMPORTANCE_SCHEMA, sorted(importances, key=lambda pair: pair[1])
    )
