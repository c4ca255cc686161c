"""Materialized revenue history for model training, evaluation and forecasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.forecasting import models
from tillhouse.forecasting.evaluation import evaluate_forecasts, holdout_predictions
from tillhouse.forecasting.features import (
    MIN_SERIES_MONTHS,
    add_features,
    chronological_split,
    has_all_lags,
    monthly_series,
)
from tillhouse.forecasting.recursion import HORIZON, forecast_recursive
from tillhouse.operators.frames import create_small_df
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize

DEFAULT_MODELS = ("linear", "forest")


class _PlaceholderModel(models.Model):
    """Fallback used when no series is long enough to train on. Only receives empty input."""

    def predict(self, df: DataFrame) -> DataFrame:
        return df.withColumn("prediction", F.lit(None).cast("double"))


class RevenueHistory:
    """Monthly series from a cleaned extract, materialized so the extract is read only once.

    Series shorter than ``min_months`` are excluded from training and prediction. They are
    listed in ``left_out`` instead of failing the job.
    """

    def __init__(
        self,
        sales_df: DataFrame,
        keys: Sequence[str] = (),
        min_months: int = MIN_SERIES_MONTHS,
    ):
        if min_months < MIN_SERIES_MONTHS:
            raise ValueError(
                f"a series needs at least {MIN_SERIES_MONTHS} months, not {min_months}"
            )
        series_length = F.count("*").over(Window.partitionBy(*keys))
        features_df = chronological_split(
            add_features(monthly_series(sales_df, keys), keys), keys
        )
        series_df = materialize(
            features_df.withColumn("months", series_length), "series"
        )
        has_min_months = F.col("months") >= min_months

        self.keys = tuple(keys)
        first_months_df = series_df.filter(F.col("month_index") == 0)
        self.left_out = first_months_df.filter(~has_min_months).select(*keys, "months")
        self.features = series_df.filter(has_all_lags())
        self.usable = self.features.filter(has_min_months)
        self.train = self.usable.filter(F.col("split") == "train")
        self.test = self.usable.filter(F.col("split") == "test")
        self._trainable = not series_df.filter(has_min_months).isEmpty()
        self._fitted: dict[str, models.Model] = {}

    def model(self, name: str) -> models.Model:
        """Return the named model, fitting it on the training set and caching it on first use."""
        trainers = {
            "linear": models.fit_linear,
            "linear_per_series": lambda train: models.fit_linear_per_series(
                train, self.keys
            ),
            "forest": models.fit_forest,
        }
        if name not in trainers:
            raise ValueError(
                f"model must be one of {', '.join(trainers)}, not {name!r}"
            )
        if name not in self._fitted:
            self._fitted[name] = (
                trainers[name](self.train) if self._trainable else _PlaceholderModel()
            )
        return self._fitted[name]

    def holdout(self, model_names: Sequence[str] = DEFAULT_MODELS) -> DataFrame:
        """Return each model's holdout predictions, using observed feature values."""
        fitted_models = map_concurrently(
            self.test.sparkSession, self.model, model_names
        )
        return holdout_predictions(
            dict(zip(model_names, fitted_models)), self.test, self.keys
        )

    def scores(
        self,
        model_names: Sequence[str] = DEFAULT_MODELS,
        holdout: DataFrame | None = None,
    ) -> DataFrame:
        """Return each model's metrics over the full holdout set and the training row count.

        Pass a materialized ``holdout`` to avoid recomputing the predictions.
        """
        train_count = self.train.agg(F.count("*")).scalar().alias("train_months")
        return evaluate_forecasts(
            holdout or self.holdout(model_names), model_names
        ).select(train_count, "*")

    def forecast(self, model_name: str, horizon: int = HORIZON) -> DataFrame:
        """Forecast ``horizon`` months ahead without refitting the model on the holdout set."""
        return forecast_recursive(
            self.model(model_name), self.usable, self.keys, horizon
        )

    def feature_importance(self) -> DataFrame:
        """Return the random forest's feature importances, or no rows if it cannot be trained."""
        spark = self.features.sparkSession
        if not self._trainable:
            return create_small_df(spark, models.IMPORTANCE_SCHEMA)
        return models.feature_importance(spark, self.model("forest"))
