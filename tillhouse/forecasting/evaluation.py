"""Forecast model evaluation on holdout data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.forecasting.models import Model


def holdout_predictions(
    models: Mapping[str, Model], test_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``actual_revenue`` and one ``<name>_prediction`` per model for each holdout month."""
    for name, model in models.items():
        test_df = model.transform(test_df).withColumnRenamed(
            "prediction", f"{name}_prediction"
        )
    pred_cols = [f"{name}_prediction" for name in models]
    return test_df.select(
        *keys, "month", F.col("revenue").alias("actual_revenue"), *pred_cols
    )


def evaluate_forecasts(
    predictions_df: DataFrame, model_names: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Compute MAE, RMSE and R-squared columns for each model.

    R-squared is null when actual revenue is constant. Empty input produces no rows.
    """
    actual = F.col("actual_revenue")
    variance = F.when(F.min(actual) < F.max(actual), F.var_pop(actual))
    metric_exprs = []
    for name in model_names:
        error = F.col(f"{name}_prediction") - actual
        mse = F.avg(error * error)
        metric_exprs += [
            F.avg(F.abs(error)).alias(f"{name}_mae"),
            F.sqrt(mse).alias(f"{name}_rmse"),
            (1 - F.try_divide(mse, variance)).alias(f"{name}_r2"),
        ]
    metrics_df = predictions_df.groupBy(*keys).agg(
        F.count("*").alias("months"), *metric_exprs
    )
    return metrics_df.filter(F.col("months") > 0).drop("months")
