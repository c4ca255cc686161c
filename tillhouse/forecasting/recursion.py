"""Recursive multi-step forecasting with a one-step-ahead model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.forecasting.features import LAGS, season_features
from tillhouse.forecasting.models import Model

HORIZON = 6


def _advance_month(state_df: DataFrame) -> DataFrame:
    next_month = F.add_months("month", 1)
    return state_df.withColumns(
        {
            "month": next_month,
            "month_index": F.col("month_index") + 1,
            **season_features(next_month),
            **{
                lag: F.col(source_col)
                for lag, source_col in zip(LAGS, ("revenue", *LAGS))
            },
        }
    )


def forecast_recursive(
    model: Model,
    features_df: DataFrame,
    keys: Sequence[str] = (),
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast each series ``horizon`` months ahead, feeding each prediction back as a lag.

    Each series stays a single row, so all steps run in one stage and in parallel across series.
    """
    if horizon < 1:
        raise ValueError(f"the horizon must be at least one month, not {horizon}")
    latest = F.max(F.struct("month", "month_index", "revenue", *LAGS)).alias("latest")
    latest_df = (
        features_df.groupBy(*keys)
        .agg(latest)
        .dropna(subset="latest")
        .select(*keys, "latest.*")
    )

    state_df = model.attach(latest_df)
    step_cols = [f"step_{step}" for step in range(1, horizon + 1)]
    for step, step_col in enumerate(step_cols, start=1):
        prediction = F.col("prediction")
        result = F.struct(
            "month", F.lit(step).alias("step"), prediction.alias("forecast_revenue")
        )
        state_df = model.predict(_advance_month(state_df))
        state_df = state_df.withColumns({"revenue": prediction, step_col: result}).drop(
            "prediction"
        )
    return state_df.select(*keys, F.inline(F.array(*step_cols)))


def actuals_with_forecast(
    features_df: DataFrame, forecast_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Union actuals and forecasts in chronological order per series, labeled by ``kind``."""
    actuals_df = features_df.select(
        *keys,
        "month",
        F.lit("actual").alias("kind"),
        F.col("revenue").alias("actual_revenue"),
    )
    future_df = forecast_df.select(
        *keys, "month", F.lit("forecast").alias("kind"), "forecast_revenue"
    )
    return actuals_df.unionByName(future_df, allowMissingColumns=True).orderBy(
        *keys, "month"
    )
