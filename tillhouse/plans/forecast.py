"""Forecasting jobs for chain-wide total revenue and for multiple series."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.forecasting.features import MIN_SERIES_MONTHS
from tillhouse.forecasting.history import RevenueHistory
from tillhouse.forecasting.recursion import HORIZON, actuals_with_forecast
from tillhouse.schemas import FORECAST_SCHEMA
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources.csv_files import (
    ForecastNotFound,
    read_clean_sales,
    read_forecast,
    write_and_read_csv,
    write_csv,
)
from tillhouse.sources.tables import store

log = logging.getLogger(__name__)

FORECAST_NAME = "forecast"
FORECAST_FILE = f"{FORECAST_NAME}.csv"


def forecast_total_revenue(
    spark: SparkSession,
    extract_path: str,
    output_dir: str,
    horizon: int = HORIZON,
    multiline: bool = True,
) -> DataFrame:
    """Forecast a cleaned CSV extract's monthly revenue; return the actuals and the stored forecast.

    Uses the random forest model. Its holdout predictions, scores against the linear baseline and
    feature importances are written alongside the forecast.
    """
    history = RevenueHistory(read_clean_sales(spark, extract_path, multiline))
    holdout = history.holdout()

    def evaluate_models() -> None:
        stored = write_and_read_csv(holdout, output_dir, "holdout")
        write_csv(history.scores(holdout=stored), output_dir, "model_scores")

    def write_forecast() -> DataFrame:
        predictions = history.forecast("forest", horizon).select(
            "month", "forecast_revenue"
        )
        write_csv(predictions.toDF(*FORECAST_SCHEMA.names), output_dir, FORECAST_NAME)
        return predictions

    forecast, *_ = run_concurrently(
        spark,
        write_forecast,
        evaluate_models,
        lambda: write_csv(
            history.feature_importance(), output_dir, "feature_importance"
        ),
    )
    try:
        forecast = read_forecast(spark, f"{output_dir}/{FORECAST_FILE}").toDF(
            *forecast.columns
        )
    except ForecastNotFound:
        log.warning(
            "No forecast was made: it takes at least %d months", MIN_SERIES_MONTHS
        )
    return actuals_with_forecast(history.features, forecast)


@dataclass(frozen=True)
class SeriesForecast:
    """The stored results of :func:`forecast_series`."""

    keys: Sequence[str]
    forecast: DataFrame
    holdout: DataFrame
    left_out: DataFrame

    def timeline(self) -> DataFrame:
        """Return the union of each series' holdout and forecast rows, labelled by ``kind``."""
        forecast = self.forecast.withColumnRenamed(
            "forecast_revenue", "predicted_revenue"
        )
        combined = self.holdout.withColumn("kind", F.lit("holdout")).unionByName(
            forecast.withColumn("kind", F.lit("forecast")), allowMissingColumns=True
        )
        return combined.select(
            *self.keys, "month", "kind", "actual_revenue", "predicted_revenue"
        )


def forecast_series(
    flat: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    model: str = "forest",
    min_months: int = MIN_SERIES_MONTHS,
    horizon: int = HORIZON,
) -> SeriesForecast:
    """Overwrite each series' forecast and holdout, and the list of series too short to forecast."""
    history = RevenueHistory(flat, keys, min_months)
    holdout = history.holdout([model])
    outputs = {
        "forecast": history.forecast(model, horizon),
        "holdout": holdout.withColumnRenamed(
            f"{model}_prediction", "predicted_revenue"
        ),
        "left_out": history.left_out,
    }
    spark = flat.sparkSession
    stored = map_concurrently(
        spark, lambda name: store(outputs[name], output_dir, name), outputs
    )
    result = SeriesForecast(keys, *stored)
    if num_skipped := result.left_out.count():
        log.warning(
            "%d series under %d months are left out; see %s",
            num_skipped,
            min_months,
            output_dir,
        )
    return result
