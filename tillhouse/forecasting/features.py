"""Monthly revenue series and feature engineering for the forecast models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.timeseries import resample_monthly

LAGS = ("lag_1", "lag_2", "lag_3")
FEATURES = ("month_index", "month_of_year", "quarter", *LAGS)

TEST_MONTHS = 6
# A series must cover the lag warm-up, the holdout period and at least one training month.
MIN_SERIES_MONTHS = len(LAGS) + TEST_MONTHS + 1


def monthly_series(sales_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Resample a cleaned extract to gap-filled monthly ``revenue``, in total or per key."""
    return resample_monthly(
        sales_df, "order_date", {"revenue": F.sum("sales_amount")}, keys
    )


def season_features(month: Column) -> dict[str, Column]:
    """Return the month-of-year and quarter feature expressions."""
    return {"month_of_year": F.month(month), "quarter": F.quarter(month)}


def add_features(series_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add trend, seasonality and revenue lag features. Lags are null at the start of a series."""
    series_window = Window.partitionBy(*keys).orderBy("month")
    return series_df.withColumns(
        {
            "month_index": F.row_number().over(series_window) - 1,
            **season_features(F.col("month")),
            **{
                name: F.lag("revenue", n).over(series_window)
                for n, name in enumerate(LAGS, start=1)
            },
        }
    )


def has_all_lags() -> Column:
    """Return true for months with enough history to populate every lag feature."""
    return F.col("month_index") >= len(LAGS)


def lag_features(series_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add features and drop months with incomplete lags."""
    return add_features(series_df, keys).filter(has_all_lags())


def chronological_split(
    features_df: DataFrame, keys: Sequence[str] = (), test_months: int = TEST_MONTHS
) -> DataFrame:
    """Add ``split``: ``test`` for the last ``test_months`` of each series, otherwise ``train``.

    A random split would leak future data into the training set.
    """
    series_window = Window.partitionBy(*keys).orderBy("month")
    is_test = F.lead("month", test_months).over(series_window).isNull()
    return features_df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def forecast_features(sales_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute revenue, features and split label per series and month from a cleaned extract."""
    return chronological_split(lag_features(monthly_series(sales_df, keys), keys), keys)
