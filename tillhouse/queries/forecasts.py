"""Queries that forecast monthly revenue from the cleaned extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.forecasting import features
from tillhouse.forecasting.history import RevenueHistory
from tillhouse.operators.frames import ensure_min_partitions
from tillhouse.plans.forecast import forecast_series, forecast_total_revenue
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import flat_sales

# A per-series model's training data should cover all twelve calendar months.
MIN_MONTHS_FOR_LOCAL_MODEL = len(features.LAGS) + 12 + features.TEST_MONTHS


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per product with model features and a train/test split label."""
    return features.forecast_features(flat_sales(spark, data_dir), ["product_id"])


FORECAST_FEATURES_SQL = """
WITH sold AS (
    SELECT product_id, date_trunc('month', order_date)::DATE AS month, sum(sales_amount) AS amount
    FROM flat_sales GROUP BY ALL),
spans AS (
    SELECT product_id, min(month) AS first_month, (SELECT max(month) FROM sold) AS last_month
    FROM sold WHERE product_id IS NOT NULL GROUP BY product_id),
calendar AS (
    SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS month
    FROM spans)
SELECT product_id, month, coalesce(amount, 0) AS revenue,
       date_diff('month', first_month, month)::INT AS month_index,
       month(month)::INT AS month_of_year, quarter(month)::INT AS quarter,
       lag(revenue, 1) OVER in_time AS lag_1, lag(revenue, 2) OVER in_time AS lag_2,
       lag(revenue, 3) OVER in_time AS lag_3,
       if(date_diff('month', month, last_month) < 6, 'test', 'train') AS split
FROM calendar LEFT JOIN sold USING (product_id, month)
WINDOW in_time AS (PARTITION BY product_id ORDER BY month)
QUALIFY month_index >= 3"""


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return linear baseline and random forest predictions with actuals for the six-month holdout."""
    return RevenueHistory(flat_sales(spark, data_dir)).holdout()


def forecast_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout error metrics for the linear baseline and the random forest."""
    return RevenueHistory(flat_sales(spark, data_dir)).scores()


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the importance of each of the six features in the random forest revenue model."""
    return RevenueHistory(flat_sales(spark, data_dir)).feature_importance()


def forecast_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on the cleaned extract; return monthly actuals and a six-month forecast."""
    extract_path = export_csv(
        ensure_min_partitions(flat_sales(spark, data_dir).drop("line_no"))
    )
    return forecast_total_revenue(
        spark, extract_path, create_scratch_folder(spark, "forecast")
    )


def forecast_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue with a separate linear model for each store."""
    sales_df = flat_sales(spark, data_dir)
    output_dir = create_scratch_folder(spark, "forecast")
    run = forecast_series(
        sales_df,
        ["store_id"],
        output_dir,
        "linear_per_series",
        MIN_MONTHS_FOR_LOCAL_MODEL,
    )
    return run.forecast


def forecast_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue with a separate linear model for each product category."""
    sales_df = flat_sales(spark, data_dir)
    output_dir = create_scratch_folder(spark, "forecast")
    run = forecast_series(
        sales_df,
        ["category"],
        output_dir,
        "linear_per_series",
        MIN_MONTHS_FOR_LOCAL_MODEL,
    )
    return run.forecast


def forecast_by_store_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict six holdout and six future months per store and category with a global random forest."""
    sales_df = flat_sales(spark, data_dir)
    output_dir = create_scratch_folder(spark, "forecast")
    return forecast_series(
        sales_df, ["store_id", "category"], output_dir, "forest"
    ).timeline()


def forecast_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months of revenue for every product with a global linear model."""
    sales_df = flat_sales(spark, data_dir)
    output_dir = create_scratch_folder(spark, "forecast")
    return forecast_series(sales_df, ["product_id"], output_dir, "linear").forecast
