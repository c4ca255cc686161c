"""Revenue trend queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import trends
from tillhouse.queries.fragments import LINES_CTE, ORDERS, REVENUE, rounded_divide_sql
from tillhouse.sources.tables import open_warehouse

_TREND_CTE = f"""{LINES_CTE},
months AS (SELECT year, month, month_name, {REVENUE} AS revenue FROM lines GROUP BY ALL),
framed AS (
    SELECT *, lag(revenue) OVER in_time AS prev_month_revenue,
           sum(revenue) OVER (in_time ROWS 2 PRECEDING) AS recent,
           count(*) OVER (in_time ROWS 2 PRECEDING) AS recent_months,
           sum(revenue) OVER in_time AS so_far
    FROM months WINDOW in_time AS (ORDER BY year, month)),
trend AS (
    SELECT year, month, month_name, revenue, prev_month_revenue,
           {rounded_divide_sql("100 * (revenue - prev_month_revenue)", "prev_month_revenue")}
               AS mom_growth_pct,
           {rounded_divide_sql("recent", "recent_months")} AS moving_avg_3m,
           so_far::DECIMAL(22, 2) AS cumulative_revenue
    FROM framed)"""

_DAY_TYPE = "if(isodow(order_date) >= 6, 'Weekend', 'Weekday')"
_SEASON = "if(month >= 10, 'Festive (Oct-Dec)', 'Rest of Year')"


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue with its growth rate, three-month moving average and running total."""
    return trends.monthly_revenue_trend(open_warehouse(spark, data_dir))


MONTHLY_REVENUE_TREND_SQL = f"""WITH {_TREND_CTE} SELECT * FROM trend
ORDER BY year, month"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue for each month that has sales."""
    return trends.monthly_revenue(open_warehouse(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""WITH {_TREND_CTE} SELECT * FROM months
ORDER BY year, month"""


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return trends.month_over_month_growth(open_warehouse(spark, data_dir))


MONTH_OVER_MONTH_GROWTH_SQL = f"""WITH {_TREND_CTE}
SELECT year, month, revenue, prev_month_revenue, mom_growth_pct FROM trend
ORDER BY year, month"""


def moving_average_revenue(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Return monthly revenue with its ``n``-month moving average."""
    return trends.moving_average_revenue(open_warehouse(spark, data_dir), n)


MOVING_AVERAGE_REVENUE_SQL = f"""WITH {_TREND_CTE}
SELECT year, month, revenue, moving_avg_3m FROM trend
ORDER BY year, month"""


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running total of revenue by month."""
    return trends.cumulative_revenue(open_warehouse(spark, data_dir))


CUMULATIVE_REVENUE_SQL = f"""WITH {_TREND_CTE}
SELECT year, month, revenue, cumulative_revenue FROM trend
ORDER BY year, month"""


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by calendar quarter."""
    return trends.quarterly_revenue(open_warehouse(spark, data_dir))


QUARTERLY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT year, quarter, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY year, quarter"""


def yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by calendar year."""
    return trends.yearly_revenue(open_warehouse(spark, data_dir))


YEARLY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT year, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY year"""


def quarterly_yearly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarterly revenue with the yearly total."""
    return trends.quarterly_yearly_revenue(open_warehouse(spark, data_dir))


QUARTERLY_YEARLY_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT year, quarter, {REVENUE} AS revenue,
       (sum(revenue) OVER (PARTITION BY year))::DECIMAL(22, 2) AS year_revenue
FROM lines GROUP BY year, quarter
ORDER BY year, quarter"""


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts for weekends and weekdays."""
    return trends.weekend_vs_weekday(open_warehouse(spark, data_dir))


WEEKEND_VS_WEEKDAY_SQL = f"""WITH {LINES_CTE}
SELECT {_DAY_TYPE} AS day_type, {REVENUE} AS revenue, {ORDERS} AS orders FROM lines GROUP BY ALL"""


def day_of_week_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by day of week, highest first."""
    return trends.day_of_week_revenue(open_warehouse(spark, data_dir))


DAY_OF_WEEK_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT dayname(order_date) AS weekday, {REVENUE} AS revenue FROM lines GROUP BY ALL
ORDER BY revenue DESC, weekday"""


def festive_season_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare October to December revenue with the rest of the year."""
    return trends.festive_season_revenue(open_warehouse(spark, data_dir))


FESTIVE_SEASON_REVENUE_SQL = f"""WITH {LINES_CTE}
SELECT {_SEASON} AS season, {REVENUE} AS revenue FROM lines GROUP BY ALL"""


def calendar_revenue_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order counts by day type, day of week and season in one DataFrame."""
    return trends.calendar_revenue_splits(open_warehouse(spark, data_dir))


CALENDAR_REVENUE_SPLITS_SQL = f"""WITH {LINES_CTE}
SELECT 'day_type' AS split, {_DAY_TYPE} AS label, {REVENUE} AS revenue, {ORDERS} AS orders
FROM lines GROUP BY ALL
UNION ALL SELECT 'weekday', dayname(order_date), {REVENUE}, {ORDERS} FROM lines GROUP BY ALL
UNION ALL SELECT 'season', {_SEASON}, {REVENUE}, {ORDERS} FROM lines GROUP BY ALL"""
