"""Queries on customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import customers
from tillhouse.analytics.slicers import Slicers, slice_sales
from tillhouse.queries.fragments import LINES_CTE, ORDER_VALUE, ORDERS, REVENUE, TIER
from tillhouse.sources.tables import open_warehouse

_CUSTOMER_TOTALS_CTES = f"""{LINES_CTE},
buyers AS (
    SELECT customer_id, customer_name, {REVENUE} AS total_spend, {ORDERS} AS order_count,
           {ORDER_VALUE} AS avg_order_value, {TIER} AS customer_tier,
           min(order_date) AS first_order_date, max(order_date) AS last_order_date
    FROM lines GROUP BY customer_id, customer_name)"""


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime revenue."""
    return customers.top_customers(open_warehouse(spark, data_dir), n)


TOP_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_TOTALS_CTES}
SELECT customer_id, customer_name, total_spend AS lifetime_revenue, order_count AS total_orders
FROM buyers
ORDER BY total_spend DESC, customer_id LIMIT 10"""


def top_customers_by_order_value(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` customers by average order value."""
    return customers.top_customers_by_order_value(open_warehouse(spark, data_dir), n)


TOP_CUSTOMERS_BY_ORDER_VALUE_SQL = f"""WITH {_CUSTOMER_TOTALS_CTES}
SELECT customer_id, customer_name, avg_order_value FROM buyers
ORDER BY avg_order_value DESC, customer_id LIMIT 10"""


def customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend tier, order count and latest order date of each customer with purchases."""
    return customers.customer_tiers(open_warehouse(spark, data_dir))


CUSTOMER_TIERS_SQL = f"""WITH {_CUSTOMER_TOTALS_CTES}
SELECT customer_id, customer_name, total_spend, order_count, last_order_date, customer_tier
FROM buyers
ORDER BY total_spend DESC, customer_id"""


def customer_scorecard(
    spark: SparkSession, data_dir: str, slicers: Slicers = Slicers(), n: int = 20
) -> DataFrame:
    """Return revenue, order count and tier for the top ``n`` customer names by revenue."""
    return customers.customer_scorecard(
        slice_sales(open_warehouse(spark, data_dir), slicers), n
    )


CUSTOMER_SCORECARD_SQL = f"""WITH {LINES_CTE}
SELECT customer_name, {REVENUE} AS total_revenue, {ORDERS} AS total_orders, {TIER} AS customer_tier
FROM lines GROUP BY customer_name
ORDER BY total_revenue DESC, customer_name LIMIT 20"""


def churn_risk_customers(
    spark: SparkSession, data_dir: str, months: int = 6
) -> DataFrame:
    """Return customers whose latest purchase predates the last ``months`` months of the data."""
    return customers.churn_risk_customers(open_warehouse(spark, data_dir), months)


CHURN_RISK_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_TOTALS_CTES}
SELECT customer_id, customer_name, last_order_date FROM buyers
QUALIFY last_order_date < max(last_order_date) OVER () - INTERVAL 6 MONTH
ORDER BY last_order_date, customer_id"""


def above_average_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose total spend exceeds the average for customers with purchases."""
    return customers.above_average_customers(open_warehouse(spark, data_dir))


ABOVE_AVERAGE_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_TOTALS_CTES}
SELECT customer_id, customer_name, total_spend FROM buyers
QUALIFY total_spend * count(*) OVER () > sum(total_spend) OVER ()
ORDER BY total_spend DESC, customer_id"""


def customer_order_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest order dates of each customer with purchases."""
    return customers.customer_order_span(open_warehouse(spark, data_dir))


CUSTOMER_ORDER_SPAN_SQL = f"""WITH {_CUSTOMER_TOTALS_CTES}
SELECT customer_id, customer_name, first_order_date AS first_order, last_order_date AS last_order
FROM buyers"""


def new_vs_returning_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning customers by month."""
    return customers.new_vs_returning_customers(open_warehouse(spark, data_dir))


NEW_VS_RETURNING_CUSTOMERS_SQL = f"""WITH {_CUSTOMER_TOTALS_CTES}
SELECT make_date(year, lines.month, 1) AS month,
       count(DISTINCT customer_id) FILTER (order_date = first_order_date) AS new_customers,
       count(DISTINCT customer_id) FILTER (order_date > first_order_date) AS returning_customers
FROM lines JOIN buyers USING (customer_id) GROUP BY ALL
ORDER BY ALL"""
