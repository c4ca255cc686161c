"""Customer spend, retention and churn metrics. Includes only customers with a sales line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.bands import SPEND_TIERS, spend_tier
from tillhouse.functions.dates import month_start
from tillhouse.functions.money import amount_per, revenue
from tillhouse.operators.frames import scalar_aggregate
from tillhouse.operators.ordering import top_n
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import Warehouse

CUSTOMER_KEYS = ("customer_id", "customer_name")


def top_customers(wh: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by lifetime revenue."""
    lifetime_totals = wh.by_customer.select(
        *CUSTOMER_KEYS,
        F.col("sales_amount").alias("lifetime_revenue"),
        F.col("orders").alias("total_orders"),
    )
    return top_n(lifetime_totals, n, "lifetime_revenue", "customer_id")


def top_customers_by_order_value(wh: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by average order value, compared at cent precision."""
    avg_order_value = amount_per(F.col("sales_amount"), F.col("orders"))
    order_values = wh.by_customer.select(
        *CUSTOMER_KEYS, avg_order_value.alias("avg_order_value")
    )
    return top_n(order_values, n, "avg_order_value", "customer_id")


def customer_tiers(
    wh: Warehouse, thresholds: Mapping[str, int] = SPEND_TIERS
) -> DataFrame:
    """Return each customer's spend, order count, last order date and tier, highest spend first."""
    tiers = wh.by_customer.select(
        *CUSTOMER_KEYS,
        F.col("sales_amount").alias("total_spend"),
        F.col("orders").alias("order_count"),
        F.col("last_order").alias("last_order_date"),
        spend_tier(F.col("sales_amount"), thresholds).alias("customer_tier"),
    )
    return tiers.orderBy(F.desc("total_spend"), "customer_id")


def customer_scorecard(wh: Warehouse, n: int = 20) -> DataFrame:
    """Return revenue, order count and tier for the top ``n`` customers, grouped by name, not ID."""
    totals_by_name = wh.by_customer.groupBy("customer_name").agg(
        revenue().alias("total_revenue"),
        F.sum("orders").alias("total_orders"),
        spend_tier(revenue()).alias("customer_tier"),
    )
    return top_n(totals_by_name, n, "total_revenue", "customer_name")


def churn_risk_customers(wh: Warehouse, months: int = 6) -> DataFrame:
    """Return customers with no orders in the last ``months`` months, longest inactive first.

    The cutoff is relative to the latest sale, so an old extract does not flag every customer.
    """
    last_orders = wh.by_customer.select(
        *CUSTOMER_KEYS, F.col("last_order").alias("last_order_date")
    )
    last_orders = materialize(last_orders, "last-orders")
    cutoff = scalar_aggregate(
        last_orders, F.add_months(F.max("last_order_date"), -months)
    )
    return last_orders.filter(F.col("last_order_date") < cutoff).orderBy(
        "last_order_date", "customer_id"
    )


def above_average_customers(wh: Warehouse) -> DataFrame:
    """Return customers whose spend exceeds the mean of purchasing customers, highest first."""
    spend = wh.by_customer.select(
        *CUSTOMER_KEYS, F.col("sales_amount").alias("total_spend")
    )
    spend = materialize(spend, "spend")
    # Spend is in whole cents, so comparing it with the mean truncated to cents is exact.
    mean_cents = scalar_aggregate(spend, F.expr("sum(total_spend) * 100 div count(*)"))
    above_average = spend.filter(F.col("total_spend") * 100 > mean_cents)
    return above_average.orderBy(F.desc("total_spend"), "customer_id")


def customer_order_span(wh: Warehouse) -> DataFrame:
    """Return each customer's first and last order dates."""
    return wh.by_customer.select(*CUSTOMER_KEYS, "first_order", "last_order")


def new_vs_returning_customers(wh: Warehouse) -> DataFrame:
    """Count new and returning customers per month.

    Any order after the first order date counts as returning, so a customer can be both in one
    month. Each window partition has one row per month, regardless of the customer's order count.
    """
    customer_months = wh.baskets.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(F.min("order_date").alias("earliest"), F.max("order_date").alias("latest"))
    first_order = F.min("earliest").over(Window.partitionBy("customer_id"))
    activity = customer_months.join(
        wh.customers, "customer_id", "left_semi"
    ).withColumn("first", first_order)
    counts = activity.groupBy("month").agg(
        F.count_if(F.col("earliest") == F.col("first")).alias("new_customers"),
        F.count_if(F.col("latest") > F.col("first")).alias("returning_customers"),
    )
    return counts.orderBy("month")
