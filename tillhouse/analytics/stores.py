"""Store performance comparisons. Window functions run over one row per store and region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import amount_per, percent, profit, revenue, total
from tillhouse.operators.ordering import bottom_n
from tillhouse.schemas import MONEY, STORES
from tillhouse.warehouse import Warehouse

STORE = ("store_id", "store_name")


def store_ranking(wh: Warehouse) -> DataFrame:
    """Return revenue by store and *customer* region, with the overall rank and region total."""
    totals = wh.by_order.groupBy(*STORE, "region").agg(revenue().alias("revenue"))
    ranked = totals.withColumns(
        {
            "revenue_rank": F.rank()
            .over(Window.orderBy(F.desc("revenue")))
            .cast("long"),
            "region_revenue": F.sum("revenue")
            .over(Window.partitionBy("region"))
            .cast(MONEY),
        }
    )
    return ranked.orderBy("revenue_rank", "store_id", "region")


def store_vs_region(wh: Warehouse) -> DataFrame:
    """Compare each store's revenue per customer region with that region's total for all stores."""
    return (
        store_ranking(wh)
        .drop("revenue_rank")
        .withColumnRenamed("revenue", "store_revenue")
    )


def lowest_margin_stores(wh: Warehouse, n: int = 3) -> DataFrame:
    """Return the ``n`` lowest-margin stores, which a revenue ranking would not reveal."""
    totals = wh.by_order.groupBy(*STORE).agg(
        revenue().alias("revenue"),
        profit().alias("profit"),
        percent(profit(), revenue()).alias("margin_pct"),
    )
    return bottom_n(totals, n, "margin_pct", "store_id")


def store_category_revenue(wh: Warehouse) -> DataFrame:
    """Return revenue by store name and category, highest first within each store."""
    totals = wh.lines.groupBy("store_name", "category").agg(revenue().alias("revenue"))
    return totals.orderBy("store_name", F.desc("revenue"), "category")


def store_month_matrix(wh: Warehouse) -> DataFrame:
    """Pivot revenue to one row per store name and one column per calendar month."""
    month = F.month("order_date")
    amount = F.col("sales_amount")
    agg_exprs = [
        total(F.when(month == n, amount)).alias(f"month_{n:02d}") for n in range(1, 13)
    ]
    return wh.by_order.groupBy("store_name").agg(*agg_exprs)


def store_performance(wh: Warehouse) -> DataFrame:
    """Return revenue, profit, order count and *store* region for each store with sales.

    Sales are included even if they have no matching customer or product record.
    """
    totals = wh.takings.groupBy("store_id").agg(
        revenue().alias("revenue"),
        profit().alias("profit"),
        F.sum("orders").alias("total_orders"),
    )
    return wh.stores.select(*STORES.columns).join(totals, "store_id")


def store_vs_peer_average(wh: Warehouse) -> DataFrame:
    """Compare store revenue with the regional average of stores with sales, highest first."""
    region_window = Window.partitionBy("region")
    peer_avg = amount_per(
        F.sum("revenue").over(region_window), F.count("*").over(region_window)
    )
    comparison = store_performance(wh).withColumns(
        {
            "peer_avg_revenue": peer_avg,
            "revenue_vs_peers": (F.col("revenue") - peer_avg).cast(MONEY),
        }
    )
    return comparison.orderBy(F.desc("revenue"), "store_id")
