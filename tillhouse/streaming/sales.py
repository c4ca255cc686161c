"""Streaming sales aggregations by month, store and customer.

Line items can arrive arbitrarily late, so no watermark could evict streaming state, and a
streaming join or deduplication would send all rows of a hot key to one task. These jobs therefore
keep their state in tables. Each batch is aggregated before it is joined, and uses adaptive query
execution like any other query.

Each job has a companion function that returns its output table. Warehouse tables are read as of
the start of the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.analytics.dashboard import fill_monthly_totals
from tillhouse.functions.bands import spend_tier
from tillhouse.functions.money import coalesce_zero, profit, revenue, total
from tillhouse.operators.frames import prune_by_batch_keys
from tillhouse.schemas import DATE, LONG, MONEY, ORDERS, SALES, TEXT, build_schema
from tillhouse.streaming.batch_log import BatchLog, exclude_seen_keys
from tillhouse.streaming.live_table import LiveTable
from tillhouse.streaming.runtime import FileStreamSource, cached, start
from tillhouse.warehouse import Warehouse


def get_monthly_sales_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of revenue and profit for every ``yyyy-MM`` from first to last sale."""
    return LiveTable(
        spark, folder, build_schema(month=TEXT, revenue=MONEY, profit=MONEY)
    )


def get_store_performance_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of revenue, profit and order count for each store with sales."""
    schema = build_schema(
        store_id=TEXT,
        store_name=TEXT,
        region=TEXT,
        revenue=MONEY,
        profit=MONEY,
        total_orders=LONG,
    )
    return LiveTable(spark, folder, schema)


def get_customer_tiers_table(spark: SparkSession, folder: str) -> LiveTable:
    """Return the table of spend, latest order date and tier for each customer with purchases."""
    schema = build_schema(
        customer_id=TEXT, total_spend=MONEY, last_order_date=DATE, customer_tier=TEXT
    )
    return LiveTable(spark, folder, schema, key=["customer_id"])


def start_monthly_sales_stream(
    spark: SparkSession,
    orders: FileStreamSource,
    sales: FileStreamSource,
    output_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain monthly totals from order headers and line items that can arrive in either order.

    All order dates are logged, along with per-order totals of line items that arrive before their
    header. Each header must arrive exactly once. It is then joined to its pending totals, so no
    logged row is ever updated.
    """
    table = get_monthly_sales_table(spark, output_dir)
    dates_schema = build_schema(order_id=TEXT, order_date=DATE)
    totals_schema = build_schema(order_id=TEXT, sales_amount=MONEY, profit_amount=MONEY)
    dates_log = BatchLog(spark, f"{output_dir}/_order_dates", dates_schema, "order_id")
    pending_log = BatchLog(
        spark, f"{output_dir}/_early_lines", totals_schema, "order_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        dates_log.append(batch.filter(F.col("order_date").isNotNull()), batch_id)
        new_headers = dates_log.of(batch_id)
        pending_df = prune_by_batch_keys(
            pending_log.before(batch_id), new_headers, "order_id"
        )
        prior_totals = table.before(batch_id).select(
            F.to_date("month", "yyyy-MM").alias("order_date"),
            F.col("revenue").alias("sales_amount"),
            F.col("profit").alias("profit_amount"),
        )
        lines_by_order = batch.filter(F.col("sale_id").isNotNull()).groupBy("order_id")
        order_totals = lines_by_order.agg(
            revenue().alias("sales_amount"), profit().alias("profit_amount")
        )
        with cached(order_totals):
            headers = prune_by_batch_keys(
                dates_log.before(batch_id + 1), order_totals, "order_id"
            )
            with cached(order_totals.join(headers, "order_id")) as matched_df:
                pending_log.append(
                    order_totals.join(matched_df, "order_id", "left_anti"), batch_id
                )
                new_sales = matched_df.union(
                    pending_df.join(new_headers, "order_id")
                ).drop("order_id")
                table.replace(
                    fill_monthly_totals(new_sales.unionByName(prior_totals)), batch_id
                )

    combined_stream = orders.stream(spark, ORDERS.schema).unionByName(
        sales.stream(spark, SALES.schema), allowMissingColumns=True
    )
    return start(combined_stream, process_batch, output_dir, every)


def start_store_performance_stream(
    wh: Warehouse, sales: FileStreamSource, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-store totals. Each order is counted once, when its first line item arrives."""
    spark = wh.orders.sparkSession
    table = get_store_performance_table(spark, output_dir)
    orders_schema = build_schema(order_id=TEXT, store_id=TEXT)
    orders_log = BatchLog(
        spark, f"{output_dir}/_counted_orders", orders_schema, "order_id"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        order_totals = batch.groupBy("order_id").agg(
            revenue().alias("revenue"), profit().alias("profit")
        )
        headers = prune_by_batch_keys(wh.orders, batch, "order_id").select(
            "order_id", "store_id"
        )
        with cached(order_totals.join(headers, "order_id")) as matched_df:
            orders_log.append(
                exclude_seen_keys(matched_df, orders_log.before(batch_id), "order_id"),
                batch_id,
            )
            new_orders = orders_log.of(batch_id).withColumn("total_orders", F.lit(1))
            store_totals = (
                matched_df.unionByName(new_orders, allowMissingColumns=True)
                .unionByName(table.before(batch_id), allowMissingColumns=True)
                .groupBy("store_id")
                .agg(
                    total("revenue").alias("revenue"),
                    total("profit").alias("profit"),
                    F.sum("total_orders").alias("total_orders"),
                )
            )
            table.replace(store_totals.join(wh.stores, "store_id"), batch_id)

    return start(sales.stream(spark, SALES.schema), process_batch, output_dir, every)


def start_customer_tiers_stream(
    wh: Warehouse, sales: FileStreamSource, output_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-customer spend and tier. Each batch upserts only customers with new sales."""
    spark = wh.orders.sparkSession
    table = get_customer_tiers_table(spark, output_dir)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        total_spend = (F.col("sales_amount") + coalesce_zero("total_spend")).cast(MONEY)
        customer_totals = wh.with_sales(batch).by_customer
        with cached(
            customer_totals.select("customer_id", "sales_amount", "last_order")
        ) as customer_totals:
            changes = customer_totals.join(
                table.rows_for(customer_totals, batch_id), "customer_id", "left"
            ).select(
                "customer_id",
                total_spend.alias("total_spend"),
                F.greatest("last_order", "last_order_date").alias("last_order_date"),
                spend_tier(total_spend).alias("customer_tier"),
            )
            table.upsert(changes, batch_id)

    return start(sales.stream(spark, SALES.schema), process_batch, output_dir, every)
