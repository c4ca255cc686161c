"""Queries that replay stored tables through the streaming jobs and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries.customers import CUSTOMER_TIERS_SQL
from tillhouse.queries.fragments import DISTINCT_ROWS_CTES, MERGED_INVENTORY_CTES
from tillhouse.queries.reports import MONTHLY_SALES_AND_PROFIT_SQL
from tillhouse.queries.stores import STORE_TOTALS_CTE
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import open_warehouse, raw_sales, stock_updates
from tillhouse.streaming import ingest, sales, stock
from tillhouse.streaming.replay import replay


def stream_ingest_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw sales file by file, cleaning rows and dropping invalid dates and duplicates."""
    input_dir = replay(raw_sales(spark, data_dir))
    output_dir = create_scratch_folder(spark, "ingest")
    ingest.ingest_raw_sales(spark, input_dir, output_dir).awaitTermination()
    return ingest.read_ingested_sales(spark, output_dir)


STREAM_INGEST_RAW_SALES_SQL = f"""WITH {DISTINCT_ROWS_CTES}
SELECT * REPLACE (coalesce(customer_name, 'Unknown Customer') AS customer_name,
                  coalesce(payment_method, 'Unknown') AS payment_method,
                  coalesce(discount, 0) AS discount)
FROM distinct_rows"""


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue and profit from separate order header and sales line streams."""
    wh = open_warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "monthly-sales")
    orders_source = replay(wh.orders)
    sales_source = replay(wh.sales)
    sales.start_monthly_sales_stream(
        spark, orders_source, sales_source, output_dir
    ).awaitTermination()
    return sales.get_monthly_sales_table(spark, output_dir).read().orderBy("month")


STREAM_MONTHLY_SALES_SQL = MONTHLY_SALES_AND_PROFIT_SQL


def stream_store_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's revenue, profit and order count from a stream of sales lines."""
    wh = open_warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "store-performance")
    sales.start_store_performance_stream(
        wh, replay(wh.sales), output_dir
    ).awaitTermination()
    return sales.get_store_performance_table(spark, output_dir).read()


STREAM_STORE_PERFORMANCE_SQL = f"WITH {STORE_TOTALS_CTE} SELECT * FROM takings"


def stream_customer_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's spend, latest order date and tier from a stream of sales lines."""
    wh = open_warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "customer-tiers")
    sales.start_customer_tiers_stream(
        wh, replay(wh.sales), output_dir
    ).awaitTermination()
    return sales.get_customer_tiers_table(spark, output_dir).read()


STREAM_CUSTOMER_TIERS_SQL = f"""WITH tiers AS ({CUSTOMER_TIERS_SQL})
SELECT customer_id, total_spend, last_order_date, customer_tier FROM tiers"""


def stream_reorder_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory below its reorder level after applying a stream of stock updates."""
    wh = open_warehouse(spark, data_dir)
    output_dir = create_scratch_folder(spark, "reorder-alerts")
    updates_source = replay(stock_updates(spark, data_dir))
    stock.start_reorder_alerts_stream(wh, updates_source, output_dir).awaitTermination()
    return stock.get_reorder_alerts_table(spark, output_dir).read()


STREAM_REORDER_ALERTS_SQL = f"""WITH {MERGED_INVENTORY_CTES}
SELECT product_id, store_id, product_name, stock_quantity, reorder_level, last_updated
FROM shelves JOIN wh_products USING (product_id) WHERE stock_quantity < reorder_level"""
