"""Queries that merge incoming data into a copy of the warehouse or refresh its summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import merge
from tillhouse.plans.partition import partition_sales
from tillhouse.plans.summary import SOURCE_TABLES, MonthlySummary
from tillhouse.plans.update import update_warehouse
from tillhouse.queries.fragments import (
    LINES_CTE,
    MERGED_INVENTORY_CTES,
    ORDERS,
    PROFIT,
    REVENUE,
    UNITS,
    nullif_empty_sql,
)
from tillhouse.queries.modelling import BUILD_PRODUCTS_SQL, NUMERIC_CASTS
from tillhouse.schemas import FLAT_SALES_SCHEMA
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import (
    flat_sales,
    open_warehouse,
    stock_updates,
    write_warehouse,
)

_NON_NULL_NUMERIC_COUNT = (
    "list_count([quantity, discount, sales_amount, cost_amount, profit_amount])"
)

_INCOMING_ROWS_CTE = f"""sent AS (
    SELECT * FROM (SELECT * REPLACE ({NUMERIC_CASTS}), {_NON_NULL_NUMERIC_COUNT} AS numbers FROM flat_sales)
    WHERE COLUMNS(['order_id', 'customer_id', 'store_id', 'product_id', 'sales_amount'])
          IS NOT NULL AND {_NON_NULL_NUMERIC_COUNT} = numbers)"""


def upsert_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the cleaned extract and return every row with its merge action."""
    extract_df = flat_sales(spark, data_dir)
    target_dir = create_scratch_folder(spark, "warehouse")
    return merge.upsert_customers(extract_df, target_dir, source_dir=data_dir)


UPSERT_CUSTOMERS_SQL = """
WITH sent AS (
    SELECT * FROM flat_sales
    WHERE length(customer_id) <= 10 AND length(customer_name) <= 100 AND length(city) <= 50
      AND length(coalesce(state, '')) <= 50 AND length(region) <= 20
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY order_date DESC, line_no DESC) = 1),
merged AS (
    SELECT customer_id,
           if(s.customer_name = 'Unknown Customer' AND c.customer_name IS NOT NULL,
              c.customer_name, s.customer_name) AS customer_name, s.city, s.state, s.region
    FROM sent s LEFT JOIN wh_customers c USING (customer_id)
    UNION ALL SELECT * FROM wh_customers ANTI JOIN sent USING (customer_id))
SELECT *, CASE WHEN customer_id NOT IN (SELECT customer_id FROM wh_customers) THEN 'inserted'
               WHEN customer_id IN (SELECT customer_id FROM (FROM merged EXCEPT FROM wh_customers))
               THEN 'updated' ELSE 'unchanged' END AS action
FROM merged"""


def merge_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the cleaned extract into orders and sales, and aggregate the result by month."""
    extract_df = flat_sales(spark, data_dir)
    target_dir = create_scratch_folder(spark, "warehouse")
    return merge.merge_sales(extract_df, target_dir, source_dir=data_dir)


MERGE_SALES_EXTRACT_SQL = f"""
WITH {_INCOMING_ROWS_CTE},
headers AS (
    SELECT order_id, arg_min(order_date, line_no) AS order_date,
           if(order_id IN (SELECT order_id FROM wh_orders), 'replaced', 'inserted') AS action
    FROM sent GROUP BY order_id
    UNION ALL SELECT order_id, order_date, NULL FROM wh_orders ANTI JOIN sent USING (order_id)),
merged AS (
    SELECT order_id, sales_amount FROM sent
    UNION ALL SELECT order_id, sales_amount FROM wh_sales ANTI JOIN sent USING (order_id))
SELECT date_trunc('month', order_date)::DATE AS month, {ORDERS} AS orders,
       {ORDERS} FILTER (action = 'inserted') AS inserted_orders,
       {ORDERS} FILTER (action = 'replaced') AS replaced_orders,
       count(sales_amount) AS line_items, coalesce({REVENUE}, 0) AS revenue
FROM headers LEFT JOIN merged USING (order_id) GROUP BY ALL
ORDER BY month"""


def upsert_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stock updates and return the inventory snapshot with each row's merge action."""
    updates_df = stock_updates(spark, data_dir)
    target_dir = create_scratch_folder(spark, "warehouse")
    return merge.upsert_inventory(updates_df, target_dir, source_dir=data_dir).drop(
        "inventory_id"
    )


UPSERT_INVENTORY_SQL = f"""WITH {MERGED_INVENTORY_CTES}
SELECT product_id, store_id, stock_quantity, reorder_level, last_updated, action FROM shelves"""


def refresh_monthly_summary(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Process all sales in incremental batches and return the month, store and category summary."""
    summary = MonthlySummary(spark, create_scratch_folder(spark, "summary"))
    summary.refresh(open_warehouse(spark, data_dir), num_batches)
    return summary.read()


REFRESH_MONTHLY_SUMMARY_SQL = f"""WITH {LINES_CTE}
SELECT make_date(year, lines.month, 1) AS month, store_id, category, count(*) AS line_items,
       {ORDERS} AS orders, {UNITS} AS units, {REVENUE} AS revenue, {PROFIT} AS profit
FROM lines GROUP BY ALL"""


def update_warehouse_from_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cleaned extract to a warehouse copy and return its summary with prior revenue."""
    target_dir = create_scratch_folder(spark, "warehouse")
    write_warehouse(open_warehouse(spark, data_dir), target_dir, SOURCE_TABLES)
    extract_path = export_csv(
        flat_sales(spark, data_dir).orderBy("line_no").drop("line_no")
    )
    return update_warehouse(spark, extract_path, target_dir)


UPDATE_WAREHOUSE_FROM_EXTRACT_SQL = f"""
WITH flat_sales AS (SELECT {nullif_empty_sql(FLAT_SALES_SCHEMA)} FROM main.flat_sales), {_INCOMING_ROWS_CTE},
buyers AS (
    SELECT customer_id FROM flat_sales
    WHERE length(customer_id) <= 10 AND length(coalesce(customer_name, '')) <= 100
      AND length(coalesce(city, '')) <= 50 AND length(coalesce(state, '')) <= 50
      AND length(region) <= 20
    UNION SELECT customer_id FROM wh_customers),
goods AS (
    SELECT product_id, category FROM ({BUILD_PRODUCTS_SQL}) ANTI JOIN wh_products USING (product_id)
    WHERE length(product_id) <= 10 AND length(product_name) <= 150 AND length(category) <= 50
      AND length(sub_category) <= 50 AND length(coalesce(supplier, '')) <= 100
      AND try_cast(COLUMNS(['unit_price', 'unit_cost'])::VARCHAR AS DECIMAL(10, 2)) >= 0
    UNION ALL SELECT product_id, category FROM wh_products),
headers AS (
    (SELECT order_id, order_date, customer_id, store_id FROM sent
     QUALIFY line_no = min(line_no) OVER (PARTITION BY order_id))
    UNION ALL BY NAME SELECT * FROM wh_orders ANTI JOIN sent USING (order_id)),
merged AS (
    SELECT order_id, product_id, quantity, sales_amount, profit_amount FROM sent
    UNION ALL BY NAME SELECT * FROM wh_sales ANTI JOIN sent USING (order_id)),
cells AS (
    SELECT date_trunc('month', order_date)::DATE AS month, store_id, category,
           count(*) AS line_items, {ORDERS} AS orders, {UNITS} AS units, {REVENUE} AS revenue,
           coalesce({PROFIT}, 0) AS profit
    FROM merged JOIN headers USING (order_id) JOIN goods USING (product_id)
         JOIN buyers USING (customer_id) JOIN wh_stores USING (store_id)
    GROUP BY ALL)
SELECT cells.*, earlier.revenue AS revenue_before
FROM cells LEFT JOIN ({REFRESH_MONTHLY_SUMMARY_SQL}) earlier USING (month, store_id, category)"""


def partition_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sales partitioned by order month and return per-partition statistics."""
    return partition_sales(
        open_warehouse(spark, data_dir), create_scratch_folder(spark, "warehouse")
    )


PARTITION_SALES_BY_MONTH_SQL = f"""
SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS line_items, {ORDERS} AS orders,
       {REVENUE} AS revenue, min(sale_id) AS first_sale_id, max(sale_id) AS last_sale_id
FROM wh_sales LEFT JOIN wh_orders USING (order_id) GROUP BY ALL"""
