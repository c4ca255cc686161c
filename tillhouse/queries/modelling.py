"""Queries that model a cleaned extract as warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import modelling
from tillhouse.plans.normalize import normalize_extract
from tillhouse.plans.rebuild import monthly_control_totals, rebuild_warehouse
from tillhouse.queries.cleaning import CLEANED_CTES
from tillhouse.queries.fragments import ORDERS, PROFIT, REVENUE, UNITS, nullif_empty_sql
from tillhouse.schemas import FLAT_SALES_SCHEMA
from tillhouse.sources.csv_files import export_csv
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import flat_sales, open_warehouse, raw_sales

# Cast via VARCHAR to round a double's shortest decimal representation, not its binary value.
NUMERIC_CASTS = """try_cast(round(quantity) AS INT) AS quantity,
       try_cast(discount::VARCHAR AS DECIMAL(4, 2)) AS discount,
       try_cast(sales_amount::VARCHAR AS DECIMAL(12, 2)) AS sales_amount,
       try_cast(cost_amount::VARCHAR AS DECIMAL(12, 2)) AS cost_amount,
       try_cast(profit_amount::VARCHAR AS DECIMAL(12, 2)) AS profit_amount"""


def _first_non_null_sql(*columns: str) -> str:
    return ", ".join(
        f"first({name} ORDER BY line_no) FILTER ({name} IS NOT NULL) AS {name}"
        for name in columns
    )


def build_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from each customer's first row in the extract."""
    return modelling.build_customers(flat_sales(spark, data_dir))


BUILD_CUSTOMERS_SQL = """
SELECT customer_id, customer_name, city, state, region FROM flat_sales WHERE customer_id IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY customer_id)"""


def build_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, deriving unit cost from the line items."""
    return modelling.build_products(flat_sales(spark, data_dir))


BUILD_PRODUCTS_SQL = f"""
SELECT product_id, {_first_non_null_sql("product_name", "category", "sub_category", "unit_price")},
       median(round_even(cost_amount / nullif(quantity, 0) * 100, 0) / 100) AS unit_cost,
       {_first_non_null_sql("supplier")}
FROM flat_sales WHERE product_id IS NOT NULL GROUP BY product_id"""


def build_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one header row per order in the extract."""
    return modelling.build_orders(flat_sales(spark, data_dir))


BUILD_ORDERS_SQL = f"""
SELECT order_id, {_first_non_null_sql("order_date", "customer_id", "store_id", "payment_method")}
FROM flat_sales WHERE order_id IS NOT NULL GROUP BY order_id"""


def build_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed sales fact table, assigning surrogate keys in extract order."""
    return modelling.build_sales(flat_sales(spark, data_dir))


BUILD_SALES_LINES_SQL = f"""
SELECT row_number() OVER (ORDER BY line_no) AS sale_id, order_id, product_id, {NUMERIC_CASTS}
FROM flat_sales"""


def normalize_sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the cleaned extract into five load files and return their row and null counts."""
    extract_path = export_csv(
        flat_sales(spark, data_dir).orderBy("line_no").drop("line_no")
    )
    store_master_path = export_csv(open_warehouse(spark, data_dir).stores)
    return normalize_extract(
        spark,
        extract_path,
        store_master_path,
        create_scratch_folder(spark, "load-files"),
    )


_LOAD_FILES = {
    "customers": BUILD_CUSTOMERS_SQL,
    "stores": "SELECT nullif(COLUMNS(*), '') FROM wh_stores",
    "products": BUILD_PRODUCTS_SQL,
    "orders": BUILD_ORDERS_SQL,
    "sales": """SELECT order_id, product_id, quantity, discount, sales_amount, cost_amount,
                       profit_amount FROM flat_sales""",
}

_FILE_COUNTS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS file_name, count(*) AS row_count,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells
FROM (SELECT [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM ({query})))"""
    for name, query in _LOAD_FILES.items()
)

NORMALIZE_SALES_EXTRACT_SQL = f"""
WITH flat_sales AS (SELECT {nullif_empty_sql(FLAT_SALES_SCHEMA)} FROM main.flat_sales)
{_FILE_COUNTS}"""


def rebuild_warehouse_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a warehouse from the raw extract and return its monthly control totals."""
    raw_df = raw_sales(spark, data_dir)
    store_master_df = open_warehouse(spark, data_dir).stores
    rebuilt_wh = rebuild_warehouse(
        raw_df, store_master_df, create_scratch_folder(spark, "warehouse")
    )
    return monthly_control_totals(rebuilt_wh)


REBUILD_WAREHOUSE_FROM_RAW_SQL = f"""WITH {CLEANED_CTES},
typed AS (
    SELECT * REPLACE ({NUMERIC_CASTS},
       try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price)
    FROM cleaned),
loaded AS (
    SELECT *, min(order_date) OVER (PARTITION BY order_id) AS dated FROM typed
    WHERE store_id IN (SELECT store_id FROM wh_stores) AND length(store_id) <= 10
      AND length(order_id) <= 15 AND length(customer_id) <= 10 AND length(product_id) <= 10
      AND length(customer_name) <= 100 AND length(city) <= 50 AND length(region) <= 20
      AND length(coalesce(state, '')) <= 50 AND length(coalesce(supplier, '')) <= 100
      AND length(product_name) <= 150 AND length(category) <= 50 AND length(sub_category) <= 50
      AND length(payment_method) <= 30 AND quantity > 0 AND discount BETWEEN 0 AND 1
      AND unit_price >= 0 AND sales_amount >= 0 AND cost_amount >= 0 AND profit_amount IS NOT NULL)
SELECT date_trunc('month', dated)::DATE AS month, count(*) AS line_items, {ORDERS} AS orders,
       {UNITS} AS units, {REVENUE} AS revenue, {PROFIT} AS profit
FROM loaded GROUP BY ALL
ORDER BY month"""
