"""SQL fragments shared by multiple query definitions."""

from __future__ import annotations

from pyspark.sql.types import StructType

from tillhouse.schemas import RAW_SALES_SCHEMA, TEXT

LINES_CTE = """lines AS (
    SELECT sale_id, order_id, order_date, year(order_date)::INT AS year,
           month(order_date)::INT AS month, strftime(order_date, '%b') AS month_name,
           quarter(order_date)::INT AS quarter, customer_id, customer_name, city, state, c.region,
           store_id, store_name, product_id, product_name, category, sub_category, quantity,
           unit_price, discount, sales_amount, cost_amount, profit_amount, payment_method,
           s.region AS store_region
    FROM wh_sales
    JOIN wh_orders USING (order_id)
    JOIN wh_customers c USING (customer_id)
    JOIN wh_stores s USING (store_id)
    JOIN wh_products USING (product_id))"""

REVENUE = "sum(sales_amount)::DECIMAL(22, 2)"
PROFIT = "sum(profit_amount)::DECIMAL(22, 2)"
UNITS = "sum(quantity)::BIGINT"
ORDERS = "count(DISTINCT order_id)"

TIER = """CASE WHEN sum(sales_amount) >= 100000 THEN 'Platinum'
            WHEN sum(sales_amount) >= 50000 THEN 'Gold'
            WHEN sum(sales_amount) >= 20000 THEN 'Silver' ELSE 'Bronze' END"""


def rounded_divide_sql(dividend: str, divisor: str, scale: int = 2) -> str:
    """Build SQL that divides by a non-negative decimal, rounding half away from zero.

    Uses integer arithmetic because DuckDB divides decimals as doubles, which would round some
    exact halves incorrectly.
    """
    numerator = f"(({dividend}) * 100)::HUGEINT"
    denominator = f"nullif(({divisor}) * 100, 0)::HUGEINT"
    scaled_quotient = f"sign({numerator}) * ((2 * abs({numerator}) * {10**scale} + {denominator}) // (2 * {denominator}))"
    return f"(({scaled_quotient})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::DECIMAL(22, 2)"


MARGIN = rounded_divide_sql("100 * sum(profit_amount)", "sum(sales_amount)")
ORDER_VALUE = rounded_divide_sql("sum(sales_amount)", ORDERS)
PROFIT_PER_LINE = rounded_divide_sql("sum(profit_amount)", "count(*)")


def nullif_empty_sql(schema: StructType) -> str:
    """Build a select list of all columns that converts empty strings to null."""
    string_columns = [field.name for field in schema if field.dataType == TEXT]
    replacements = ", ".join(f"nullif({name}, '') AS {name}" for name in string_columns)
    return f"* REPLACE ({replacements})"


RAW_CTE = f"raw AS (SELECT {nullif_empty_sql(RAW_SALES_SCHEMA)} FROM raw_sales)"

QUANTITY = "nullif(regexp_extract(quantity, '[0-9]+'), '')::DOUBLE"

DISTINCT_ROWS_CTES = f"""{RAW_CTE},
repaired AS (
    SELECT * REPLACE (
        {QUANTITY} AS quantity,
        CASE WHEN regexp_full_match(order_date, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                  AND order_date NOT LIKE '0000%'
             THEN try_cast(order_date AS DATE) END AS order_date)
    FROM raw),
distinct_rows AS (SELECT DISTINCT * FROM repaired WHERE order_date IS NOT NULL)"""

MERGED_INVENTORY_CTES = """winners AS (
    SELECT * FROM stock_updates
    WHERE product_id IN (SELECT product_id FROM wh_products)
      AND store_id IN (SELECT store_id FROM wh_stores)
      AND last_updated IS NOT NULL AND stock_quantity >= 0
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id ORDER BY last_updated DESC, update_id DESC) = 1),
shelves AS (
    SELECT product_id, store_id,
           CASE WHEN i.inventory_id IS NULL THEN 'inserted'
                WHEN w.update_id IS NULL OR i.last_updated >= w.last_updated THEN 'unchanged'
                ELSE 'updated' END AS action,
           if(action = 'unchanged', i.stock_quantity, w.stock_quantity) AS stock_quantity,
           if(action = 'unchanged', i.reorder_level,
              coalesce(w.reorder_level, i.reorder_level, 50)) AS reorder_level,
           if(action = 'unchanged', i.last_updated, w.last_updated) AS last_updated
    FROM wh_inventory i FULL JOIN winners w USING (product_id, store_id))"""
