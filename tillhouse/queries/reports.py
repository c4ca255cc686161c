"""Queries that serve applications: searches, lists, the dashboard and the report pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import dashboard, reports
from tillhouse.plans.dashboard import refresh_dashboard
from tillhouse.plans.forecast import FORECAST_FILE
from tillhouse.plans.report_pack import run_report_pack
from tillhouse.queries.fragments import (
    ORDERS,
    PROFIT,
    REVENUE,
    UNITS,
    rounded_divide_sql,
)
from tillhouse.queries.inventory import REORDER_ALERTS_SQL
from tillhouse.queries.stores import STORE_TOTALS_CTE
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.tables import open_warehouse


def search_sales(
    spark: SparkSession,
    data_dir: str,
    region: str = "",
    category: str = "",
    start_date: str = "",
    end_date: str = "",
    page: int = 1,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of sales, newest first, with optional region, category and date filters."""
    wh = open_warehouse(spark, data_dir)
    return reports.search_sales(
        wh, region, category, start_date, end_date, page, page_size
    )


SALES_SEARCH_SELECT = """
SELECT order_id, order_date, customer_name, region, product_name, category, quantity,
       sales_amount, profit_amount
FROM wh_sales JOIN wh_products USING (product_id) JOIN wh_orders USING (order_id)
     JOIN wh_customers USING (customer_id)"""

SEARCH_SALES_SQL = f"""{SALES_SEARCH_SELECT}
ORDER BY order_date DESC, sale_id LIMIT 50"""


def list_products(spark: SparkSession, data_dir: str, category: str = "") -> DataFrame:
    """List products, optionally filtered by category."""
    return reports.list_products(open_warehouse(spark, data_dir), category)


LIST_PRODUCTS_SQL = "SELECT * FROM wh_products"


def list_customers(spark: SparkSession, data_dir: str, region: str = "") -> DataFrame:
    """List customers, optionally filtered by region."""
    return reports.list_customers(open_warehouse(spark, data_dir), region)


LIST_CUSTOMERS_SQL = "SELECT * FROM wh_customers"


def product_leaderboard(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top products by revenue, with units sold."""
    return reports.product_leaderboard(open_warehouse(spark, data_dir), limit)


PRODUCTS_BY_REVENUE = f"""
SELECT product_name, category, {REVENUE} AS revenue, {UNITS} AS units_sold
FROM wh_sales JOIN wh_products USING (product_id) GROUP BY ALL
ORDER BY revenue DESC, product_name, category"""

PRODUCT_LEADERBOARD_SQL = f"{PRODUCTS_BY_REVENUE} LIMIT 10"


def customer_leaderboard(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top customers by lifetime revenue, with their region and order count."""
    return reports.customer_leaderboard(open_warehouse(spark, data_dir), limit)


CUSTOMER_LEADERBOARD_SQL = f"""
SELECT customer_id, customer_name, region, {REVENUE} AS lifetime_revenue, {ORDERS} AS total_orders
FROM wh_sales JOIN wh_orders USING (order_id) JOIN wh_customers USING (customer_id) GROUP BY ALL
ORDER BY lifetime_revenue DESC, customer_id LIMIT 10"""


def overall_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit as a percentage of revenue over all sales rows."""
    return dashboard.overall_margin(open_warehouse(spark, data_dir))


_CARD_MARGIN = f"coalesce({rounded_divide_sql('100 * sum(profit_amount)', 'sum(sales_amount)', 1)}, 0)"

OVERALL_MARGIN_SQL = f"SELECT {_CARD_MARGIN} AS margin_pct FROM wh_sales"


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard KPIs over all sales rows."""
    return dashboard.dashboard_kpis(open_warehouse(spark, data_dir))


DASHBOARD_KPIS_SQL = f"""
SELECT coalesce({REVENUE}, 0) AS total_revenue, coalesce({PROFIT}, 0) AS total_profit,
       {ORDERS} AS total_orders, coalesce({UNITS}, 0) AS total_units_sold,
       (round_even((total_revenue * 100)::DOUBLE / greatest(total_orders, 1), 0)::BIGINT * 0.01)
           ::DECIMAL(22, 2) AS average_order_value,
       {_CARD_MARGIN} AS margin_pct
FROM wh_sales"""


def monthly_sales_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and profit for every month from the first sale to the last."""
    return dashboard.monthly_sales_and_profit(open_warehouse(spark, data_dir))


MONTHLY_SALES_AND_PROFIT_SQL = f"""
WITH sold AS (
    SELECT date_trunc('month', order_date) AS first_day, {REVENUE} AS revenue, {PROFIT} AS profit
    FROM wh_sales JOIN wh_orders USING (order_id) GROUP BY ALL),
calendar AS (
    SELECT unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)) AS first_day
    FROM sold)
SELECT strftime(first_day, '%Y-%m') AS month, coalesce(revenue, 0) AS revenue,
       coalesce(profit, 0) AS profit
FROM calendar LEFT JOIN sold USING (first_day)
ORDER BY month"""


def top_product_category_mix(
    spark: SparkSession, data_dir: str, n: int = 50
) -> DataFrame:
    """Return revenue by category for the top ``n`` products only."""
    return dashboard.top_product_category_mix(open_warehouse(spark, data_dir), n)


TOP_PRODUCT_CATEGORY_MIX_SQL = f"""
SELECT category, sum(revenue)::DECIMAL(22, 2) AS revenue FROM ({PRODUCTS_BY_REVENUE} LIMIT 50)
GROUP BY category"""


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all dashboard panels, including any forecast in ``data_dir``, and return the feed."""
    wh = open_warehouse(spark, data_dir)
    forecast_path = f"{data_dir}/{FORECAST_FILE}"
    return refresh_dashboard(
        wh, forecast_path, create_scratch_folder(spark, "dashboard")
    )


DASHBOARD_REFRESH_SQL = f"""WITH {STORE_TOTALS_CTE},
leaders AS ({PRODUCTS_BY_REVENUE} LIMIT 50),
feed(panel, label, detail, amount) AS (
    SELECT 'kpi', unnest(['revenue', 'profit', 'orders', 'units', 'order_value', 'margin_pct']),
           NULL, unnest([total_revenue, total_profit, total_orders, total_units_sold,
                         average_order_value, margin_pct])
    FROM ({DASHBOARD_KPIS_SQL})
    UNION ALL
    SELECT 'monthly', month, unnest(['revenue', 'profit']), unnest([revenue, profit])
    FROM ({MONTHLY_SALES_AND_PROFIT_SQL})
    UNION ALL
    (SELECT 'top_products', product_name, category, revenue FROM leaders
     ORDER BY revenue DESC, product_name, category LIMIT 10)
    UNION ALL SELECT 'category_mix', category, NULL, revenue FROM ({TOP_PRODUCT_CATEGORY_MIX_SQL})
    UNION ALL SELECT 'stores', store_id, store_name, revenue FROM takings
    UNION ALL SELECT 'reorder', product_name, store_id, stock_quantity FROM ({REORDER_ALERTS_SQL}))
SELECT panel, label, detail, amount::DECIMAL(22, 2) AS amount FROM feed"""


def business_report_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and write all 40 standard business reports and return the row count of each."""
    return run_report_pack(
        open_warehouse(spark, data_dir), create_scratch_folder(spark, "report-pack")
    )
