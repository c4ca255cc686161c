"""Saved queries: the parameterised reports with preset filters for the sample dataset.

They show how to save a set of report parameters as a named query. The underlying reports apply
no filters by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.slicers import Slicers
from tillhouse.queries import inventory, measures, reports

FOCUS_MARKET = Slicers(
    start="2023-04-15",
    end="2025-11-30",
    regions=("Norvessa", "Sudmarra", "Ostrelle"),
    stores=(
        "Alvorwick Arcade",
        "Brennawick Depot",
        "Culdawick Corner",
        "Jorvawick Arcade",
    ),
    categories=("Pantry", "Apparel", "Homeware", "Gadgets"),
    customer_search="AR",
)

_FOCUS_DATES = f"DATE '{FOCUS_MARKET.start}'", f"DATE '{FOCUS_MARKET.end}'"
_FOCUS_INVENTORY_FILTER = (
    f"store_name IN {FOCUS_MARKET.stores} AND category IN {FOCUS_MARKET.categories}"
)
_FOCUS_SALES_FILTER = f"""{_FOCUS_INVENTORY_FILTER} AND region IN {FOCUS_MARKET.regions}
    AND customer_name ILIKE '%{FOCUS_MARKET.customer_search}%'"""


def pantry_search_second_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page 2 (20 rows per page) of Pantry sales in Norvessa, newest first."""
    date_range = "2023-07-01", "2025-11-30"
    return reports.search_sales(
        spark, data_dir, "Norvessa", "Pantry", *date_range, page=2, page_size=20
    )


PANTRY_SEARCH_SECOND_PAGE_SQL = f"""{reports.SALES_SEARCH_SELECT}
WHERE region = 'Norvessa' AND category = 'Pantry'
  AND order_date BETWEEN '2023-07-01' AND '2025-11-30'
ORDER BY order_date DESC, sale_id LIMIT 20 OFFSET 20"""


def stationery_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in the Paper & Ink category."""
    return reports.list_products(spark, data_dir, "Paper & Ink")


STATIONERY_CATALOGUE_SQL = f"{reports.LIST_PRODUCTS_SQL} WHERE category = 'Paper & Ink'"


def ostrelle_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in the Ostrelle region."""
    return reports.list_customers(spark, data_dir, "Ostrelle")


OSTRELLE_CUSTOMERS_SQL = f"{reports.LIST_CUSTOMERS_SQL} WHERE region = 'Ostrelle'"


def fifty_leading_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue, used for the dashboard's category mix."""
    return reports.product_leaderboard(spark, data_dir, limit=50)


FIFTY_LEADING_PRODUCTS_SQL = f"{reports.PRODUCTS_BY_REVENUE} LIMIT 50"


def single_store_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory status of store ST103."""
    return inventory.inventory_status(spark, data_dir, "ST103")


SINGLE_STORE_STOCK_SQL = f"{inventory.INVENTORY_STATUS_SQL} WHERE store_id = 'ST103'"


def two_region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive overview for Norvessa and Ostrelle over most of 2024 and 2025."""
    slicers = Slicers("2024-01-10", "2025-12-15", regions=("Norvessa", "Ostrelle"))
    return measures.executive_overview(spark, data_dir, slicers)


TWO_REGION_OVERVIEW_SQL = measures.overview_sql(
    "DATE '2024-01-10'", "DATE '2025-12-15'", "region IN ('Norvessa', 'Ostrelle')"
)


def focus_market_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue breakdown with all five ``FOCUS_MARKET`` slicers applied."""
    return measures.sliced_revenue_breakdown(spark, data_dir, FOCUS_MARKET)


FOCUS_MARKET_BREAKDOWN_SQL = measures.breakdown_sql(
    f"order_date BETWEEN {' AND '.join(_FOCUS_DATES)} AND {_FOCUS_SALES_FILTER}"
)


def focus_market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page of the BI report with all five ``FOCUS_MARKET`` slicers applied."""
    return measures.bi_report_refresh(spark, data_dir, FOCUS_MARKET)


FOCUS_MARKET_REPORT_SQL = measures.bi_report_sql(
    *_FOCUS_DATES, _FOCUS_SALES_FILTER, _FOCUS_INVENTORY_FILTER
)
