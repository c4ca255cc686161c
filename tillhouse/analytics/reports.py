"""Parameterised reports for applications: searches, lists and leaderboards.

Each report joins only the tables it needs, so sales with no match in other tables are retained.
Missing or empty filters are ignored, and out-of-range arguments raise ValueError.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.products import PRODUCT_KEYS, product_totals
from tillhouse.functions.money import revenue
from tillhouse.operators.frames import DateLike, apply_optional_filters
from tillhouse.operators.ordering import assign_surrogate_key, top_n
from tillhouse.warehouse import Warehouse, aggregate_sales_lines

MAX_PAGE_SIZE = 500
MAX_LEADERBOARD = 100

# OFFSET pulls all skipped rows into one task. Beyond this limit, paginate using daily row counts.
MAX_SKIPPED_IN_ONE_TASK = 10_000


def _require_between(name: str, value: int, least: int, most: int) -> None:
    if not least <= value <= most:
        raise ValueError(f"{name} must be from {least} to {most}, not {value}")


def _join_sales_details(wh: Warehouse) -> DataFrame:
    orders = wh.orders.join(wh.customers, "customer_id")
    return wh.sales.join(wh.products, "product_id").join(orders, "order_id")


def _get_page_rows(wh: Warehouse, offset: int, size: int) -> DataFrame:
    """Return one page by counting rows per day and numbering only rows on the days it spans."""
    day_offsets, rows_seen = {}, 0
    for day, count in sorted(
        _join_sales_details(wh).groupBy("order_date").count().collect(), reverse=True
    ):
        if rows_seen < offset + size and offset < rows_seen + count:
            day_offsets[day] = rows_seen
        rows_seen += count
    if not day_offsets:
        return _join_sales_details(wh).limit(0)
    candidate_rows = _join_sales_details(wh.between(min(day_offsets), max(day_offsets)))
    day_offset = F.map_from_arrays(
        F.lit([*day_offsets]), F.lit([*day_offsets.values()])
    )[F.col("order_date")]
    numbered = assign_surrogate_key(
        candidate_rows, "place", "sale_id", day_offset, ["order_date"]
    )
    return numbered.filter(F.col("place").between(offset + 1, offset + size))


def search_sales(
    wh: Warehouse,
    region: str | None = None,
    category: str | None = None,
    start_date: DateLike | None = None,
    end_date: DateLike | None = None,
    page: int = 1,
    page_size: int = 50,
) -> DataFrame:
    """Return one page of matching sales, newest first.

    Sales on the same day are sorted in load order, so pagination never repeats or skips a row.
    """
    if page < 1:
        raise ValueError(f"page must be 1 or more, not {page}")
    _require_between("page_size", page_size, 1, MAX_PAGE_SIZE)

    filtered_wh = wh.between(start_date, end_date).replace(
        customers=apply_optional_filters(wh.customers, region=region),
        products=apply_optional_filters(wh.products, category=category),
    )
    matches = _join_sales_details(filtered_wh)
    offset = (page - 1) * page_size
    if offset > MAX_SKIPPED_IN_ONE_TASK:
        matches = _get_page_rows(filtered_wh, offset, page_size)
        offset = 0
    sorted_sales = matches.orderBy(F.desc("order_date"), "sale_id").select(
        "order_id",
        "order_date",
        "customer_name",
        "region",
        "product_name",
        "category",
        "quantity",
        "sales_amount",
        "profit_amount",
    )
    return sorted_sales.offset(offset).limit(page_size)


def list_products(wh: Warehouse, category: str | None = None) -> DataFrame:
    """Return the product catalogue, optionally filtered by category."""
    return apply_optional_filters(wh.products, category=category)


def list_customers(wh: Warehouse, region: str | None = None) -> DataFrame:
    """Return customers, optionally filtered by region."""
    return apply_optional_filters(wh.customers, region=region)


def product_leaderboard(wh: Warehouse, limit: int = 10) -> DataFrame:
    """Return the top products by revenue, with units sold."""
    _require_between("limit", limit, 1, MAX_LEADERBOARD)
    product_sales = aggregate_sales_lines(wh.sales, "product_id").join(
        wh.products, "product_id"
    )
    return top_n(
        product_totals(product_sales).drop("profit"), limit, "revenue", *PRODUCT_KEYS
    )


def customer_leaderboard(wh: Warehouse, limit: int = 10) -> DataFrame:
    """Return the top customers by lifetime revenue, with region and order count."""
    _require_between("limit", limit, 1, MAX_LEADERBOARD)
    order_totals = aggregate_sales_lines(wh.sales, "order_id").join(
        wh.orders, "order_id"
    )
    customer_totals = order_totals.groupBy("customer_id").agg(
        revenue().alias("lifetime_revenue"), F.count("*").alias("total_orders")
    )
    customers = wh.customers.select("customer_id", "customer_name", "region")
    return top_n(
        customers.join(customer_totals, "customer_id"),
        limit,
        "lifetime_revenue",
        "customer_id",
    )
