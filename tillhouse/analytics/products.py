"""Product revenue rankings and margin analysis.

Products are grouped by name, so two catalogue entries with the same name count as one.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import percent, profit, revenue, units
from tillhouse.operators.ordering import top_n, bottom_n, rank_descending
from tillhouse.warehouse import Warehouse

# Margin and mean discount thresholds for flagging pricing problems. Comparisons use decimal
# multiplication instead of division, so a product exactly on a threshold is never misclassified.
LOW_MARGIN = Decimal("0.10")
DEEP_DISCOUNT = Decimal("0.15")

PRODUCT_KEYS = ("product_name", "category")


def product_totals(sales: DataFrame) -> DataFrame:
    """Sum revenue, units and profit by product name and category."""
    return sales.groupBy(*PRODUCT_KEYS).agg(
        revenue().alias("revenue"),
        units().alias("units_sold"),
        profit().alias("profit"),
    )


def _filter_low_margin(totals: DataFrame, below: Decimal) -> DataFrame:
    revenue_col = F.col("revenue")
    profit_col = F.col("profit")
    low_margin = totals.filter((revenue_col > 0) & (profit_col < revenue_col * below))
    return low_margin.withColumn(
        "avg_margin_pct", percent(profit_col, revenue_col)
    ).drop("profit")


def top_products(wh: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by revenue."""
    totals = product_totals(wh.by_product).select(*PRODUCT_KEYS, "revenue")
    return top_n(totals, n, "revenue", *PRODUCT_KEYS)


def bottom_products(wh: Warehouse, n: int = 10) -> DataFrame:
    """Return the bottom ``n`` products by revenue, with units sold. Excludes unsold products."""
    return bottom_n(
        product_totals(wh.by_product).drop("profit"), n, "revenue", *PRODUCT_KEYS
    )


def top_products_per_category(wh: Warehouse, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue in each category. Ties can add extra rows.

    Spark applies the rank limit before the shuffle, so even a large category shuffles few rows.
    """
    rank = F.rank().over(Window.partitionBy("category").orderBy(F.desc("revenue")))
    top_ranked = (
        product_totals(wh.by_product)
        .withColumn("place", rank)
        .filter(F.col("place") <= k)
    )
    return top_ranked.select(
        "category",
        "product_name",
        "revenue",
        F.col("place").cast("long").alias("rank_in_category"),
    ).orderBy("category", "rank_in_category", "product_name")


def product_rank(
    wh: Warehouse, by: Sequence[str] = (), names: Collection[str] = ()
) -> DataFrame:
    """Rank product names by revenue, overall or within each ``by`` group.

    The ``names`` filter is applied after ranking, so ranks are always relative to all products.
    """
    sales = wh.by_product if set(by) <= set(wh.products.columns) else wh.lines
    totals = sales.groupBy(*by, "product_name").agg(revenue().alias("revenue"))
    ranked = rank_descending(totals, "revenue_rank", "revenue", by)
    return ranked.filter(F.col("product_name").isin(*names)) if names else ranked


def low_margin_products(wh: Warehouse, below: Decimal = LOW_MARGIN) -> DataFrame:
    """Return products with positive revenue and a margin under ``below``, lowest margin first."""
    low_margin = _filter_low_margin(product_totals(wh.by_product), below)
    return low_margin.select(*PRODUCT_KEYS, "avg_margin_pct").orderBy(
        "avg_margin_pct", *PRODUCT_KEYS
    )


def discontinuation_candidates(
    wh: Warehouse, n: int = 10, below: Decimal = LOW_MARGIN
) -> DataFrame:
    """Return the low-margin products among the bottom ``n`` by revenue.

    Low-revenue products with a good margin are excluded, as they may serve a profitable niche.
    """
    return _filter_low_margin(
        bottom_n(product_totals(wh.by_product), n, "revenue", *PRODUCT_KEYS), below
    )


def margin_leakage_products(
    wh: Warehouse, above: Decimal = DEEP_DISCOUNT, n: int = 10
) -> DataFrame:
    """Return the ``n`` lowest-margin product names whose mean discount exceeds ``above``."""
    discount_sum = F.col("discount_sum")
    discount_count = F.col("discount_count")
    totals_by_name = wh.by_product.groupBy("product_name").agg(
        F.sum(discount_sum).alias("discount_sum"),
        F.sum(discount_count).alias("discount_count"),
        percent(profit(), revenue()).alias("margin_pct"),
    )
    discounted = totals_by_name.filter(discount_sum > discount_count * above).select(
        "product_name",
        percent(discount_sum, discount_count, places=1)
        .cast("decimal(10,1)")
        .alias("avg_discount_pct"),
        "margin_pct",
    )
    return bottom_n(discounted, n, "margin_pct", "product_name")
