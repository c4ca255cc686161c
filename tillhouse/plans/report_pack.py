"""The forty standing business questions, answered and stored in one run."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics import (
    categories,
    customers,
    inventory,
    products,
    sales,
    stores,
    trends,
)
from tillhouse.operators.frames import DateLike, create_small_df
from tillhouse.schemas import INT, LONG, TEXT, build_schema
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import store
from tillhouse.sources.views import (
    load_warehouse_from_catalog,
    register_category_view,
    register_views,
)
from tillhouse.warehouse import Warehouse

# The period whose order headers the pack lists unless it is given another.
ORDER_PERIOD = ("2025-01-01", "2025-03-31")


def get_report_queries(
    order_period: tuple[DateLike, DateLike] = ORDER_PERIOD,
) -> list[Callable[[Warehouse], DataFrame]]:
    """The questions in the pack's order. Each answer is stored under its function's name."""

    def category_profit_view(wh: Warehouse) -> DataFrame:
        return register_category_view(wh).orderBy(F.desc("profit"), "category")

    def orders_in_date_range(wh: Warehouse) -> DataFrame:
        return sales.orders_in_date_range(wh, *order_period)

    return [
        sales.overall_kpis,
        products.top_products,
        products.bottom_products,
        categories.category_performance,
        categories.subcategory_revenue,
        sales.region_revenue,
        sales.state_revenue,
        sales.top_cities,
        sales.payment_method_revenue,
        trends.monthly_revenue,
        trends.quarterly_revenue,
        trends.yearly_revenue,
        trends.month_over_month_growth,
        trends.moving_average_revenue,
        trends.weekend_vs_weekday,
        trends.day_of_week_revenue,
        trends.festive_season_revenue,
        customers.top_customers,
        customers.customer_tiers,
        customers.churn_risk_customers,
        customers.top_customers_by_order_value,
        customers.new_vs_returning_customers,
        stores.store_ranking,
        stores.store_vs_region,
        stores.lowest_margin_stores,
        stores.store_category_revenue,
        categories.category_profitability,
        sales.discount_band_impact,
        products.low_margin_products,
        products.margin_leakage_products,
        inventory.reorder_list,
        inventory.out_of_stock,
        inventory.fast_movers_vs_stock,
        trends.cumulative_revenue,
        products.top_products_per_category,
        categories.category_revenue_share,
        customers.above_average_customers,
        customers.customer_order_span,
        category_profit_view,
        orders_in_date_range,
    ]


def run_report_pack(
    wh: Warehouse,
    output_dir: str,
    order_period: tuple[DateLike, DateLike] = ORDER_PERIOD,
) -> DataFrame:
    """Replace ``<number>_<name>.parquet`` for every question and return the pack's contents."""
    spark = wh.sales.sparkSession
    register_views(wh)
    # With the grains computed once, only three of the questions read the sales table again.
    named = load_warehouse_from_catalog(spark).with_stored("baskets", "by_product")
    named = named.with_stored("by_customer", "by_day")

    def answer(
        numbered: tuple[int, Callable[[Warehouse], DataFrame]],
    ) -> tuple[int, str, int]:
        number, question = numbered
        stored = store(question(named), output_dir, f"{number:02d}_{question.__name__}")
        return number, question.__name__, stored.count()

    contents = map_concurrently(
        spark, answer, enumerate(get_report_queries(order_period), start=1)
    )
    index = create_small_df(
        spark, build_schema(question=INT, name=TEXT, row_count=LONG), contents
    )
    return store(index.coalesce(1), output_dir, "contents")
