"""The six warehouse tables and the sales aggregates that reports read at each grain.

A sales row is a valid *sales line* only if its product and order exist, along with that order's
customer and store. The aggregates cover exactly those lines and keep the line-level column names,
so a measure gives the same total at every grain.

To limit skew, sales are aggregated before they are joined. Hot keys such as the best-selling
product and the walk-in customer are reduced to one row before the join to their dimension table,
and counting distinct orders becomes a plain row count. Where a hot key must be joined before
aggregation, the next step always groups by a different key, so adaptive query execution (AQE) can
split the skewed partition. No join hints are used: Spark broadcasts a side only when its measured
size allows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start, period_columns
from tillhouse.functions.money import profit, revenue, units
from tillhouse.operators.frames import (
    DateLike,
    filter_by_order_date,
    prune_by_batch_keys,
    prune_month_partitions,
)
from tillhouse.schemas import (
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PRODUCTS,
    SALES,
    STORES,
    Table,
)
from tillhouse.session import map_concurrently
from tillhouse.sources.scratch import materialize
from tillhouse.sources.versions import Snapshot

SALES_FULL_COLUMNS = (
    "sale_id",
    "order_id",
    "order_date",
    "year",
    "month",
    "month_name",
    "quarter",
    "customer_id",
    "customer_name",
    "city",
    "state",
    "region",
    "store_id",
    "store_name",
    "product_id",
    "product_name",
    "category",
    "sub_category",
    "quantity",
    "unit_price",
    "discount",
    "sales_amount",
    "cost_amount",
    "profit_amount",
    "payment_method",
)


def build_amount_aggregates() -> list[Column]:
    """Return revenue, profit and unit aggregates, aliased to their source column names."""
    return [
        revenue().alias("sales_amount"),
        profit().alias("profit_amount"),
        units().alias("quantity"),
    ]


def aggregate_sales_lines(sales_df: DataFrame, *group_keys: str) -> DataFrame:
    """Sum sales amounts and count ``line_items``, grouped by the given keys."""
    return sales_df.groupBy(*group_keys).agg(
        *build_amount_aggregates(), F.count("*").alias("line_items")
    )


class Warehouse:
    """The six warehouse tables, loaded lazily so that a report reads only those it needs.

    ``snapshot`` identifies the stored table versions, unless the tables have been modified.
    """

    def __init__(
        self,
        load_table: Callable[[Table], DataFrame],
        snapshot: Snapshot | None = None,
        **materialized_grains: DataFrame,
    ):
        self.table = cache(load_table)
        self.snapshot = snapshot
        self._stored_grains = materialized_grains
        for grain, df in materialized_grains.items():
            setattr(self, grain, df)

    @staticmethod
    def of(**tables: DataFrame) -> Warehouse:
        """Create a warehouse from DataFrames keyed by table name."""
        return Warehouse(lambda table: tables[table.name])

    def replace(self, **overrides: DataFrame) -> Warehouse:
        """Return a warehouse with the given tables replaced, typically by filtered versions."""
        return Warehouse(
            lambda table: (
                overrides[table.name] if table.name in overrides else self.table(table)
            )
        )

    def with_sales(self, batch_df: DataFrame) -> Warehouse:
        """Return a warehouse limited to a sales batch and the orders it could reference."""
        return self.replace(
            sales=batch_df,
            orders=prune_by_batch_keys(self.orders, batch_df, "order_id"),
        )

    def with_stored(self, *grains: str) -> Warehouse:
        """Return a warehouse with the given grains eagerly materialized for reports to reuse."""
        spark = self.sales.sparkSession
        materialized_dfs = map_concurrently(
            spark, lambda grain: materialize(getattr(self, grain), grain), grains
        )
        materialized_grains = self._stored_grains | dict(zip(grains, materialized_dfs))
        return Warehouse(self.table, self.snapshot, **materialized_grains)

    def between(self, start: DateLike | None, end: DateLike | None = None) -> Warehouse:
        """Filter orders to a date range and prune the monthly sales partitions outside it."""
        if not (start or end):
            return self
        return self.replace(
            orders=filter_by_order_date(self.orders, start, end),
            sales=prune_month_partitions(self.sales, "sale_month", start, end),
        )

    def in_months(self, month_starts: Collection[date]) -> Warehouse:
        """Filter like :meth:`between`, but to the months starting on the given dates."""

        def prune_partitions(df: DataFrame, month_col: str) -> DataFrame:
            return (
                df.filter(F.col(month_col).isin(*month_starts))
                if month_col in df.columns
                else df
            )

        orders_df = prune_partitions(self.orders, "order_month").filter(
            month_start("order_date").isin(*month_starts)
        )
        return self.replace(
            orders=orders_df, sales=prune_partitions(self.sales, "sale_month")
        )

    def latest_line_date(self) -> date | None:
        """Return the date of the latest sales line, or None if there are none.

        Month partitions are searched from the most recent, doubling the lookback at each step.
        """
        start_dates = []
        if (
            "order_month" in self.orders.columns
            and "by_order" not in self._stored_grains
        ):
            month_rows = sorted(
                self.orders.select("order_month").distinct().collect(), reverse=True
            )
            start_dates = [
                month_rows[2**step - 1].order_month
                for step in range(len(month_rows).bit_length())
            ]
        for start in [*start_dates, None]:
            if (
                latest_date := self.between(start)
                .by_order.agg(F.max("order_date"))
                .first()[0]
            ):
                return latest_date
        return None

    @property
    def customers(self) -> DataFrame:
        return self.table(CUSTOMERS)

    @property
    def stores(self) -> DataFrame:
        return self.table(STORES)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def orders(self) -> DataFrame:
        return self.table(ORDERS)

    @property
    def sales(self) -> DataFrame:
        return self.table(SALES)

    @property
    def inventory(self) -> DataFrame:
        return self.table(INVENTORY)

    @cached_property
    def headers(self) -> DataFrame:
        """Orders with period, store and customer columns. ``region`` is the customer's region."""
        return self._store_headers.join(self.customers, "customer_id")

    @cached_property
    def lines(self) -> DataFrame:
        """One row per sales line, with all product, order, store and customer attributes."""
        return self.sales.join(self.products, "product_id").join(
            self.headers, "order_id"
        )

    @cached_property
    def baskets(self) -> DataFrame:
        """Like :attr:`by_order`, but before the join to customers.

        Reports that group by customer aggregate this first and join the customers afterwards.
        """
        matched_sales_df = self.sales.join(self.products, "product_id", "left_semi")
        return aggregate_sales_lines(matched_sales_df, "order_id").join(
            self._store_headers, "order_id"
        )

    @cached_property
    def by_order(self) -> DataFrame:
        """One row per order that has sales lines, with the columns of :attr:`headers`."""
        return self.baskets.join(self.customers, "customer_id")

    def by_order_and(self, *group_cols: str) -> DataFrame:
        """Aggregate like :attr:`by_order`, also grouping by any line-level columns given.

        Grouping the result by ``group_cols`` and counting rows gives distinct order counts. When
        line-level columns are given, ``leads_order`` is true for exactly one row per order.
        """
        line_cols = [name for name in group_cols if name not in self.headers.columns]
        subtotals_df = aggregate_sales_lines(
            self.sales.join(self.products, "product_id"), "order_id", *line_cols
        )
        if line_cols:
            row_number = F.row_number().over(
                Window.partitionBy("order_id").orderBy(*line_cols)
            )
            subtotals_df = subtotals_df.withColumn("leads_order", row_number == 1)
        if "customer_id" in group_cols:
            # Grouping by the last join key would stop AQE splitting a skewed customer partition.
            return subtotals_df.join(self.headers, "order_id")
        return subtotals_df.join(self._store_headers, "order_id").join(
            self.customers, "customer_id"
        )

    @cached_property
    def by_day(self) -> DataFrame:
        """One row per date that has sales lines, with period columns and an ``orders`` count."""
        daily_totals_df = self.by_order.groupBy("order_date").agg(
            *build_amount_aggregates(), F.count("*").alias("orders")
        )
        return daily_totals_df.withColumns(period_columns("order_date"))

    @cached_property
    def by_customer(self) -> DataFrame:
        """One row per purchasing customer, with ``orders``, ``first_order`` and ``last_order``."""
        customer_totals_df = self.baskets.groupBy("customer_id").agg(
            *build_amount_aggregates(),
            F.count("*").alias("orders"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
        return customer_totals_df.join(self.customers, "customer_id")

    @cached_property
    def by_product(self) -> DataFrame:
        """One row per product sold, with the sum and count of its non-null discounts."""
        matched_sales_df = self.sales.join(self.headers, "order_id", "left_semi")
        product_totals_df = matched_sales_df.groupBy("product_id").agg(
            *build_amount_aggregates(),
            F.count("*").alias("line_items"),
            F.sum("discount").alias("discount_sum"),
            F.count("discount").alias("discount_count"),
        )
        return product_totals_df.join(self.products, "product_id")

    @cached_property
    def takings(self) -> DataFrame:
        """Sales totals per store and date, with an ``orders`` count.

        Unlike the other grains, this includes every sales row, even those with unmatched foreign
        keys. Store and date are null where the order is missing.
        """
        order_totals_df = aggregate_sales_lines(self.sales, "order_id").join(
            self.orders, "order_id", "left"
        )
        return order_totals_df.groupBy("store_id", "order_date").agg(
            *build_amount_aggregates(), F.count("*").alias("orders")
        )

    @cached_property
    def _store_headers(self) -> DataFrame:
        stores_df = self.stores.withColumnRenamed("region", "store_region")
        return self.orders.join(stores_df, "store_id").withColumns(
            period_columns("order_date")
        )


def sales_full(warehouse: Warehouse) -> DataFrame:
    """Return the denormalized 25-column view of sales lines used by reports and BI tools."""
    return warehouse.lines.select(*SALES_FULL_COLUMNS)
