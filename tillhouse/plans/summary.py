"""Incrementally refreshed sales summary by month, store and category.

Distinct order counts are not additive across refreshes, so a refresh recomputes whole months: those
with new sales, and those changed by merges since the warehouse version that the summary reflects.
A load or a rebuild invalidates every month. Each refresh is published as one version, which also
records where the unchanged months are stored, so an interrupted refresh has no effect.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import coalesce_zero, profit, revenue, units
from tillhouse.operators.frames import create_small_df, union_all
from tillhouse.schemas import (
    CUSTOMERS,
    DATE,
    LONG,
    MONEY,
    ORDERS,
    PRODUCTS,
    SALES,
    STORES,
    TEXT,
    build_schema,
)
from tillhouse.sources import files
from tillhouse.sources.revisions import read_table_changes
from tillhouse.sources.tables import with_sale_month, write_partitioned_by_month
from tillhouse.sources.versions import Versions
from tillhouse.warehouse import Warehouse, aggregate_sales_lines

SOURCE_TABLES = (CUSTOMERS, STORES, PRODUCTS, ORDERS, SALES)
SUMMARY_KEYS = ["month", "store_id", "category"]
SUMMARY_SCHEMA = build_schema(
    month=DATE,
    store_id=TEXT,
    category=TEXT,
    line_items=LONG,
    orders=LONG,
    units=LONG,
    revenue=MONEY,
    profit=MONEY,
)


@dataclass(frozen=True)
class _RefreshState:
    """The ``sale_id`` high-water mark, a source identifier and the version that stores each month.

    The source sales are identified by the warehouse ``stamp``, or by a ``checksum`` if unversioned.
    """

    through: int | None = None
    stamp: str | None = None
    checksum: int | None = None
    months: dict[str, int] = field(default_factory=dict)


def summarise(wh: Warehouse) -> DataFrame:
    """Aggregate sales lines to one row per month, store and category that has sales.

    Stores and customers are joined to orders, which are fewer and narrower than sales lines. The
    aggregation by order and category then reuses the shuffle that joins lines to orders.
    """
    orders = (
        wh.orders.join(wh.stores, "store_id")
        .join(wh.customers, "customer_id")
        .select("order_id", month_start("order_date").alias("month"), "store_id")
    )
    lines = wh.sales.join(wh.products, "product_id").join(orders, "order_id")
    order_category_totals = aggregate_sales_lines(lines, "order_id", *SUMMARY_KEYS)
    return order_category_totals.groupBy(*SUMMARY_KEYS).agg(
        F.sum("line_items").alias("line_items"),
        F.count("*").alias("orders"),
        units().alias("units"),
        revenue().alias("revenue"),
        coalesce_zero(profit()).alias("profit"),
    )


def _filter_by_sale_id_range(
    sales: DataFrame, after_sale_id: int | None, max_sale_id: int | None
) -> DataFrame:
    if after_sale_id is not None:
        sales = sales.filter(F.col("sale_id") > after_sale_id)
    return (
        sales if max_sale_id is None else sales.filter(F.col("sale_id") <= max_sale_id)
    )


def _checksum(wh: Warehouse, max_sale_id: int | None) -> int | None:
    return (
        _filter_by_sale_id_range(wh.sales, None, max_sale_id)
        .agg(F.bit_xor(F.xxhash64(*SALES.columns)))
        .first()[0]
    )


def _sale_months(wh: Warehouse, sales: DataFrame) -> DataFrame:
    sales_with_month = (
        sales if "sale_month" in sales.columns else with_sale_month(sales, wh.orders)
    )
    return sales_with_month.select("sale_month")


def _collect_months(date_dfs: Iterable[DataFrame]) -> set[date]:
    month_dfs = [
        df.select(month_start(df[0].cast(DATE)).alias("month")) for df in date_dfs
    ]
    return (
        {row.month for row in union_all(month_dfs).dropna().distinct().collect()}
        if month_dfs
        else set()
    )


def _get_changed_months(wh: Warehouse, version_dirs: list[str]) -> set[date] | None:
    """Return the months whose lines these versions changed, or None if a table was overwritten."""
    spark, date_dfs = wh.sales.sparkSession, []
    for version_dir in version_dirs:
        for table in (CUSTOMERS, STORES, PRODUCTS, ORDERS):
            if not files.exists(spark, f"{version_dir}/{table.stored_name}.parquet"):
                continue
            if (changes := read_table_changes(spark, version_dir, table)) is None:
                return None
            # Orphaned sales enter the summary once their missing customer or product is inserted.
            inserts = changes.filter(F.col("action") == "inserted")
            if table is CUSTOMERS:
                date_dfs.append(
                    wh.orders.join(inserts, table.key, "left_semi").select("order_date")
                )
            elif table is PRODUCTS:
                date_dfs.append(
                    _sale_months(wh, wh.sales.join(inserts, table.key, "left_semi"))
                )
            else:
                date_dfs += [
                    changes.select("order_date"),
                    changes.select("previous_date"),
                ]
    return _collect_months(date_dfs)


def _get_stale_months(
    wh: Warehouse, stamp: str | None, state: _RefreshState
) -> set[date] | None:
    """Return the months whose processed sales have changed, or None if a full refresh is needed."""
    if state.stamp and stamp:
        version_dirs = wh.snapshot.since(state.stamp)
        return None if version_dirs is None else _get_changed_months(wh, version_dirs)
    is_unchanged = (
        not stamp and state.checksum and state.checksum == _checksum(wh, state.through)
    )
    return set() if is_unchanged else None


@dataclass(frozen=True)
class MonthlySummary:
    """The monthly summary table stored in ``folder``.

    For externally managed, unversioned tables, sales may be appended or replaced, but the orders,
    customers, stores and products referenced by already processed sales must not change.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read the summary by month, store and category as of the last completed refresh."""
        month_versions = self._state().months
        paths = [
            f"{self._cells(version)}/month={month}"
            for month, version in month_versions.items()
        ]
        if not paths:
            return create_small_df(self.spark, SUMMARY_SCHEMA)
        reader = self.spark.read.options(
            basePath=self.folder, ignoreInvalidPartitionPaths="true"
        )
        return (
            reader.schema(SUMMARY_SCHEMA).parquet(*paths).select(*SUMMARY_SCHEMA.names)
        )

    def current_through(self) -> int | None:
        """Return the ``sale_id`` high-water mark, or None before the first refresh."""
        return self._state().through

    def refresh(self, wh: Warehouse, batches: int = 1) -> None:
        """Refresh from the warehouse. A backlog can be split into separately committed batches."""
        if batches < 1:
            raise ValueError(f"batches must be 1 or more, not {batches}")
        state = self._state()
        stamp = wh.snapshot and wh.snapshot.stamp()
        stale_months = _get_stale_months(wh, stamp, state)
        is_current = stale_months == set() and stamp == state.stamp
        if stale_months is None:
            state, stale_months = _RefreshState(), set()

        new_sales = _filter_by_sale_id_range(wh.sales, state.through, None)
        min_id, max_id = new_sales.agg(F.min("sale_id"), F.max("sale_id")).first()
        if max_id is None:
            batch_end_ids = [] if is_current else [state.through]
        else:
            batch_end_ids = sorted(
                {
                    min_id + (max_id - min_id) * n // batches
                    for n in range(1, batches + 1)
                }
            )
        for end_id in batch_end_ids:
            batch_months = _collect_months(
                [
                    _sale_months(
                        wh, _filter_by_sale_id_range(wh.sales, state.through, end_id)
                    )
                ]
            )
            state = self._publish(wh, stamp, state, end_id, stale_months | batch_months)
            stale_months = set()

    @property
    def _versions(self) -> Versions:
        return Versions(self.spark, self.folder)

    def _cells(self, version: int) -> str:
        return f"{self._versions.path(version)}/summary.parquet"

    def _state(self) -> _RefreshState:
        if not (paths := self._versions.snapshot().paths()):
            return _RefreshState()
        return _RefreshState(
            **json.loads(files.read_bytes(self.spark, f"{paths[0]}/_state.json"))
        )

    def _publish(
        self,
        wh: Warehouse,
        stamp: str | None,
        old_state: _RefreshState,
        max_sale_id: int | None,
        stale_months: set[date],
    ) -> _RefreshState:
        version = self._versions.unused_number()
        stale_keys = set(map(str, stale_months))
        month_versions = {
            month: old_version
            for month, old_version in old_state.months.items()
            if month not in stale_keys
        }
        with self._versions.writing(version) as version_dir:
            if stale_months:
                filtered_wh = wh.replace(
                    sales=_filter_by_sale_id_range(wh.sales, None, max_sale_id)
                ).in_months(stale_months)
                write_partitioned_by_month(
                    summarise(filtered_wh), self._cells(version), "month"
                )
            for name in files.list_names(self.spark, self._cells(version)):
                if name.startswith("month="):
                    month_versions[name.removeprefix("month=")] = version
            state = _RefreshState(
                max_sale_id,
                stamp,
                None if stamp else _checksum(wh, max_sale_id),
                month_versions,
            )
            content = json.dumps(asdict(state)).encode()
            files.write_bytes(self.spark, f"{version_dir}/_state.json", content)
        return state
