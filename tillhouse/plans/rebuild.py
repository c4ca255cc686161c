"""End-to-end pipeline from the raw extract to a validated, published warehouse.

All stages write to one new warehouse version, which is not visible to readers until it has been
verified. Each completed stage writes a marker to that version, so an interrupted rebuild of the
same input resumes from the first stage without a marker.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_start
from tillhouse.functions.money import profit, revenue, units
from tillhouse.operators import integrity, modelling
from tillhouse.operators.cleaning import Cleaning
from tillhouse.operators.loading import (
    accepted,
    validate_cleaned_rows,
    get_rejected_rows,
)
from tillhouse.plans.clean import BROKEN_RECORDS, write_quality_report
from tillhouse.schemas import (
    CUSTOMERS,
    FLAT_SALES_SCHEMA,
    ORDERS,
    PRODUCTS,
    SALES,
    STORES,
    TEXT,
    extend_schema,
)
from tillhouse.session import map_concurrently, run_concurrently
from tillhouse.sources import files, tables
from tillhouse.sources.scratch import release
from tillhouse.sources.versions import Versions
from tillhouse.sources.views import register_sales_view
from tillhouse.warehouse import Warehouse, aggregate_sales_lines

log = logging.getLogger(__name__)

REBUILT_TABLES = (CUSTOMERS, STORES, PRODUCTS, ORDERS, SALES)
CLEANED_TABLE = "flat_sales"
QUARANTINE_TABLE = "rejected_rows"

_VALIDATED_SALES_SCHEMA = extend_schema(FLAT_SALES_SCHEMA, reason=TEXT)


@dataclass(frozen=True)
class _RebuildStages:
    """Rebuild stages. Each reads only the input or an earlier stage's output in ``folder``."""

    spark: SparkSession
    raw: DataFrame
    stores: DataFrame
    folder: str

    def clean(self) -> None:
        pipeline = Cleaning.of(self.raw)
        # Store each row's validation result to avoid recomputing it for every table.
        validated_df = validate_cleaned_rows(pipeline.table(), self.stores)
        # Assign line numbers in the write task so they stay unique even if tasks are retried.
        numbered_df = validated_df.select(
            F.monotonically_increasing_id().alias("line_no"), "*"
        )
        run_concurrently(
            self.spark,
            lambda: tables.store(numbered_df, self.folder, CLEANED_TABLE),
            lambda: write_quality_report(pipeline.report(), self.folder),
            lambda: tables.store(
                pipeline.broken_records(), self.folder, BROKEN_RECORDS
            ),
        )
        release(pipeline.distinct)

    def model(self) -> None:
        validated_df = tables.read_table(
            self.spark, self.folder, CLEANED_TABLE, _VALIDATED_SALES_SCHEMA
        )
        # Each order, customer and product takes its attributes from its earliest sale.
        valid_df = accepted(validated_df).withColumn(
            "seniority", F.struct("order_date", "line_no")
        )
        products = modelling.build_products(valid_df, "seniority")
        wh = Warehouse.of(
            customers=modelling.build_customers(valid_df, "seniority"),
            stores=self.stores,
            products=modelling.cast_to_table_types(products, PRODUCTS),
            orders=modelling.build_orders(valid_df, "seniority"),
            sales=modelling.build_sales(valid_df),
        )

        def write_orders_and_sales() -> None:
            # Derive sale months from the stored orders so that orders are computed only once.
            tables.write_tables(wh, self.folder, [ORDERS])
            orders = tables.read_table(
                self.spark, self.folder, ORDERS.stored_name, ORDERS.schema
            )
            tables.write_tables(wh.replace(orders=orders), self.folder, [SALES])

        run_concurrently(
            self.spark,
            write_orders_and_sales,
            lambda: tables.write_tables(wh, self.folder, [CUSTOMERS, STORES, PRODUCTS]),
            lambda: tables.store(
                get_rejected_rows(validated_df), self.folder, QUARANTINE_TABLE
            ),
        )

    def verify(self) -> None:
        staged_wh = tables.open_warehouse(self.spark, self.folder)
        # Open the tables up front so that each check does not repeat the file listing.
        map_concurrently(self.spark, staged_wh.table, REBUILT_TABLES)
        checks = (
            integrity.check_stored_rows,
            integrity.check_stored_keys,
            integrity.check_foreign_keys,
        )
        samples = map_concurrently(
            self.spark, lambda check: check(staged_wh, REBUILT_TABLES).take(3), checks
        )
        if violations := [row.asDict() for rows in samples for row in rows]:
            raise integrity.IntegrityError(
                f"the rebuilt tables were not published: {violations}"
            )


def _fingerprint(*inputs: DataFrame) -> str | None:
    """Hash input file paths, sizes and modification times; return None if any input has no files."""
    urls = [df.inputFiles() for df in inputs]
    if not all(urls):
        return None
    paths = [unquote(url) for group in urls for url in group]
    files_df = inputs[0].sparkSession.read.format("binaryFile").load(paths)
    digest = F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))
    return files_df.agg(digest).first()[0]


def rebuild_warehouse(
    raw_df: DataFrame, store_master: DataFrame, warehouse_dir: str
) -> Warehouse:
    """Clean, model, verify and publish; return the warehouse with its sales view registered.

    The cleaned table, its quality report and the rejected rows are stored alongside the warehouse
    tables. Inventory is not derived from sales, so it is left unchanged.
    """
    spark = raw_df.sparkSession
    versions = Versions(spark, warehouse_dir)
    fingerprint = _fingerprint(raw_df, store_master)
    input_marker = f"_stages/input-{fingerprint}"

    unfinished_version = versions.unfinished()
    same_input = unfinished_version and files.exists(
        spark, f"{versions.path(unfinished_version)}/{input_marker}"
    )
    with versions.writing(
        unfinished_version if fingerprint and same_input else None
    ) as version_dir:
        files.mark(spark, f"{version_dir}/{input_marker}")
        stages = _RebuildStages(
            spark, raw_df, modelling.build_stores(store_master), version_dir
        )
        for stage in (stages.clean, stages.model, stages.verify):
            stage_marker = f"{version_dir}/_stages/{stage.__name__}"
            if files.exists(spark, stage_marker):
                log.info("Stage %s was finished by an earlier run", stage.__name__)
                continue
            stage()
            files.mark(spark, stage_marker)

    published_wh = tables.open_warehouse(spark, warehouse_dir)
    register_sales_view(published_wh)
    return published_wh


def monthly_control_totals(wh: Warehouse) -> DataFrame:
    """Return lines, orders, units, revenue and profit by order month, to reconcile a rebuild."""
    if wh.snapshot and "sale_month" in wh.sales.columns:
        # Stored sales are partitioned by order month, which is null if the order is missing.
        month = tables.month_partition_expr(SALES)
        order_totals = aggregate_sales_lines(
            wh.sales.filter(month.isNotNull()), "sale_month", "order_id"
        )
    else:
        month = month_start("order_date")
        order_totals = aggregate_sales_lines(wh.sales, "order_id").join(
            wh.orders, "order_id"
        )
    monthly_totals = order_totals.groupBy(month.alias("month")).agg(
        F.sum("line_items").alias("line_items"),
        F.count("*").alias("orders"),
        units().alias("units"),
        revenue().alias("revenue"),
        profit().alias("profit"),
    )
    return monthly_totals.orderBy("month")
