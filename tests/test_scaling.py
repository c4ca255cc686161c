"""Tests for query plan scalability: partition and column pruning, and skew handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tests.builders import settings
from tests.comparing import assert_rows, executed_plan, collect_rows
from tillhouse.analytics import measures, products, reports, sales
from tillhouse.analytics.inventory import fast_movers_vs_stock
from tillhouse.analytics.slicers import Slicers
from tillhouse.analytics.time_measures import executive_overview
from tillhouse.operators import merging
from tillhouse.operators.ordering import assign_surrogate_key
from tillhouse.operators.profiling import approx_outlier_bounds
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import open_warehouse, store, write_warehouse

# Simulate large-table planning by disabling auto-broadcast and lowering partition size thresholds.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 48,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def wh(spark, data_root):
    return open_warehouse(spark, f"{data_root}/sf0.1")


@pytest.fixture(scope="module")
def lopsided(wh, tmp_path_factory):
    """Skew the warehouse so one product has a third of sales and one customer a third of orders."""

    def add_skew(df, key: str, column: str, dimension_df):
        hot_key = F.when(F.pmod(F.xxhash64(key), 3) == 0, dimension_df.first()[column])
        skewed_df = df.withColumn(column, F.coalesce(hot_key, column))
        return store(skewed_df.repartition(8), folder, column)

    folder = str(tmp_path_factory.mktemp("lopsided"))
    return wh.replace(
        sales=add_skew(wh.sales, "sale_id", "product_id", wh.products),
        orders=add_skew(wh.orders, "order_id", "customer_id", wh.customers),
    )


@pytest.mark.parametrize(
    ("question", "split_keys"),
    [
        (sales.payment_method_revenue, {"product_id", "customer_id"}),
        (measures.measure_cube, {"product_id", "customer_id"}),
        (
            lambda wh: measures.revenue_tier(wh, ["customer_id"]),
            {"product_id", "customer_id"},
        ),
        (sales.region_revenue, {"product_id"}),
        (sales.discount_band_impact, {"product_id", "customer_id"}),
        (sales.top_cities, {"product_id"}),
        (products.top_products, {"customer_id"}),
    ],
)
def test_hot_key_is_preaggregated_or_uses_skew_join(
    spark, lopsided, question, split_keys
):
    expected = collect_rows(question(lopsided))
    with settings(spark, LARGE_SCALE_CONF):
        result_df = question(lopsided)
        skew_join_keys = set(
            re.findall(r"Join\(skew=true\) \[(\w+)#", executed_plan(result_df))
        )
        assert skew_join_keys - {"store_id"} == split_keys
        assert_rows(result_df, expected)


def test_outlier_bounds_use_skew_join_for_large_group(spark, lopsided):
    with settings(spark, LARGE_SCALE_CONF):
        bounds_df = approx_outlier_bounds(lopsided.sales, "sales_amount", "product_id")
        assert "skew=true" in executed_plan(bounds_df)


def test_validate_new_products_uses_skew_join_for_hot_key(
    spark, wh, data_root, monkeypatch
):
    hot_key = F.when(F.col("line_no") % 3 == 0, wh.products.first().product_id)
    flat_df = spark.read.parquet(f"{data_root}/sf0.1/flat_sales.parquet").repartition(8)
    flat_df = materialize(
        flat_df.withColumn("product_id", F.coalesce(hot_key, "product_id")), "extract"
    )
    plans = []

    def materialize_spy(df, label: str):
        plans.append(executed_plan(df))
        return materialize(df, label)

    monkeypatch.setattr(merging, "materialize", materialize_spy)
    with settings(spark, LARGE_SCALE_CONF):
        validated_df = merging.validate_new_products(wh.products, flat_df)
    assert "Join(skew=true) [product_id" in "".join(plans)
    new_ids_df = (
        flat_df.select("product_id").dropna().subtract(wh.products.select("product_id"))
    )
    assert_rows(validated_df.select("product_id"), collect_rows(new_ids_df))


def test_surrogate_key_assignment_limits_rows_per_partition(spark):
    with settings(spark, LARGE_SCALE_CONF):
        keyed_df = assign_surrogate_key(spark.range(1_000_000), "key", "id")
        partition_counts_df = keyed_df.groupBy(F.spark_partition_id()).agg(
            F.count("key")
        )
        assert (
            max(row_count for _, row_count in collect_rows(partition_counts_df))
            < 100_000
        )


def test_scans_use_predicate_pushdown_and_column_pruning(wh):
    assert "EqualTo(category,Pantry)" in executed_plan(
        reports.search_sales(wh, category="Pantry")
    )
    read_schema = "struct<order_id:string,product_id:string,sales_amount:decimal(12,2)>"
    assert read_schema in executed_plan(sales.state_revenue(wh))


@pytest.fixture(scope="module")
def monthly(wh, tmp_path_factory):
    return write_warehouse(wh, str(tmp_path_factory.mktemp("monthly")))


def test_date_range_prunes_month_partitions(wh, monthly):
    orders_df = sales.orders_in_date_range(monthly, "2025-01-15", "2025-02-03")
    (partition_filters,) = re.findall(
        r"PartitionFilters: \[(.*?)\]", executed_plan(orders_df)
    )
    assert ">= 2025-01-01" in partition_filters and "<= 2025-02-03" in partition_filters
    assert_rows(
        orders_df,
        collect_rows(sales.orders_in_date_range(wh, "2025-01-15", "2025-02-03")),
    )


@pytest.mark.parametrize(
    ("report", "first_month"),
    [
        (lambda wh: reports.search_sales(wh, start_date="2025-03-15"), "2025-03-01"),
        (
            lambda wh: executive_overview(wh, Slicers("2025-03-15", "2025-04-30")),
            "2024-03-01",
        ),
        (fast_movers_vs_stock, "2025-09-01"),
    ],
)
def test_date_filtered_reports_prune_orders_and_sales(wh, monthly, report, first_month):
    result_df = report(monthly)
    partition_filters = " ".join(
        re.findall(r"PartitionFilters: \[(.*?)\]", executed_plan(result_df))
    )
    filtered_columns = set(
        re.findall(rf"(\w+)#\d+ >= {first_month}", partition_filters)
    )
    assert filtered_columns == {"order_month", "sale_month"}
    assert_rows(result_df, collect_rows(report(wh)), ordered=True)


@pytest.mark.parametrize("page", [150, 2_000_000])
def test_deep_pagination_collects_only_requested_page(wh, monthly, monkeypatch, page):
    page_df = reports.search_sales(monthly, page=page, page_size=500)
    assert set(re.findall(r"limit=(\d+)", executed_plan(page_df))) <= {"500"}
    monkeypatch.setattr(reports, "MAX_SKIPPED_IN_ONE_TASK", 1_000_000)
    offset_page_df = reports.search_sales(wh, page=min(page, 1000), page_size=500)
    assert_rows(page_df, collect_rows(offset_page_df), ordered=True)
