"""Tests for streaming jobs across micro-batches, restarts and failures around commits."""

from __future__ import annotations

import re
from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import Stop, day, raw_sales, settings, stopping_at, table, warehouse
from tests.comparing import (
    assert_rows,
    executed_plan,
    collect_rows,
    scans_run,
    shuffles_of_writes,
)
from tillhouse.operators.frames import create_small_df, prune_by_batch_keys
from tillhouse.schemas import (
    INT,
    LONG,
    ORDERS,
    SALES,
    STOCK_UPDATES_SCHEMA,
    TEXT,
    build_schema,
)
from tillhouse.sources import files
from tillhouse.sources.csv_files import CSV_OPTIONS
from tillhouse.sources.tables import store
from tillhouse.streaming import batch_log, ingest, sales, stock
from tillhouse.streaming.batch_log import BatchLog, exclude_seen_keys
from tillhouse.streaming.live_table import LiveTable
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runtime import FileStreamSource, cached, start


def write_to_inbox(df, folder: Path, file_format: str = "parquet") -> FileStreamSource:
    df.coalesce(1).write.format(file_format).options(**CSV_OPTIONS).save(
        str(folder), mode="append"
    )
    return FileStreamSource(str(folder), file_format)


@pytest.fixture
def output(tmp_path):
    return f"{tmp_path}/out"


@pytest.fixture(params=["before its commit", "after its commit"])
def stop_and_resume(request, monkeypatch):
    """Return a helper that fails a stream before or after its table commit, then restarts it."""

    def run(start_query, table_folder: str) -> None:
        commit_path = f"{table_folder}/_committed"
        original_mark = files.mark

        def commit_and_fail(spark, path: str) -> None:
            original_mark(spark, path)
            if commit_path in path:
                raise Stop(path)

        with stopping_at(monkeypatch, commit_path), monkeypatch.context() as patch:
            if request.param == "after its commit":
                patch.setattr(files, "mark", commit_and_fail)
            with pytest.raises(StreamingQueryException, match="Stop"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def test_ingest_deduplicates_across_files_before_imputing(
    spark, tmp_path, output, stop_and_resume
):
    # Synthetic rows with malformed quantities and dates.
    bad_date = {"order_date": "soon", "quantity": "-1"}
    source = write_to_inbox(
        raw_sales(spark, {"quantity": "2 units"}, bad_date), tmp_path / "in", "csv"
    )
    ingest.ingest_raw_sales(spark, source, output).awaitTermination()

    duplicate = {"quantity": "-2", "order_date": "2024-1-5", "discount": -0.0}
    near_duplicate = {"quantity": "2", "discount": None}
    write_to_inbox(
        raw_sales(spark, duplicate, near_duplicate, near_duplicate, bad_date),
        tmp_path / "in",
        "csv",
    )
    stop_and_resume(
        lambda: ingest.ingest_raw_sales(spark, source, output), f"{output}/sales"
    )

    ingested = collect_rows(
        ingest.read_ingested_sales(spark, output), "order_date", "quantity", "discount"
    )
    assert ingested == [(day("2024-01-05"), 2.0, 0.0)] * 2
    quarantined = collect_rows(
        ingest.read_quarantined_sales(spark, output), "order_date", "quantity"
    )
    assert quarantined == [("soon", "-1")] * 2


def test_ingest_shuffles_full_rows_once_per_batch(spark, tmp_path, output, monkeypatch):
    def ingest_batch(*order_ids: str | None) -> None:
        df = raw_sales(spark, *({"order_id": order_id} for order_id in order_ids))
        ingest.ingest_raw_sales(
            spark, write_to_inbox(df, tmp_path / "in"), output
        ).awaitTermination()

    ingest_batch("O1", None)
    with shuffles_of_writes(spark, monkeypatch, f"{output}/sales") as shuffles:
        ingest_batch("O2", "O1", None, "O2", "", "O3")
    ingested_df = ingest.read_ingested_sales(spark, output).select("order_id")
    assert_rows(ingested_df, [("O1",), ("O2",), ("O3",), (None,)])
    assert sum(columns != ["order_date", "digest"] for columns in shuffles) == 1


@pytest.mark.parametrize(("broadcast_limit", "passes"), [(-1, 2), ("10m", 3)])
def test_ingest_scans_batch_twice_plus_once_for_broadcast(
    spark, tmp_path, output, broadcast_limit, passes
):
    def ingest_batch(*rows: dict) -> None:
        source = write_to_inbox(raw_sales(spark, *rows), tmp_path / "in")
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
            ingest.ingest_raw_sales(spark, source, output).awaitTermination()

    yearly_rows = [
        {"order_date": f"{year}-1-1", "order_id": None} for year in range(1930, 2030)
    ]
    ingest_batch(*yearly_rows[10:])
    with scans_run(spark) as scans:
        ingest_batch(*yearly_rows, *yearly_rows, {"order_date": None})
    assert sum("ExistingRDD" in scan for scan in scans) == passes
    ingested_df = ingest.read_ingested_sales(spark, output).select("order_date")
    assert_rows(ingested_df, [(day(f"{year}-01-01"),) for year in range(1930, 2030)])


def test_ingest_continues_after_batches_without_dates(
    spark, tmp_path, output, stop_and_resume
):
    def stage_batch(*rows: dict):
        source = write_to_inbox(raw_sales(spark, *rows), tmp_path / "in")
        return lambda: ingest.ingest_raw_sales(spark, source, output)

    stage_batch({})().awaitTermination()
    stage_batch()().awaitTermination()
    stop_and_resume(
        stage_batch({"order_date": None}, {"order_date": ""}), f"{output}/bad_dates"
    )
    stage_batch({}, {"order_id": "O2"})().awaitTermination()
    assert_rows(
        ingest.read_ingested_sales(spark, output).select("order_id"), [("O1",), ("O2",)]
    )
    assert_rows(
        ingest.read_quarantined_sales(spark, output).select("order_date"),
        [(None,), ("",)],
    )


def test_line_item_can_arrive_before_or_after_its_order(
    spark, tmp_path, output, stop_and_resume
):
    def stage_batch(order_dates: dict[str, str], line_order_ids: list[str]):
        order_rows = [
            {"order_id": order_id, "order_date": date}
            for order_id, date in order_dates.items()
        ]
        orders_source = write_to_inbox(
            table(spark, ORDERS.schema, order_rows), tmp_path / "orders"
        )
        sales_rows = [{"order_id": order_id} for order_id in line_order_ids]
        sales_source = write_to_inbox(
            table(spark, SALES.schema, sales_rows), tmp_path / "sales"
        )
        return lambda: sales.start_monthly_sales_stream(
            spark, orders_source, sales_source, output
        )

    monthly_table = sales.get_monthly_sales_table(spark, output)
    stage_batch({"JAN": "2024-01-31"}, ["MAR", "MAR", "NEVER"])().awaitTermination()
    assert monthly_table.read().isEmpty()
    stop_and_resume(
        stage_batch({"MAR": "2024-03-01", "EMPTY": "2024-09-01"}, ["JAN"]), output
    )
    stage_batch({}, ["MAR"])().awaitTermination()
    assert collect_rows(monthly_table.read()) == [
        ("2024-01", 100, 32),
        ("2024-02", 0, 0),
        ("2024-03", 300, 96),
    ]


def test_order_spanning_two_batches_counts_once(
    spark, tmp_path, output, stop_and_resume
):
    wh = warehouse(spark, {}, {"order_id": "O1"}, {}, {"store_id": "S9"}, stores=[{}])
    source = write_to_inbox(wh.sales.filter("sale_id = 1"), tmp_path / "in")
    sales.start_store_performance_stream(wh, source, output).awaitTermination()
    write_to_inbox(wh.sales.filter("sale_id > 1"), tmp_path / "in")
    stop_and_resume(
        lambda: sales.start_store_performance_stream(wh, source, output), output
    )
    totals = collect_rows(sales.get_store_performance_table(spark, output).read())
    assert totals == [("S1", "Corner", "North", 300, 96, 2)]


def test_late_sale_upgrades_tier_but_keeps_last_order_date(
    spark, tmp_path, output, stop_and_resume
):
    recent_sale = {"order_date": "2025-01-01", "sales_amount": 19_900}
    wh = warehouse(
        spark, recent_sale, {"customer_id": "C2"}, {"order_date": "2023-01-01"}
    )
    source = write_to_inbox(wh.sales.filter("sale_id < 3"), tmp_path / "in")
    sales.start_customer_tiers_stream(wh, source, output).awaitTermination()
    write_to_inbox(wh.sales.filter("sale_id = 3"), tmp_path / "in")
    stop_and_resume(
        lambda: sales.start_customer_tiers_stream(wh, source, output), output
    )
    assert collect_rows(
        sales.get_customer_tiers_table(spark, output).read().orderBy("customer_id")
    ) == [
        ("C1", 20_000, day("2025-01-01"), "Silver"),
        ("C2", 100, day("2024-01-05"), "Bronze"),
    ]


def test_latest_stock_update_raises_and_clears_alerts(
    spark, tmp_path, output, stop_and_resume
):
    low_stock = [
        {"product_id": product_id, "stock_quantity": 1}
        for product_id in ("REFILLED", "UNCOUNTED")
    ]
    wh = warehouse(spark, inventory=[*low_stock, {"product_id": "SOLD"}])

    def stage_updates(*stock_levels: tuple[str, int, int]):
        updates = [
            dict(
                update_id=n,
                product_id=product_id,
                stock_quantity=qty,
                last_updated=f"2025-12-0{n}",
            )
            for product_id, qty, n in stock_levels
        ]
        source = write_to_inbox(
            table(spark, STOCK_UPDATES_SCHEMA, updates), tmp_path / "in"
        )
        return lambda: stock.start_reorder_alerts_stream(wh, source, output)

    stage_updates(("SOLD", 3, 5))().awaitTermination()
    stop_and_resume(stage_updates(("REFILLED", 80, 6), ("SOLD", 90, 4)), output)
    stage_updates(("REFILLED", 0, 2), ("UNLISTED", 0, 7))().awaitTermination()
    alerts_df = stock.get_reorder_alerts_table(spark, output).read()
    assert_rows(
        alerts_df.select("product_id", "stock_quantity"),
        [("SOLD", 3), ("UNCOUNTED", 1)],
    )


def test_upserts_are_compacted_into_snapshot(spark, output):
    schema = build_schema(name=TEXT, n=INT)
    live_table = LiveTable(spark, output, schema, ["name"], fold_every=3)
    expected = {}
    for batch_id, (name, n) in enumerate(
        [("a", 1), ("b", 2), ("a", None), ("b", 3), ("a", 4)]
    ):
        change_df = create_small_df(spark, schema, [(name, n)])
        live_table.upsert(
            change_df.withColumn("removed", change_df.n.isNull()), batch_id
        )
        expected[name] = n
        assert_rows(
            live_table.read(),
            [(key, value) for key, value in expected.items() if value],
        )
    assert not any("v00000002" in path for path in live_table.read().inputFiles())


def test_batch_log_is_compacted_even_after_failed_commit(spark, output, monkeypatch):
    monkeypatch.setattr(batch_log, "FAN_IN", 3)
    log = BatchLog(spark, output, build_schema(id=LONG), "id")
    for batch_id in range(13):
        batch_df = spark.range(batch_id, 130, 13, numPartitions=1)
        if batch_id == 8:
            with stopping_at(monkeypatch, "_committed"), pytest.raises(Stop):
                log.append(batch_df, batch_id)
        log.append(batch_df, batch_id)
    assert_rows(log.read(), [(n,) for n in range(130)])
    assert log.before(8).count() == 80 and log.of(8).count() == 10
    folders = {Path(path).parent.name for path in log.read().inputFiles()}
    assert folders == {"last_9", "last_3", "last_1"}


def test_small_batch_does_not_shuffle_history(spark, output):
    history_df = spark.range(200_000).selectExpr("id", "id AS n")
    log = BatchLog(spark, f"{output}/log", history_df.schema, "id")
    live_table = LiveTable(spark, f"{output}/live", history_df.schema, ["id"])
    log.append(history_df, 0)
    live_table.replace(history_df, 0)
    live_table.upsert(history_df, 1)
    batch_df = spark.range(0, 400_000, 1000).distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}), cached(
        batch_df
    ):
        for result_df in (
            exclude_seen_keys(batch_df, log.before(1), "id"),
            live_table.rows_for(batch_df, 2),
        ):
            assert len(result_df.collect()) == 200
            nodes = re.findall(
                r"Exchange hash|BroadcastHashJoin|FileScan", executed_plan(result_df)
            )
            assert {
                previous for previous, node in pairwise(nodes) if node == "FileScan"
            } == {"BroadcastHashJoin"}


def test_key_pruning_stays_selective_with_sparse_late_rows(spark):
    batch_df = spark.range(90_000, 90_700).union(spark.range(0, 100_000, 7000))
    assert prune_by_batch_keys(spark.range(100_000), batch_df, "id").count() == 715


def test_replay_produces_multiple_batches(spark, output):
    wh = warehouse(spark, *[{}] * 200)
    query = sales.start_store_performance_stream(
        wh, replay(wh.sales, batches=4), output
    )
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 3
    assert collect_rows(
        sales.get_store_performance_table(spark, output).read(), "total_orders"
    ) == [(200,)]


@pytest.mark.parametrize("size", [0, 1, 600])
def test_replay_splits_adjacent_rows_without_shuffle(spark, output, monkeypatch, size):
    stored_df = store(spark.range(size, numPartitions=2), output, "numbers")
    with shuffles_of_writes(spark, monkeypatch, "inbox") as shuffles:
        source = replay(stored_df, batches=3)
    assert not shuffles

    batches = []
    stream_df = source.stream(spark, stored_df.schema)
    start(
        stream_df, lambda df, _: batches.append(collect_rows(df)), output
    ).awaitTermination()
    assert len(batches) == 3
    assert_rows(
        [row for batch in batches for row in batch], [(n,) for n in range(size)]
    )
    assert all(len({n // 3 for (n,) in batch}) == len(batch) for batch in batches)


def test_running_stream_picks_up_new_files(spark, tmp_path, output):
    wh = warehouse(spark, {}, {})
    source = write_to_inbox(wh.sales.filter("sale_id = 1"), tmp_path / "in", "csv")
    query = sales.start_customer_tiers_stream(
        wh, source, output, every="200 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_to_inbox(wh.sales.filter("sale_id = 2"), tmp_path / "in", "csv")
        # The first call may return after a file listing that began before the new file was written.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(
        sales.get_customer_tiers_table(spark, output).read(), "total_spend"
    ) == [(200,)]


def test_malformed_amount_fails_sales_stream(spark, tmp_path, output):
    wh = warehouse(spark, {})
    source = write_to_inbox(
        wh.sales.withColumn("sales_amount", wh.sales.order_id), tmp_path / "in", "csv"
    )
    with pytest.raises(StreamingQueryException):
        sales.start_store_performance_stream(wh, source, output).awaitTermination()
    assert sales.get_store_performance_table(spark, output).read().isEmpty()
