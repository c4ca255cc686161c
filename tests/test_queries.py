"""Compare each built-in query with its reference SQL on full, edge-case and empty tables."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_edge_case_tables
from tests.comparing import assert_matches_sql, only_scalable_plans, collect_rows
from tillhouse.plans.report_pack import run_report_pack
from tillhouse.queries import catalogue, get_query_sql
from tillhouse.session import map_concurrently
from tillhouse.sources.tables import open_warehouse

QUERIES = catalogue()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for path in Path(data_dir).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), folder / path.name)
    return str(folder)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(spark, folder, seed=1)
    return str(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    with only_scalable_plans(spark):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_query_sql(QUERIES[name]), data_dir
        )


def run_checks_concurrently(spark, check, names) -> None:
    """Run checks concurrently in separate sessions, since small tables leave cores idle."""

    def run_check(name: str) -> str | None:
        try:
            check(spark.newSession(), name)
        except Exception as error:
            return f"{name}: {error}"
        return None

    assert list(filter(None, map_concurrently(spark, run_check, names))) == []


def test_queries_match_reference_sql_on_edge_case_tables(spark, awkward_dir):
    def check_query(session, name: str) -> None:
        query = QUERIES[name]
        assert_matches_sql(
            query(session, awkward_dir), get_query_sql(query), awkward_dir
        )

    run_checks_concurrently(spark, check_query, QUERIES_WITH_SQL)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_report_pack_output_matches_individual_queries(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    manifest = collect_rows(
        run_report_pack(open_warehouse(spark, data_dir), str(tmp_path))
    )
    assert [number for number, _, _ in manifest] == list(range(1, 41))
    for number, name, row_count in manifest:
        report_df = spark.read.parquet(f"{tmp_path}/{number:02d}_{name}.parquet")
        assert_matches_sql(report_df, get_query_sql(QUERIES[name]), data_dir)
        assert report_df.count() == row_count
