"""Helpers to compare Spark results with reference SQL or expected rows and inspect query plans."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.builders import settings

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, preserving the DataFrame's order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    rounded_floats = [round(value, 4) for value in row if isinstance(value, float)]
    return repr(exact_values), rounded_floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(
    actual: DataFrame | list[tuple], expected: Iterable[tuple], ordered=False
) -> None:
    """Assert that the rows match, including duplicates, within floating-point tolerance."""
    actual_rows = (
        collect_rows(actual) if isinstance(actual, DataFrame) else list(actual)
    )
    expected_rows = list(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL, in order if its last line is an ORDER BY."""
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        assert df.dtypes == list(
            zip(result.columns, types)
        ), f"{df.dtypes} differ from {types}"
        ordered = sql.splitlines()[-1].startswith("ORDER BY")
        assert_rows(df, result.fetchall(), ordered)


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        df.collect()
        plans = df._jdf.queryExecution().executedPlan().toString()
    return plans.split("\n+- == Initial Plan ==")[0]


@contextmanager
def shuffles_of_writes(
    spark: SparkSession, monkeypatch, folder: str
) -> Iterator[list[list[str]]]:
    """Capture each planned shuffle's columns for writes to ``folder``, with auto-broadcast off."""
    shuffles = []
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        if folder in path:
            with redirect_stdout(StringIO()) as plan:
                writer._df.explain("formatted")
            for columns in re.findall(
                r"\) Exchange\nInput \[\d+\]: (.*)", plan.getvalue()
            ):
                shuffles.append(re.findall(r"(\w+)#", columns))
        original_write(writer, path, **options)

    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(spark, no_broadcast_conf), monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        yield shuffles


def _latest_execution_id(spark: SparkSession) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    return -1 if executions.isEmpty() else executions.last().executionId()


@contextmanager
def scans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Capture descriptions of all scans run in the block. The list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    scans = []
    first_id = _latest_execution_id(spark) + 1
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield scans
    for execution_id in range(first_id, _latest_execution_id(spark) + 1):
        jvm_nodes = status_store.planGraph(execution_id).allNodes()
        nodes = map(jvm_nodes.apply, range(jvm_nodes.size()))
        scans.extend(node.desc() for node in nodes if node.name().startswith("Scan"))


@contextmanager
def only_scalable_plans(spark: SparkSession) -> Iterator[None]:
    """Assert that no plan run in the block, even inside a job, has a cross join or row-wise UDF."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    first_id = _latest_execution_id(spark) + 1
    yield
    executions = map(
        status_store.execution, range(first_id, _latest_execution_id(spark) + 1)
    )
    plans = [
        execution.get().physicalPlanDescription()
        for execution in executions
        if execution.isDefined()
    ]
    assert plans
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in plans
        if operator in plan
    ]
