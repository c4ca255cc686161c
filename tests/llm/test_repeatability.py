"""Results must not depend on row order or batching, as both can change when a task is retried."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from tillhouse.llm.__main__ import QUERIES
from tillhouse.llm.tasks import BATCH_SETTING

TABLES = ("documents", "labels", "benchmark", "conversations")


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def scattered_dir(data_dir, tmp_path_factory):
    """Copy the sample tables with their rows randomly reordered and split across several files."""
    output_dir = tmp_path_factory.mktemp("scattered")
    rng = np.random.default_rng(1)
    for name in TABLES:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        table_dir = output_dir / f"{name}.parquet"
        table_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 5)
        ):
            pq.write_table(table.take(row_indices), table_dir / f"{file_index}.parquet")
    return str(output_dir)


def normalize_result(df) -> list[list]:
    """Collect rows sorted by ID, rounding floats because sums depend on the order of addition."""
    rows = sorted(df.collect(), key=lambda row: row[0])
    return [
        [round(value, 5) if isinstance(value, float) else value for value in row]
        for row in rows
    ]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_results_are_independent_of_row_order_and_batch_size(
    spark, data_dir, scattered_dir, query
):
    small_batch_session = spark.newSession()
    small_batch_session.conf.set(BATCH_SETTING, 20_000)
    baseline = normalize_result(query(spark, data_dir))
    assert baseline and baseline == normalize_result(
        query(small_batch_session, scattered_dir)
    )
