"""Predefined queries over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries use the library's default settings. Any output is written to a scratch folder, so the data
folder is never modified.

Where a query can be expressed in plain SQL, its reference SQL is defined next to it as
``<NAME>_SQL``, in DuckDB's dialect, and the tests check that both return the same result.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries[name] = function
    return dict(sorted(queries.items()))


def get_query_sql(query: Query) -> str | None:
    """Return the query's reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
