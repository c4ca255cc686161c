"""Builders for small test tables. Tests set only the relevant values; all names are fictional."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, StructType

from tillhouse import schemas
from tillhouse.operators.frames import create_small_df
from tillhouse.sources import files
from tillhouse.warehouse import Warehouse

DEFAULT_VALUES = {
    "order_id": "O1",
    "order_date": "2024-01-05",
    "customer_id": "C1",
    "customer_name": "Ann",
    "city": "Alpha",
    "state": "East1",
    "region": "North",
    "store_id": "S1",
    "store_name": "Corner",
    "product_id": "P1",
    "product_name": "Tea",
    "category": "Pantry",
    "sub_category": "Teas",
    "quantity": 1,
    "unit_price": 100,
    "unit_cost": 68,
    "discount": 0,
    "sales_amount": 100,
    "cost_amount": 68,
    "profit_amount": 32,
    "margin_pct": 32,
    "supplier": "Leaf Ltd",
    "payment_method": "Cash",
    "stock_quantity": 100,
    "reorder_level": 50,
    "last_updated": "2025-12-01 08:00",
}

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def _cast_value(value: object, dtype: DataType) -> object:
    if value is None:
        return None
    if isinstance(dtype, DecimalType):
        return Decimal(str(value))
    converters = {
        schemas.TEXT: str,
        schemas.DOUBLE: float,
        schemas.DATE: day,
        schemas.TIMESTAMP_NTZ: parse_timestamp,
    }
    return converters[dtype](value) if dtype in converters else value


def table(
    spark: SparkSession, schema: StructType, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame, filling omitted columns with their default or else the row number."""
    filled_rows = [
        tuple(
            _cast_value(
                row.get(f.name, DEFAULT_VALUES.get(f.name, row_number)), f.dataType
            )
            for f in schema
        )
        for row_number, row in enumerate(rows, start=1)
    ]
    return create_small_df(spark, schema, filled_rows)


def raw_sales(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return table(spark, schemas.RAW_SALES_SCHEMA, rows)


def flat_sales(spark: SparkSession, *rows: Mapping) -> DataFrame:
    def add_date_parts(row: Mapping) -> dict:
        order_date = day(row.get("order_date", DEFAULT_VALUES["order_date"]))
        return {
            "order_year": order_date.year,
            "order_month": order_date.month,
            "month_name": f"{order_date:%b}",
            "order_quarter": (order_date.month + 2) // 3,
            "weekday_name": f"{order_date:%A}",
            "is_weekend": order_date.weekday() >= 5,
            **row,
        }

    return table(spark, schemas.FLAT_SALES_SCHEMA, map(add_date_parts, rows))


def load_lines(spark: SparkSession, **lines_by_file: list[str]) -> DataFrame:
    records = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    numbered_records = [(10 * i, *record) for i, record in enumerate(records, start=1)]
    return create_small_df(spark, schemas.LOAD_LINES_SCHEMA, numbered_records)


def warehouse(
    spark: SparkSession, *order_lines: Mapping, **overrides: list[Mapping]
) -> Warehouse:
    """Build a warehouse from denormalized order lines, each with a unique order id by default.

    Unless overridden, parent tables contain exactly the keys referenced by sales and inventory.
    """
    sales = [
        {**DEFAULT_VALUES, "order_id": f"O{i}", **line}
        for i, line in enumerate(order_lines, 1)
    ]
    inventory = [{**DEFAULT_VALUES, **row} for row in overrides.get("inventory", [])]

    def get_table_rows(spec: schemas.Table) -> Iterable[Mapping]:
        if spec.name in overrides or spec is schemas.INVENTORY:
            return overrides.get(spec.name, [])
        if spec is schemas.SALES:
            return sales
        child_rows = sales + inventory if spec in schemas.INVENTORY.parents else sales
        return {row[spec.key]: row for row in reversed(child_rows)}.values()

    return Warehouse(lambda spec: table(spark, spec.schema, get_table_rows(spec)))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Stop(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopping_at(monkeypatch, marker: str) -> Iterator[None]:
    """Raise ``Stop`` just before the job creates a marker whose path contains ``marker``."""
    original_mark = files.mark

    def mark_or_stop(spark: SparkSession, path: str) -> None:
        if marker in path:
            raise Stop(path)
        original_mark(spark, path)

    with monkeypatch.context() as patch:
        patch.setattr(files, "mark", mark_or_stop)
        yield
