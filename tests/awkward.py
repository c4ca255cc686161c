"""Generate a small dataset from low-cardinality values so that ties and edge cases are common.

All data is synthetic, including the corrupted text.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tests.builders import flat_sales, table
from tillhouse import schemas

EDGE_CASE_NAMES = [
    "Ar",
    "ar",
    " Ar",
    "",
    "é",
    "e\u0301",
    "\uffff",
    "😀",
    'a,"b\\',
    "Unknown Customer",
]
EDGE_CASE_DATES = [
    "2022-11-30",
    "2023-01-01",
    "2023-02-28",
    "2023-08-31",
    "2024-01-09",
    "2024-02-28",
    "2024-02-29",
    "2025-02-28",
    "2025-11-30",
    "2025-12-16",
    "2026-02-28",
]

WAREHOUSE_VALUES = {
    "order_id": [f"O{n}" for n in range(120)],
    "order_date": EDGE_CASE_DATES,
    "customer_id": ["", *(f"C{n}" for n in range(30))],
    "customer_name": EDGE_CASE_NAMES,
    "city": [None, *EDGE_CASE_NAMES],
    "state": [None, "", "East1", "east1"],
    "region": ["Norvessa", "Ostrelle", "ostrelle", ""],
    "store_id": ["ST103", "st103", "S1", "S2", "S3", "S4"],
    "store_name": ["Alvorwick Arcade", "Brennawick Depot", ""],
    "product_id": [f"P{n}" for n in range(40)],
    "product_name": EDGE_CASE_NAMES,
    "category": ["Pantry", "Paper & Ink", "pantry ", ""],
    "sub_category": ["Teas", ""],
    "quantity": [1, 2],
    "unit_price": [0, 9.99],
    "discount": [None, 0, 0.1, 0.15, 0.2, 0.21, 1],
    "sales_amount": [0, 0, 0, 0.01, 10_000],
    "profit_amount": [0, -0.01, 1000],
    "supplier": [None, ""],
    "payment_method": [None, "", "Unknown"],
    "stock_quantity": [0, 49, 50],
    "reorder_level": [-1, 50],
    "last_updated": [None, "2025-12-01", "2025-12-02"],
}

EXTRACT_VALUES = {
    **WAREHOUSE_VALUES,
    **{
        name: [None, *WAREHOUSE_VALUES[name]]
        for name in (
            "order_id",
            "customer_id",
            "region",
            "store_id",
            "product_id",
            "category",
        )
    },
    "product_name": [None, "two\nlines", "x" * 151, *EDGE_CASE_NAMES],
    "unit_price": [None, 0, 1.005, 19.99, 250, 1e9],
    "sales_amount": [None, 0, -3.3, 1.005, 77.12345, 912.345],
    "cost_amount": [None, 0.125, 3.3, 1e11],
    "profit_amount": [None, -41.7, 0.013, 977.1],
}

FLAT_SALES_VALUES = {
    **EXTRACT_VALUES,
    "city": ["x" * 51, *EDGE_CASE_NAMES],
    "payment_method": ["", "Unknown"],
    "quantity": [0, 1, 1.5, 2.5],
    "discount": [-0.01, -0.001, 0, 0.1, 0.2, 1, 500],
}

RAW_SALES_VALUES = {
    **EXTRACT_VALUES,
    "order_date": [None, "", "2024-2-9", "2023-02-29", " 2024-01-01", *EDGE_CASE_DATES],
    "quantity": [None, "", "a few", "0", "-0", "1", "-2", "x3", "1.7"],
    "discount": [None, 0, 0.1, 1.004, 5],
}

INVENTORY_VALUES = {
    **EXTRACT_VALUES,
    "stock_quantity": [None, -1, 0, 60],
    "reorder_level": [None, 70],
    "last_updated": ["2025-12-03", *WAREHOUSE_VALUES["last_updated"]],
}

MALFORMED_FIELDS = [
    "",
    '""',
    '"1"',
    '"a,b"',
    'a"b',
    "-0",
    "1.005",
    "-1",
    " 1",
    "9" * 11,
    "a,b",
]


def _random_rows(rng: Random, choices: dict[str, list], n: int) -> list[dict]:
    return [
        {name: rng.choice(values) for name, values in choices.items()} for _ in range(n)
    ]


def _generate_table_rows(rng: Random, spec: schemas.Table) -> list[dict]:
    rows = _random_rows(rng, WAREHOUSE_VALUES, 400 if spec is schemas.SALES else 200)
    if not spec.natural_key:
        return rows
    # Drop one key so that the rows referencing it become orphans.
    return list(
        {tuple(row[name] for name in spec.natural_key): row for row in rows}.values()
    )[1:]


def _generate_load_line(rng: Random, spec: schemas.Table) -> dict:
    values = [
        rng.choice(WAREHOUSE_VALUES.get(field.name, [1])) for field in spec.load_fields
    ]
    fields = ["" if value is None else str(value) for value in values]
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(MALFORMED_FIELDS)
    return {"file_name": spec.name, "csv_line": ",".join(fields)}


def write_edge_case_tables(spark: SparkSession, output_dir: Path, seed: int) -> None:
    """Write all ten tables as Parquet. Only key and column constraints are guaranteed to hold."""
    rng = Random(seed)
    raw_df = table(
        spark, schemas.RAW_SALES_SCHEMA, _random_rows(rng, RAW_SALES_VALUES, 600)
    )
    stock_df = table(
        spark, schemas.STOCK_UPDATES_SCHEMA, _random_rows(rng, INVENTORY_VALUES, 600)
    )
    lines = [_generate_load_line(rng, rng.choice(schemas.TABLES)) for _ in range(900)]
    tables = {
        "raw_sales": raw_df.union(raw_df.limit(100)),
        "flat_sales": flat_sales(spark, *_random_rows(rng, FLAT_SALES_VALUES, 400)),
        "load_lines": table(spark, schemas.LOAD_LINES_SCHEMA, lines),
        "stock_updates": stock_df.union(stock_df.limit(100)),
    }
    for spec in schemas.TABLES:
        tables[spec.stored_name] = table(
            spark, spec.schema, _generate_table_rows(rng, spec)
        )
    for name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
