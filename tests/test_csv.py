"""Tests that CSV ingestion loses no records at any file size. Corrupt records are synthetic."""

from __future__ import annotations

from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException

from tests.builders import raw_sales, settings
from tests.comparing import assert_rows, collect_rows
from tillhouse.operators.frames import create_small_df
from tillhouse.plans.clean import clean_extract
from tillhouse.plans.load import load_csv_folder
from tillhouse.plans.normalize import normalize_extract
from tillhouse.schemas import INT, RAW_SALES_SCHEMA, TEXT, build_schema
from tillhouse.sources import csv_files
from tillhouse.sources.tables import open_warehouse
from tillhouse.streaming import ingest
from tillhouse.streaming.runtime import FileStreamSource

SPECIAL_TOKENS = (
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\t",
    "\0",
    "\ufeff",
    "#",
    "'",
    "😀",
    "null",
)
EDGE_CASE_STRINGS = [
    "".join(parts)
    for size in (1, 2, 3)
    for parts in product(SPECIAL_TOKENS, repeat=size)
]

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": 1000,
    "spark.sql.files.openCostInBytes": 1,
}

HEADER = ",".join(RAW_SALES_SCHEMA.names)
PAIR_SCHEMA = build_schema(name=TEXT, n=INT)


def line(number: int, item: str = "Tea") -> str:
    prefix = f"O{number},2024-01-05,C1,Ann,Alpha,East1,North,S1,Corner,P1,{item}"
    return f"{prefix},Pantry,Teas,1,100,0,100,68,32,Leaf Ltd,Cash"


UNCLOSED = line(900, '"Tea')
SHORT = "O901,2024-01-05"


@pytest.fixture
def messy_inbox(tmp_path):
    """Write 60 valid and 2 malformed records, with mixed line endings, blank lines and a bare quote."""
    (tmp_path / "in").mkdir()
    crlf_lines = [HEADER, UNCLOSED, line(0, '12" pan'), "", *map(line, range(1, 30))]
    lf_lines = ["   ", *map(line, range(30, 60)), SHORT]
    (tmp_path / "in/raw.csv").write_text(
        "\r\n".join([*crlf_lines, "\n".join(lf_lines)]), newline=""
    )
    return f"{tmp_path}/in"


def assert_valid_records_kept(valid_df) -> None:
    expected = [(f"O{n}", "Tea" if n else '12" pan', "Cash") for n in range(60)]
    assert_rows(valid_df.select("order_id", "product_name", "payment_method"), expected)


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_CONF], ids=["whole", "split"])
def test_cleaning_keeps_or_quarantines_every_record(
    spark, tmp_path, messy_inbox, splits
):
    with settings(spark, splits):
        num_partitions = csv_files.read_raw_sales(
            spark, messy_inbox
        ).rdd.getNumPartitions()
        assert_valid_records_kept(clean_extract(spark, messy_inbox, str(tmp_path)))
    assert (num_partitions > 4) == bool(splits)
    corrupt_df = spark.read.parquet(f"{tmp_path}/broken_records.parquet")
    assert_rows(corrupt_df, [(UNCLOSED, 1), (SHORT, 1)])
    report = dict(
        collect_rows(spark.read.csv(f"{tmp_path}/quality_report.csv"), "_c0", "_c2")
    )
    assert [report[step] for step in ("rows_in", "bad_dates", "rows_out")] == [
        "62",
        "2",
        "60",
    ]


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_CONF], ids=["whole", "split"])
def test_streaming_keeps_or_quarantines_every_record(
    spark, tmp_path, messy_inbox, splits
):
    output_dir = f"{tmp_path}/out"
    with settings(spark, splits):
        ingest.ingest_raw_sales(
            spark, FileStreamSource(messy_inbox, "csv"), output_dir
        ).awaitTermination()
    assert_valid_records_kept(ingest.read_ingested_sales(spark, output_dir))
    corrupt_df = ingest.read_quarantined_sales(spark, output_dir).select(
        "broken_record"
    )
    assert_rows(corrupt_df, [(UNCLOSED,), (SHORT,)])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    rows = [(text, None, text) for text in EDGE_CASE_STRINGS] + [
        (None, None, None),
        ("a", "b", "c"),
    ]
    df = create_small_df(spark, build_schema(a=TEXT, b=TEXT, c=TEXT), rows).coalesce(1)
    with settings(spark, SMALL_SPLIT_CONF):
        result_df = csv_files.write_and_read_csv(df, str(tmp_path), "texts")
        assert_rows(result_df, rows)
        assert_rows(result_df.select("c"), [row[2:] for row in rows])


@pytest.mark.parametrize(("first", "second"), [("\n", "\r\n"), ("\r\n", "\n")])
def test_multiline_read_handles_mixed_line_endings(spark, tmp_path, first, second):
    text = (
        f'n,name{first}1,a{first}2,b{second}3,"c\r\nd\n"{second}4,e{second}5,"f"{first}'
    )
    (tmp_path / "a.csv").write_text(text, newline="")
    df = csv_files.read_csv(spark, str(tmp_path), PAIR_SCHEMA, multiline=True)
    assert collect_rows(df) == [("a", 1), ("b", 2), ("c\r\nd\n", 3), ("e", 4), ("f", 5)]


def test_multiline_read_fails_on_unclosed_quote(spark, messy_inbox):
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        csv_files.read_raw_sales(spark, messy_inbox, multiline=True).collect()


def test_multiline_read_fails_on_unclosed_quote_in_last_field(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,name\n1,"a\n2,b\n')
    with pytest.raises(SparkRuntimeException, match="unclosed quote"):
        csv_files.read_csv(spark, str(tmp_path), PAIR_SCHEMA, multiline=True).select(
            "n"
        ).collect()


def test_read_raw_sales_maps_columns_by_header_and_tolerates_invalid_numbers(
    spark, tmp_path
):
    headers = [
        csv_files.HEADER_ALIASES.get(name, name).title()
        for name in RAW_SALES_SCHEMA.names
    ]
    record = "O1,soon,C1,Ann,,East1,North,S1,Corner,P1,Tea,Pantry,Teas,x2,n/a,NaN,100,68,32,,Cash"
    lines = [
        ",".join(fields[::-1])
        for fields in ([*headers, "Till"], [*record.split(","), "7"])
    ]
    (tmp_path / "raw.csv").write_text("\ufeff" + "\r\n".join(lines), newline="")
    unparsed = {"order_date": "soon", "quantity": "x2"}
    expected_df = raw_sales(
        spark, unparsed | dict.fromkeys(["city", "unit_price", "discount", "supplier"])
    )
    raw_df = csv_files.read_raw_sales(spark, f"{tmp_path}/raw.csv")
    assert_rows(raw_df, [(*expected_df.first(), None)])


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,n\n1,2\n")
    (tmp_path / "b.csv").write_text("n,name\n1,2\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.read_csv(spark, str(tmp_path), PAIR_SCHEMA).collect()
    with pytest.raises(ValueError, match=r"lacks the columns \['total'\]"):
        csv_files.read_csv(
            spark, f"{tmp_path}/a.csv", build_schema(name=TEXT, total=INT)
        )


def test_line_numbers_follow_file_name_order_across_splits(spark, tmp_path):
    for name, numbers in {
        "a": range(1, 40),
        "b": range(40, 3000),
        "c": range(3000, 3100),
    }.items():
        (tmp_path / f"{name}.csv").write_text("n\n" + "\n".join(map(str, numbers)))
    with settings(spark, SMALL_SPLIT_CONF):
        df = csv_files.read_csv(spark, str(tmp_path), build_schema(n=INT))
        assert df.rdd.getNumPartitions() > 10
        numbered_df = csv_files.with_line_numbers(df)
    assert_rows(numbered_df, [(n, n in (1, 40, 3000), n) for n in range(1, 3100)])


def test_export_is_compressed_and_round_trips(spark):
    rows = [
        (f"Corner shop on the market square {text}", n)
        for n, text in enumerate(EDGE_CASE_STRINGS)
    ]
    path = csv_files.export_csv(create_small_df(spark, PAIR_SCHEMA, rows).coalesce(1))
    df = csv_files.read_csv(spark, path, PAIR_SCHEMA, multiline=True)
    assert_rows(df, rows)
    (file_size,) = df.select("_metadata.file_size").first()
    assert file_size < sum(len(text) for text, _ in rows) / 2


def test_missing_forecast_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(csv_files.ForecastNotFound, match="run the forecast job"):
        csv_files.read_forecast(spark, f"{tmp_path}/forecast.csv")


def test_strict_load_accepts_cleaned_and_normalized_multiline_records(spark, tmp_path):
    names = [
        "Ann\nLee",
        'Lee, "Ann"',
        "a\r\n\nb\r",
        '"\n"',
        "x\nC9,Bob,,,North\ny",
        "\n",
    ]
    rows = [
        {
            "order_id": f"O{n}",
            "customer_id": f"C{n}",
            "customer_name": name,
            "city": name,
        }
        for n, name in enumerate(names)
    ]
    raw_path = csv_files.write_csv(raw_sales(spark, *rows), str(tmp_path), "raw")
    (tmp_path / "stores.csv").write_text(
        'store_id,store_name,region\nS1,"The\nCorner",North\n'
    )
    clean_extract(spark, raw_path, str(tmp_path), multiline=True)
    load_dir = f"{tmp_path}/load"
    normalize_extract(
        spark, f"{tmp_path}/cleaned_sales.csv", f"{tmp_path}/stores.csv", load_dir
    )
    load_csv_folder(spark, load_dir, f"{tmp_path}/wh", strict=True)
    loaded_df = open_warehouse(spark, f"{tmp_path}/wh").lines
    expected = [(name, name, "The\nCorner") for name in names]
    assert_rows(loaded_df.select("customer_name", "city", "store_name"), expected)


def test_unbalanced_quote_in_load_file_does_not_affect_other_records(spark, tmp_path):
    unquoted = [f"S{n},Depot,North" for n in range(csv_files.MAX_RECORD_LINES - 4)]
    records = [
        'S,"open,North',
        *unquoted,
        'S,"across\r\nblocks",North',
        'S,12" pan,North',
        "S,a,b",
    ]
    for name in ("customers", "stores", "products", "orders", "sales"):
        lines = ["a,b,c", *(records if name == "stores" else [])]
        (tmp_path / f"{name}.csv").write_text("\r\n".join(lines), newline="")
    with settings(spark, SMALL_SPLIT_CONF):
        lines_df, _ = csv_files.read_load_files(spark, str(tmp_path))
    assert [row.csv_line for row in lines_df.orderBy("line_no").collect()] == records
