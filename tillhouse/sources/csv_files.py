"""Read and write CSV extracts, load files and forecasts.

A path may be a single file or a folder of part files. Columns are matched by header name, ignoring
order and case, and all files under one path must have the same header.

Record boundaries depend only on ``multiline``, never on file size:

- False: each line is a record, with any line ending. Files are split across tasks, and an
  unbalanced quote corrupts only its own line. This is the default for POS and store feeds.
- True: quoted fields may contain line breaks, so each file is read by a single task. This is the
  default for files written by this library.
"""

from __future__ import annotations

import csv
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from tillhouse import schemas
from tillhouse.functions.parsing import split_csv_fields, empty_to_null
from tillhouse.operators.frames import null_nans, union_all
from tillhouse.schemas import CORRUPT_RECORD_COLUMN, TEXT, build_schema
from tillhouse.session import map_concurrently
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize, create_scratch_folder

# Follow RFC 4180. By default Spark escapes with backslashes and trims whitespace on write.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so cap the size of each output file.
ROWS_PER_FILE = 1_000_000

# Marker file for a folder with LF line endings, where every carriage return is field data.
LF_ONLY_MARKER = "_LINE_FEEDS_ONLY"

# Given the column length limits, no warehouse row can contain more line breaks than this.
MAX_RECORD_LINES = 512

# Short column names used in point-of-sale (POS) exports.
HEADER_ALIASES = {
    "order_date": "date",
    "order_year": "year",
    "order_month": "month",
    "order_quarter": "quarter",
    "weekday_name": "weekday",
    "sales_amount": "sales",
    "cost_amount": "cost",
    "profit_amount": "profit",
}


class ForecastNotFound(FileNotFoundError):
    """Raised when the stored forecast is missing or empty."""


def _read_header(spark: SparkSession, path: str, line_sep: str | None) -> list[str]:
    """Return one file's column names as Spark will parse them, or ``[]`` if there is no header."""
    lines = (
        spark.read.text(path, lineSep=line_sep)
        .filter(F.col("value").rlike(r"\S"))
        .take(1)
    )
    if not lines:
        return []
    (names,) = csv.reader([lines[0].value])
    if lines[0].value.endswith(f"{names[-1]}\r"):
        names[-1] += "\r"
    return names


def _get_column_positions(
    header: Sequence[str], schema: StructType, path: str
) -> dict[str, int]:
    """Map each schema column to its index in the header."""
    header_positions = {
        name.strip().lower(): index for index, name in enumerate(header)
    }
    if len(header_positions) < len(header):
        raise ValueError(f"the header of {path} names a column twice")
    positions = {
        name: header_positions.get(name, header_positions.get(HEADER_ALIASES.get(name)))
        for name in schema.names
    }
    if missing := [name for name, index in positions.items() if index is None]:
        raise ValueError(f"the header of {path} lacks the columns {missing}")
    return positions


def _strip_carriage_return(line: Column | str) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    strict: bool = True,
    multiline: bool = False,
    reader: DataFrameReader | DataStreamReader | None = None,
) -> DataFrame:
    """Read CSV with an explicit schema, as a stream if ``reader`` is a ``DataStreamReader``.

    Empty fields become null; empty lines and extra columns are ignored. If ``strict``, a record
    with the wrong number of fields or a value of the wrong type fails the job. Otherwise invalid
    values become null, and a malformed record becomes a row of nulls with its raw text in the
    extra ``broken_record`` column. In ``multiline`` mode a malformed record always fails the job,
    because it may have consumed subsequent lines.
    """
    line_sep = "\n" if multiline else None
    header = _read_header(spark, path, line_sep) or schema.names
    positions = _get_column_positions(header, schema, path)
    last_index = len(header) - 1
    dtypes = {positions[field.name]: field.dataType for field in schema if strict}
    # The parser takes a single line separator, so external CRLF files leave a trailing CR to strip.
    may_have_crlf = multiline and not files.exists(spark, f"{path}/{LF_ONLY_MARKER}")
    if may_have_crlf:
        dtypes.pop(last_index, None)
    file_schema = build_schema(
        **{name: dtypes.get(index, TEXT) for index, name in enumerate(header)}
    )
    df = (
        (reader or spark.read)
        .options(**CSV_OPTIONS, columnPruning="false")
        .csv(
            path,
            file_schema.add(CORRUPT_RECORD_COLUMN, TEXT),
            enforceSchema=False,
            multiLine=multiline,
            lineSep=line_sep,
            mode="FAILFAST" if strict or multiline else "PERMISSIVE",
            columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        )
    )
    if may_have_crlf and last_index:
        # An unclosed quote in the last field consumes later records without changing the field count.
        is_quote_closed = ~F.coalesce(
            df[last_index].rlike(rf"\n([^,\n]*,){{{last_index}}}"), F.lit(False)
        )
        df = df.filter(
            F.assert_true(is_quote_closed, f"{path} has an unclosed quote").isNull()
        )

    def cast_field(field: StructField) -> Column:
        source_col = df[positions[field.name]]
        if may_have_crlf and positions[field.name] == last_index:
            source_col = empty_to_null(_strip_carriage_return(source_col))
        if strict:
            return source_col.cast(field.dataType)
        return F.when(
            df[CORRUPT_RECORD_COLUMN].isNull(), source_col.try_cast(field.dataType)
        )

    columns = [cast_field(field).alias(field.name) for field in schema]
    return df.select(columns if strict else [*columns, CORRUPT_RECORD_COLUMN])


def write_csv(
    df: DataFrame, folder: str, name: str, compression: str | None = None
) -> str:
    """Overwrite ``<folder>/<name>.csv`` with part files that each have a header; return its path."""
    path = f"{folder}/{name}.csv"
    writer = df.write.options(**CSV_OPTIONS).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(path, mode="overwrite", lineSep="\n", compression=compression)
    files.mark(df.sparkSession, f"{path}/{LF_ONLY_MARKER}")
    return path


def write_and_read_csv(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` with :func:`write_csv` and read it back."""
    return read_csv(
        df.sparkSession, write_csv(df, folder, name), df.schema, multiline=True
    )


def export_csv(df: DataFrame) -> str:
    """Write ``df`` to scratch space as CSV for a downstream job and return the path.

    Fields may contain line breaks, so the files are already unsplittable and can be gzipped.
    """
    return write_csv(
        df, create_scratch_folder(df.sparkSession, "export"), "rows", "gzip"
    )


def read_raw_sales(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read the raw 21-column extract plus ``broken_record``. Dates and quantities stay strings."""
    return null_nans(
        read_csv(
            spark, path, schemas.RAW_SALES_SCHEMA, strict=False, multiline=multiline
        )
    )


def read_clean_sales(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read the cleaned 28-column extract, parsing ``order_date`` as a date."""
    return read_csv(spark, path, schemas.CLEAN_SALES_SCHEMA, multiline=multiline)


def read_flat_sales(
    spark: SparkSession, path: str, multiline: bool = True
) -> DataFrame:
    """Read the cleaned extract and add each row's position as ``line_no``."""
    return with_line_numbers(read_clean_sales(spark, path, multiline)).drop(
        "starts_file"
    )


def read_store_master(spark: SparkSession, path: str) -> DataFrame:
    """Read the store master data, a small list of stores and their regions."""
    return read_csv(spark, path, schemas.STORES.schema, multiline=True)


def read_forecast(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored ``date, revenue`` forecast."""
    if files.exists(spark, path):
        forecast_df = read_csv(spark, path, schemas.FORECAST_SCHEMA)
        if not forecast_df.isEmpty():
            return forecast_df
    raise ForecastNotFound(
        f"No forecast is stored at {path}; run the forecast job first"
    )


def with_line_numbers(df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a file scan, numbering rows across files in name order.

    ``starts_file`` flags each file's first row. The files are parsed once and materialized. Each
    row's offset within its input split is then known, so only one row per split needs sorting.
    """
    split_keys = ["source_file", "split_start"]
    indexed_df = materialize(
        df.select(
            "*",
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
        ),
        "numbered-rows",
    )
    split_sizes_df = indexed_df.groupBy(*split_keys).agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("n")
    )
    split_offset = F.sum("n").over(Window.orderBy(*split_keys)) - F.col("n")
    offsets_df = materialize(
        split_sizes_df.select(*split_keys, "first_id", split_offset.alias("before")),
        "splits",
    )

    row_offset = F.col("row_id") - F.col("first_id")
    return indexed_df.join(offsets_df, split_keys).select(
        (F.col("before") + row_offset + 1).alias("line_no"),
        ((F.col("split_start") == 0) & (row_offset == 0)).alias("starts_file"),
        *df.columns,
    )


def _merge_multiline_records(lines_df: DataFrame, num_fields: int) -> DataFrame:
    """Reassemble records split by quoted line breaks, keeping each record's first line number.

    A multiline record spans from one line with an odd quote count to the next. Lines are merged
    only if the result is a well-formed record, so an unbalanced quote affects only its own line.
    """
    quote_count = F.octet_length("value") - F.octet_length(
        F.replace("value", F.lit('"'))
    )
    block = F.floor(F.col("line_no") / MAX_RECORD_LINES)
    # Overlap each block with the next, so no window partition has to hold a whole file.
    unbalanced_df = lines_df.filter(quote_count % 2 == 1).select(
        F.col("line_no").alias("first"),
        F.explode(F.array(block, block - 1)).alias("block"),
    )
    next_unbalanced_line = F.lead("first").over(
        Window.partitionBy("block").orderBy("first")
    )
    spans_df = unbalanced_df.withColumn("last", next_unbalanced_line).filter(
        f"first DIV {MAX_RECORD_LINES} = block AND last - first < {MAX_RECORD_LINES}"
    )
    span_line_numbers = F.explode(F.sequence("first", "last")).alias("line_no")
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"]
    merged_df = (
        spans_df.select("first", "last", span_line_numbers)
        .join(lines_df, "line_no")
        .groupBy("first", "last")
        .agg(
            F.array_join(sorted_lines, "\n").alias("value"), F.count("*").alias("lines")
        )
        .filter("lines = last - first + 1")
        .filter(
            split_csv_fields(_strip_carriage_return("value"), num_fields).isNotNull()
        )
    )
    merged_df = materialize(merged_df, "joined-records")
    multiline_df = merged_df.join(
        merged_df.select(F.col("last").alias("first")), "first", "left_anti"
    )
    single_line_df = lines_df.join(
        multiline_df.select(span_line_numbers), "line_no", "left_anti"
    )
    return single_line_df.union(multiline_df.select("first", "value"))


def read_load_files(
    spark: SparkSession, folder: str, multiline: bool = True
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the unvalidated records of ``<folder>/<table>.csv`` and each file's header columns.

    Records are read as text, so malformed ones can be quarantined verbatim and files stay splittable
    even with ``multiline``. The inventory file is optional, as it is not derived from sales.
    """
    table_names = [table.name for table in schemas.TABLES]
    if not files.exists(spark, f"{folder}/{schemas.INVENTORY.name}.csv"):
        table_names.remove(schemas.INVENTORY.name)

    def read_load_file(name: str) -> tuple[DataFrame, list[str]]:
        text_df = spark.read.text(
            f"{folder}/{name}.csv", lineSep="\n" if multiline else None
        )
        lines_df = with_line_numbers(text_df)
        csv_line = _strip_carriage_return("value").alias("csv_line")
        headers = lines_df.filter("starts_file").select(csv_line).distinct().take(2)
        if len(headers) != 1 or "\r" in headers[0].csv_line:
            raise ValueError(
                f"every part of {name}.csv must begin with the same header line"
            )
        (columns,) = csv.reader([headers[0].csv_line.lower()])
        records_df = lines_df.filter(~F.col("starts_file")).drop("starts_file")
        if multiline:
            records_df = _merge_multiline_records(records_df, len(columns))
        return (
            records_df.select("line_no", F.lit(name).alias("file_name"), csv_line),
            columns,
        )

    record_dfs, columns = zip(*map_concurrently(spark, read_load_file, table_names))
    return union_all(record_dfs), dict(zip(table_names, columns))
