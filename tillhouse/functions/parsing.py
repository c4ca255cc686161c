"""Expressions that parse raw strings. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType

# Spark casts accept whitespace, exponents and trailing times, so validate the format first.
_LENIENT_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_TYPE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    IntegerType: r"-?[0-9]+",
    DecimalType: r"-?[0-9]+(?:\.[0-9]+)?",
}

# Matches one RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows
# on long lines.
_CSV_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def first_integer(text: Column) -> Column:
    """Extract the first integer as a double, keeping any minus sign: ``-3 pcs`` returns -3.0."""
    return empty_to_null(F.regexp_extract(text, "-?[0-9]+", 0)).cast("double")


def loose_date(text: Column) -> Column:
    """Parse a valid year-month-day date, with or without zero padding."""
    return F.when(_is_full_match(text, _LENIENT_DATE_PATTERN), text.try_cast("date"))


def parse_strict(text: Column, dtype: DataType) -> Column:
    """Parse a strictly formatted string as ``dtype``. Extra decimals round half away from zero."""
    if isinstance(dtype, StringType):
        return text
    return F.when(
        _is_full_match(text, _TYPE_PATTERNS[type(dtype)]), text.try_cast(dtype)
    )


def cast_or_null(value: Column, dtype: DataType) -> Column:
    """Cast to a warehouse type, rounding half away from zero and returning null on overflow."""
    return (F.round(value) if isinstance(dtype, IntegerType) else value).try_cast(dtype)


def split_csv_fields(line: Column, num_fields: int) -> Column:
    """Split an RFC 4180 record into fields, preserving quotes.

    Return null if the record is malformed or does not have exactly ``num_fields`` fields.
    """
    is_valid = _is_full_match(
        line, rf"{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN}){{{num_fields - 1}}}"
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),"), 1
    )
    return F.when(is_valid, fields)


def unquote_field(field: Column) -> Column:
    """Unquote a field from :func:`split_csv_fields`, returning null if it is empty."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return empty_to_null(F.when(field.startswith('"'), unquoted).otherwise(field))
