"""Validate rows before loading them into the warehouse and assign rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import parse_strict
from tillhouse.functions.rules import first_violated_rule, first_validation_error
from tillhouse.operators.frames import flag_key_exists
from tillhouse.operators.integrity import Layouts, split_records
from tillhouse.schemas import CUSTOMERS, ORDERS, PRODUCTS, SALES, Table

REJECTION_REASONS = ("invalid", "duplicate", "orphan")


def parse_lines(
    lines: DataFrame, table: Table, layouts: Layouts | None = None
) -> DataFrame:
    """Parse a load file into typed columns, with each line's first violation in ``invalid``."""
    fields = table.load_fields
    records = split_records(lines, table, layouts).withColumns(
        {
            f"typed_{field.name}": parse_strict(F.col(field.name), field.dtype)
            for field in fields
        }
    )
    typed_values = {field: F.col(f"typed_{field.name}") for field in fields}
    violations = {
        field.name: first_violated_rule(field, F.col(field.name), typed_values[field])
        for field in fields
    }
    return records.select(
        "line_no",
        "csv_line",
        F.when(F.col("well_formed"), first_validation_error(violations))
        .otherwise("*: shape")
        .alias("invalid"),
        *(value.alias(field.name) for field, value in typed_values.items()),
    )


def validate_lines(
    parsed_df: DataFrame, table: Table, loaded_tables: Mapping[Table, DataFrame]
) -> DataFrame:
    """Add a rejection ``reason`` and ``detail`` to parsed lines that cannot be loaded.

    The first matching reason is used: ``invalid`` for a malformed record or rule violation,
    ``duplicate`` if an earlier valid line has the same natural key, ``orphan`` if a foreign key has
    no match in ``loaded_tables``. Only rejected lines retain their raw text.
    """
    flagged_df = parsed_df
    details = {"invalid": F.col("invalid")}
    if table.natural_key:
        # Join back on the line number, not the key, to avoid skew from heavily duplicated keys.
        valid_line_no = F.when(F.col("invalid").isNull(), F.col("line_no"))
        first_occurrences = flagged_df.groupBy(*table.natural_key).agg(
            F.min(valid_line_no).alias("line_no")
        )
        flagged_df = flag_key_exists(
            flagged_df, first_occurrences, "line_no", "is_first"
        )
        details["duplicate"] = F.when(~F.col("is_first"), ", ".join(table.natural_key))
    if table.parents:
        for parent in table.parents:
            flagged_df = flag_key_exists(
                flagged_df, loaded_tables[parent], parent.key, f"in_{parent.name}"
            )
        details["orphan"] = F.coalesce(
            *(
                F.when(~F.col(f"in_{parent.name}"), parent.key)
                for parent in table.parents
            )
        )

    reason = F.coalesce(
        *(F.when(detail.isNotNull(), name) for name, detail in details.items())
    )
    return flagged_df.select(
        "line_no",
        *(field.name for field in table.load_fields),
        reason.alias("reason"),
        F.coalesce(*details.values()).alias("detail"),
        F.when(reason.isNotNull(), F.col("csv_line")).alias("csv_line"),
    )


def validate_cleaned_rows(cleaned_df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each cleaned row, or null if it is a valid sales line.

    Each value, once rounded to its warehouse type, must satisfy its target column's rules, and the
    store must exist in the store master. The extract's own store name is not loaded.
    """
    fields = {
        field.name: field
        for table in (ORDERS, CUSTOMERS, PRODUCTS, SALES)
        for field in table.load_fields
        if field.name in cleaned_df.columns
    }
    error_exprs = [
        F.concat(F.lit(f"{name}: "), first_violated_rule(field, F.col(name)))
        for name, field in fields.items()
    ]
    error_exprs.append(F.when(~F.col("listed"), "store_id: unlisted"))
    # A higher-order function keeps these rules out of whole-stage codegen. The generated method
    # would otherwise grow too large for the JIT compiler and run several times slower.
    errors = F.filter(F.array(*error_exprs), lambda error: error.isNotNull())
    flagged_df = flag_key_exists(cleaned_df, stores, "store_id", "listed")
    return flagged_df.select(*cleaned_df.columns, F.get(errors, 0).alias("reason"))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return validated_df.filter(F.col("reason").isNotNull())
