"""Validation expressions for warehouse column constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.parsing import cast_or_null
from tillhouse.schemas import Field


def first_violated_rule(
    field: Field, raw: Column, typed: Column | None = None
) -> Column:
    """Return the first violated rule (``required``, ``type``, ``length``, ``range``) or null.

    ``raw`` is the source value and ``typed`` is that value cast to the field's type, or null if
    the cast failed. ``typed`` defaults to :func:`cast_or_null`, which rounds numbers.
    """
    if typed is None:
        typed = cast_or_null(raw, field.dtype)
    violation = F.when(raw.isNull(), F.lit("required" if field.required else None))
    violation = violation.when(typed.isNull(), "type")
    if field.max_length is not None:
        violation = violation.when(F.length(typed) > field.max_length, "length")
    if field.minimum is not None:
        violation = violation.when(typed < field.minimum, "range")
    if field.maximum is not None:
        violation = violation.when(typed > field.maximum, "range")
    return violation


def first_validation_error(violations: Mapping[str, Column]) -> Column:
    """Return ``column: rule`` for the first column with a violation, or null for a valid row."""
    return F.coalesce(
        *(F.concat(F.lit(f"{name}: "), rule) for name, rule in violations.items())
    )
