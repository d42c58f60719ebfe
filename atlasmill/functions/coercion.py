"""Coerce raw values to their declared column types using relational database semantics."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    nullif,
    regexp_extract,
    rtrim,
    substring,
    when,
)

from atlasmill.functions.json import typed_scalar
from atlasmill.spec import Field


def parse_int_key(value: Column) -> Column:
    """Parse a JSON string or integer of 1 to 18 ASCII digits as a bigint key; null if invalid.

    An unquoted ``0`` is treated as a missing key, while ``"000"`` parses to 0.
    """
    integer_text = nullif(typed_scalar(value, "bigint"), lit(0)).cast("string")
    key_text = coalesce(typed_scalar(value, "string"), integer_text)
    return regexp_extract(key_text, r"\A[0-9]{1,18}\z", 0).try_cast("bigint")


def coerce_numeric(value: Column, spark_type: str) -> Column:
    """Cast a number to ``spark_type``, rounding half away from zero; null on overflow."""
    return value.try_cast(spark_type)


def enforce_length(value: Column, max_length: int) -> Column:
    """Truncate to ``max_length`` code points; null if that would drop anything but spaces."""
    return when(length(rtrim(value)) <= max_length, substring(value, 1, max_length))


@cache
def coerce(field: Field) -> Column:
    """Coerce the field's column to its declared type. Values that do not fit become null."""
    value = col(field.name)
    if field.max_length is not None:
        return enforce_length(value, field.max_length)
    if field.stored_type != field.raw_type:
        return coerce_numeric(value, field.stored_type)
    return value


@cache
def type_problem(field: Field) -> Column:
    """Return ``too_long`` or ``overflow`` if :func:`coerce` rejects the value, else null."""
    coercion_failed = col(field.name).isNotNull() & coerce(field).isNull()
    return when(coercion_failed, "overflow" if field.max_length is None else "too_long")
