"""Type validation and casting for entity and dimension tables. Link tables declare no types."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from atlasmill.functions.coercion import coerce, type_problem
from atlasmill.operators.frames import Tables
from atlasmill.spec import Field, StarSpec


def type_error_count(fields: Sequence[Field]) -> Column:
    """Count the values in each raw row that violate their declared column type."""
    return sum(type_problem(field).isNotNull().cast("int") for field in fields)


def type_violations(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per type violation: the raw row plus ``column_name`` and ``problem``."""
    checks = (
        struct(
            lit(field.name).alias("column_name"), type_problem(field).alias("problem")
        )
        for field in fields
    )
    invalid_df = df.filter(type_error_count(fields) > 0)
    return invalid_df.select("*", inline(array(*checks))).filter(
        col("problem").isNotNull()
    )


def with_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast raw columns to their declared types, rounding and truncating as needed.

    Invalid values become null, so validate them first.
    """
    return df.withColumns({field.name: coerce(field) for field in fields})


def filter_valid_types(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Drop rows with type violations and cast the rest to their declared types."""
    return with_types(df.filter(type_error_count(fields) == 0), fields)


def cast_tables(tables: Tables, spec: StarSpec) -> dict[str, DataFrame]:
    """Apply :func:`with_types` to every raw table in the star schema."""
    return {
        name: with_types(tables[name], spec.parents.get(name, ()))
        for name in spec.tables
    }
