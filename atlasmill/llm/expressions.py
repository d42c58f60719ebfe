"""Helpers for adding expensive column expressions to a DataFrame."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, from_json, lit, transform

from atlasmill.operators.frames import evaluate_once


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and append its fields, replacing columns with the same names."""
    temp_col = temp_column_name()
    struct_df = evaluate_once(df, temp_col, struct)
    return (
        struct_df.drop(*struct_df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element recomputation in lambdas."""
    return transform(array(value), func)[0]


def int_array_literal(values: Iterable[int]) -> Column:
    """Build a constant integer array that is sent to the JVM as a single literal."""
    return from_json(lit(str([int(value) for value in values])), "array<bigint>")
