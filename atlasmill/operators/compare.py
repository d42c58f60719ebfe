"""Compare two versions of a table using a single aggregation and no join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    bool_or,
    col,
    explode,
    lit,
    struct,
    when,
)


def changed_keys(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return changed keys with an ``action`` of ``inserted``, ``deleted`` or ``updated``.

    A key present on both sides is unchanged if all its rows, old and new, are equal in the
    columns of ``old``. The comparison is null-safe.
    """
    signed_df = _signed_union(old, new)
    is_new = col("_sign") > 0
    action = when(bool_and(is_new), "inserted").when(~bool_or(is_new), "deleted")
    if value_columns := [name for name in old.columns if name not in keys]:
        action = action.when(_has_multiple_values(struct(*value_columns)), "updated")
    return signed_df.groupBy(*keys).agg(action.alias("action")).dropna(subset="action")


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the multiset symmetric difference, with one row per unmatched occurrence.

    ``change_type`` is ``removed`` for rows from ``old`` and ``added`` for rows from ``new``.
    """
    delta = col("_balance")
    change_types = array_repeat(
        when(delta > 0, "added").otherwise("removed"), F.abs(delta)
    )
    return (
        _signed_union(old, new)
        .groupBy(*old.columns)
        .agg(F.sum("_sign").cast("int").alias("_balance"))
        .select(explode(change_types).alias("change_type"), *old.columns)
    )


def _signed_union(old: DataFrame, new: DataFrame) -> DataFrame:
    signed_new = new.select(*old.columns, lit(1).alias("_sign"))
    return old.withColumn("_sign", lit(-1)).unionByName(signed_new)


def _has_multiple_values(value: Column) -> Column:
    return F.min(value) != F.max(value)
