"""Deduplication that keeps the first row per key in an explicit sort order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, min_by, struct


def dedup_first(
    rows: DataFrame, keys: Sequence[str], order: Column | str = "ord"
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the lowest ``order``.

    Null keys are grouped together. Partial aggregation runs before the shuffle, so a hot key
    shuffles only one row per task.
    """
    value_columns = [name for name in rows.columns if name not in keys]
    deduped = rows.groupBy(*keys).agg(
        min_by(struct(*value_columns), order).alias("_first")
    )
    return deduped.select(
        *(name if name in keys else f"_first.{name}" for name in rows.columns)
    )


def descending_sort_key(column: str) -> Column:
    """Return a descending sort key for an integer column. Unlike negation, it cannot overflow."""
    return bitwise_not(column)


def latest_first_sort_key() -> Column:
    """Return a sort key for ``snapshot_id`` descending, then ``ord`` ascending."""
    return struct(descending_sort_key("snapshot_id"), "ord")
