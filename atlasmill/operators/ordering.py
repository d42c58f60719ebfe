"""Global row numbers and running totals without shuffling all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from atlasmill.operators.joins import join_skewed
from atlasmill.sources.scratch import materialize, with_size_stats

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_ROW_OFFSET_MASK = 2**33 - 1


class SortedRows:
    """An ``orderBy`` result, materialized with each row's partition ID and offset within it.

    A row's global position is its offset plus the row count of all preceding partitions.
    Materializing first keeps both consistent across task retries. Pass ``group_by`` columns to use
    :meth:`numbered_within`.
    """

    def __init__(self, sorted_df: DataFrame, group_by: Sequence[str] = ()) -> None:
        self._columns = sorted_df.columns
        self._group = list(group_by)
        offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
        df = sorted_df.withColumns({"_slice": spark_partition_id(), "_place": offset})
        if group_by:
            df = df.sortWithinPartitions(*group_by, "_place").withColumn(
                "_grouped_place", offset
            )
        self._rows = materialize(df)

    @property
    def count(self) -> int:
        return self._slice_starts[-1]

    def numbered(self, index_col: str) -> DataFrame:
        """Return the rows with a consecutive, 0-based global row index."""
        return self._rows.select(*self._columns, self._position().alias(index_col))

    def numbered_within(self, index_col: str, group_index_col: str) -> DataFrame:
        """Like :meth:`numbered`, but also add each row's index within its group."""
        offset_keys = [*self._group, "_slice"]
        window = Window.partitionBy(*self._group).orderBy("_slice")
        preceding_count = F.sum("_size").over(window) - col("_size")
        offsets = with_size_stats(
            self._rows.groupBy(*offset_keys)
            .agg(F.count("*").alias("_size"), F.min("_grouped_place").alias("_first"))
            .select(*offset_keys, (preceding_count - col("_first")).alias("_offset"))
        )
        joined = join_skewed(
            self._rows, offsets, offset_keys, null_safe=True, spread_by=["_place"]
        )
        return joined.select(
            *self._columns,
            self._position().alias(index_col),
            (col("_offset") + col("_grouped_place")).alias(group_index_col),
        )

    def with_total_before(self, weight_col: str, output_col: str) -> DataFrame:
        """Add a running total of the non-null ``weight_col``, excluding the current row."""
        window = Window.partitionBy("_slice").orderBy("_place")
        partition_offset = _lookup_by_partition(
            self._totals_before_slices(col(weight_col))
        )
        running_total = (
            partition_offset + F.sum(weight_col).over(window) - col(weight_col)
        )
        return self._rows.select(*self._columns, running_total.alias(output_col))

    def _position(self) -> Column:
        return _lookup_by_partition(self._slice_starts) + col("_place")

    @cached_property
    def _slice_starts(self) -> list[int]:
        return self._totals_before_slices(lit(1))

    def _totals_before_slices(self, weight: Column) -> list[int]:
        """Return the cumulative ``weight`` before each partition, followed by the grand total.

        Only one value per partition is collected to the driver.
        """
        totals = dict(self._rows.groupBy("_slice").agg(F.sum(weight)).collect())
        weights = (totals.get(index, 0) for index in range(max(totals, default=0) + 1))
        return list(accumulate(weights, initial=0))


def top_per_group(df: DataFrame, group_by: str, order: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``place``.

    Spark applies the limit in every task before the shuffle, so a large group costs no more than
    a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(group_by).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _lookup_by_partition(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[_slice]")
