"""Filtering, sorting and pagination for interactive table browsing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collate,
    lit,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import StringType

from atlasmill.operators.frames import create_local_dataframe
from atlasmill.operators.ordering import SortedRows

# The dashboard's page size, and the filter value that matches every row.
PAGE_SIZE = 15
ALL = "all"

# Sample size per iteration of :func:`paginate`, and the remaining offset at which it stops pruning.
SAMPLE_ROWS = 1_000


@dataclass(frozen=True)
class Sorting:
    """A total sort order: by ``column``, if set, then by all columns. Nulls always sort last.

    Strings sort by code point, or by ``collation`` with code points as the tiebreaker.
    """

    column: str | None = None
    descending: bool = False
    collation: str | None = None

    def order(self, df: DataFrame) -> list[Column]:
        return [
            key.desc_nulls_last() if descending else key.asc_nulls_last()
            for key, descending in self._keys(df, col)
        ]

    def compared_with(self, df: DataFrame, pivot: Row) -> Column:
        """Return -1, 0 or 1 for rows that sort before, equal to or after ``pivot``."""
        pivot_keys = self._keys(
            df, lambda name: lit(pivot[name]).cast(df.schema[name].dataType)
        )
        comparisons = []
        for (key, descending), (pivot_key, _) in zip(
            self._keys(df, col), pivot_keys, strict=True
        ):
            is_before = pivot_key.isNull() | (
                key > pivot_key if descending else key < pivot_key
            )
            comparisons.append(
                when(~key.eqNullSafe(pivot_key), when(is_before, -1).otherwise(1))
            )
        return coalesce(*comparisons, lit(0))

    def _keys(
        self, df: DataFrame, to_expr: Callable[[str], Column]
    ) -> list[tuple[Column, bool]]:
        string_cols = [
            field.name for field in df.schema if isinstance(field.dataType, StringType)
        ]
        collated = string_cols if self.collation else []

        def sort_key(name: str) -> Column:
            return (
                collate(to_expr(name), self.collation)
                if name in collated
                else to_expr(name)
            )

        primary = (
            [] if self.column is None else [(sort_key(self.column), self.descending)]
        )
        return primary + [
            (key, False)
            for key in (*map(sort_key, df.columns), *map(to_expr, collated))
        ]


def filter_facet(df: DataFrame, column: str, value: str | None) -> DataFrame:
    """Keep rows where ``column`` equals ``value``. ``None`` matches nulls, ``"all"`` every row."""
    return df if value == ALL else df.filter(col(column).eqNullSafe(value))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, including null."""
    return df.select(column).distinct()


def sort_facet_values(df: DataFrame, column: str) -> DataFrame:
    """Return the :func:`distinct_values` with their ``position`` in code-point order, null last."""
    values_df = distinct_values(df, column)
    return SortedRows(values_df.orderBy(asc_nulls_last(column))).numbered("position")


def facet_options(df: DataFrame, column: str, all_label: str) -> DataFrame:
    """Return the filter options: option 0 matches every row, followed by each value in order."""
    all_option_df = create_local_dataframe(
        df.sparkSession,
        [(0, all_label, ALL)],
        "option_no bigint, label string, value string",
    )
    return all_option_df.union(
        sort_facet_values(df, column).select(col("position") + 1, column, column)
    )


def sort_order(
    df: DataFrame,
    column: str | None = None,
    descending: bool = False,
    collation: str | None = None,
) -> list[Column]:
    """Return the ``orderBy`` expressions for the given :class:`Sorting` options."""
    return Sorting(column, descending, collation).order(df)


def sort_by_column(
    df: DataFrame,
    column: str | None,
    descending: bool = False,
    collation: str | None = None,
) -> DataFrame:
    """Sort all rows by :func:`sort_order` and add a 0-based ``row_index``."""
    sorted_df = df.orderBy(*sort_order(df, column, descending, collation))
    return SortedRows(sorted_df).numbered("row_index").select("row_index", *df.columns)


def paginate(
    df: DataFrame, sorting: Sorting, page: int, size: int = PAGE_SIZE
) -> DataFrame:
    """Return the 0-based ``page`` with a ``row_index`` column. An out-of-range page is empty.

    At any offset, ``df`` is only scanned, never fully sorted or written, so materialize it first.
    Rows are pruned until few remain before the page, which is then fetched with a top-k query.
    """
    start, sort_exprs = page * size, sorting.order(df)
    candidates_df, skipped = _narrow_to_page(df, sorting, start, size)
    row_index = row_number().over(Window.orderBy(*sort_exprs)).cast("bigint") + (
        skipped - 1
    )
    top_k_df = candidates_df.orderBy(*sort_exprs).limit(max(0, start + size - skipped))
    page_df = top_k_df.withColumn("row_index", row_index).filter(
        col("row_index") >= start
    )
    return page_df.select("row_index", *df.columns)


def lookup_row(df: DataFrame, sorting: Sorting, position: int) -> DataFrame:
    """Return the row at the 0-based ``position``, or an empty DataFrame if out of range."""
    return paginate(df, sorting, position, size=1)


def visible_columns(df: DataFrame, hidden_cols: Sequence[str]) -> DataFrame:
    """Drop the hidden columns, preserving the order of the rest."""
    return df.drop(*hidden_cols)


def _narrow_to_page(
    df: DataFrame, sorting: Sorting, start: int, size: int
) -> tuple[DataFrame, int]:
    """Return candidate rows covering ``[start, start + size)`` and the row count before them.

    Each iteration picks two pivots from a sample to bracket the page's estimated position, then
    counts the rows outside them exactly (Floyd and Rivest, 1975). About an eighth of rows remain.
    """
    skipped, remaining = 0, None
    while start - skipped > SAMPLE_ROWS:
        remaining = df.count() if remaining is None else remaining
        if start - skipped >= remaining:
            return df.limit(0), start
        sample_df = df.orderBy(xxhash64(*df.columns)).limit(SAMPLE_ROWS)
        sample = sample_df.orderBy(*sorting.order(df)).take(SAMPLE_ROWS)
        estimated_index, margin = (start - skipped) * len(sample) // remaining, len(
            sample
        ) // 16
        low_cmp, high_cmp = (
            sorting.compared_with(df, sample[min(max(index, 0), len(sample) - 1)])
            for index in (estimated_index - margin, estimated_index + margin)
        )
        # Buckets: before the low pivot, equal to it, between, equal to the high pivot, after it.
        bucket = low_cmp + high_cmp
        bucket_counts = dict(df.groupBy(bucket).count().collect())
        page_buckets = []
        bucket_start = skipped
        previous_remaining = remaining
        for bucket_id in sorted(bucket_counts):
            if bucket_start + bucket_counts[bucket_id] <= start:
                skipped += bucket_counts[bucket_id]
            elif bucket_start < start + size:
                page_buckets.append(bucket_id)
            bucket_start += bucket_counts[bucket_id]
        df, remaining = df.filter(bucket.isin(page_buckets)), sum(
            map(bucket_counts.get, page_buckets)
        )
        if remaining == previous_remaining:
            break
    return df, skipped
