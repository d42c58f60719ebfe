"""Paginate one table in many sort orders without a full sort for each.

The table is sorted once, in tie-breaking order, to assign each row a ``row_id``. A sample is then
used to bucket each column into *cells*: value ranges that keep ties together, or ``row_id`` ranges
within one frequent value. Both kinds are contiguous in ascending and descending order. Cell row
counts give each cell's start offset, and only cells that overlap a requested page are ranked.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    from_json,
    get,
    inline,
    lit,
    row_number,
    sign,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from atlasmill.operators.browse import sort_order
from atlasmill.operators.frames import repartition_small_input
from atlasmill.operators.ordering import SortedRows
from atlasmill.sources.scratch import materialize

# A listing is the rows of a ``scope`` sorted by ``order``, a 1-based column index that is negated
# for descending order. Nulls sort last in both directions.
LISTING_KEYS = ["scope", "order"]

# The sample size is the square root of the row count, capped at this value. It affects only the
# cell size.
MAX_SAMPLE = 10_000

_CELL_KEYS = ["slot", "stretch"]


class ListingIndex:
    """An index for paginating a materialized table by any of its string or numeric ``columns``.

    ``scopes`` is an array column with the non-null names of the filters that each row matches.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], scopes: Column) -> None:
        ranked = SortedRows(df.orderBy(*sort_order(df)))
        self._rows = ranked.numbered("row_id")
        self._cell_rows = ranked.count // min(isqrt(ranked.count) + 1, MAX_SAMPLE) + 1
        cells = inline(array(*self._cells_of_row(columns, ranked.count)))
        entries = repartition_small_input(self._rows).select(
            "row_id", scopes.alias("scope"), cells
        )
        self._entries = entries.withColumn("scope", explode("scope"))
        self._cells = materialize(_with_cell_offsets(self._entries))

    def sizes(self) -> DataFrame:
        """Return the row count of each non-empty scope as ``size``."""
        cells = self._cells.filter(col("order") == 1)
        return cells.groupBy("scope").agg(F.sum("size").alias("size"))

    def rows_from(self, requests: DataFrame, count: int) -> DataFrame:
        """Return up to ``count`` rows, with ``row_index``, per requested listing and ``first_row``.

        ``first_row`` must be a multiple of ``count``. Out-of-range positions return no rows.
        """
        page_keys = [*LISTING_KEYS, "first_row"]
        pages = materialize(
            requests.filter(col("first_row") >= 0).select(*page_keys).distinct()
        )
        matching_cells = materialize(self._cells_holding(pages, count))
        is_descending = col("order") < 0
        desc_keys = (
            when(is_descending, col(name)).desc() for name in ("text", "number")
        )
        # A cell's start identifies it within a listing, so its other columns need not be shuffled.
        cell_window = Window.partitionBy("start", *LISTING_KEYS)
        rank_window = cell_window.orderBy(*desc_keys, "text", "number", "row_id")
        positions = (
            self._entries.join(matching_cells, ["scope", "column_no", *_CELL_KEYS])
            .withColumn("row_index", col("start") + row_number().over(rank_window) - 1)
            .withColumn("first_row", col("row_index") - col("row_index") % count)
            .join(pages, page_keys, "left_semi")
        )
        return positions.select(*page_keys, "row_index", "row_id").join(
            self._rows, "row_id"
        )

    def _cells_holding(self, pages: DataFrame, count: int) -> DataFrame:
        """Find cells overlapping ``pages``. Roughly cell-sized bins keep the range join cheap."""
        bin_size = count * (self._cell_rows // count + 1)
        cell_end = col("start") + col("size")
        bins = expr(
            f"sequence(start div {bin_size}, (start + size - 1) div {bin_size})"
        )
        return (
            self._cells.withColumn("bin", explode(bins))
            .join(
                pages.withColumn("bin", expr(f"first_row div {bin_size}")),
                [*LISTING_KEYS, "bin"],
            )
            .filter(
                (col("first_row") < cell_end)
                & (col("first_row") + count > col("start"))
            )
            .select(*LISTING_KEYS, "column_no", *_CELL_KEYS, "start")
            .distinct()
        )

    def _cells_of_row(self, columns: Sequence[str], n_rows: int) -> list[Column]:
        sample = self._rows.filter(col("row_id") % self._cell_rows == 0)
        sample_aggs = (to_json(sort_array(collect_list(name))) for name in columns)
        n_sampled, *samples = sample.agg(F.count("*"), *sample_aggs).first()
        types = dict(self._rows.dtypes)

        def build_cell(column_no: int, name: str, sample_json: str) -> Column:
            splits = from_json(lit(sample_json), f"array<{types[name]}>")
            value = col(name)
            is_text = lit(types[name] == "string")

            def cell_from_bounds(bounds: Column) -> Column:
                n_below = when(value.isNull(), size(splits)).otherwise(bounds[0])
                n_ties = when(value.isNull(), n_sampled).otherwise(bounds[1]) - n_below
                # Each sampled value gets dedicated cells, which are ordered by row_id alone.
                is_range_cell = n_ties == 0
                return struct(
                    lit(column_no).alias("column_no"),
                    when(value.isNull(), -1)
                    .otherwise(2 * n_below + n_ties)
                    .alias("slot"),
                    floor(col("row_id") / max(n_rows, 1) * n_ties).alias("stretch"),
                    when(is_range_cell & is_text, value.cast("string")).alias("text"),
                    when(
                        is_range_cell & ~is_text, value.try_cast("decimal(38,18)")
                    ).alias("number"),
                )

            predicates = (lambda split: split < value), (lambda split: split <= value)
            bounds = array(
                *(_bisect(splits, n_sampled, predicate) for predicate in predicates)
            )
            return transform(array(bounds), cell_from_bounds)[0]

        return [
            build_cell(n, *pair)
            for n, pair in enumerate(zip(columns, samples, strict=True), 1)
        ]


def _bisect(
    values: Column, max_length: int, predicate: Callable[[Column], Column]
) -> Column:
    """Count the leading elements of a sorted array that satisfy ``predicate``, by binary search."""

    def advance(index: Column, step: Column) -> Column:
        return when(predicate(get(values, index + step - 1)), index + step).otherwise(
            index
        )

    steps = ", ".join(
        str(2**bit) for bit in reversed(range(max(max_length.bit_length(), 1)))
    )
    return aggregate(expr(f"array({steps})"), lit(0), advance)


def _with_cell_offsets(entries: DataFrame) -> DataFrame:
    """Compute each cell's ``size`` and ``start`` offset per listing. Slot -1 holds the nulls."""
    column_no = col("column_no")
    slot = col("slot")
    window = Window.partitionBy(*LISTING_KEYS).orderBy(
        slot < 0, sign("order") * slot, "stretch"
    )
    return (
        entries.groupBy("scope", "column_no", *_CELL_KEYS)
        .agg(F.count("*").alias("size"))
        .withColumn("order", explode(array(column_no, -column_no)))
        .withColumn("start", F.sum("size").over(window) - col("size"))
    )
