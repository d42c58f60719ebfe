"""Dashboard queries: filtered, sorted pages of the summary and the flag of the selected row.

The summary is materialized once per version. A single request scans only its region, while a
request log is processed as one batch that ranks only the requested value ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    expr,
    first,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from atlasmill.functions import display
from atlasmill.model import COUNTRIES
from atlasmill.operators.browse import (
    ALL,
    PAGE_SIZE,
    Sorting,
    facet_options,
    filter_facet,
    lookup_row,
    paginate,
    sort_order,
    visible_columns,
)
from atlasmill.operators.frames import Tables
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.listings import LISTING_KEYS, ListingIndex
from atlasmill.operators.mart import display_labels, summary_columns, summary_mart
from atlasmill.operators.ordering import SortedRows
from atlasmill.plans.refresh import read_live_star
from atlasmill.sources.layout import cluster_for_write, read_cluster
from atlasmill.sources.scratch import materialize, scratch_scope
from atlasmill.sources.store import ConcurrentCommitError, Store, TableFiles, Version

ALL_REGIONS_LABEL = "All Regions"

COLUMN_BY_LABEL = {label: column for column, label in display_labels(COUNTRIES).items()}
HIDDEN_COLUMNS = [
    column
    for column in summary_columns(COUNTRIES)
    if column not in COLUMN_BY_LABEL.values()
]

_SORTABLE_COLUMNS = list(COLUMN_BY_LABEL.values())
_PAGE_KEY = [*LISTING_KEYS, "first_row"]
_PAGE_ROW_COLUMNS = ["row_index", *_SORTABLE_COLUMNS]
_PANEL_COLUMNS = ["country_name", "capital", "region", "flag_url"]


@dataclass(frozen=True)
class Request:
    """The dashboard's UI state. ``sort_column`` is ignored unless it is a visible column label."""

    region_filter: str | None = ALL
    sort_column: str | None = None
    sort_desc: bool = False
    page_index: int = 0
    selected_rows: Sequence[int | None] = ()
    collation: str | None = None

    def rows(self, summary: DataFrame) -> DataFrame:
        return filter_facet(summary, "region", self.region_filter)

    @property
    def sorting(self) -> Sorting:
        return Sorting(
            COLUMN_BY_LABEL.get(self.sort_column), self.sort_desc, self.collation
        )


class Dashboard:
    """Queries over the summary of one version of the tables, cached in the ``kept`` store."""

    def __init__(self, tables: Tables, kept: Store) -> None:
        def build_clustered_summary() -> DataFrame:
            summary = summary_mart(tables, COUNTRIES).hint(
                "rebalance", COUNTRIES.cluster_by
            )
            return cluster_for_write(summary, COUNTRIES, shuffle=False)

        self._kept = kept
        self._summary = self._stored("summary", build_clustered_summary)

    @classmethod
    def open(cls, target: Store, version: Version | None = None) -> Dashboard:
        """Open the dashboard for a version (default: live), building its summary on first use."""
        version = version or target.live()
        return cls(
            read_live_star(target, version=version), target.derived_from(version)
        )

    def summary(self, region_filter: str | None = ALL) -> DataFrame:
        """Read the summary rows matching the filter, skipping the files of other regions."""
        if region_filter == ALL:
            return self._kept.read(self._summary)
        return read_cluster(self._kept, self._summary, COUNTRIES, region_filter)

    def region_options(self) -> DataFrame:
        return self._kept.read(
            self._stored("regions", lambda: region_options(self.summary()))
        )

    def browse(self, request: Request) -> DataFrame:
        return browse(self.summary(request.region_filter), request)

    def select_flag(self, request: Request) -> DataFrame:
        return select_flag(self.summary(request.region_filter), request)

    def log_answerer(self) -> Callable[[DataFrame], DataFrame]:
        """Build the listing index once and return a reusable function for answering request logs.

        For each distinct request, the function returns the filter's ``option_no`` (if it is an
        available option), ``matching_rows``, ``page_count`` and the ``page`` as an array.
        """
        listings = _build_listings(self.summary())
        scope = _filter_scope(col("value"))
        options = (
            self.region_options()
            .groupBy(scope)
            .agg(F.min("option_no").alias("option_no"))
        )
        filters = materialize(options.join(listings.sizes(), "scope", "left"))

        def answer_requests(requests: DataFrame) -> DataFrame:
            keyed_requests = materialize(_with_listing(requests, _first_row_of_page()))
            requests_with_size = join_skewed(
                keyed_requests, filters, ["scope"], "left", spread_by=["request_id"]
            )
            rows = collect_list(struct(*_PAGE_ROW_COLUMNS)).alias("rows")
            pages = (
                _get_page_rows(listings, keyed_requests).groupBy(*_PAGE_KEY).agg(rows)
            )
            page = transform(
                sort_array("rows"), lambda row: row.dropFields("row_index")
            )
            return _join_pages(
                requests_with_size.fillna({"size": 0}), pages, "left"
            ).select(
                "request_id",
                "option_no",
                col("size").alias("matching_rows"),
                expr(f"(size + {PAGE_SIZE - 1}) div {PAGE_SIZE}").alias("page_count"),
                coalesce(page, array()).alias("page"),
            )

        return answer_requests

    def _stored(self, name: str, build: Callable[[], DataFrame]) -> TableFiles:
        """Get or build a cached table. Concurrent builders all use the first one committed."""
        while name not in (live_version := self._kept.live()).tables:
            with suppress(ConcurrentCommitError), scratch_scope(self._kept.spark):
                self._kept.publish({name: build()}, live_version)
        return live_version.tables[name]


def browse(summary: DataFrame, request: Request) -> DataFrame:
    """Return the requested page, with each row's ``row_index`` in the filtered, sorted result."""
    page = paginate(request.rows(summary), request.sorting, request.page_index)
    return visible_columns(page, HIDDEN_COLUMNS)


def select_flag(summary: DataFrame, request: Request) -> DataFrame:
    """Return the flag panel for a request as a single row.

    The selected index is resolved with the same filter and sort order as the page, so the flag
    always matches the row the user clicked.
    """
    position = next(iter(request.selected_rows), None)
    position = -1 if position is None else position
    row = lookup_row(request.rows(summary), request.sorting, position)
    selection = row.agg(first(struct(*_PANEL_COLUMNS)).alias("row"))
    return selection.select(*_panel_columns(lit(bool(request.selected_rows))))


def region_options(countries: DataFrame) -> DataFrame:
    """Return the options for the region filter."""
    return facet_options(countries, "region", ALL_REGIONS_LABEL)


def answer_pages(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the page for each distinct request in a log, matching :func:`browse`."""
    keyed_requests = _with_listing(requests, _first_row_of_page())
    responses = _join_pages(
        keyed_requests,
        _get_page_rows(_build_listings(summary), keyed_requests),
        "inner",
    )
    return responses.select("request_id", *_PAGE_ROW_COLUMNS)


def answer_flag_panels(summary: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the flag panel for each distinct request in a log, matching :func:`select_flag`."""
    keyed_requests = _with_listing(
        requests,
        get("selected_rows", 0).cast("bigint").alias("first_row"),
        (array_size("selected_rows") > 0).alias("has_selection"),
    )
    selections = _build_listings(summary).rows_from(keyed_requests, 1)
    panel_rows = materialize(
        selections.select(*_PAGE_KEY, struct(*_PANEL_COLUMNS).alias("row"))
    )
    responses = join_skewed(
        keyed_requests, panel_rows, _PAGE_KEY, "left", spread_by=["request_id"]
    )
    return responses.select("request_id", *_panel_columns(col("has_selection")))


def summarize_usage(requests: DataFrame) -> DataFrame:
    """Aggregate request counts and pagination depth by filter and sort order."""
    page = coalesce("page_index", lit(0)).alias("page")
    keyed_requests = _with_listing(requests, col("region_filter"), page)
    sort_by = element_at(lit(_SORTABLE_COLUMNS), F.abs("order")).alias("sort_by")
    return keyed_requests.groupBy(
        "region_filter", sort_by, (col("order") < 0).alias("descending")
    ).agg(
        count("*").alias("request_count"),
        count_if(col("page") == 0).alias("first_page_count"),
        F.max("page").alias("deepest_page"),
    )


def page_index(summary: DataFrame) -> DataFrame:
    """Add global and per-region row and page indexes, ordered by descending population."""
    sorted_summary = summary.orderBy(
        *sort_order(summary, "population", descending=True)
    )
    ranked = SortedRows(sorted_summary, ["region"]).numbered_within(
        "row_index", "region_row_index"
    )
    return ranked.select(
        "row_index",
        expr(f"row_index div {PAGE_SIZE}").alias("page_index"),
        "region_row_index",
        expr(f"region_row_index div {PAGE_SIZE}").alias("region_page_index"),
        *summary.columns,
    )


def build_captions(row: Column) -> tuple[Column, Column]:
    """Build the flag title and caption for a summary row."""
    title = display.format_caption(display.FLAG_TITLE, row["country_name"])
    return title, display.format_caption(
        display.FLAG_CAPTION, row["capital"], row["region"]
    )


def _panel_columns(has_selection: Column) -> list[Column]:
    row = col("row")
    is_shown = row.isNotNull()
    title, caption = build_captions(row)
    title = when(is_shown, title).when(has_selection, display.BAD_INDEX_TITLE)
    state = (
        when(is_shown, "shown")
        .when(has_selection, "bad_index")
        .otherwise("no_selection")
    )
    return [
        state.alias("state"),
        title.otherwise(display.NO_SELECTION_TITLE).alias("title"),
        when(is_shown, caption).alias("caption"),
        row["flag_url"].alias("flag_url"),
    ]


def _region_scope(region: Column) -> Column:
    """Build a non-null join key for a region that cannot collide with the all-regions key."""
    return coalesce(concat(lit("="), region), lit("none"))


def _filter_scope(region_filter: Column) -> Column:
    return (
        when(region_filter == ALL, ALL)
        .otherwise(_region_scope(region_filter))
        .alias("scope")
    )


def _first_row_of_page() -> Column:
    return (coalesce("page_index", lit(0)).cast("bigint") * PAGE_SIZE).alias(
        "first_row"
    )


def _with_listing(requests: DataFrame, *columns: Column) -> DataFrame:
    """Return the distinct requests with their listing keys and the given columns."""
    column_no = array_position(lit(list(COLUMN_BY_LABEL)), col("sort_column")).cast(
        "int"
    )
    order = when(col("sort_desc"), -column_no).otherwise(column_no)
    return requests.select(
        "request_id",
        _filter_scope(col("region_filter")),
        # The first column is the primary tiebreaker, so sorting by it matches the default order.
        when(column_no > 0, order).otherwise(1).alias("order"),
        *columns,
    ).distinct()


def _build_listings(summary: DataFrame) -> ListingIndex:
    return ListingIndex(
        summary, _SORTABLE_COLUMNS, array(lit(ALL), _region_scope(col("region")))
    )


def _get_page_rows(listings: ListingIndex, keyed_requests: DataFrame) -> DataFrame:
    """Return the rows of each distinct requested page."""
    return listings.rows_from(keyed_requests, PAGE_SIZE).select(
        *_PAGE_KEY, *_PAGE_ROW_COLUMNS
    )


def _join_pages(keyed_requests: DataFrame, pages: DataFrame, how: str) -> DataFrame:
    return join_skewed(
        keyed_requests, materialize(pages), _PAGE_KEY, how, spread_by=["request_id"]
    )
