"""Filter, sort and paginate the summary for a request log or a single request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from atlasmill.model import COUNTRIES
from atlasmill.operators import browse as browsing
from atlasmill.operators import mart
from atlasmill.plans import dashboard
from atlasmill.plans.dashboard import Dashboard, Request
from atlasmill.plans.maintenance import apply_delete_requests
from atlasmill.queries.summary import summary_mart
from atlasmill.queries.trial import create_seeded_store, create_empty_store
from atlasmill.sources.tables import read_star, read_table, table_path
from atlasmill.streaming.dashboard import ANSWERS, open_session, start_answers
from atlasmill.streaming.intake import replay

MOST_POPULOUS_REQUEST = Request(
    sort_column="Population", sort_desc=True, selected_rows=(0,)
)


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15-row page for each logged request."""
    requests = read_table(spark, data_dir, "browse_requests")
    return dashboard.answer_pages(summary_mart(spark, data_dir), requests)


def flag_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flag and captions for each logged request's selected row, or the placeholder."""
    requests = read_table(spark, data_dir, "browse_requests")
    return dashboard.answer_flag_panels(summary_mart(spark, data_dir), requests)


def dashboard_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the request stream from a session opened before the deletes were applied."""
    target_store = create_seeded_store(spark, data_dir, COUNTRIES.tables)
    response_store = create_empty_store(spark)
    session = open_session(target_store, response_store)
    apply_delete_requests(read_table(spark, data_dir, "delete_requests"), target_store)
    requests = replay(spark, table_path(data_dir, "browse_requests"), "browse_requests")
    start_answers(requests, session, response_store).awaitTermination()
    return ANSWERS.read(response_store)


def dashboard_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the requested filters and sort orders to guide the file layout."""
    return dashboard.summarize_usage(read_table(spark, data_dir, "browse_requests"))


def region_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region filter options: the all-regions option, then each region in sorted order."""
    return dashboard.region_options(read_table(spark, data_dir, "countries"))


def summary_page_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each summary row's position and page by population, overall and within its region."""
    return dashboard.page_index(summary_mart(spark, data_dir))


def summary_locale_order(
    spark: SparkSession, data_dir: str, collation: str = "en"
) -> DataFrame:
    """Sort the summary and its name lists alphabetically, and add ``row_index``.

    ``collation`` is a Spark locale collation, such as ``de`` or ``sv``. Accents and case only
    break ties, as in dictionary order.
    """
    summary = mart.summary_mart(read_star(spark, data_dir), COUNTRIES, collation)
    return browsing.sort_by_column(summary, None, collation=collation)


def browse(
    spark: SparkSession, data_dir: str, request: Request = MOST_POPULOUS_REQUEST
) -> DataFrame:
    """Return the page for a single request; defaults to the 15 most populous countries."""
    return _build_dashboard(spark, data_dir).browse(request)


def lookup_row(
    spark: SparkSession, data_dir: str, request: Request = MOST_POPULOUS_REQUEST
) -> DataFrame:
    """Return the flag panel for a single request; defaults to the most populous country."""
    return _build_dashboard(spark, data_dir).select_flag(request)


def filter_facet(
    spark: SparkSession, data_dir: str, region: str | None = None
) -> DataFrame:
    """Filter the summary by region; defaults to rows with a null region."""
    return browsing.filter_facet(summary_mart(spark, data_dir), "region", region)


def sort_by_column(
    spark: SparkSession, data_dir: str, column: str = "area", descending: bool = True
) -> DataFrame:
    """Return the full summary with each row's position when sorted by ``column``."""
    return browsing.sort_by_column(summary_mart(spark, data_dir), column, descending)


def paginate(spark: SparkSession, data_dir: str, page: int = 1) -> DataFrame:
    """Return one page of the summary in its default sort order. ``page`` is zero-based."""
    return browsing.paginate(
        _build_dashboard(spark, data_dir).summary(), browsing.Sorting(), page
    )


def visible_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the summary columns shown in the dashboard table, which excludes the flag URL."""
    return browsing.visible_columns(
        summary_mart(spark, data_dir), dashboard.HIDDEN_COLUMNS
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct regions, including null."""
    return browsing.distinct_values(read_table(spark, data_dir, "countries"), "region")


def sort_facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region with its position in ascending order, nulls last."""
    return browsing.sort_facet_values(
        read_table(spark, data_dir, "countries"), "region"
    )


def facet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region filter options from the summary, for consumers without the base tables."""
    return dashboard.region_options(summary_mart(spark, data_dir))


def format_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the flag title and caption for each summary row."""
    title, caption = dashboard.build_captions(
        struct("country_name", "capital", "region")
    )
    output_columns = [title.alias("title"), caption.alias("caption"), "flag_url"]
    return summary_mart(spark, data_dir).select(*output_columns)


def _build_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    """Build a dashboard for a single request.

    To serve multiple requests, publish the tables and use :meth:`Dashboard.open`.
    """
    return Dashboard(read_star(spark, data_dir), create_empty_store(spark))
