"""Tests for consistency of single and batched dashboard requests, and locale-aware sorting."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from atlasmill import COUNTRIES
from atlasmill.operators import browse, listings
from atlasmill.operators.browse import Sorting
from atlasmill.operators.frames import create_local_dataframe
from atlasmill.operators.mart import summary_mart
from atlasmill.plans import dashboard
from atlasmill.plans.dashboard import Dashboard, Request
from atlasmill.queries.dashboard import summary_locale_order
from atlasmill.queries.summary import summary_view
from atlasmill.sources.scratch import materialize
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    START_TIME,
    to_multiset,
    make_country_row,
    get_physical_plan,
    list_scratch_tables,
    make_star_schema,
    table,
)

STATES = [
    ("all", None, False, 0, []),
    ("all", "GINI", True, 1, [17, 2]),
    ("all", "Languages", True, 2, [500]),
    ("all", "flag_url", True, -1, [-1]),
    ("North", "Population", False, 0, [2]),
    (None, "Country Name", True, 0, [None]),
    ("Nowhere", "Area", False, 0, [0]),
]


@pytest.fixture(scope="module")
def summary(spark):
    return materialize(
        summary_mart(
            make_star_schema(spark, **generate_edge_case_tables(seed=6)), COUNTRIES
        )
    )


@pytest.fixture(scope="module")
def logged(spark, summary):
    request_log = table(
        spark,
        "browse_requests",
        [(n, START_TIME, *state) for n, state in enumerate(STATES)],
    )
    handlers = (dashboard.answer_pages, dashboard.answer_flag_panels)
    return [handler(summary, request_log).collect() for handler in handlers]


@pytest.mark.parametrize("number", range(len(STATES)))
def test_single_request_matches_batch_result(summary, logged, number):
    for handler, rows in zip(
        (dashboard.browse, dashboard.select_flag), logged, strict=True
    ):
        expected = [row[1:] for row in rows if row.request_id == number]
        assert to_multiset(handler(summary, Request(*STATES[number]))) == to_multiset(
            expected
        )


def test_pages_join_to_requests_without_collect_list(
    spark, summary, logged, as_if_large, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return materialize(df)

    monkeypatch.setattr(dashboard, "materialize", materialize_spy)
    states = [*STATES, (None,) * 5]
    request_log = table(
        spark,
        "browse_requests",
        [(n, START_TIME, *state) for n, state in enumerate(states)] * 2,
    )
    null_request_rows = [
        (len(STATES), *row)
        for row in dashboard.browse(summary, Request(None)).collect()
    ]
    assert null_request_rows and to_multiset(
        dashboard.answer_pages(summary, request_log)
    ) == to_multiset(logged[0] + null_request_rows)
    assert plans and not any("collect_list" in plan for plan in plans)
    assert dashboard.answer_pages(summary.limit(0), request_log).isEmpty()


def test_summary_joins_without_extra_shuffles_and_ignores_duplicates(
    spark, summary, as_if_large
):
    rows = generate_edge_case_tables(seed=6)

    def build_summary(countries):
        return summary_mart(
            make_star_schema(spark, **rows | {"countries": countries}), COUNTRIES
        )

    actual_df = build_summary(rows["countries"] * 2)
    expected = to_multiset(summary)
    assert to_multiset(actual_df.collect()) == expected
    plan = get_physical_plan(actual_df).partition("Initial Plan")[0]
    shuffles = [
        line for line in plan.splitlines() if "- Exchange hashpartitioning" in line
    ]
    # The countries and the names are each shuffled once on the join key.
    assert sum("country_code" in line for line in shuffles) == 2

    skewed_rows = [rows["countries"][0], make_country_row(None, "No code")] * 3_000
    null_key_row = ("No code", None, "N/A", None, None, None, None, None, "N/A", "N/A")
    assert to_multiset(
        build_summary(rows["countries"] + skewed_rows)
    ) == expected + to_multiset([null_key_row])


def test_requests_reuse_stored_summary_and_prune_files_by_region(spark, summary, store):
    store.publish(make_star_schema(spark, **generate_edge_case_tables(seed=6)))
    scratch_before = list_scratch_tables(spark)
    all_files = Dashboard.open(store).summary().inputFiles()
    reopened = Dashboard.open(store)
    for region in ("North", None, "all"):
        request = Request(region, "Area", selected_rows=[1])
        region_df = reopened.summary(region)
        assert to_multiset(region_df) == to_multiset(request.rows(summary))
        assert set(region_df.inputFiles()) <= set(all_files)
        assert (len(region_df.inputFiles()) < len(all_files)) == (region != "all")
        assert to_multiset(reopened.browse(request)) == to_multiset(
            dashboard.browse(summary, request)
        )
    assert reopened.browse(Request(page_index=10**6)).isEmpty()
    assert list_scratch_tables(spark) == scratch_before


@pytest.mark.parametrize(
    "sorting",
    [Sorting(), Sorting("amount", descending=True), Sorting("word", True, "de_CI")],
)
def test_pagination_matches_full_sort_without_range_shuffle_or_scratch_tables(
    spark, sorting
):
    word = get(lit(["a", "A", "ä", "b"]), (col("id") % 5).cast("int"))
    amount = when(col("id") % 3 > 0, F.hash("id") % 700)
    df = materialize(
        spark.range(20_000).select(word.alias("word"), amount.alias("amount"))
    )
    sorted_rows = [
        (n, *row) for n, row in enumerate(df.orderBy(*sorting.order(df)).collect())
    ]
    scratch_before = list_scratch_tables(spark)
    for page in (1, 150, 1_000, 1_333, 1_334):
        page_df = browse.paginate(df, sorting, page)
        assert sorted(page_df.collect()) == sorted_rows[15 * page :][:15]
        assert "rangepartitioning" not in get_physical_plan(page_df)
    assert list_scratch_tables(spark) == scratch_before


def test_listing_index_ranks_only_buckets_containing_requested_rows(spark, monkeypatch):
    value = when(col("id") % 3 == 0, 500).when(
        col("id") % 7 > 0, F.abs(F.hash("id")) % 1000
    )
    df = spark.range(10_000).withColumn("value", value)
    index = listings.ListingIndex(df, ["value"], lit(["all"]))
    materialized_dfs = []
    monkeypatch.setattr(
        listings, "materialize", lambda frame: materialized_dfs.append(frame) or frame
    )
    requests = [
        ("all", order, offset) for order in (1, -1) for offset in (0, 4_500, 9_990)
    ]
    requests_df = create_local_dataframe(
        spark, requests, "scope string, order int, first_row int"
    )
    actual_df = index.rows_from(requests_df, 15)
    expected = [
        (order, n, row.id)
        for order in (1, -1)
        for n, row in enumerate(
            df.orderBy(*Sorting("value", order < 0).order(df)).collect()
        )
        if ("all", order, n - n % 15) in requests
    ]
    assert to_multiset(actual_df.select("order", "row_index", "id")) == to_multiset(
        expected
    )
    assert all(frame.count() <= 12 for frame in materialized_dfs)


@pytest.mark.parametrize(
    ("collation", "expected"),
    [
        (None, ["Apple", "Zebra", "apple", "Äpfel", "éclair"]),
        ("de", ["Äpfel", "apple", "Apple", "éclair", "Zebra"]),
        ("sv", ["apple", "Apple", "éclair", "Zebra", "Äpfel"]),
        ("de_CI_AI", ["Äpfel", "Apple", "apple", "éclair", "Zebra"]),
    ],
)
def test_rows_and_name_lists_are_sorted_by_collation(spark, collation, expected):
    words = sorted(expected, key=len)
    tables = make_star_schema(
        spark,
        countries=[make_country_row(1, word) for word in (None, *words)],
        languages=[(word[:3], word) for word in words],
        countries_languages=[(1, word[:3]) for word in words],
    )
    summary = summary_mart(tables, COUNTRIES, collation)
    rows = sorted(browse.sort_by_column(summary, None, collation=collation).collect())
    assert [row.country_name for row in rows] == [*expected, None]
    assert {row.languages for row in rows} == {", ".join(expected)}


def test_locale_order_preserves_all_summary_rows(spark, data_root):
    def normalize_rows(rows):
        return to_multiset(
            [(*row[-10:-2], *(sorted(x.split(", ")) for x in row[-2:])) for row in rows]
        )

    ranked_rows = summary_locale_order(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.row_index for row in ranked_rows) == list(range(len(ranked_rows)))
    assert normalize_rows(ranked_rows) == normalize_rows(
        summary_view(spark, str(data_root / "sf0.01")).collect()
    )
