"""Test what readers see after a successful, failed or interrupted refresh."""

import json

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from atlasmill import COUNTRIES, Store
from atlasmill.operators.integrity import ConstraintError
from atlasmill.plans import maintenance, refresh, snapshots
from atlasmill.plans.archive import ARCHIVE_TABLE, archive_records
from atlasmill.plans.audit import diff_star_tables
from atlasmill.plans.responses import get_fetched_pages
from atlasmill.queries.trial import create_trial_database
from tests.support import (
    START_TIME,
    to_multiset,
    contents,
    make_country_row,
    make_feed_df,
    get_physical_plan,
    list_scratch_tables,
    make_star_schema,
    table,
)

ARVIA = {"ccn3": "004", "name": {"common": "Arvia"}, "languages": {"arv": "Arvian"}}
BOREAL = {"ccn3": "010", "name": {"common": "Boreal"}}


@pytest.fixture
def old_store(spark, store):
    store.publish(
        make_star_schema(spark, countries=[make_country_row(1, "Oldland")]),
        star=COUNTRIES,
    )
    return store


def names(store):
    return collect_country_names(store.spark.table("countries_summary"))


def collect_country_names(summary_df):
    return sorted(row["Country Name"] for row in summary_df.collect())


def make_pages_df(spark, *responses):
    """Build fetched pages from (page number, HTTP status, body) responses in arrival order."""
    rows = [
        (n, page, 1, START_TIME, status, body)
        for n, (page, status, body) in enumerate(responses)
    ]
    return get_fetched_pages(table(spark, "fetch_responses", rows))


def test_full_refresh_replaces_all_data_with_typed_tables(spark, old_store):
    duplicate_record = {**BOREAL, "name": {"common": "Impostor"}}
    pages_df = make_pages_df(
        spark,
        (10, 200, json.dumps([duplicate_record, ARVIA])),
        (9, 200, "[]"),
        (9, 200, json.dumps([BOREAL], indent=2)),
        (9, 503, "[]"),
    )
    assert refresh.full_refresh(pages_df, old_store).published
    assert names(old_store) == ["Arvia", "Boreal"]
    dtypes = dict(old_store.table("countries").dtypes)
    assert (dtypes["country_code"], dtypes["gini"]) == ("int", "decimal(4,2)")
    rejects_df = refresh.get_rejects_store(old_store).table("rejects")
    assert to_multiset(
        rejects_df.select("ord", "status", "country_name")
    ) == to_multiset([((10, 0), "duplicate", "Impostor")])
    first_run_contents = contents(old_store.tables())
    assert refresh.full_refresh(pages_df, old_store).published
    assert contents(old_store.tables()) == first_run_contents


@pytest.mark.parametrize(
    ("second_page", "outcome"),
    [
        ((None, None), refresh.FETCH_FAILED),
        ((200, '[{"ccn3":'), refresh.FETCH_FAILED),
        ((200, '[{"ccn3":"4"}]'), refresh.BLOCKED),
    ],
)
def test_failed_refresh_keeps_live_version(spark, old_store, second_page, outcome):
    pages_df = make_pages_df(spark, (1, 200, json.dumps([ARVIA])), (2, *second_page))
    result = refresh.full_refresh(pages_df, old_store)
    assert (result.outcome, old_store.live().number) == (outcome, 1)
    assert result.detail


def test_refresh_cleans_up_scratch_tables(spark, store):
    scratch_before = list_scratch_tables(spark)
    assert refresh.full_refresh(
        make_pages_df(spark, (1, 200, json.dumps([ARVIA]))), store
    ).published
    assert list_scratch_tables(spark) == scratch_before and names(store) == ["Arvia"]


def test_refresh_from_files_uses_filename_order(spark, store, tmp_path):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "b.json").write_text(
        json.dumps([{**ARVIA, "name": {"common": "Impostor"}}, BOREAL])
    )
    (pages_dir / "a.json").write_text(json.dumps([ARVIA], indent=2))
    assert refresh.refresh_from_files(str(pages_dir), store).published
    assert names(store) == ["Arvia", "Boreal"]
    for truncated_json in ("", '[{"ccn3"'):
        (pages_dir / "c.json").write_text(truncated_json)
        assert (
            refresh.refresh_from_files(str(pages_dir), store).outcome
            == refresh.FETCH_FAILED
        )


def test_interrupted_refresh_exposes_no_partial_writes(spark, old_store, monkeypatch):
    feed_df = make_feed_df(spark, [BOREAL], [ARVIA])
    original_write = Store.write

    def write_or_interrupt(self, name, df):
        if name == "languages":
            raise InterruptedError
        return original_write(self, name, df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", write_or_interrupt)
        refresh.refresh_latest(feed_df, old_store)
    old_summary_df = refresh.open_summary(old_store)
    assert names(old_store) == ["Oldland"]

    assert refresh.refresh_latest(feed_df, Store(spark, old_store.root)).published
    assert names(old_store) == ["Arvia"]
    assert [row.country_name for row in old_summary_df.collect()] == ["Oldland"]


def test_temp_and_persistent_views_reflect_refresh_delete_restore_and_restart(
    spark, old_store
):
    database = create_trial_database(spark)
    reader_session = spark.newSession()

    def assert_view_countries(*expected):
        persistent_view_countries = collect_country_names(
            reader_session.table(f"{database}.countries_summary")
        )
        assert persistent_view_countries == names(old_store) == list(expected)

    def reopen_store():
        return Store(spark, old_store.root)

    refresh.refresh_latest(
        make_feed_df(spark, [ARVIA, BOREAL]), old_store, view_database=database
    )
    assert_view_countries("Arvia", "Boreal")
    refreshed_version = old_store.live().number
    for code, remaining in ((4, ["Boreal"]), (10, [])):
        request_df = table(
            spark, "delete_requests", [(1, START_TIME, code, None, None)]
        )
        maintenance.apply_delete_requests(request_df, reopen_store())
        assert_view_countries(*remaining)
    reopen_store().restore(1)
    assert_view_countries("Oldland")

    with pytest.MonkeyPatch.context() as skip_view_update:
        skip_view_update.setattr(Store, "_point_view", lambda *_: None)
        reopen_store().restore(refreshed_version)
    assert not refresh.refresh_latest(make_feed_df(spark), reopen_store()).published
    assert_view_countries("Arvia", "Boreal")


@pytest.mark.parametrize(
    ("snapshot", "changes"),
    [([ARVIA], 4), ([ARVIA, {**BOREAL, "area": -1}], 0), ([], 0)],
)
def test_preview_matches_actual_refresh(spark, old_store, snapshot, changes):
    feed_df = make_feed_df(spark, snapshot)
    tables_before = refresh.read_live_star(old_store)
    preview_result, preview_diff_df = refresh.preview_snapshot(feed_df, tables_before)
    assert old_store.live().number == 1 and preview_diff_df.count() == changes
    assert refresh.refresh_latest(feed_df, old_store) == preview_result
    assert to_multiset(
        diff_star_tables(tables_before, refresh.read_live_star(old_store))
    ) == to_multiset(preview_diff_df)


def test_response_is_validated_split_and_parsed_once(spark, store, as_if_large):
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            return write(writer, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("parquet", "text"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        assert refresh.full_refresh(
            make_pages_df(spark, (1, 200, json.dumps([ARVIA]))), store
        ).published
    parse_counts = [
        (plan.count("from_json("), plan.count("FileScan json")) for plan in plans
    ]
    # The second from_json in the validation step only runs for bodies with non-object elements.
    assert [counts for counts in parse_counts if any(counts)] == [(2, 0), (1, 1)]


def test_blocked_refresh_does_not_fall_back_to_older_snapshot(spark, old_store):
    feed_df = make_feed_df(spark, [ARVIA], [{**BOREAL, "area": 0}])
    assert "range_errors=1" in refresh.refresh_latest(feed_df, old_store).detail
    assert names(old_store) == ["Oldland"]


@pytest.mark.parametrize(("succeeds_at", "tries"), [(1, [1]), (2, [1, 2]), (3, [1, 2])])
def test_retries_once_after_five_minutes(monkeypatch, succeeds_at, tries):
    delays = []
    monkeypatch.setattr(refresh.time, "sleep", delays.append)

    def fake_refresh(attempt):
        outcome = refresh.PUBLISHED if attempt == succeeds_at else refresh.BLOCKED
        return refresh.RefreshResult(outcome)

    assert [attempt for attempt, _ in refresh.refresh_with_retry(fake_refresh)] == tries
    assert delays == [300] * (len(tries) - 1)


def test_retries_on_exception_and_raises_on_final_attempt(store, tmp_path):
    missing_path = str(tmp_path / "not_there_yet")
    attempts = refresh.refresh_with_retry(
        lambda _: refresh.refresh_from_files(missing_path, store), 1, 0
    )
    assert next(attempts)[1].outcome == refresh.CRASHED
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        next(attempts)


def test_replay_schedule_publishes_one_version_per_valid_snapshot(spark, store):
    feed_df = make_feed_df(spark, [ARVIA], [{**BOREAL, "area": 0}], [BOREAL])
    schedule_df = table(spark, "snapshot_schedule", [(n, START_TIME) for n in range(4)])
    run_log_df = snapshots.replay_schedule(schedule_df, feed_df, store)
    assert to_multiset(
        run_log_df.select("outcome", "live_snapshot_id", "live_languages")
    ) == to_multiset(
        [
            ("no_data", None, None),
            ("published", 1, 1),
            ("blocked", 1, 1),
            ("published", 3, 0),
        ]
    )
    first_version_tables = store.tables(store.version(1))
    assert to_multiset(first_version_tables["countries_languages"]) == to_multiset(
        [(4, "arv")]
    )
    assert names(store) == ["Boreal"]


def test_quarantine_preserves_raw_values_of_invalid_rows(spark, store):
    records = [{**ARVIA, "area": 1e12}, {**ARVIA, "ccn3": "04"}, {**ARVIA, "ccn3": "4"}]
    snapshots.load_with_quarantine(make_feed_df(spark, records), store)
    assert to_multiset(
        store.table("quarantine").select("table_name", "ord", "reason", "area")
    ) == to_multiset(
        [
            ("countries", 0, "wrong_type", 1e12),
            ("countries", 2, "repeated_key", None),
            ("countries_languages", 0, "fk_countries", None),
            ("countries_languages", 2, "fk_countries", None),
        ]
    )
    assert to_multiset(store.table("countries_languages")) == to_multiset(
        [(1, 1, 4, "arv")]
    )


def test_constraint_violation_blocks_publish(spark, store):
    tables = make_star_schema(
        spark, countries=[make_country_row(1), make_country_row(1)]
    )
    with pytest.raises(ConstraintError, match="countries.primary_key: 2"):
        snapshots.write_audit_publish(tables, store, COUNTRIES, by=[])
    assert store.live().number == 0


def test_archive_overwrite_preserves_other_snapshot_partitions(spark, store):
    archive_records(make_feed_df(spark, [ARVIA], [ARVIA], [ARVIA]), store)
    files_before = store.live().tables[ARCHIVE_TABLE]
    archive_records(make_feed_df(spark, [], [BOREAL], ["no record"]), store)
    assert len(files_before.folders) == 3
    assert (
        store.live().tables[ARCHIVE_TABLE].partition(1).folders
        == files_before.partition(1).folders
    )
    assert to_multiset(
        store.table(ARCHIVE_TABLE).select("snapshot_id", "ccn3")
    ) == to_multiset([(1, "004"), (2, "010")])
