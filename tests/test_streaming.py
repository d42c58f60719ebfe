"""Tests for streaming jobs fed synthetic micro-batches, with restarts between batches."""

import pytest
from pyspark.errors import StreamingQueryException

from atlasmill import COUNTRIES, Store
from atlasmill.plans import maintenance
from atlasmill.plans.feed_quality import compute_record_status
from atlasmill.plans.refresh import read_live_star, refresh_latest
from atlasmill.sources.tables import table_path
from atlasmill.streaming import (
    batches,
    dashboard,
    deletes,
    feed,
    intake,
    monitor,
    responses,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    LARGE_DATA_CONF,
    START_TIME,
    to_multiset,
    contents,
    make_country_row,
    make_feed_df,
    make_feed_row,
    hours_after_start,
    get_physical_plan,
    session_settings,
    make_star_schema,
    table,
    write_table,
)


class Inbox:
    """File stream source for one input table. Each file is read as a separate micro-batch."""

    def __init__(self, spark, base_dir, name):
        self._spark = spark
        self._folder = base_dir / "inbox"
        self._name = name
        self._folder.mkdir()

    def deliver(self, rows):
        file_index = len(list(self._folder.iterdir()))
        write_table(
            self._spark, self._folder / f"{file_index}.parquet", self._name, rows
        )
        return intake.read_stream(
            self._spark, str(self._folder), self._name, files_per_batch=1
        )


def run_with_interruptions(start_query):
    """Fail a query just before a commit, then just after one, then run it to completion."""
    original_commit = Store.commit

    def fail_before_commit(*args, **kwargs):
        raise InterruptedError

    def fail_after_commit(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise InterruptedError

    for failing_commit in (fail_before_commit, fail_after_commit):
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Store, "commit", failing_commit)
            start_query().awaitTermination()
    start_query().awaitTermination()


def count_folder_accesses(store, start_query):
    """Run a query and return (total, read, retained) counts of pre-existing folders per table."""
    version_before = store.live()
    read_folders = set()
    original_read = Store.read

    def read_spy(self, files):
        read_folders.update(files.folders)
        return original_read(self, files)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "read", read_spy)
        patch.setattr(Store, "_point_view", lambda *_: None)
        start_query().awaitTermination()
    tables_after = store.live().tables
    return {
        name: (
            len(folders),
            len(folders & read_folders),
            len(folders & set(tables_after[name].folders)),
        )
        for name, files in version_before.tables.items()
        for folders in [set(files.folders)]
    }


def capture_write_plans(start_query):
    """Run a query and return the physical plan of the last DataFrame written to each table."""
    plans, original_write = {}, Store.write

    def write_spy(self, name, df):
        plans[name] = get_physical_plan(df)
        return original_write(self, name, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Store, "write", write_spy)
        start_query().awaitTermination()
    return plans


def record(country_code, name):
    return {"ccn3": country_code, "name": None if name is None else {"common": name}}


def test_refresh_keeps_first_record_per_key_in_latest_snapshot(spark, store, tmp_path):
    inbox = Inbox(spark, tmp_path, "country_feed")

    def refresh_and_get_names(*rows):
        feed.start_refresh(inbox.deliver(rows), store).awaitTermination()
        return sorted(
            row.country_name for row in feed.current_snapshot(store).collect()
        )

    assert refresh_and_get_names(make_feed_row(1, record("1", "Old"))) == ["Old"]
    newer_rows = [
        make_feed_row(20, record("2", "B"), 2),
        make_feed_row(30, record("3", "C"), 2),
    ]
    assert refresh_and_get_names(*newer_rows) == ["B", "C"]
    assert refresh_and_get_names(
        make_feed_row(2, record("4", "Late")), *newer_rows
    ) == ["B", "C"]
    earlier_rows = [
        make_feed_row(19, record("2", "A"), 2),
        make_feed_row(29, record("3", None), 2),
    ]
    assert refresh_and_get_names(*earlier_rows) == ["A"]


def test_upsert_reverts_state_when_late_invalid_record_takes_precedence(
    spark, store, tmp_path
):
    inbox = Inbox(spark, tmp_path, "country_feed")

    def upsert_and_get_states(*rows):
        feed.start_upsert(inbox.deliver(rows), store).awaitTermination()
        states_df = feed.last_known_states(store)
        return states_df.select(
            "country_name", "first_snapshot_id", "snapshot_count"
        ).collect()

    assert upsert_and_get_states(make_feed_row(20, record(4, "New"), 2)) == [
        ("New", 2, 1)
    ]
    assert upsert_and_get_states(make_feed_row(10, record("004", "Old"), 1)) == [
        ("New", 1, 2)
    ]
    assert upsert_and_get_states(make_feed_row(19, record(4.0, "Bad key"), 2)) == [
        ("Old", 1, 1)
    ]
    assert upsert_and_get_states(make_feed_row(9, record("004", None), 1)) == []


def test_upsert_shuffles_history_once_with_edge_case_keys(
    spark, store, tmp_path, as_if_large
):
    inbox = Inbox(spark, tmp_path, "country_feed")
    # Synthetic records with missing keys, including deliberately truncated JSON.
    keyless_rows = [
        make_feed_row(1, None),
        make_feed_row(2, '{"ccn3":'),
        make_feed_row(3, record(None, "No key")),
    ]
    key_variants = [
        record("4", None),
        record(4, "Bare"),
        record("004", "Padded"),
        record(5, None),
    ]
    newer_rows = [
        make_feed_row(20 + n, payload, 2) for n, payload in enumerate(key_variants)
    ]
    inbox.deliver([])
    inbox.deliver([*keyless_rows, *newer_rows, *newer_rows])
    stream = inbox.deliver(
        [
            make_feed_row(10, record(4, "Old")),
            make_feed_row(11, record(30, "C")),
            *newer_rows,
        ]
    )
    plans = capture_write_plans(lambda: feed.start_upsert(stream, store, buckets=1))

    columns = [
        "country_code",
        "ord",
        "country_name",
        "first_snapshot_id",
        "snapshot_count",
    ]
    states_df = feed.last_known_states(store).select(*columns)
    assert to_multiset(states_df) == to_multiset(
        [(4, 21, "Bare", 1, 2), (30, 11, "C", 1, 1)]
    )
    # Expect one shuffle for the stored records and one for the keys in the batch.
    assert plans["countries_states"].count("Exchange") == 2
    for path in store.table(feed.FIRST_RECORDS.name).inputFiles():
        keys = [row.country_code for row in spark.read.parquet(path).collect()]
        assert keys == sorted(keys)


def test_small_upsert_filters_keys_before_shuffle(spark, store, tmp_path):
    stream = Inbox(spark, tmp_path, "country_feed").deliver(
        [make_feed_row(1, record(4, "A"))]
    )
    plan = capture_write_plans(lambda: feed.start_upsert(stream, store))[
        "countries_states"
    ]
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    ("start", "read"),
    [
        (feed.start_refresh, feed.current_snapshot),
        (feed.start_upsert, feed.last_known_states),
    ],
)
def test_restarts_and_compaction_preserve_results(
    spark, store, tmp_path, monkeypatch, start, read
):
    monkeypatch.setattr(batches, "MAX_PARTS", 2)
    rows = generate_edge_case_tables(seed=4)["country_feed"]
    inbox = Inbox(spark, tmp_path, "country_feed")
    start(inbox.deliver(rows[:300]), store).awaitTermination()
    stream = inbox.deliver(rows[300:])
    run_with_interruptions(lambda: start(stream, store))

    baseline_store = Store(spark, str(tmp_path / "at_once"))
    full_stream = intake.read_stream(spark, str(tmp_path / "inbox"), "country_feed")
    start(full_stream, baseline_store).awaitTermination()
    assert to_multiset(read(store)) == to_multiset(read(baseline_store))
    assert len(store.live().tables[feed.FIRST_RECORDS.name].parts()) == 1


def test_compaction_skips_large_part(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "MAX_PARTS", 3)
    numbers = batches.MergeOnReadTable("numbers", lambda df: df.distinct())
    version = store.live()
    for row_count in (50_000, 3, 5, 7):
        table_files = numbers.add(
            store, version, spark.range(row_count, numPartitions=1)
        )
        version = store.commit(version, {numbers.name: table_files})
    assert table_files.folders[:-1] == store.version(1).tables[numbers.name].folders
    assert (
        store.read(table_files).count() == 50_007
        and numbers.read(store).count() == 50_000
    )


def test_streaming_rejects_match_batch_load(spark, store, tmp_path):
    rows = sorted(
        generate_edge_case_tables(seed=4)["country_feed"], key=lambda row: -row[0]
    )
    inbox = Inbox(spark, tmp_path, "country_feed")
    feed.start_quarantine(inbox.deliver(rows[:300]), store).awaitTermination()
    stream = inbox.deliver(rows[250:])
    run_with_interruptions(lambda: feed.start_quarantine(stream, store))

    batch_store = Store(spark, str(tmp_path / "in_batch"))
    status_df = compute_record_status(table(spark, "country_feed", rows), batch_store)
    assert to_multiset(feed.REJECTS.read(store)) == to_multiset(
        batch_store.table("rejects")
    )
    counts_df = feed.snapshot_quality(store).select(
        "snapshot_id", "status", "record_count"
    )
    assert to_multiset(counts_df) == to_multiset(
        status_df.groupBy("snapshot_id", "status").count()
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF], ids=["small", "large"])
def test_quarantine_validates_batch_once_with_edge_case_rows(
    spark, store, tmp_path, settings
):
    inbox = Inbox(spark, tmp_path, "country_feed")
    # Synthetic records: a null payload and deliberately truncated JSON.
    malformed_rows = [make_feed_row(1, None), make_feed_row(2, '{"ccn3":')]
    superseded_row = make_feed_row(30, record(4, "Late"))
    valid_row = make_feed_row(40, record(5, "Kept"))
    inbox.deliver(malformed_rows * 2)
    inbox.deliver(
        [
            superseded_row,
            superseded_row,
            valid_row,
            make_feed_row(50, record(None, "No key")),
        ]
    )
    inbox.deliver([])
    duplicate_key_rows = [
        make_feed_row(20, record(4, "Early")),
        make_feed_row(41, record(5, "Again")),
    ]
    stream = inbox.deliver(
        [
            *duplicate_key_rows,
            *malformed_rows,
            valid_row,
            make_feed_row(60, record(4, "Next"), 2),
        ]
    )
    with session_settings(spark, settings):
        plans = capture_write_plans(
            lambda: feed.start_quarantine(stream, store, buckets=2)
        )

    assert [name for name, plan in plans.items() if "Join" in plan] == [
        feed.FIRST_RECORDS.name
    ]
    rejects_df = feed.REJECTS.read(store)
    assert sorted(row.ord for row in rejects_df.collect()) == [1, 2, 30, 41, 50]
    assert to_multiset(rejects_df.filter("ord = 30")) == to_multiset(
        [(30, 1, "duplicate", "Late", superseded_row[3])]
    )
    assert to_multiset(feed.snapshot_quality(store).drop("share")) == to_multiset(
        [
            (1, "malformed", 2, 1),
            (1, "ok", 2, 20),
            (1, "duplicate", 2, 30),
            (1, "invalid_key", 1, 50),
            (2, "ok", 1, 60),
        ]
    )


def test_intake_keeps_latest_valid_response_per_page(spark, store, tmp_path):
    def make_response(response_id, page_no, body, status=200):
        return (response_id, page_no, 1, START_TIME, status, body)

    inbox = Inbox(spark, tmp_path, "fetch_responses")
    first_batch = [
        make_response(1, 1, "[1,2,3]"),
        make_response(5, 2, '["kept"]'),
        make_response(6, 3, "[4]"),
    ]
    responses.start_intake(inbox.deliver(first_batch), store).awaitTermination()
    stream = inbox.deliver(
        [
            make_response(2, 1, "[9]"),
            make_response(4, 2, "[7,8]"),
            make_response(7, 3, "[]"),
            make_response(8, 2, "[0]", 500),
        ]
    )
    run_with_interruptions(lambda: responses.start_intake(stream, store))
    assert to_multiset(responses.page_records(store)) == to_multiset(
        [(1, 0, 2, "9"), (2, 0, 5, '"kept"')]
    )
    failures_df = responses.REJECTS.read(store).select("response_id", "failure")
    assert to_multiset(failures_df) == to_multiset([(8, "http_error")])


def test_monitor_counts_each_record_once_regardless_of_lateness(spark, store, tmp_path):
    schedule_df = table(spark, "snapshot_schedule", [(1, START_TIME)])
    inbox = Inbox(spark, tmp_path, "country_feed")
    on_time_row = make_feed_row(1, "é")
    late_row = make_feed_row(2, None, 1, hours_after_start(1000))
    stream = inbox.deliver([on_time_row, on_time_row, late_row])
    monitor.start_monitor(stream, schedule_df, store).awaitTermination()
    inbox.deliver([on_time_row])
    accesses = count_folder_accesses(
        store, lambda: monitor.start_monitor(stream, schedule_df, store)
    )
    assert accesses == {
        monitor.LANDED_RECORDS.name: (2, 1, 2),
        monitor.TOTALS.name: (1, 0, 1),
    }
    inbox.deliver(
        [on_time_row, late_row, make_feed_row(3, "é", 1, hours_after_start(0.5))]
    )
    run_with_interruptions(lambda: monitor.start_monitor(stream, schedule_df, store))
    expected = [(START_TIME, 1, 2, 4, 0), (hours_after_start(1000), 1, 1, 0, 1)]
    assert to_multiset(monitor.read_hourly_landing_metrics(store)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("start", "consulted"),
    [
        (feed.start_upsert, {"first_records"}),
        (feed.start_quarantine, {"first_records", "verdicts"}),
    ],
)
def test_single_record_batch_reads_one_bucket_and_rewrites_none(
    spark, store, tmp_path, start, consulted
):
    inbox = Inbox(spark, tmp_path, "country_feed")
    history = [
        make_feed_row(n * feed.ORDS_PER_RANGE + 1, record(n, "Old"))
        for n in range(1, 100)
    ]
    start(inbox.deliver(history), store, buckets=4).awaitTermination()
    stream = inbox.deliver([make_feed_row(feed.ORDS_PER_RANGE, record(1, "Earlier"))])
    accesses = count_folder_accesses(store, lambda: start(stream, store, buckets=4))
    assert {
        name: counts for name, counts in accesses.items() if counts[1]
    } == dict.fromkeys(consulted, (4, 1, 4))
    with pytest.raises(ValueError, match="not written in 8 buckets"):
        start(stream, store, buckets=8)


def test_delete_rewrites_one_bucket_and_repeated_delete_rewrites_none(
    spark, store, tmp_path
):
    language_links = [(code, "en") for code in range(100)]
    countries = [make_country_row(code) for code in range(100)]
    store.publish(
        make_star_schema(spark, countries=countries, countries_languages=language_links)
    )
    inbox = Inbox(spark, tmp_path, "delete_requests")

    def delete_and_count_accesses(delete_id, code):
        stream = inbox.deliver([(delete_id, START_TIME, code, None, None)])
        accesses = count_folder_accesses(
            store, lambda: deletes.start_deletes(stream, store, buckets=4)
        )
        assert all(
            accesses[name][0] == accesses[name][2] for name in COUNTRIES.tables[1:4]
        )
        return accesses["countries"], accesses["countries_languages"]

    delete_and_count_accesses(1, 10)
    assert delete_and_count_accesses(2, 20) == ((4, 1, 3), (4, 1, 3))
    assert delete_and_count_accesses(3, 20) == ((4, 1, 4), (4, 1, 4))
    assert (
        store.table("countries").count()
        == store.table("countries_languages").count()
        == 98
    )


def test_deletes_apply_to_refreshed_tables(spark, store, tmp_path):
    store.publish(
        make_star_schema(spark, countries=[make_country_row(1), make_country_row(2)])
    )
    inbox = Inbox(spark, tmp_path, "delete_requests")
    first_request = (1, START_TIME, 1, None, None)
    deletes.start_deletes(inbox.deliver([first_request]), store).awaitTermination()
    records = [
        {**record(code, f"No {code}"), "languages": {"en": "English"}}
        for code in (1, 3)
    ]
    assert refresh_latest(make_feed_df(spark, records), store).published
    stream = inbox.deliver([first_request, (2, START_TIME, 3, None, None)])
    deletes.start_deletes(stream, store).awaitTermination()
    assert spark.table("countries_summary").select("Country Name").collect() == [
        ("No 1",)
    ]
    assert to_multiset(deletes.delete_audit(store)) == to_multiset(
        [("countries", 1, None, 1, 1, 1, 0), ("countries", 3, None, 1, 2, 1, 1)]
    )


def test_resumed_session_uses_pinned_version_and_new_session_uses_live(
    spark, store, tmp_path
):
    store.publish(
        make_star_schema(spark, countries=[make_country_row(1, "Old", region="North")])
    )
    response_store = Store(spark, str(tmp_path / "a"))
    inbox = Inbox(spark, tmp_path, "browse_requests")
    dashboard.open_session(store, response_store)
    store.publish(
        make_star_schema(spark, countries=[make_country_row(2, "New", region="South")])
    )
    requests = [
        (n, START_TIME, region, None, None, None, None)
        for n, region in enumerate(["North", "?"])
    ]
    stream = inbox.deliver(requests * 2)
    run_with_interruptions(
        lambda: dashboard.start_answers(
            stream, dashboard.open_session(store, response_store), response_store
        )
    )
    old_row = ("Old", None, "N/A", "North", None, None, None, "N/A", "N/A")
    assert to_multiset(dashboard.ANSWERS.read(response_store)) == to_multiset(
        [(0, 1, 1, 1, [old_row]), (1, None, 0, 0, [])]
    )
    new_session = dashboard.open_session(store, Store(spark, str(tmp_path / "b")))
    assert to_multiset(new_session.region_options()) == to_multiset(
        [(0, "All Regions", "all"), (1, "South", "South")]
    )


def test_streaming_deletes_match_batch_deletes(spark, store, tmp_path):
    rows_by_table = generate_edge_case_tables(seed=4)
    requests = rows_by_table["delete_requests"]
    batch_store = Store(spark, str(tmp_path / "in_batch"))
    for target in (store, batch_store):
        target.publish(
            {name: table(spark, name, rows_by_table[name]) for name in COUNTRIES.tables}
        )
    inbox = Inbox(spark, tmp_path, "delete_requests")
    deletes.start_deletes(inbox.deliver(requests[:8]), store).awaitTermination()
    stream = inbox.deliver(requests[5:])
    run_with_interruptions(lambda: deletes.start_deletes(stream, store))

    maintenance.apply_delete_requests(
        table(spark, "delete_requests", requests), batch_store
    )
    assert contents(read_live_star(store)) == contents(read_live_star(batch_store))
    audit_rows = (
        deletes.delete_audit(store).filter("table_name = 'countries'").collect()
    )
    assert audit_rows
    for row in audit_rows:
        assert row.request_count == len(
            {request for request in requests if request[2] == row.country_code}
        )


def test_replay_splits_table_into_micro_batches(spark, data_root, store):
    path = table_path(data_root / "sf0.001", "country_feed")
    batch_sizes = []

    def record_batch_size(batch_df, base_version):
        batch_sizes.append(batch_df.count())
        return {}

    batches.start(
        intake.replay(spark, path, "country_feed"), store, record_batch_size
    ).awaitTermination()
    assert (
        len(batch_sizes) == 3 and sum(batch_sizes) == spark.read.parquet(path).count()
    )
