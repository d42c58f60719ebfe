"""Streaming queries. Each replays its input table as a stream until all rows are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atlasmill.functions import json
from atlasmill.model import COUNTRIES
from atlasmill.operators.parsing import with_document
from atlasmill.queries.trial import create_seeded_store, create_empty_store
from atlasmill.sources.tables import read_table, table_path
from atlasmill.streaming import deletes, feed, intake, monitor, responses


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the latest snapshot as its records arrive, and return its countries and links."""
    store = create_empty_store(spark)
    feed.start_refresh(
        _replay_table(spark, data_dir, "country_feed"), store
    ).awaitTermination()
    return feed.current_snapshot(store)


def stream_upsert_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order records, and return the last known state of every country seen."""
    store = create_empty_store(spark)
    feed.start_upsert(
        _replay_table(spark, data_dir, "country_feed"), store
    ).awaitTermination()
    return feed.last_known_states(store)


def stream_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad records as they arrive, and return the status counts of each snapshot."""
    store = create_empty_store(spark)
    feed.start_quarantine(
        _replay_table(spark, data_dir, "country_feed"), store
    ).awaitTermination()
    return feed.snapshot_quality(store)


def stream_landing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total and overdue volume landed per snapshot and hourly window."""
    store = create_empty_store(spark)
    records = _replay_table(spark, data_dir, "country_feed")
    schedule = read_table(spark, data_dir, "snapshot_schedule")
    monitor.start_monitor(records, schedule, store).awaitTermination()
    return monitor.read_hourly_landing_metrics(store)


def stream_response_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split incoming responses into records, and return each record's JSON type and key."""
    store = create_empty_store(spark)
    responses.start_intake(
        _replay_table(spark, data_dir, "fetch_responses"), store
    ).awaitTermination()
    return with_document(responses.page_records(store)).select(
        "page_no",
        "element_no",
        "response_id",
        json.json_type_of_text(col("record")).alias("json_type"),
        json.string_field(col("document"), "ccn3").alias("ccn3"),
    )


def stream_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply delete requests to a copy of the tables as they arrive, and return the audit log."""
    store = create_seeded_store(spark, data_dir, COUNTRIES.tables)
    deletes.start_deletes(
        _replay_table(spark, data_dir, "delete_requests"), store
    ).awaitTermination()
    return deletes.delete_audit(store)


def _replay_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return intake.replay(spark, table_path(data_dir, table), table)
