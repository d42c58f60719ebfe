"""Data quality and change history queries for the incoming feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atlasmill.model import COUNTRIES
from atlasmill.operators import records
from atlasmill.plans import archive, feed_quality, history, responses, schedule
from atlasmill.queries.trial import create_empty_store
from atlasmill.sources.tables import read_feed, read_table


def response_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as used, superseded or failed, and return its starting record offset."""
    return responses.check_responses(read_table(spark, data_dir, "fetch_responses"))


def record_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each record loads fully, partially or not at all; quarantine invalid ones."""
    return feed_quality.compute_record_status(
        read_feed(spark, data_dir), create_empty_store(spark)
    )


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejects table: the status, name and raw text of each record that is not ``ok``."""
    store = create_empty_store(spark)
    feed_quality.compute_record_status(read_feed(spark, data_dir), store)
    return store.table("rejects")


def duplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicates after each raw key's first record, even valid duplicates of an invalid one."""
    return records.find_duplicate_records(read_feed(spark, data_dir), COUNTRIES)


def skipped_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the currency and language entries that are silently dropped from loaded countries."""
    return feed_quality.find_skipped_entries(read_feed(spark, data_dir))


def typed_record_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid records as typed, nested rows and return the archive table."""
    store = create_empty_store(spark)
    archive.archive_records(read_feed(spark, data_dir), store)
    return store.table(archive.ARCHIVE_TABLE)


def field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each snapshot, flagging new ones."""
    return feed_quality.profile_field_types(read_feed(spark, data_dir))


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension codes with conflicting names and count how often each name was selected."""
    return feed_quality.find_dimension_conflicts(read_feed(spark, data_dir))


def snapshot_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missed runs, empty runs, redelivered rows and late records per scheduled run."""
    runs = read_table(spark, data_dir, "snapshot_schedule")
    return schedule.compute_snapshot_timeliness(runs, read_feed(spark, data_dir))


def request_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot that served each dashboard request and its age at request time."""
    requests = read_table(spark, data_dir, "browse_requests")
    runs = read_table(spark, data_dir, "snapshot_schedule")
    return schedule.compute_request_freshness(
        requests, runs, read_feed(spark, data_dir)
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect countries added, removed or changed between consecutive snapshots."""
    return history.detect_snapshot_changes(read_feed(spark, data_dir))


def country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return every country version with its snapshot validity range (SCD Type 2)."""
    store = create_empty_store(spark)
    store.publish(
        {"country_history": history.build_entity_history(read_feed(spark, data_dir))}
    )
    return store.table("country_history")


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each country added or removed a currency or language."""
    return history.detect_link_changes(read_feed(spark, data_dir))


def region_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate country count and population by region and snapshot to expose incomplete snapshots."""
    return history.compute_region_trend(read_feed(spark, data_dir))


def gini_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's Gini index by year and its change over time."""
    return history.build_gini_series(read_feed(spark, data_dir))
