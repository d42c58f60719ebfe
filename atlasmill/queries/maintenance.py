"""Deletes, repairs and merges, each applied to a copy of the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count

from atlasmill.model import COUNTRIES
from atlasmill.operators.mart import summary_mart
from atlasmill.plans import maintenance
from atlasmill.plans.audit import union_star_tables
from atlasmill.plans.deletions import replay_deletes
from atlasmill.queries.trial import create_seeded_store, create_empty_store
from atlasmill.sources.tables import read_feed, read_star, read_table

_KEY_COLUMNS = ["table_name", "country_code", "code"]


def cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested parent rows and their links, then count the remaining rows per key."""
    store = create_seeded_store(spark, data_dir, COUNTRIES.tables)
    maintenance.apply_delete_requests(
        read_table(spark, data_dir, "delete_requests"), store
    )
    return (
        union_star_tables(store.tables())
        .groupBy(*_KEY_COLUMNS)
        .agg(count("*").alias("row_count"))
    )


def deletes_between_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the scheduled refreshes interleaved with deletes, and audit each delete request."""
    schedule = read_table(spark, data_dir, "snapshot_schedule")
    requests = read_table(spark, data_dir, "delete_requests")
    return replay_deletes(
        schedule, read_feed(spark, data_dir), requests, create_empty_store(spark)
    )


def summary_after_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the summary, apply the requested deletes to it, and return the changed rows."""
    tables = read_star(spark, data_dir)
    store = create_empty_store(spark)
    store.publish({COUNTRIES.view: summary_mart(tables, COUNTRIES)})
    requests = read_table(spark, data_dir, "delete_requests")
    return maintenance.delete_from_mart(requests, tables, store)


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid rows until all constraints are satisfied, and return the remaining rows."""
    store = create_empty_store(spark)
    maintenance.repair_star(read_star(spark, data_dir), store)
    valid_rows = union_star_tables(
        {name: store.table(name) for name in COUNTRIES.tables}
    )
    return valid_rows.select(
        *_KEY_COLUMNS, coalesce("country_name", "name").alias("name")
    )


def upsert_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each country's latest valid record and return the merge outcome for each row."""
    store = create_seeded_store(spark, data_dir, ["countries"])
    return maintenance.upsert_entities(read_feed(spark, data_dir), store)


def merge_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new currencies and languages into the dimension tables and return their union."""
    store = create_seeded_store(spark, data_dir, ["currencies", "languages"])
    merged = union_star_tables(
        maintenance.merge_dimensions(read_feed(spark, data_dir), store)
    )
    symbol = col("currency_symbol").alias("symbol")
    return merged.select("table_name", "code", "name", symbol, "added_in")


def sync_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the link tables with the latest snapshot and return the changes."""
    store = create_seeded_store(
        spark, data_dir, ["countries_currencies", "countries_languages"]
    )
    changes = maintenance.sync_links(read_feed(spark, data_dir), store)
    return union_star_tables(changes).select(*_KEY_COLUMNS, "action")
