"""Load raw records into published tables."""

from __future__ import annotations

import json
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from atlasmill.model import COUNTRIES
from atlasmill.operators import column_types, normalize
from atlasmill.operators.frames import create_local_dataframe, union_all
from atlasmill.operators.mart import summary_mart
from atlasmill.plans import refresh, snapshots
from atlasmill.plans.audit import count_rows, union_star_tables
from atlasmill.plans.maintenance import apply_delete_requests
from atlasmill.plans.responses import get_fetched_pages
from atlasmill.queries.trial import (
    create_seeded_store,
    create_empty_store,
    create_trial_database,
)
from atlasmill.sources.scratch import materialize, scratch_path
from atlasmill.sources.store import Store
from atlasmill.sources.tables import SCHEMAS, read_feed, read_star, read_table
from atlasmill.sources.views import scan_view
from atlasmill.spec import StarSpec


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fetched responses as one snapshot and return the published summary.

    If a page is missing or validation fails, the failure is logged and the result is empty.
    """
    store = create_empty_store(spark)
    refresh.full_refresh(
        get_fetched_pages(read_table(spark, data_dir, "fetch_responses")), store
    )
    return _read_summary_or_empty(store)


def refresh_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed's latest snapshot into an empty store and return its summary, if any."""
    store = create_empty_store(spark)
    refresh.refresh_latest(read_feed(spark, data_dir), store)
    return _read_summary_or_empty(store)


def scheduled_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored tables with the latest snapshot if it is valid; return the live summary."""
    store = create_seeded_store(spark, data_dir, COUNTRIES.tables)
    refresh.refresh_latest(read_feed(spark, data_dir), store)
    return refresh.open_summary(store)


def refresh_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the latest snapshot's load and return the outcome and the stored keys it would change.

    If no keys would change (e.g. the load is blocked), returns one row with only ``outcome`` set.
    """
    snapshot = refresh.get_latest_snapshot(read_feed(spark, data_dir))
    result, changes = refresh.preview_snapshot(snapshot, read_star(spark, data_dir))
    changes = materialize(changes)
    if changes.isEmpty():
        changes = create_local_dataframe(
            spark, [[None] * len(changes.columns)], changes.schema.toDDL()
        )
    return changes.select(lit(result.outcome).alias("outcome"), "*")


def lasting_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the permanent view from another session after each phase: load, delete and refresh.

    The view is left in a new catalog database whose name starts with ``trial_``.
    """
    store = create_empty_store(spark)
    database = create_trial_database(spark)
    reader_session = spark.newSession()

    def capture_view(phase: str) -> DataFrame:
        view_df = scan_view(
            reader_session.table(f"{database}.{COUNTRIES.view}"), COUNTRIES
        )
        view_df.write.parquet(path := scratch_path(spark, phase))
        return (
            spark.read.schema(view_df.schema)
            .parquet(path)
            .select(lit(phase).alias("phase"), "*")
        )

    store.register_view(COUNTRIES, database)
    store.publish(read_star(spark, data_dir))
    phase_dfs = [capture_view("stored")]
    apply_delete_requests(read_table(spark, data_dir, "delete_requests"), store)
    phase_dfs.append(capture_view("deleted"))
    refresh.refresh_latest(read_feed(spark, data_dir), store, view_database=database)
    return union_all([*phase_dfs, capture_view("refreshed")])


def refresh_retry(
    spark: SparkSession, data_dir: str, wait_seconds: float = 0
) -> DataFrame:
    """Refresh the stored tables from the first fetch attempts, and retry once with all attempts.

    Returns the outcome of each refresh attempt and the live row count per table after it.
    """
    store = create_seeded_store(spark, data_dir, COUNTRIES.tables)
    responses = read_table(spark, data_dir, "fetch_responses")

    def attempt_refresh(attempt: int) -> refresh.RefreshResult:
        available_responses = (
            responses.filter(col("attempt") == 1) if attempt == 1 else responses
        )
        return refresh.full_refresh(
            get_fetched_pages(available_responses, expected=responses), store
        )

    return union_all(
        count_rows(store.tables()).select(
            lit(attempt).alias("try_no"),
            "table_name",
            lit(result.outcome).alias("outcome"),
            col("row_count").alias("live_rows"),
        )
        for attempt, result in refresh.refresh_with_retry(
            attempt_refresh, wait_seconds=wait_seconds
        )
    )


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled refreshes in order and log the live version after each run."""
    schedule = read_table(spark, data_dir, "snapshot_schedule")
    run_log = snapshots.replay_schedule(
        schedule, read_feed(spark, data_dir), create_empty_store(spark)
    )
    return run_log.withColumnsRenamed(
        {
            "live_countries_currencies": "live_currency_links",
            "live_countries_languages": "live_language_links",
        }
    )


def normalize_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables for all snapshots without validation and return their union."""
    store = create_empty_store(spark)
    store.publish(normalize.normalize_star(read_feed(spark, data_dir), COUNTRIES))
    symbol = col("currency_symbol").alias("symbol")
    common_columns = [
        "table_name",
        "snapshot_id",
        "ord",
        "country_code",
        "code",
        "name",
        symbol,
    ]
    return union_star_tables(store.tables()).select(
        *common_columns, *COUNTRIES.field_names
    )


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find normalized values that exceed their column's maximum length or numeric range."""
    raw_tables = normalize.normalize_star(read_feed(spark, data_dir), COUNTRIES)
    violations = {
        table: column_types.type_violations(raw_tables[table], fields)
        for table, fields in COUNTRIES.parents.items()
    }
    output_columns = [
        "table_name",
        "ord",
        "code",
        "column_name",
        "snapshot_id",
        "problem",
    ]
    return union_star_tables(violations).select(*output_columns)


def snapshot_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's type and constraint error counts and whether it can be published."""
    validation_results = snapshots.gate_feed(read_feed(spark, data_dir))
    return validation_results.withColumnRenamed("entity_rows", "country_rows")


def refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every snapshot, quarantine invalid rows, and return the valid and rejected row counts."""
    return snapshots.load_with_quarantine(
        read_feed(spark, data_dir), create_empty_store(spark)
    )


def spec_driven_star(
    spark: SparkSession, data_dir: str, spec: StarSpec | None = None
) -> DataFrame:
    """Load every snapshot into the star schema defined by ``spec`` and return its tables' union.

    Defaults to the spec in ``territories.json``, in the same directory as this module.
    """
    if spec is None:
        spec = StarSpec.from_dict(
            json.loads((files(__package__) / "territories.json").read_text())
        )
    store = create_empty_store(spark)
    snapshots.load_with_quarantine(read_feed(spark, data_dir), store, spec)
    return union_star_tables({name: store.table(name) for name in spec.tables}, spec)


def _read_summary_or_empty(store: Store) -> DataFrame:
    if store.live().tables:
        return refresh.open_summary(store)
    empty_tables = {
        name: create_local_dataframe(store.spark, [], SCHEMAS[name])
        for name in COUNTRIES.tables
    }
    return summary_mart(empty_tables, COUNTRIES)
