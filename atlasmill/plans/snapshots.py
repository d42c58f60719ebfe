"""Load every snapshot in a feed, parsing the feed once regardless of the number of snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from atlasmill.model import COUNTRIES
from atlasmill.operators.column_types import cast_tables
from atlasmill.operators.frames import (
    Tables,
    create_local_dataframe,
    union_tables,
    union_all,
)
from atlasmill.operators.gate import validate_snapshots, validation_columns
from atlasmill.operators.integrity import require_valid
from atlasmill.operators.normalize import build_star_tables
from atlasmill.operators.records import load_records
from atlasmill.operators.repair import judge_records, kept_rows, quarantined_rows
from atlasmill.plans.refresh import BLOCKED, NO_DATA, PUBLISHED
from atlasmill.sources.layout import partition_by_snapshot
from atlasmill.sources.scratch import materialize, scratch_scope
from atlasmill.sources.store import Store, TableFiles
from atlasmill.spec import StarSpec

QUARANTINE_TABLE = "quarantine"
RUN_LOG_TABLE = "run_log"


def gate_feed(feed: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Validate each snapshot and return its error counts and whether it can be published."""
    return validate_snapshots(
        materialize(load_records(feed, spec, validation_columns(spec))), spec, feed
    )


def replay_schedule(
    schedule: DataFrame, feed: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> DataFrame:
    """Publish each valid scheduled snapshot as a separate version, oldest first.

    Returns the ``run_log`` table, which records each run's ``outcome``, the live snapshot after
    the run and its row count per table. The schedule (two rows per day) is collected to the driver.
    """
    scheduled_ids = sorted(
        row.snapshot_id for row in schedule.select("snapshot_id").collect()
    )
    passed_by_id, table_files = _write_passing_tables(
        feed.filter(col("snapshot_id").isin(scheduled_ids)), store, spec
    )
    row_counts = _count_rows_per_snapshot(
        {name: store.read(files) for name, files in table_files.items()}
    )

    version, live_id, runs = store.live(), None, []
    for snapshot_id in scheduled_ids:
        outcome = BLOCKED if snapshot_id in passed_by_id else NO_DATA
        if passed_by_id.get(snapshot_id):
            tables = {
                name: files.partition(snapshot_id).without_column("snapshot_id")
                for name, files in table_files.items()
            }
            version = store.commit(version, tables, snapshot_id=snapshot_id)
            outcome, live_id = PUBLISHED, snapshot_id
        live_counts = [
            None if live_id is None else row_counts.get((live_id, name), 0)
            for name in spec.tables
        ]
        runs.append((snapshot_id, outcome, live_id, *live_counts))

    columns = ["snapshot_id bigint", "outcome string", "live_snapshot_id bigint"]
    columns += [f"live_{name} bigint" for name in spec.tables]
    run_log = create_local_dataframe(store.spark, runs, ", ".join(columns)).coalesce(1)
    store.publish({RUN_LOG_TABLE: run_log}, version, spec, **version.notes)
    return store.table(RUN_LOG_TABLE)


def load_with_quarantine(
    feed: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> DataFrame:
    """Publish the typed tables for all snapshots, routing invalid rows to ``quarantine``.

    Returns the ``kept_rows`` and ``rejected_rows`` counts per snapshot and table.
    """
    with scratch_scope(store.spark):
        validated = judge_records(load_records(feed, spec), spec)
        valid_tables = cast_tables(kept_rows(validated), spec)
        tables = {name: partition_by_snapshot(df) for name, df in valid_tables.items()}
        tables[QUARANTINE_TABLE] = quarantined_rows(validated)
        write_audit_publish(tables, store, spec, by=["snapshot_id"])

    published = store.tables()
    table_name_col = explode(lit(spec.tables)).alias("table_name")
    dfs = [
        feed.select("snapshot_id").distinct().select("*", table_name_col),
        union_tables({name: published[name] for name in spec.tables}).withColumn(
            "_kept", lit(True)
        ),
        published[QUARANTINE_TABLE].select("snapshot_id", "table_name", "reason"),
    ]
    counts = [
        F.count("_kept").alias("kept_rows"),
        F.count("reason").alias("rejected_rows"),
    ]
    return union_all(dfs).groupBy("snapshot_id", "table_name").agg(*counts)


def write_audit_publish(
    tables: Tables, store: Store, spec: StarSpec, by: list[str]
) -> None:
    """Write the tables, validate constraints on the staged files, and commit only if they pass."""
    base_version = store.live()
    table_files = store.write_all(tables)
    require_valid(
        {name: store.read(table_files[name]) for name in spec.tables}, spec, by
    )
    store.commit(base_version, table_files, None if by else spec)


def build_passing_tables(
    feed: DataFrame, spec: StarSpec
) -> tuple[dict[int, bool], Tables]:
    """Return pass/fail results by ``snapshot_id`` and the typed tables for the passing snapshots."""
    records = materialize(load_records(feed, spec))
    passed_by_id = dict(
        validate_snapshots(records, spec, feed)
        .select("snapshot_id", "passed")
        .collect()
    )
    is_accepted = col("snapshot_id").isin(
        [snapshot_id for snapshot_id in passed_by_id if passed_by_id[snapshot_id]]
    )
    typed_tables = cast_tables(
        build_star_tables(records.filter(is_accepted), spec), spec
    )
    return passed_by_id, {name: df.drop("ord") for name, df in typed_tables.items()}


def _write_passing_tables(
    feed: DataFrame, store: Store, spec: StarSpec
) -> tuple[dict[int, bool], dict[str, TableFiles]]:
    """Write the tables from :func:`build_passing_tables` without committing them."""
    with scratch_scope(store.spark):
        passed_by_id, tables = build_passing_tables(feed, spec)
        return passed_by_id, store.write_all(
            {name: partition_by_snapshot(df) for name, df in tables.items()}
        )


def _count_rows_per_snapshot(tables: Tables) -> dict[tuple[int, str], int]:
    combined = union_tables(
        {name: table.select("snapshot_id") for name, table in tables.items()}
    )
    counts = combined.groupBy("snapshot_id", "table_name").count().collect()
    return {(snapshot_id, name): count for snapshot_id, name, count in counts}
