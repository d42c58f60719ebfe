"""Atomically replace a published star schema with a single snapshot.

Live data is not modified until the new tables pass validation, so a failed fetch, an invalid
snapshot or an interrupted run leaves readers on the current version. The summary view is updated
with the tables, and a run that publishes nothing still points it at the live version.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from atlasmill.model import COUNTRIES
from atlasmill.operators.column_types import cast_tables
from atlasmill.operators.frames import Tables
from atlasmill.operators.gate import validate_snapshots
from atlasmill.operators.normalize import build_star_tables
from atlasmill.operators.parsing import parse_records
from atlasmill.operators.records import split_loaded_and_rejected, load_records
from atlasmill.plans.audit import diff_star_tables
from atlasmill.session import run_concurrently
from atlasmill.sources.landing import FetchError, read_page_files, scan_json_snapshot
from atlasmill.sources.layout import cluster_for_write
from atlasmill.sources.scratch import materialize, scratch_path, scratch_scope
from atlasmill.sources.store import Store, Version
from atlasmill.sources.views import create_view, scan_view
from atlasmill.spec import StarSpec

PUBLISHED = "published"
BLOCKED = "blocked"
FETCH_FAILED = "fetch_failed"
CRASHED = "crashed"
NO_DATA = "no_data"

# Retry a failed refresh once, after five minutes.
MAX_RETRIES = 1
RETRY_WAIT_SECONDS = 300

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh, with a human-readable reason if it did not publish."""

    outcome: str
    detail: str = ""

    @property
    def published(self) -> bool:
        return self.outcome == PUBLISHED


def full_refresh(
    pages: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> RefreshResult:
    """Stage the pages of one fetch as JSON files and load them as a snapshot."""
    return _refresh_from_pages(lambda: pages, store, spec)


def refresh_from_files(
    path: str, store: Store, spec: StarSpec = COUNTRIES
) -> RefreshResult:
    """Load a snapshot that was saved as one JSON array per file."""
    return _refresh_from_pages(lambda: read_page_files(store.spark, path), store, spec)


def refresh_latest(
    feed: DataFrame,
    store: Store,
    spec: StarSpec = COUNTRIES,
    view_database: str | None = None,
) -> RefreshResult:
    """Load the feed's latest snapshot as a scheduled job. Missed snapshots are not backfilled.

    If ``view_database`` is set, the summary is also registered as a permanent view in the catalog.
    """
    if view_database:
        store.register_view(spec, view_database)
    return publish_snapshot(get_latest_snapshot(feed), store, spec)


def get_latest_snapshot(feed: DataFrame) -> DataFrame:
    """Filter to the maximum ``snapshot_id``. Collecting the ID first enables file skipping."""
    latest_id = feed.agg(F.max("snapshot_id")).first()[0]
    return feed.filter(col("snapshot_id") == lit(latest_id))


def refresh_with_retry(
    refresh: Callable[[int], RefreshResult],
    retries: int = MAX_RETRIES,
    wait_seconds: float = RETRY_WAIT_SECONDS,
) -> Iterator[tuple[int, RefreshResult]]:
    """Call ``refresh`` with a 1-based attempt number until it publishes or retries run out.

    Yields after each attempt. Spark errors, such as a missing source, are only raised on the last.
    """
    for attempt in range(1, retries + 2):
        if attempt > 1:
            time.sleep(wait_seconds)
        try:
            result = refresh(attempt)
        except (PySparkException, Py4JJavaError) as error:
            if attempt > retries:
                raise
            log.exception("try %d of the refresh crashed", attempt)
            result = RefreshResult(CRASHED, str(error))
        yield attempt, result
        if result.published:
            return


def publish_snapshot(
    snapshot: DataFrame, store: Store, spec: StarSpec
) -> RefreshResult:
    """Normalize a single snapshot and publish it if it passes all type and constraint checks.

    Rejected records are written to :func:`get_rejects_store` in either case.
    """
    base_version = store.live()
    with scratch_scope(store.spark):
        parsed = materialize(parse_records(snapshot, spec).drop("document"))
        loaded, rejected = split_loaded_and_rejected(parsed, spec)
        (tables, metrics), _ = run_concurrently(
            store.spark,
            lambda: _build_validated_tables(loaded, parsed, spec),
            lambda: get_rejects_store(store).publish({"rejects": rejected}),
        )
        if tables is None:
            return _report_failure(store, spec, _blocked_result(metrics))
        store.publish(prepare_for_publish(tables, spec), base_version, spec, **metrics)
    return RefreshResult(PUBLISHED)


def preview_snapshot(
    snapshot: DataFrame, live_tables: Tables, spec: StarSpec = COUNTRIES
) -> tuple[RefreshResult, DataFrame]:
    """Dry-run :func:`publish_snapshot`, returning its outcome and key diff from ``live_tables``."""
    tables, metrics = _build_validated_tables(
        load_records(snapshot, spec), snapshot, spec
    )
    if tables is None:
        return _blocked_result(metrics), diff_star_tables(
            live_tables, live_tables, spec
        ).limit(0)
    return RefreshResult(PUBLISHED), diff_star_tables(live_tables, tables, spec)


def prepare_for_publish(
    tables: Tables, spec: StarSpec, shuffle: bool = True
) -> dict[str, DataFrame]:
    """Select each given table's schema columns and apply :func:`cluster_for_write` to entities."""
    projected = {name: df.select(*spec.columns(name)) for name, df in tables.items()}
    if spec.entity in projected:
        projected[spec.entity] = cluster_for_write(
            projected[spec.entity], spec, shuffle
        )
    return projected


def get_rejects_store(store: Store) -> Store:
    """Return the store for the ``rejects`` table, which has one version per refresh."""
    return Store(store.spark, f"{store.root}/rejects")


def read_live_star(
    store: Store, spec: StarSpec = COUNTRIES, version: Version | None = None
) -> dict[str, DataFrame]:
    """Read all star schema tables from a single version, defaulting to the live one."""
    version = version or store.live()
    return {name: store.table(name, version) for name in spec.tables}


def open_summary(store: Store, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Point the session's summary view at the live version and read from it."""
    return scan_view(create_view(read_live_star(store, spec), spec), spec)


def _refresh_from_pages(
    read_pages: Callable[[], DataFrame], store: Store, spec: StarSpec
) -> RefreshResult:
    with scratch_scope(store.spark):
        try:
            snapshot = scan_json_snapshot(
                read_pages(), scratch_path(store.spark, "pages")
            )
        except FetchError as error:
            return _report_failure(store, spec, RefreshResult(FETCH_FAILED, str(error)))
        return publish_snapshot(snapshot, store, spec)


def _build_validated_tables(
    loaded: DataFrame, snapshot: DataFrame, spec: StarSpec
) -> tuple[Tables | None, dict[str, Any]]:
    """Return one snapshot's typed tables (``None`` if validation fails) and validation metrics."""
    records = materialize(loaded)
    results = validate_snapshots(records, spec, snapshot).collect()
    if len(results) > 1:
        raise ValueError("the records belong to more than one snapshot")
    metrics = results[0].asDict() if results else {"entity_rows": 0, "passed": False}
    passed = metrics.pop("passed")
    return (
        cast_tables(build_star_tables(records, spec), spec) if passed else None
    ), metrics


def _blocked_result(metrics: dict[str, Any]) -> RefreshResult:
    return RefreshResult(
        BLOCKED, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )


def _report_failure(
    store: Store, spec: StarSpec, result: RefreshResult
) -> RefreshResult:
    log.warning(
        "%s was not refreshed (%s): %s", store.root, result.outcome, result.detail
    )
    store.register_view(spec)
    return result
