"""Replay delete requests between scheduled refreshes, tracking deleted and reinserted keys.

Each refresh is a full overwrite, so a request affects only the snapshot that was live at the time.
The whole history can therefore be computed with joins instead of applying requests sequentially.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lead, least, struct, when

from atlasmill.model import COUNTRIES
from atlasmill.operators.asof import as_of_join
from atlasmill.operators.cascade import cascade_delete
from atlasmill.operators.frames import Tables, union_all
from atlasmill.operators.joins import join_skewed
from atlasmill.plans.audit import union_star_tables
from atlasmill.plans.refresh import prepare_for_publish
from atlasmill.plans.snapshots import build_passing_tables
from atlasmill.sources.scratch import materialize, materialize_all, scratch_scope
from atlasmill.sources.store import Store
from atlasmill.spec import KeyedAttribute, StarSpec

AUDIT_TABLE = "delete_audit"


def replay_deletes(
    schedule: DataFrame,
    feed: DataFrame,
    requests: DataFrame,
    store: Store,
    spec: StarSpec = COUNTRIES,
) -> DataFrame:
    """Publish the latest valid snapshot with later deletes applied, and an audit of all requests.

    Snapshots go live at their scheduled time, before any request with the same timestamp. The audit
    has one row per request and key, with the ``live_snapshot_id`` and an ``outcome``: ``removed``,
    ``already_removed`` or ``not_found``. Removals also include the number of cascade-deleted links
    (``link_rows``) and the snapshot that reinserted the key (``returned_in``).
    """
    base_version = store.live()
    with scratch_scope(store.spark):
        scheduled_feed = join_skewed(
            feed, schedule.select("snapshot_id"), ["snapshot_id"], "left_semi"
        )
        passed, tables = build_passing_tables(scheduled_feed, spec)
        timeline = schedule.filter(
            col("snapshot_id").isin([n for n in passed if passed[n]])
        )
        requested_keys = get_requested_keys(requests, spec).distinct()
        snapshot_requests = materialize(
            as_of_join(requested_keys, "requested_at", timeline, "scheduled_at")
        )
        tables = materialize_all(tables)
        removals = materialize(
            _find_removals(snapshot_requests, tables, timeline, spec)
        )
        outputs = {
            AUDIT_TABLE: _build_audit(
                snapshot_requests,
                _with_deleted_link_counts(removals, tables, spec),
                spec,
            )
        }

        (latest_id,) = timeline.agg(
            F.max(struct("scheduled_at", "snapshot_id")).snapshot_id
        ).first()
        if latest_id is not None:
            is_latest = col("snapshot_id") == latest_id
            deleted_keys = {
                p: filter_keys_for_parent(removals.filter(is_latest), spec, p)
                for p in spec.parents
            }
            latest_tables = {name: df.filter(is_latest) for name, df in tables.items()}
            outputs |= prepare_for_publish(
                cascade_delete(latest_tables, spec, deleted_keys), spec
            )
        store.publish(outputs, base_version, spec)
    return store.table(AUDIT_TABLE)


def audit_key_columns(spec: StarSpec) -> list[str]:
    """Return the columns that identify a row in any parent table."""
    return ["table_name", spec.key.name, *(["code"] if spec.attributes else [])]


def get_parent_keys(tables: Tables, spec: StarSpec, *extra_columns: str) -> DataFrame:
    """Return each parent row's non-null key as :func:`audit_key_columns`, plus ``extra_columns``."""
    keys = {
        p: tables[p].select(*spec.primary_keys[p], *extra_columns).dropna()
        for p in spec.parents
    }
    return union_star_tables(keys, spec)


def get_requested_keys(requests: DataFrame, spec: StarSpec) -> DataFrame:
    """Return one row per delete request and requested key."""
    return get_parent_keys(
        dict.fromkeys(spec.parents, requests), spec, "delete_id", "requested_at"
    )


def filter_keys_for_parent(
    audit_keys: DataFrame, spec: StarSpec, parent: str
) -> DataFrame:
    """Select one parent's keys from :func:`audit_key_columns`, aliased to its primary key name."""
    (key,) = spec.primary_keys[parent]
    column = col(key if parent == spec.entity else "code").alias(key)
    return audit_keys.filter(col("table_name") == parent).select(column)


def _find_removals(
    requests: DataFrame, tables: Tables, timeline: DataFrame, spec: StarSpec
) -> DataFrame:
    """Return the earliest request (``turn``) and ``returned_in`` per snapshot and deleted key."""
    join_keys = [*audit_key_columns(spec), "snapshot_id"]
    history_window = Window.partitionBy(*audit_key_columns(spec)).orderBy(
        "scheduled_at", "snapshot_id"
    )
    parent_keys = get_parent_keys(tables, spec, "snapshot_id")
    parent_keys = join_skewed(
        parent_keys, timeline, ["snapshot_id"], spread_by=audit_key_columns(spec)
    )
    parent_keys = parent_keys.select(
        *join_keys, lead("snapshot_id").over(history_window).alias("returned_in")
    )
    first_requests = requests.groupBy(*join_keys).agg(
        F.min(struct("requested_at", "delete_id")).alias("turn")
    )
    return join_skewed(
        materialize(first_requests), parent_keys, join_keys, null_safe=True
    )


def _with_deleted_link_counts(
    removals: DataFrame, tables: Tables, spec: StarSpec
) -> DataFrame:
    """Count cascade-deleted links, attributing each to the parent deleted first (entity on ties)."""

    def find_deleted_links(attribute: KeyedAttribute) -> DataFrame:
        key = spec.key.name
        code = col(attribute.code.name).alias("code")
        links = tables[spec.link_table(attribute)].select("snapshot_id", key, code)
        for parent, column, order_alias in (
            (spec.entity, key, "own"),
            (attribute.table, "code", "other"),
        ):
            parent_removals = removals.filter(col("table_name") == parent)
            parent_removals = parent_removals.select(
                "snapshot_id", column, col("turn").alias(order_alias)
            )
            links = join_skewed(links, parent_removals, ["snapshot_id", column], "left")
        entity_deleted_first = col("own").eqNullSafe(least("own", "other"))
        return links.filter(coalesce("own", "other").isNotNull()).select(
            "snapshot_id",
            when(entity_deleted_first, spec.entity)
            .otherwise(attribute.table)
            .alias("table_name"),
            when(entity_deleted_first, col(key)).alias(key),
            when(~entity_deleted_first, col("code")).alias("code"),
        )

    return materialize(
        union_all([removals, *map(find_deleted_links, spec.attributes)])
        .groupBy(*audit_key_columns(spec), "snapshot_id")
        .agg(
            F.max("turn.delete_id").alias("removed_by"),
            count_if(col("turn").isNull()).alias("link_rows"),
            F.max("returned_in").alias("returned_in"),
        )
    )


def _build_audit(requests: DataFrame, removals: DataFrame, spec: StarSpec) -> DataFrame:
    join_keys = [*audit_key_columns(spec), "snapshot_id"]
    is_first = col("removed_by") == col("delete_id")
    outcome = (
        when(is_first, "removed")
        .when(~is_first, "already_removed")
        .otherwise("not_found")
    )
    joined = join_skewed(
        requests, removals, join_keys, "left", null_safe=True, spread_by=["delete_id"]
    )
    return joined.select(
        "delete_id",
        *audit_key_columns(spec),
        col("snapshot_id").alias("live_snapshot_id"),
        outcome.alias("outcome"),
        when(is_first, col("link_rows")).otherwise(0).alias("link_rows"),
        when(is_first, col("returned_in")).alias("returned_in"),
    )
