"""Apply deletes, repairs and merges to a published star schema without a full reload.

Each job is idempotent: it reads one version and publishes the next, and a rerun changes no data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, struct, when, xxhash64

from atlasmill.model import COUNTRIES
from atlasmill.operators.cascade import cascade_delete, requested_keys
from atlasmill.operators.column_types import filter_valid_types
from atlasmill.operators.compare import changed_keys, diff_rows
from atlasmill.operators.dedup import dedup_first, latest_first_sort_key
from atlasmill.operators.frames import Tables, any_of, union_all
from atlasmill.operators.integrity import breaks
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.mart import shown_value, summary_mart
from atlasmill.operators.normalize import build_bridge, build_dimension
from atlasmill.operators.parsing import statuses_dropping_attribute
from atlasmill.operators.records import load_records
from atlasmill.operators.repair import judge_stored, kept_rows, quarantined_rows
from atlasmill.plans.history import get_snapshot_entities
from atlasmill.plans.refresh import (
    prepare_for_publish,
    read_live_star,
    get_latest_snapshot,
)
from atlasmill.plans.snapshots import QUARANTINE_TABLE, write_audit_publish
from atlasmill.sources.scratch import materialize, materialize_all, scratch_scope
from atlasmill.sources.store import Store
from atlasmill.spec import KeyedAttribute, StarSpec


def apply_delete_requests(
    requests: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> None:
    """Delete the requested parent rows and cascade to their links."""
    base_version = store.live()
    tables = read_live_star(store, spec, base_version)
    with scratch_scope(store.spark):
        delete_keys = materialize_all(requested_keys(tables, spec, requests))
        remaining = cascade_delete(tables, spec, delete_keys)
        store.publish(
            prepare_for_publish(remaining, spec, shuffle=False), base_version, spec
        )


def delete_from_mart(
    requests: DataFrame, tables: Tables, store: Store, spec: StarSpec = COUNTRIES
) -> DataFrame:
    """Apply deletes incrementally to the stored summary of ``tables`` and return the changed rows.

    Only groups containing a deleted entity, or a link to a deleted dimension row, are recomputed.
    ``change_type`` is ``removed`` or ``added``; an updated row produces one of each.
    """
    base_version = store.live()
    delete_keys = materialize_all(requested_keys(tables, spec, requests))
    # Identify groups by a hash of their display values. A collision only recomputes an extra group.
    group_hash = xxhash64(*map(shown_value, spec.fields))
    entities = tables[spec.entity].withColumn("_group", group_hash)
    mart = store.table(spec.view, base_version).withColumn("_group", group_hash)
    affected_groups = materialize(
        _find_affected_groups(entities, tables, spec, delete_keys)
    )

    def join_affected(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return join_skewed(df, affected_groups, ["_group"], how).drop("_group")

    # Orphaned links do not contribute to the summary, so only the parent tables need filtering.
    mart_inputs = {**tables, spec.entity: materialize(join_affected(entities))}
    remaining = cascade_delete(mart_inputs, spec, delete_keys)
    new_rows = materialize(
        summary_mart(
            mart_inputs | {name: remaining[name] for name in delete_keys}, spec
        )
    )
    store.publish(
        {spec.view: join_affected(mart, "left_anti").unionByName(new_rows)},
        base_version,
    )
    return diff_rows(join_affected(mart), new_rows)


def repair_star(tables: Tables, store: Store, spec: StarSpec = COUNTRIES) -> None:
    """Publish the tables with their invalid rows moved to ``quarantine``."""
    with scratch_scope(store.spark):
        validated = judge_stored(tables, spec)
        repaired = prepare_for_publish(kept_rows(validated), spec)
        write_audit_publish(
            {**repaired, QUARANTINE_TABLE: quarantined_rows(validated)},
            store,
            spec,
            by=[],
        )


def upsert_entities(
    feed: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> DataFrame:
    """Upsert each entity's latest valid record, replacing all stored rows with the same key.

    Returns the merged table with an ``action``: ``inserted``, ``updated`` or ``unchanged`` for
    rows from the feed, and ``kept`` for the others.
    """
    key = spec.key.name
    columns = spec.columns(spec.entity)
    base_version = store.live()
    stored = store.table(spec.entity, base_version)
    candidates = filter_valid_types(
        load_records(feed, spec, columns), spec.parents[spec.entity]
    )
    valid_records = candidates.filter(~any_of(map(breaks, spec.rules)))
    values = struct(*spec.field_names)
    # All stored rows for a key match the incoming row if and only if their min and max both do.
    bounds = stored.groupBy(key).agg(
        F.min(values).alias("_min"), F.max(values).alias("_max")
    )
    action = (
        when(col("_min").isNull(), "inserted")
        .when((col("_min") == values) & (col("_max") == values), "unchanged")
        .otherwise("updated")
    )
    latest = dedup_first(valid_records, [key], latest_first_sort_key()).join(
        bounds, key, "left"
    )
    incoming = materialize(latest.select(*columns, action.alias("action")))
    unmatched = join_skewed(stored, incoming.select(key), [key], "left_anti")
    merged = unmatched.withColumn("action", lit("kept")).unionByName(incoming)
    store.publish(prepare_for_publish({spec.entity: merged}, spec), base_version, spec)
    return merged


def merge_dimensions(
    feed: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> dict[str, DataFrame]:
    """Insert new codes into the stored dimensions, always keeping each code's first known name.

    Only the new rows are written. Returns each merged dimension with ``added_in``, the row's
    source snapshot, which is null for existing rows.
    """
    base_version = store.live()
    stored = {
        attr.table: store.table(attr.table, base_version) for attr in spec.attributes
    }
    records = materialize(load_records(feed, spec, list(stored)))
    inserts = materialize_all(
        {
            attr.table: _find_new_codes(records, stored[attr.table], spec, attr)
            for attr in spec.attributes
        }
    )
    new_files = store.write_all(
        {name: df.drop("added_in") for name, df in inserts.items()}
    )
    store.commit(
        base_version,
        {name: base_version.tables[name] + files for name, files in new_files.items()},
        spec,
    )
    return {name: union_all([stored[name], inserts[name]]) for name in stored}


def sync_links(
    feed: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> dict[str, DataFrame]:
    """Sync the links of entities in the latest snapshot, leaving other entities unchanged.

    Links are also preserved when a record's keyed attribute was dropped by a parse error. Returns
    the changed pairs per link table, with an ``action`` of ``inserted`` or ``deleted``.
    """
    base_version = store.live()
    link_attrs = {spec.link_table(attr): attr for attr in spec.attributes}
    stored = {name: store.table(name, base_version) for name in link_attrs}
    dimension_names = [attr.table for attr in spec.attributes]
    records = materialize(
        get_snapshot_entities(get_latest_snapshot(feed), spec, dimension_names)
    )
    changes = materialize_all(
        {
            name: _diff_links(records, stored[name], spec, attr)
            for name, attr in link_attrs.items()
        }
    )

    def apply_changes(name: str) -> DataFrame:
        link_keys = spec.columns(name)
        action = col("action")
        deleted = changes[name].filter(action == "deleted").select(*link_keys)
        remaining = join_skewed(
            stored[name], deleted, link_keys, "left_anti", null_safe=True
        )
        return remaining.unionByName(
            changes[name].filter(action == "inserted").select(*link_keys)
        )

    store.publish(
        {name: apply_changes(name) for name in link_attrs}, base_version, spec
    )
    return changes


def _find_affected_groups(
    entities: DataFrame, tables: Tables, spec: StarSpec, delete_keys: Tables
) -> DataFrame:
    """Return the distinct ``_group`` values of entities that are deleted or have a deleted link."""
    key = spec.key.name
    affected_keys = [delete_keys[spec.entity]] if spec.entity in delete_keys else []
    for attr in spec.attributes:
        if attr.table in delete_keys:
            links = tables[spec.link_table(attr)]
            deleted_links = join_skewed(
                links, delete_keys[attr.table], [attr.code.name], "left_semi"
            )
            affected_keys.append(deleted_links.select(key))
    groups = join_skewed(
        entities.select(key, "_group"), union_all(affected_keys), [key], "left_semi"
    )
    return groups.select("_group").distinct()


def _find_new_codes(
    records: DataFrame, stored: DataFrame, spec: StarSpec, attribute: KeyedAttribute
) -> DataFrame:
    code_col = attribute.code.name
    raw = build_dimension(records, attribute).withColumn(
        "_uncut_length", length(code_col)
    )
    candidates = filter_valid_types(raw, spec.parents[attribute.table])
    deduped = dedup_first(
        candidates, [code_col], struct("snapshot_id", "ord", "_uncut_length")
    )
    return deduped.join(
        stored.select(code_col).distinct(), code_col, "left_anti"
    ).select(*spec.columns(attribute.table), col("snapshot_id").alias("added_in"))


def _diff_links(
    records: DataFrame, stored: DataFrame, spec: StarSpec, attribute: KeyedAttribute
) -> DataFrame:
    key = spec.key.name
    link_keys = spec.columns(spec.link_table(attribute))
    valid_records = records.filter(
        ~col("status").isin(statuses_dropping_attribute(spec, attribute))
    )
    existing_links = join_skewed(stored, valid_records.select(key), [key], "left_semi")
    return changed_keys(
        existing_links, build_bridge(valid_records, spec, attribute), link_keys
    )
