"""Incrementally maintain entity tables and rejects from a streaming feed.

Each job stores the first record per raw key, valid or not. A late-arriving record with a lower
``ord`` supersedes it, so the tables always match a batch load of all data received so far.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from atlasmill.model import COUNTRIES
from atlasmill.operators.dedup import dedup_first, latest_first_sort_key
from atlasmill.operators.frames import is_small
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.parsing import DUPLICATE, OK, is_loadable, parse_records
from atlasmill.operators.records import (
    RAW_KEY_COLUMNS,
    STATUS_COLUMNS,
    classify_records,
    first_records,
    filter_loadable,
    quarantine_records,
    value_columns,
)
from atlasmill.session import run_concurrently
from atlasmill.sources.scratch import materialize
from atlasmill.sources.store import Store, TableFiles, Version
from atlasmill.spec import StarSpec
from atlasmill.streaming import batches
from atlasmill.streaming.batches import (
    NUM_BUCKETS,
    MergeOnReadTable,
    bucket_label,
    keep_latest_by,
    with_version_stamp,
)

FIRST_RECORDS = MergeOnReadTable(
    "first_records", lambda df: dedup_first(df, RAW_KEY_COLUMNS)
)

# Once assigned, a status can only change to duplicate, so that status takes precedence.
REJECTS = MergeOnReadTable(
    "rejects", lambda df: dedup_first(df, ["ord"], col("status") != DUPLICATE)
)

# Staging table for the rows rejected by the latest batch. It is committed so that the store tracks
# its directory and can tell when it is no longer referenced.
BATCH_REJECTS_TABLE = "just_refused"

QUALITY = MergeOnReadTable("quality", keep_latest_by("snapshot_id", "bucket"))

# Records arrive roughly in source order, so their statuses are bucketed by ``ord`` range.
ORDS_PER_RANGE = 65_536


def start_refresh(
    feed: DataFrame,
    store: Store,
    spec: StarSpec = COUNTRIES,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the latest snapshot for :func:`current_snapshot`, without parsing older ones."""

    def apply_batch(batch_df: DataFrame, base: Version) -> dict[str, TableFiles]:
        stored_id = _get_stored_snapshot_id(store, base)
        latest_id = batch_df.agg(
            greatest(F.max("snapshot_id"), lit(stored_id))
        ).first()[0]
        parsed_df = parse_records(
            batch_df.filter(col("snapshot_id") == lit(latest_id)), spec
        )
        deduped_df = first_records(parsed_df, value_columns(spec))
        if latest_id != stored_id:
            return {FIRST_RECORDS.name: store.write(FIRST_RECORDS.name, deduped_df)}
        return {FIRST_RECORDS.name: FIRST_RECORDS.add(store, base, deduped_df)}

    return batches.start(feed, store, apply_batch, interval)


def current_snapshot(store: Store, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return the entity rows of the latest snapshot, each with its sorted dimension codes."""
    codes = {
        attr.code.name: col(attr.table)[attr.code.name] for attr in spec.attributes
    }
    return filter_loadable(FIRST_RECORDS.read(store)).select(
        "ord",
        "snapshot_id",
        *spec.columns(spec.entity),
        *(
            sort_array(coalesce(c, array())).alias(f"{name}s")
            for name, c in codes.items()
        ),
    )


def start_upsert(
    feed: DataFrame,
    store: Store,
    spec: StarSpec = COUNTRIES,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Upsert the last known state of every entity, for :func:`last_known_states`.

    Each batch recomputes only the entities it contains, reading only the ``buckets`` of their
    keys. A state can revert to an older snapshot, or be removed, if a late-arriving invalid record
    supersedes its source record.
    """
    batches.require_bucket_count(store, FIRST_RECORDS.name, buckets)
    key = spec.key.name
    states_table = _states_table(spec)
    # Each raw key maps to one entity key. Grouping by both lets all steps share one shuffle by key,
    # in which an entity's snapshots compress well because they are stored contiguously.
    deduplicate = partial(dedup_first, keys=[key, *RAW_KEY_COLUMNS])
    records_table = replace(
        FIRST_RECORDS,
        fold=deduplicate,
        label=lambda: bucket_label(buckets, key),
        order=(key,),
    )

    def compute_states(records: DataFrame) -> DataFrame:
        return _states(records_table.fold(records.repartition(key)), spec)

    def apply_batch(batch_df: DataFrame, base: Version) -> dict[str, TableFiles]:
        parsed_df = (
            parse_records(batch_df, spec)
            .withColumn(key, _conflict_key(key))
            .dropna(subset=key)
        )
        new_files = records_table.write(
            store, first_records(parsed_df, spec.columns(spec.entity))
        )
        all_files = records_table.add_written(store, base, new_files)
        candidates_df = store.read(all_files.partitions(new_files.labels))
        batch_keys = store.read(new_files).select(key)
        # Filter by a small key set before the shuffle. Apply a large one last to avoid a wide sort.
        if is_small(batch_keys):
            updates_df = compute_states(
                candidates_df.join(batch_keys, key, "left_semi")
            )
        else:
            updates_df = compute_states(candidates_df).join(
                batch_keys, key, "left_semi"
            )
        return {
            FIRST_RECORDS.name: all_files,
            states_table.name: states_table.add(
                store, base, with_version_stamp(updates_df, base)
            ),
        }

    return batches.start(feed, store, apply_batch, interval)


def last_known_states(store: Store, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return each entity's latest state, with its first snapshot ID and snapshot count."""
    return (
        _states_table(spec)
        .read(store)
        .filter(col("snapshot_count") > 0)
        .drop("written_in")
    )


def start_quarantine(
    feed: DataFrame,
    store: Store,
    spec: StarSpec = COUNTRIES,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain :data:`REJECTS` and the status counts for :func:`snapshot_quality`.

    A batch checks for duplicates only in the ``buckets`` of its raw keys, and recomputes counts
    only for the buckets in which it assigned or changed a status.
    """
    batches.require_bucket_count(store, FIRST_RECORDS.name, buckets)
    name_col = spec.fields[0].name
    ord_range = expr(f"ord div {ORDS_PER_RANGE}")
    # Sorting files by snapshot lets a batch skip the Parquet pages of unaffected snapshots.
    sort_cols = ("snapshot_id",)
    records_table = replace(
        FIRST_RECORDS,
        label=lambda: bucket_label(buckets, *RAW_KEY_COLUMNS),
        order=sort_cols,
    )
    status_table = MergeOnReadTable(
        "verdicts", REJECTS.fold, lambda: bucket_label(buckets, ord_range), sort_cols
    )

    def write_classified(classified_df: DataFrame) -> TableFiles:
        """Write first records to their buckets and rejects to a separate partition in one pass."""
        is_first = col("raw_key").isNotNull() & (col("status") != DUPLICATE)
        labels = array(
            when(is_first, records_table.label()),
            when(col("status") != OK, BATCH_REJECTS_TABLE),
        )
        partitioned_df = batches.partition_for_write(
            classified_df, explode(array_compact(labels)), *sort_cols
        )
        return store.write(records_table.name, partitioned_df)

    def apply_batch(batch_df: DataFrame, base: Version) -> dict[str, TableFiles]:
        parsed_df = materialize(
            parse_records(batch_df, spec).select(*STATUS_COLUMNS, name_col, "record")
        )
        existing_df, is_affected = None, col("snapshot_id").isNotNull()
        if records_table.name in base.tables:
            snapshot_buckets = batches.collect_distinct_labels(
                parsed_df, struct("snapshot_id", records_table.label())
            )
            is_affected = col("snapshot_id").isin(
                {snapshot for snapshot, _ in snapshot_buckets}
            )
            candidate_files = base.tables[records_table.name].partitions(
                bucket for _, bucket in snapshot_buckets
            )
            existing_df = store.read(candidate_files).filter(is_affected)
            batch_keys = parsed_df.select(*RAW_KEY_COLUMNS)
            # A small key set can prefilter existing records without a shuffle. A large one is
            # matched during classification instead.
            if is_small(batch_keys):
                existing_df = materialize(
                    join_skewed(existing_df, batch_keys, RAW_KEY_COLUMNS, "left_semi")
                )
        new_files = write_classified(classify_records(parsed_df, existing_df))
        classified_df = store.read(new_files)
        reject_files = new_files.partition(BATCH_REJECTS_TABLE)

        def append_records() -> dict[str, TableFiles]:
            first_record_files = new_files.without_partitions(
                [BATCH_REJECTS_TABLE]
            ).without_column("status")
            record_updates = {
                records_table.name: records_table.add_written(
                    store, base, first_record_files
                ),
                BATCH_REJECTS_TABLE: reject_files,
            }
            rejects_df = quarantine_records(store.read(reject_files), spec)
            return record_updates | batches.append_all(
                store, base, {REJECTS: rejects_df}
            )

        def update_status_counts() -> dict[str, TableFiles]:
            new_status_files = status_table.write(
                store, classified_df.select("ord", "snapshot_id", "status")
            )
            status_files = status_table.add_written(store, base, new_status_files)
            status_df = status_table.fold(
                store.read(status_files.partitions(new_status_files.labels)).filter(
                    is_affected
                )
            )
            counts = with_version_stamp(
                _aggregate_status_counts(
                    status_df.withColumn("bucket", status_table.label())
                ),
                base,
            )
            return {
                status_table.name: status_files,
                QUALITY.name: QUALITY.add(store, base, counts),
            }

        record_updates, count_updates = run_concurrently(
            store.spark, append_records, update_status_counts
        )
        return record_updates | count_updates

    return batches.start(feed, store, apply_batch, interval)


def snapshot_quality(store: Store) -> DataFrame:
    """Return the record count, first ``ord`` and share of records for each snapshot and status."""
    counts = (
        QUALITY.read(store)
        .select("snapshot_id", inline("statuses"))
        .groupBy("snapshot_id", "status")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.min("first_ord").alias("first_ord"),
        )
    )
    total = F.sum("record_count").over(Window.partitionBy("snapshot_id"))
    return counts.withColumn("share", col("record_count") / total)


def _get_stored_snapshot_id(store: Store, base: Version) -> int | None:
    """Return the snapshot ID shared by all stored records, or ``None`` if there are no records."""
    if FIRST_RECORDS.name not in base.tables:
        return None
    any_row = store.table(FIRST_RECORDS.name, base).select("snapshot_id").first()
    return any_row.snapshot_id if any_row else None


def _conflict_key(key: str) -> Column:
    """Return the entity key a record may conflict on. The invalid key ``4.0`` still matches ``4``."""
    return coalesce(key, col("raw_key").try_cast("bigint"))


def _states_table(spec: StarSpec) -> MergeOnReadTable:
    return MergeOnReadTable(f"{spec.entity}_states", keep_latest_by(spec.key.name))


def _states(deduped_df: DataFrame, spec: StarSpec) -> DataFrame:
    """Return the latest state per key. ``snapshot_count`` is 0 if no loadable record remains."""
    loadable = is_loadable("status_alone")
    state = struct("snapshot_id", "ord", *spec.field_names)
    loaded_snapshot_id = when(loadable, col("snapshot_id"))
    # A key may have several raw representations in a snapshot. Keep the first loadable record.
    per_snapshot = dedup_first(
        deduped_df, [spec.key.name, "snapshot_id"], struct(~loadable, "ord")
    )
    return (
        per_snapshot.groupBy(spec.key.name)
        .agg(
            min_by(state, when(loadable, latest_first_sort_key())).alias("_state"),
            F.min(loaded_snapshot_id).alias("first_snapshot_id"),
            count(loaded_snapshot_id).alias("snapshot_count"),
        )
        .select(spec.key.name, "_state.*", "first_snapshot_id", "snapshot_count")
    )


def _aggregate_status_counts(status_df: DataFrame) -> DataFrame:
    """Aggregate status counts into one row per snapshot and bucket, to replace the previous row."""
    return (
        status_df.groupBy("snapshot_id", "bucket", "status")
        .agg(count("*").alias("record_count"), F.min("ord").alias("first_ord"))
        .groupBy("snapshot_id", "bucket")
        .agg(
            collect_list(struct("status", "record_count", "first_ord")).alias(
                "statuses"
            )
        )
    )
