"""Apply a stream of delete requests to a published star schema and audit the deleted rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from atlasmill.model import COUNTRIES
from atlasmill.operators.cascade import cascade_delete, cascaded_rows
from atlasmill.operators.frames import Tables, union_all
from atlasmill.operators.joins import join_skewed
from atlasmill.plans.audit import union_star_tables
from atlasmill.plans.deletions import (
    audit_key_columns,
    filter_keys_for_parent,
    get_requested_keys,
    get_parent_keys,
)
from atlasmill.sources.scratch import materialize
from atlasmill.sources.store import PARTITION_COLUMN, Store, TableFiles, Version
from atlasmill.spec import StarSpec
from atlasmill.streaming import batches
from atlasmill.streaming.batches import (
    NUM_BUCKETS,
    MergeOnReadTable,
    bucket_label,
    collect_distinct_labels,
)

# Every key requested for deletion, whether or not it existed.
REQUESTS = MergeOnReadTable("handled_requests", lambda df: df)

# Deleted row counts per parent key. A link row is counted under both of its foreign keys.
REMOVALS = MergeOnReadTable("removed_rows", lambda df: df)


def start_deletes(
    requests: DataFrame,
    store: Store,
    spec: StarSpec = COUNTRIES,
    interval: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Delete the requested parent rows and their links, committing one version per batch.

    Each request is applied once, to the tables live at that time, so refreshes may run between
    batches. The first delete from a table partitions it into ``buckets`` by entity key. Later
    batches read only the buckets of the requested entities, unless they delete a dimension row,
    and rewrite only the buckets that contain deleted rows.
    """
    batches.require_bucket_count(store, REQUESTS.name, buckets)
    request_log = replace(REQUESTS, label=lambda: bucket_label(buckets, "delete_id"))

    def apply_batch(batch_df: DataFrame, base: Version) -> dict[str, TableFiles]:
        requested_keys = get_requested_keys(batch_df, spec).distinct()
        if request_log.name in base.tables:
            log_files = base.tables[request_log.name].partitions(
                collect_distinct_labels(batch_df, request_log.label())
            )
            requested_keys = requested_keys.join(
                store.read(log_files).select("delete_id"), "delete_id", "left_anti"
            )
        new_files = request_log.write(store, requested_keys)
        changed_tables = _DeleteBatch(store, base, spec, buckets).apply(
            store.read(new_files)
        )
        return {
            **changed_tables,
            request_log.name: request_log.add_written(store, base, new_files),
        }

    return batches.start(requests, store, apply_batch, interval, spec)


def delete_audit(store: Store, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return each deleted key's request count, first request and row counts at first deletion."""
    key_cols = audit_key_columns(spec)
    count_cols = ["parent_rows", "link_rows"]
    delete_counts = (
        REMOVALS.read(store)
        .groupBy(*key_cols, "outside_version")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .filter(col("parent_rows") > 0)
    )
    request_order = when(
        col("delete_id").isNotNull(), struct("requested_at", "delete_id")
    )
    return (
        union_all([REQUESTS.read(store), delete_counts])
        .groupBy(*key_cols)
        .agg(
            count("delete_id").alias("request_count"),
            min_by("delete_id", request_order).alias("first_delete_id"),
            *(min_by(name, "outside_version").alias(name) for name in count_cols),
        )
        .dropna(subset="parent_rows")
    )


class _DeleteBatch:
    """Applies one batch of delete requests to a base version."""

    def __init__(
        self, store: Store, base: Version, spec: StarSpec, buckets: int
    ) -> None:
        self._store = store
        self._base = base
        self._spec = spec
        self._bucket = bucket_label(buckets, spec.key.name)
        self._large = [
            name for name in spec.tables if spec.key.name in spec.columns(name)
        ]
        self._split = [
            n for n in self._large if batches.is_bucketed(base.tables[n], buckets)
        ]

    def apply(self, requested_keys: DataFrame) -> dict[str, TableFiles]:
        """Delete the requested keys and return the files to commit for each changed table."""
        spec = self._spec
        key_cols = audit_key_columns(self._spec)
        candidates = self._within(
            collect_distinct_labels(
                filter_keys_for_parent(requested_keys, spec, spec.entity), self._bucket
            )
        )
        existing_keys = get_parent_keys(candidates, spec).distinct()
        matched_keys = materialize(
            join_skewed(
                existing_keys,
                requested_keys.select(key_cols),
                key_cols,
                "left_semi",
                null_safe=True,
            )
        )
        delete_keys = {
            p: filter_keys_for_parent(matched_keys, spec, p)
            for p in collect_distinct_labels(matched_keys, col("table_name"))
        }
        for attr in spec.attributes:
            if attr.table in delete_keys:
                candidates[spec.link_table(attr)] = self._store.table(
                    spec.link_table(attr), self._base
                )

        keys_by_table = {
            name: df.select(spec.primary_keys[name]) for name, df in candidates.items()
        }
        deleted_df = materialize(
            union_star_tables(cascaded_rows(keys_by_table, spec, delete_keys), spec)
        )
        buckets = dict(
            deleted_df.groupBy("table_name").agg(collect_set(self._bucket)).collect()
        )
        audit_files = REMOVALS.add(self._store, self._base, self._counts(deleted_df))
        return {**self._rewrite(buckets, delete_keys), REMOVALS.name: audit_files}

    def _read(self, name: str, labels: list[str]) -> DataFrame:
        files = self._base.tables[name]
        return self._store.read(
            files.partitions(labels) if name in self._split else files
        )

    def _within(self, labels: list[str]) -> dict[str, DataFrame]:
        return {name: self._read(name, labels) for name in self._spec.tables}

    def _rewrite(
        self, buckets: dict[str, list[str]], delete_keys: Tables
    ) -> dict[str, TableFiles]:
        affected = {
            name: self._read(name, buckets.get(name, [])) for name in self._spec.tables
        }
        remaining = cascade_delete(affected, self._spec, delete_keys)
        written = self._store.write_all(
            {n: self._laid_out(n, remaining[n]) for n in buckets}
        )
        for name in written.keys() & self._split:
            written[name] += self._base.tables[name].without_partitions(buckets[name])
        return written

    def _laid_out(self, name: str, df: DataFrame) -> DataFrame:
        """Bucket entity and link tables, keeping entities sorted per bucket for data skipping."""
        if name not in self._large:
            return df
        sort_cols = [
            c for c in (self._spec.cluster_by, self._spec.order_by) if c in df.columns
        ]
        return batches.partition_for_write(df, self._bucket).sortWithinPartitions(
            PARTITION_COLUMN, *sort_cols
        )

    def _counts(self, deleted_df: DataFrame) -> DataFrame:
        spec = self._spec

        def select_deleted_keys(parent: str) -> DataFrame:
            tables = [
                parent,
                *(fk.table for fk in spec.foreign_keys if fk.parent == parent),
            ]
            is_link = (col("table_name") != parent).alias("is_link")
            related_df = deleted_df.filter(col("table_name").isin(tables))
            return related_df.select(
                spec.key.name if parent == spec.entity else "code", is_link
            )

        return (
            union_star_tables(
                {parent: select_deleted_keys(parent) for parent in spec.parents}, spec
            )
            .groupBy(*audit_key_columns(spec))
            .agg(
                count_if(~col("is_link")).alias("parent_rows"),
                count_if("is_link").alias("link_rows"),
                lit(batches.outside_version(self._base))
                .cast("bigint")
                .alias("outside_version"),
            )
        )
