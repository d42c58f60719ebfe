"""Utilities for committing each micro-batch to a store as a new version.

On restart, Spark replays the batch that was in progress. Every job in this package is therefore
idempotent: applying a batch twice has the same effect as applying it once.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat, concat_ws, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from atlasmill.operators.dedup import dedup_first, descending_sort_key
from atlasmill.operators.frames import estimated_bytes
from atlasmill.session import run_concurrently
from atlasmill.sources.scratch import scratch_scope
from atlasmill.sources.store import PARTITION_COLUMN, Store, TableFiles, Version
from atlasmill.spec import StarSpec

# Once a table has more parts than this, its smaller parts are compacted into one.
MAX_PARTS = 16

# Default number of hash buckets for a job's keys. A batch reads only the buckets it touches, so
# use far more buckets than there are keys per batch. The count is fixed by a job's first run.
NUM_BUCKETS = 16

ApplyBatch = Callable[[DataFrame, Version], Mapping[str, TableFiles]]


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that batches only append to, so the cost per batch does not grow with table size.

    ``fold`` merges the appended rows into the current state at read time. Its result must not
    depend on how the rows were batched or on whether some were already merged. If ``label`` is set,
    the table is partitioned by it and each file is sorted by the ``order`` columns.
    """

    name: str
    fold: Callable[[DataFrame], DataFrame]
    label: Callable[[], Column] | None = None
    order: tuple[str, ...] = ()

    def write(self, store: Store, df: DataFrame) -> TableFiles:
        if self.label:
            df = partition_for_write(df, self.label(), *self.order)
        return store.write(self.name, df)

    def add(self, store: Store, base: Version, df: DataFrame) -> TableFiles:
        """Append ``df`` to the table as of ``base`` and return the files to commit."""
        return self.add_written(store, base, self.write(store, df))

    def add_written(self, store: Store, base: Version, part: TableFiles) -> TableFiles:
        """Like :meth:`add`, for rows already written to the store."""
        parts = base.tables[self.name] + part if self.name in base.tables else part
        if len(parts.parts()) <= MAX_PARTS:
            return parts
        small, large = _select_parts_to_compact(store, parts.parts().values())
        compacted = self.write(
            store, self.fold(store.read(reduce(operator.add, small)))
        )
        return reduce(operator.add, [*large, compacted])

    def read(self, store: Store, version: Version | None = None) -> DataFrame:
        return self.fold(store.table(self.name, version))


def append_all(
    store: Store, base: Version, dfs_by_table: Mapping[MergeOnReadTable, DataFrame]
) -> dict[str, TableFiles]:
    """Run :meth:`MergeOnReadTable.add` on the tables concurrently and return files by table name."""
    jobs = (partial(table.add, store, base, df) for table, df in dfs_by_table.items())
    names = (table.name for table in dfs_by_table)
    return dict(zip(names, run_concurrently(store.spark, *jobs), strict=True))


def bucket_label(count: int, *keys: Column | str) -> Column:
    """Build a partition label such as ``3of16``.

    Keys are hashed as strings, so equal int and bigint values map to the same bucket.
    """
    bucket_id = pmod(xxhash64(concat_ws(" ", *keys)), count)
    return concat(bucket_id.cast("string"), lit(f"of{count}"))


def is_bucketed(files: TableFiles, count: int) -> bool:
    return files.has_labels_like(rf"\d+of{count}")


def require_bucket_count(store: Store, table: str, count: int) -> None:
    """Raise if a job resumes with a different bucket count, which would break key lookups."""
    files = store.live().tables.get(table)
    if files and not is_bucketed(files, count):
        raise ValueError(f"{table} in {store.root} was not written in {count} buckets")


def collect_distinct_labels(df: DataFrame, label: Column) -> list:
    """Collect the distinct values of ``label`` to the driver. Its cardinality must be low."""
    return [row[0] for row in df.select(label).distinct().collect()]


def partition_for_write(df: DataFrame, label: Column, *order: str) -> DataFrame:
    """Rebalance by ``label`` so that :meth:`Store.write` produces few files per partition.

    Large partitions are split across tasks. The write already sorts by label, so sorting each file
    by ``order`` needs no additional sort.
    """
    rebalanced = df.withColumn(PARTITION_COLUMN, label).hint(
        "rebalance", PARTITION_COLUMN
    )
    return (
        rebalanced.sortWithinPartitions(PARTITION_COLUMN, *order)
        if order
        else rebalanced
    )


def outside_version(base: Version) -> int:
    """Return the latest version up to ``base`` that was published outside the stream."""
    return base.notes.get("outside_version", base.number)


def with_version_stamp(df: DataFrame, base: Version) -> DataFrame:
    """Add the next version number as ``written_in``, for upserts with :func:`keep_latest_by`."""
    return df.withColumn("written_in", lit(base.number + 1).cast("bigint"))


def keep_latest_by(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps the latest row per key, by :func:`with_version_stamp`."""
    return lambda df: dedup_first(df, keys, descending_sort_key("written_in"))


def start(
    stream: DataFrame,
    store: Store,
    apply_batch: ApplyBatch,
    interval: str | None = None,
    star: StarSpec | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that commits the tables returned by ``apply_batch``.

    With a trigger ``interval`` such as ``"1 minute"`` the query runs indefinitely; otherwise it
    stops after processing the available data. The checkpoint is kept in the store, which must not
    be shared with another stream.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        base = store.live()
        with scratch_scope(store.spark):
            metadata = {"batch_id": batch_id, "outside_version": outside_version(base)}
            store.commit(base, apply_batch(batch_df, base), star, **metadata)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root}/progress")
        .trigger(**trigger)
        .start()
    )


def _select_parts_to_compact(
    store: Store, parts: Iterable[TableFiles]
) -> tuple[list, list]:
    """Return the parts to compact and the parts to skip.

    Each skipped part is larger than all smaller parts combined. This limits write amplification: a
    row is only rewritten along with at least as much other data, not on every compaction.
    """
    sized_parts = [(estimated_bytes(store.read(part)), part) for part in parts]
    sizes, sorted_parts = zip(
        *sorted(sized_parts, key=operator.itemgetter(0)), strict=True
    )
    count = len(sizes)
    while count > 2 and sizes[count - 1] > sum(sizes[: count - 1]):
        count -= 1
    return list(sorted_parts[:count]), list(sorted_parts[count:])
