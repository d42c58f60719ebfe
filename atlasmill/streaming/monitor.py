"""Monitor hourly landing volume and overdue records for each snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    octet_length,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from atlasmill.operators.joins import join_skewed
from atlasmill.plans.schedule import REFRESH_INTERVAL_SECONDS, seconds_between
from atlasmill.sources.scratch import materialize
from atlasmill.sources.store import Store, TableFiles, Version
from atlasmill.streaming import batches
from atlasmill.streaming.batches import MergeOnReadTable

_HOUR_SECONDS = 60 * 60
_METRIC_COLUMNS = ("record_count", "record_bytes", "overdue_count")


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", "snapshot_id").agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


# ``hour`` is the number of hours since the Unix epoch. Landed records are partitioned by UTC day.
LANDED_RECORDS = MergeOnReadTable(
    "landed_records", lambda rows: rows, lambda: floor(col("hour") / 24)
)
TOTALS = MergeOnReadTable("landing_totals", _totals)


def start_monitor(
    feed: DataFrame, schedule: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Count records per UTC hour and snapshot, for :func:`read_hourly_landing_metrics`.

    Late data is never dropped, and Spark keeps no streaming state. A redelivered record retains its
    original timestamp, so deduplication only reads stored records for the hours in the batch.
    """
    hour = floor(unix_seconds("landed_at") / _HOUR_SECONDS).alias("hour")
    record_bytes = coalesce(octet_length("record"), lit(0)).alias("record_bytes")
    is_overdue = (
        seconds_between("scheduled_at", "landed_at") >= REFRESH_INTERVAL_SECONDS
    )
    count_cols = {
        "record_count": lit(1),
        "overdue_count": when(is_overdue, 1).otherwise(0),
    }

    def apply_batch(rows: DataFrame, base: Version) -> dict[str, TableFiles]:
        new_df = materialize(rows.distinct())
        if LANDED_RECORDS.name in base.tables:
            hours = batches.collect_distinct_labels(new_df, col("hour"))
            day_partitions = base.tables[LANDED_RECORDS.name].partitions(
                h // 24 for h in hours
            )
            existing_df = store.read(day_partitions).filter(col("hour").isin(hours))
            new_df = materialize(new_df.join(existing_df, "ord", "left_anti"))
        scheduled_df = join_skewed(
            new_df, schedule, ["snapshot_id"], "left", spread_by=["ord"]
        )
        dfs_by_table = {
            LANDED_RECORDS: new_df.select("hour", "ord"),
            TOTALS: _totals(scheduled_df.withColumns(count_cols)),
        }
        return batches.append_all(store, base, dfs_by_table)

    records = feed.select("ord", "snapshot_id", "landed_at", hour, record_bytes)
    return batches.start(records, store, apply_batch, interval)


def read_hourly_landing_metrics(store: Store) -> DataFrame:
    """Return record, byte and overdue counts per hour and snapshot."""
    hour_start = timestamp_seconds(col("hour") * _HOUR_SECONDS).alias("hour_start")
    return TOTALS.read(store).select(hour_start, "snapshot_id", *_METRIC_COLUMNS)
