"""Timeliness and data freshness metrics for the 12-hour refresh schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    greatest,
    lag,
    lead,
    lit,
    unix_micros,
)

from atlasmill.operators.asof import as_of_join
from atlasmill.operators.joins import join_skewed
from atlasmill.plans.snapshots import gate_feed

REFRESH_INTERVAL_SECONDS = 12 * 60 * 60


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds, rounded down, independent of the session time zone."""
    micros = (unix_micros(end) - unix_micros(start)).cast("decimal(20,0)")
    return floor(micros / 1_000_000).cast("bigint")


def compute_snapshot_timeliness(schedule: DataFrame, feed: DataFrame) -> DataFrame:
    """Count preceding missed runs, records, redeliveries and late records per scheduled run.

    A record is late if it landed at or after the next run's start. Record payloads are never read.
    """
    window = Window.orderBy("snapshot_id")
    gap = seconds_between(lag("scheduled_at").over(window), "scheduled_at")
    runs = schedule.select(
        "snapshot_id",
        greatest(floor(gap / REFRESH_INTERVAL_SECONDS) - 1, lit(0)).alias(
            "missed_runs"
        ),
        lead("scheduled_at").over(window).alias("next_run_at"),
    )
    records = feed.groupBy("snapshot_id", "ord", "landed_at").count()
    count_exprs = {
        "record_count": count("*"),
        "redelivered_rows": F.sum(col("count") - 1),
        "late_records": count_if(col("landed_at") >= col("next_run_at")),
    }
    metrics = (
        join_skewed(records, runs, ["snapshot_id"], spread_by=["ord"])
        .groupBy("snapshot_id")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return (
        runs.drop("next_run_at")
        .join(metrics, "snapshot_id", "left")
        .fillna(0, list(count_exprs))
    )


def compute_request_freshness(
    requests: DataFrame, schedule: DataFrame, feed: DataFrame
) -> DataFrame:
    """Return the live snapshot at the time of each request, its age, and whether it was stale.

    A snapshot goes live at its scheduled time if it passes validation.
    """
    published = schedule.join(
        gate_feed(feed).filter("passed"), "snapshot_id", "left_semi"
    )
    distinct_requests = requests.select("request_id", "requested_at").distinct()
    age = seconds_between("scheduled_at", "requested_at")
    timeline = published.select("scheduled_at", "snapshot_id")
    return as_of_join(
        distinct_requests, "requested_at", timeline, "scheduled_at"
    ).select(
        "request_id",
        col("snapshot_id").alias("live_snapshot_id"),
        age.alias("age_seconds"),
        coalesce(age > REFRESH_INTERVAL_SECONDS, lit(True)).alias("stale"),
    )
