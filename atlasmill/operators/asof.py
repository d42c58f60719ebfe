"""As-of join that matches each event to the timeline row in effect at its timestamp."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    col,
    collect_list,
    floor,
    struct,
    unix_seconds,
)

from atlasmill.operators.frames import union_all
from atlasmill.operators.joins import join_skewed
from atlasmill.sources.scratch import materialize

_DAY_SECONDS = 86_400


def as_of_join(
    events: DataFrame, time_col: str, timeline: DataFrame, start_col: str
) -> DataFrame:
    """Join each event to the latest ``timeline`` row with ``start_col <= time_col``.

    Ties go to the row with the greatest values in the other columns, and unmatched events get
    nulls. ``timeline`` must grow only with calendar time, like a schedule. It is bucketed into one
    row per day, holding the entry in effect at the start of the day and those starting during it,
    so events need a single equi-join and are never sorted.
    """
    value_cols = [name for name in timeline.columns if name != start_col]
    entries_df = timeline.select(
        _day(start_col).alias("_day"), struct(start_col, *value_cols).alias("_entry")
    )
    prior_days_window = Window.orderBy("_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_entry = F.max(array_max("_entries")).over(prior_days_window)
    daily_df = materialize(
        union_all([entries_df, events.select(_day(time_col).alias("_day")).distinct()])
        .groupBy("_day")
        .agg(collect_list("_entry").alias("_entries"))
        .select("_day", array_append("_entries", prior_entry).alias("_entries"))
    )
    effective_entry = array_max(
        F.filter("_entries", lambda entry: entry[start_col] <= col(time_col))
    )
    joined_df = join_skewed(
        events.withColumn("_day", _day(time_col)), daily_df, ["_day"], "left"
    )
    return joined_df.withColumn("_entry", effective_entry).select(
        *events.columns, "_entry.*"
    )


def _day(time_col: str) -> Column:
    return floor(unix_seconds(time_col) / _DAY_SECONDS)
