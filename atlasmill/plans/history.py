"""Track changes to countries across feed snapshots.

After deduplication, each country has at most one row per snapshot, so window partitions stay
small regardless of skew in the feed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    size,
    struct,
    transform,
    when,
)

from atlasmill.functions import json
from atlasmill.model import COUNTRIES
from atlasmill.operators.dedup import dedup_first, latest_first_sort_key
from atlasmill.operators.frames import labels_where
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.parsing import OK
from atlasmill.operators.records import load_records
from atlasmill.sources.scratch import materialize
from atlasmill.spec import StarSpec


def get_snapshot_entities(
    feed: DataFrame, spec: StarSpec, columns: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by snapshot and normalized key, keeping the first record.

    The result is partitioned by key, so windows over an entity's history need no further shuffle.
    """
    key = spec.key.name
    records = load_records(feed, spec, [key, *columns])
    return dedup_first(records.repartition(key), [key, "snapshot_id"])


def detect_snapshot_changes(feed: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return entities ``added``, ``removed`` or ``changed`` per snapshot, with changed columns."""
    window = _history_window(spec)
    changed_columns = labels_where(
        {name: _differs_from_previous(col(name), window) for name in spec.field_names}
    )
    compared = _with_adjacent_snapshots(feed, spec).withColumns(
        {
            "_differing": changed_columns,
            "_was_absent": ~_is_same_snapshot(
                lag("snapshot_id").over(window), "_previous"
            ),
            "_then_absent": ~_is_same_snapshot(
                lead("snapshot_id").over(window), "_next"
            ),
        }
    )

    def build_event(snapshot_col: str, change_type: str, columns: Column) -> Column:
        return struct(
            col(snapshot_col).alias("snapshot_id"),
            spec.key.name,
            lit(change_type).alias("change_type"),
            columns.cast("array<string>").alias("changed_columns"),
        )

    upsert_event = when(
        col("_was_absent"), build_event("snapshot_id", "added", array())
    ).when(
        size("_differing") > 0, build_event("snapshot_id", "changed", col("_differing"))
    )
    is_removed = col("_then_absent") & col("_next").isNotNull()
    delete_event = when(is_removed, build_event("_next", "removed", array()))
    return compared.select(inline(array_compact(array(upsert_event, delete_event))))


def build_entity_history(feed: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Build the SCD Type 2 history of each entity, with an exclusive ``valid_to`` snapshot.

    A version ends when a field changes or the entity is absent from a snapshot.
    """
    window = _history_window(spec)
    values = struct(*spec.field_names)
    was_present = _is_same_snapshot(lag("snapshot_id").over(window), "_previous")
    return (
        _with_adjacent_snapshots(feed, spec)
        .withColumn("_is_new", ~was_present | _differs_from_previous(values, window))
        .withColumn("version_no", count_if("_is_new").over(window).cast("int"))
        .groupBy(spec.key.name, "version_no")
        .agg(
            F.min("snapshot_id").alias("valid_from"),
            max_by("_next", "snapshot_id").alias("valid_to"),
            min_by(values, "snapshot_id").alias("_values"),
        )
        .select(spec.key.name, "version_no", "valid_from", "valid_to", "_values.*")
    )


def detect_link_changes(feed: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return links ``adopted`` or ``dropped`` between each entity's consecutive ``ok`` records."""
    window = _history_window(spec)
    codes_by_table = {
        spec.link_table(attr): col(attr.table)[attr.code.name]
        for attr in spec.attributes
    }
    code_arrays = [
        coalesce(codes, array()).alias(table) for table, codes in codes_by_table.items()
    ]
    with_previous = (
        get_snapshot_entities(feed, spec, code_arrays)
        .filter(col("status") == OK)
        .withColumn("_before", lag(struct("snapshot_id", *codes_by_table)).over(window))
    )
    differences = [
        struct(
            lit(table).alias("table_name"),
            lit(change_type).alias("change_type"),
            array_except(left_col, right_col).alias("_codes"),
        )
        for table in codes_by_table
        for change_type, left_col, right_col in (
            ("adopted", table, f"_before.{table}"),
            ("dropped", f"_before.{table}", table),
        )
    ]
    return with_previous.select("*", inline(array(*differences))).select(
        "table_name",
        spec.key.name,
        explode("_codes").alias("code"),
        "snapshot_id",
        col("_before.snapshot_id").alias("previous_snapshot_id"),
        "change_type",
    )


def compute_region_trend(feed: DataFrame) -> DataFrame:
    """Compute each region's country count and population per snapshot, with successive deltas."""
    total_population = F.sum(greatest("population", lit(0)))
    region_totals = (
        get_snapshot_entities(feed, COUNTRIES, ["region", "population"])
        .groupBy("snapshot_id", "region")
        .agg(count("*").alias("country_count"), total_population.alias("population"))
    )
    window = Window.partitionBy("region").orderBy("snapshot_id")
    return region_totals.withColumns(
        {
            "previous_snapshot_id": lag("snapshot_id").over(window),
            "country_change": col("country_count") - lag("country_count").over(window),
            "population_change": col("population") - lag("population").over(window),
        }
    )


def build_gini_series(feed: DataFrame) -> DataFrame:
    """Return the latest Gini per country and year, and its change from the prior reported year."""
    years = transform(
        json.object_entries(col("document"), "gini"),
        lambda entry: struct(
            entry["key"].alias("year"),
            json.typed_scalar(entry["value"], "double").alias("gini"),
        ),
    )
    observations = (
        load_records(feed, COUNTRIES, ["country_code", years.alias("years")])
        .select("snapshot_id", "ord", "country_code", inline("years"))
        .filter(col("year").rlike(r"\A[0-9]{4}\z") & col("gini").between(0, 100))
        .withColumn("gini_year", col("year").try_cast("int"))
    )
    window = Window.partitionBy("country_code").orderBy("gini_year")
    return dedup_first(
        observations, ["country_code", "gini_year"], latest_first_sort_key()
    ).select(
        "country_code",
        "gini_year",
        "gini",
        lag("gini_year").over(window).alias("previous_year"),
        (col("gini") - lag("gini").over(window)).alias("gini_change"),
        lead("gini_year").over(window).isNull().alias("is_latest"),
    )


def _with_adjacent_snapshots(feed: DataFrame, spec: StarSpec) -> DataFrame:
    """Return :func:`get_snapshot_entities` with the feed's previous and next snapshot IDs."""
    window = Window.orderBy("snapshot_id")
    adjacent_snapshots = materialize(
        feed.select("snapshot_id")
        .distinct()
        .withColumn("_previous", lag("snapshot_id").over(window))
        .withColumn("_next", lead("snapshot_id").over(window))
    )
    return join_skewed(
        get_snapshot_entities(feed, spec, spec.field_names),
        adjacent_snapshots,
        ["snapshot_id"],
    )


def _history_window(spec: StarSpec) -> WindowSpec:
    return Window.partitionBy(spec.key.name).orderBy("snapshot_id")


def _differs_from_previous(value: Column, window: WindowSpec) -> Column:
    return ~value.eqNullSafe(lag(value).over(window))


def _is_same_snapshot(snapshot_id: Column, other_col: str) -> Column:
    return coalesce(snapshot_id == col(other_col), lit(False))
