"""Feed quality reports: rejected records, skipped entries, schema drift and conflicting names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    flatten,
    inline,
    lit,
    min_by,
    struct,
    transform,
    when,
)

from atlasmill.functions import json
from atlasmill.model import COUNTRIES
from atlasmill.operators.frames import union_tables, union_all
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.normalize import explode_entries
from atlasmill.operators.parsing import (
    OK,
    statuses_dropping_attribute,
    parse_records,
    with_document,
)
from atlasmill.operators.records import (
    STATUS_COLUMNS,
    classify_records,
    load_records,
    quarantine_records,
)
from atlasmill.sources.scratch import materialize, with_size_stats
from atlasmill.sources.store import Store
from atlasmill.spec import KeyedAttribute, StarSpec


def compute_record_status(
    feed: DataFrame, store: Store, spec: StarSpec = COUNTRIES
) -> DataFrame:
    """Return the status of every record and publish non-``ok`` records as ``rejects``.

    Only the validation results are materialized. The raw text of rejects is joined from the feed.
    """
    parsed = materialize(
        parse_records(feed, spec).select(*STATUS_COLUMNS, spec.fields[0].name)
    )
    classified = materialize(
        classify_records(parsed).drop("raw_key", "status_alone").distinct()
    )
    rejected = with_size_stats(classified.filter(col("status") != OK))
    rejected_with_text = join_skewed(feed.select("ord", "record"), rejected, ["ord"])
    store.publish({"rejects": quarantine_records(rejected_with_text, spec)})
    return classified.select("ord", "snapshot_id", "status")


def find_skipped_entries(feed: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Find entries of loaded records that produce no link, with the ``reason`` and JSON type."""
    skipped = flatten(
        array_compact(
            array(*(_describe_skipped_entries(spec, a) for a in spec.attributes))
        )
    )
    records = load_records(feed, spec, [spec.key.name, skipped.alias("skipped")])
    return records.select(
        "ord", "snapshot_id", spec.key.name, inline("skipped")
    ).select(
        "ord", "field_name", "code", "snapshot_id", spec.key.name, "reason", "json_type"
    )


def profile_field_types(feed: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Count each top-level field's JSON types per snapshot and flag their first appearance.

    Records are first grouped by schema, the list of their fields and types. Most records share one
    of a few schemas, so only those need to be exploded.
    """
    record_schema = transform(
        json.object_entries(col("document"), ""),
        lambda entry: struct(
            entry["key"].alias("field_name"),
            json.json_type(entry["value"]).alias("json_type"),
        ),
    )
    schema_counts = materialize(
        with_document(feed)
        .filter(col("document").isNotNull())
        .select("ord", "snapshot_id", record_schema.alias("shape"))
        .distinct()
        .groupBy("snapshot_id", "shape")
        .count()
    )
    totals = schema_counts.groupBy("snapshot_id").agg(F.sum("count").alias("total"))
    type_counts = (
        schema_counts.select("snapshot_id", "count", inline("shape"))
        .groupBy("snapshot_id", "field_name", "json_type")
        .agg(F.sum("count").alias("record_count"))
    )
    requested_fields = [
        field.path.split(".")[0] for field in (spec.key, *spec.fields, *spec.attributes)
    ]
    first_seen = F.min("snapshot_id").over(
        Window.partitionBy("field_name", "json_type")
    )
    return join_skewed(
        type_counts, totals, ["snapshot_id"], spread_by=["field_name"]
    ).select(
        *type_counts.columns,
        (col("record_count") / col("total")).alias("share"),
        col("field_name").isin(requested_fields).alias("requested"),
        (col("snapshot_id") == first_seen).alias("is_new"),
    )


def find_dimension_conflicts(feed: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """For codes with conflicting names, count each name's links and snapshots where it came first."""
    records = materialize(
        load_records(feed, spec, [attr.table for attr in spec.attributes])
    )
    entries = union_tables(
        {attr.table: _named_entries(records, attr) for attr in spec.attributes}
    )
    key_columns = ["table_name", "code"]
    link_counts = materialize(
        entries.groupBy(*key_columns, "name", "snapshot_id").agg(
            count("*").alias("links"), F.min("ord").alias("ord")
        )
    )
    selected_names = link_counts.groupBy(*key_columns, "snapshot_id").agg(
        min_by("name", "ord").alias("name"), lit(True).alias("won")
    )
    name_stats = (
        union_all([link_counts, selected_names])
        .groupBy(*key_columns, "name")
        .agg(
            F.sum("links").alias("link_count"), count("won").alias("winning_snapshots")
        )
    )
    # Wrap the name in a struct so that min and max do not ignore nulls.
    has_conflict = F.min(struct("name")) != F.max(struct("name"))
    conflicts = (
        link_counts.groupBy(*key_columns)
        .agg(has_conflict.alias("differ"))
        .filter("differ")
        .select(*key_columns)
    )
    return join_skewed(
        name_stats, conflicts, key_columns, "left_semi", spread_by=["name"]
    )


def _describe_skipped_entries(spec: StarSpec, attribute: KeyedAttribute) -> Column:
    status = col("status_alone")
    is_dropped = status.isin(statuses_dropping_attribute(spec, attribute))

    def is_skipped(entry: Column) -> Column:
        if attribute.holds_objects:
            return is_dropped | ~json.is_object(entry["value"])
        return is_dropped | ~json.matches_type(
            entry["value"], attribute.members[0].raw_type
        )

    def describe_entry(entry: Column) -> Column:
        reason = when(is_dropped, concat(lit("after_"), status)).otherwise("wrong_type")
        return struct(
            lit(attribute.path).alias("field_name"),
            entry["key"].alias("code"),
            reason.alias("reason"),
            json.json_type(entry["value"]).alias("json_type"),
        )

    entries = json.object_entries(col("document"), attribute.path)
    return transform(F.filter(entries, is_skipped), describe_entry)


def _named_entries(records: DataFrame, attribute: KeyedAttribute) -> DataFrame:
    return explode_entries(records, attribute).select(
        "snapshot_id",
        "ord",
        col(attribute.code.name).alias("code"),
        col(attribute.name_column).cast("string").alias("name"),
    )
