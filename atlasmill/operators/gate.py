"""Validate snapshots before publishing, directly from their loaded records.

The counts match those of :func:`~atlasmill.operators.integrity.count_violations` on the typed
tables, but need only one shuffle per parent table and no bridge tables. By construction:

* Codes are unique within a record, so duplicate links only come from duplicate entity keys.
* Every link is built from a record that also yields an entity row, so its entity always exists.
* Every code yields a dimension row, so a link is orphaned only if that row's key was truncated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    min_by,
    posexplode,
    when,
)

from atlasmill.functions.coercion import coerce
from atlasmill.operators.column_types import type_error_count, with_types
from atlasmill.operators.frames import sum_or_zero, union_all
from atlasmill.operators.integrity import breaks
from atlasmill.operators.normalize import explode_entries
from atlasmill.spec import Field, KeyedAttribute, StarSpec

CONSTRAINT_ERRORS = ("key_errors", "link_errors", "range_errors")


def validate_snapshots(
    records: DataFrame, spec: StarSpec, snapshots: DataFrame
) -> DataFrame:
    """Return error counts and a ``passed`` flag for each ``snapshot_id`` in ``snapshots``.

    Constraint violations are counted on the rounded and truncated values, and are reported only
    if there are no type errors. A snapshot with no entity rows also fails. ``records`` should be
    materialized.
    """
    zero_counts = {name: lit(0) for name in CONSTRAINT_ERRORS}
    counts = [
        snapshots.select("snapshot_id").withColumns(zero_counts),
        _count_value_errors(records, spec),
        _count_key_errors(records, spec),
        *(_count_dimension_errors(records, spec, attr) for attr in spec.attributes),
    ]
    entity_rows = sum_or_zero("entity_rows")
    type_errors = sum_or_zero("type_errors")
    has_no_errors = (
        sum(sum_or_zero(name) for name in ("type_errors", *CONSTRAINT_ERRORS)) == 0
    )
    return (
        union_all(counts)
        .groupBy("snapshot_id")
        .agg(
            entity_rows.alias("entity_rows"),
            type_errors.alias("type_errors"),
            *(
                when(type_errors == 0, sum_or_zero(n)).alias(n)
                for n in CONSTRAINT_ERRORS
            ),
            ((entity_rows > 0) & has_no_errors).alias("passed"),
        )
    )


def validation_columns(spec: StarSpec) -> list[str]:
    """Return the record columns required for validation."""
    return [
        *(field.name for field in _validation_fields(spec)),
        *(attr.table for attr in spec.attributes),
    ]


def _validation_fields(spec: StarSpec) -> list[Field]:
    """Return the entity key and fields, excluding unbounded text fields not used by any rule."""
    rule_columns = {rule.column for rule in spec.rules}
    return [
        f
        for f in spec.parents[spec.entity]
        if f.type != "text" or f.name in rule_columns
    ]


def _count_value_errors(records: DataFrame, spec: StarSpec) -> DataFrame:
    fields = _validation_fields(spec)
    typed = with_types(
        records.withColumn("type_errors", type_error_count(fields)), fields
    )
    violations = (breaks(rule).eqNullSafe(True).cast("int") for rule in spec.rules)
    counts = {"entity_rows": lit(1), "range_errors": sum(violations, lit(0))}
    return typed.withColumns(counts).select("snapshot_id", "type_errors", *counts)


def _count_key_errors(records: DataFrame, spec: StarSpec) -> DataFrame:
    """Count the entity and bridge rows that have a duplicate primary key.

    An entity key has at most 19 raw representations, which bounds the window partition size.
    """
    entity_keys = [spec.key.name, "snapshot_id"]
    link_codes = (col(attr.table)[attr.code.name] for attr in spec.attributes)
    # Treat the entity table as a bridge table in which every record has one constant code.
    codes_per_table = array(lit([""]), *link_codes)
    return (
        records.select(*entity_keys, codes_per_table.alias("_tables"))
        .withColumn("_records", count("*").over(Window.partitionBy(*entity_keys)))
        .filter("_records > 1")
        .select(*entity_keys, posexplode("_tables").alias("_table", "_codes"))
        .withColumn("_code", explode("_codes"))
        .groupBy(*entity_keys, "_table", "_code")
        .agg(count("*").alias("key_errors"))
        .filter("key_errors > 1")
    )


def _count_dimension_errors(
    records: DataFrame, spec: StarSpec, attribute: KeyedAttribute
) -> DataFrame:
    code = attribute.code
    type_errors = type_error_count(spec.parents[attribute.table])
    row_count = count("*")
    return (
        explode_entries(records, attribute)
        .groupBy("snapshot_id", code.name)
        .agg(min_by(type_errors, "ord").alias("type_errors"), row_count.alias("_links"))
        .groupBy("snapshot_id", coerce(code).alias("_cut_code"))
        .agg(
            F.sum("type_errors").alias("type_errors"),
            when(row_count > 1, row_count).alias("key_errors"),
            F.sum(when(col(code.name) != coerce(code), col("_links"))).alias(
                "link_errors"
            ),
        )
    )
