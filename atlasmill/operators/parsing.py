"""Parse JSON records into typed columns and validate each record independently.

A feed has the columns ``snapshot_id``, ``ord`` and ``record``. ``ord`` identifies a record and
orders it within its snapshot; it may be of any sortable type.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, exists, lit, struct, transform, when

from atlasmill.functions import json
from atlasmill.functions.coercion import parse_int_key
from atlasmill.operators.frames import any_of, evaluate_once, repartition_small_input
from atlasmill.spec import FIRST_ELEMENT, FIRST_VALUE, Field, KeyedAttribute, StarSpec

OK = "ok"
DUPLICATE = "duplicate"
INVALID_KEY = "invalid_key"
MALFORMED = "malformed"

_PASSTHROUGH_COLUMNS = ("snapshot_id", "ord", "record", "document")


def invalid_attribute_status(attribute: KeyedAttribute) -> str:
    """Return the status of a record loaded without this keyed attribute and all later ones."""
    return f"bad_{attribute.table}"


def statuses_dropping_attribute(spec: StarSpec, attribute: KeyedAttribute) -> list[str]:
    """Return the statuses for which this keyed attribute is dropped from a loaded record."""
    return [
        invalid_attribute_status(attr)
        for attr in spec.attributes[: spec.attributes.index(attribute) + 1]
    ]


def is_loadable(status_column: str) -> Column:
    """Check whether a record's status allows it to be loaded into the entity table."""
    return ~col(status_column).isin(DUPLICATE, INVALID_KEY, MALFORMED)


def with_document(feed: DataFrame) -> DataFrame:
    """Add ``document``: the parsed record, or null if it is not a well-formed JSON object."""
    record = col("record")
    parsed = repartition_small_input(feed).withColumn(
        "document", json.parse_with_sentinel(record)
    )
    return evaluate_once(
        parsed, "document", json.extract_document(col("document"), record)
    )


def project_fields(feed: DataFrame, spec: StarSpec) -> DataFrame:
    """Extract the declared fields from each record. Values of the wrong type become null.

    ``raw_key`` is the key before coercion, so ``"4"``, ``"004"`` and ``4`` differ; it is null if the
    record is not a well-formed object. ``misshapen`` flags a container of the wrong type along a
    field's path. ``first_broken`` is the status for the first keyed attribute that is not an
    object. No higher-order functions are used, so Spark can apply whole-stage code generation.
    """
    return (
        with_document(feed)
        .select(*_extraction_columns(spec))
        .select(*_conversion_columns(spec))
    )


def parse_records(feed: DataFrame, spec: StarSpec) -> DataFrame:
    """Parse each feed row into one row of values in their raw types. Invalid records never raise.

    ``status_alone`` is the record's status before deduplication within its snapshot. Each keyed
    attribute is an array of dimension rows.
    """
    return project_fields(feed, spec).select(*_status_and_value_columns(spec))


def entry_type(attribute: KeyedAttribute) -> str:
    """Return the Spark type for reading an entry's value. Mismatched values are read as null."""
    if not attribute.holds_objects:
        return _extraction_type(attribute.members[0])
    fields_ddl = ",".join(
        f"`{member.path}`:{_extraction_type(member)}" for member in attribute.members
    )
    return f"struct<{fields_ddl}>"


def entry_rows(entries: Column, attribute: KeyedAttribute) -> Column:
    """Convert entries read with :func:`entry_type` to an array of dimension rows."""

    def to_dimension_row(entry: Column) -> Column:
        members = (
            _extract_member(entry, member).alias(member.name)
            for member in attribute.members
        )
        return struct(entry["key"].alias(attribute.code.name), *members)

    return transform(json.filter_typed_entries(entries), to_dimension_row)


@cache
def _extraction_columns(spec: StarSpec) -> list[Column | str]:
    document = col("document")
    error_statuses = (
        when(_is_non_object(attr.path), invalid_attribute_status(attr))
        for attr in spec.attributes
    )
    return [
        *_PASSTHROUGH_COLUMNS,
        _extract_field(spec.key).alias(spec.key.name),
        *(
            _extract_field(field, _extraction_type(field)).alias(field.name)
            for field in spec.fields
        ),
        *(
            json.object_entries(document, attr.path, entry_type(attr)).alias(attr.table)
            for attr in spec.attributes
        ),
        _has_invalid_structure(spec).alias("misshapen"),
        coalesce(*error_statuses, lit(None).cast("string")).alias("first_broken"),
    ]


@cache
def _conversion_columns(spec: StarSpec) -> list[Column | str]:
    key = col(spec.key.name)
    return [
        *_PASSTHROUGH_COLUMNS,
        when(col("document").isNotNull(), json.canonical_text(key)).alias("raw_key"),
        parse_int_key(key).alias(spec.key.name),
        *(
            _convert_field(col(field.name), field).alias(field.name)
            for field in spec.fields
        ),
        *(attr.table for attr in spec.attributes),
        "misshapen",
        "first_broken",
    ]


@cache
def _status_and_value_columns(spec: StarSpec) -> list[Column | str]:
    def build_attribute_rows(attribute: KeyedAttribute) -> Column:
        is_dropped = col("first_broken").isin(
            statuses_dropping_attribute(spec, attribute)
        )
        return when(is_dropped, None).otherwise(
            entry_rows(col(attribute.table), attribute)
        )

    return [
        *_PASSTHROUGH_COLUMNS,
        "raw_key",
        _standalone_status(spec).alias("status_alone"),
        *spec.columns(spec.entity),
        *(build_attribute_rows(attr).alias(attr.table) for attr in spec.attributes),
    ]


def _extraction_type(field: Field) -> str:
    return json.STRINGS_ONLY if field.raw_type == "string" else "variant"


def _extract_field(field: Field, as_type: str = "variant") -> Column:
    document = col("document")
    if field.pick == FIRST_VALUE:
        return json.first_map_value(document, col("record"), field.path).try_cast(
            as_type
        )
    if field.pick == FIRST_ELEMENT:
        return json.first_element(document, field.path, as_type)
    return json.nested_field(document, field.path, as_type)


def _convert_field(value: Column, field: Field) -> Column:
    if field.raw_type == "string":
        return value.cast("string")
    return json.typed_scalar(value, field.raw_type)


def _extract_member(entry: Column, member: Field) -> Column:
    return _convert_field(
        entry["value"][member.path] if member.path else entry["value"], member
    )


def _standalone_status(spec: StarSpec) -> Column:
    # Only values parsed as null can have a type mismatch, so most records skip the lookups.
    type_mismatches = [
        col("misshapen"),
        *(
            col(field.name).isNull()
            & json.is_mistyped(_extract_field(field), field.raw_type)
            for field in spec.fields
        ),
        *(_has_mistyped_member(attr) for attr in spec.attributes if attr.holds_objects),
    ]
    return (
        when(col("raw_key").isNull(), MALFORMED)
        .when(col(spec.key.name).isNull(), INVALID_KEY)
        .when(any_of(type_mismatches), MALFORMED)
        .otherwise(coalesce("first_broken", lit(OK)))
    )


def _has_invalid_structure(spec: StarSpec) -> Column:
    paths = [field.path.split(".") for field in (*spec.fields, *spec.attributes)]
    parent_paths = sorted(
        {".".join(keys[:depth]) for keys in paths for depth in range(1, len(keys))}
    )
    collection_fields = [field for field in spec.fields if field.pick]
    return any_of(
        [*map(_is_non_object, parent_paths), *map(_is_unextractable, collection_fields)]
    )


def _is_non_object(path: str) -> Column:
    """Check whether the path holds a non-object value, including JSON ``null``."""
    document = col("document")
    return (
        ~json.has_object(document, path) & json.nested_field(document, path).isNotNull()
    )


def _is_unextractable(field: Field) -> Column:
    document = col("document")
    has_expected_type = (
        json.has_array if field.pick == FIRST_ELEMENT else json.has_object
    )
    is_falsy = json.is_falsy(json.nested_field(document, field.path))
    return ~has_expected_type(document, field.path) & ~is_falsy


def _has_mistyped_member(attribute: KeyedAttribute) -> Column:
    def has_null_member(entry: Column) -> Column:
        return any_of(
            _extract_member(entry, member).isNull() for member in attribute.members
        )

    def is_mistyped(entry: Column) -> Column:
        members = entry["value"]
        return any_of(
            json.is_mistyped(members[m.path], m.raw_type) for m in attribute.members
        )

    untyped_entries = json.object_entries(
        col("document"), attribute.path, "map<string,variant>"
    )
    return exists(attribute.table, has_null_member) & exists(
        untyped_entries, is_mistyped
    )
