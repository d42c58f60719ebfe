"""Strict JSON parsing and access to dynamically typed values.

A *document* is a parsed JSON object, accessed by dotted paths. A *value* is a VARIANT extracted
from a document, which keeps a missing value (SQL null) distinct from a JSON ``null``.

Spark's parsers ignore trailing content after the first JSON value. To detect it, the input is
wrapped with a *sentinel*, as ``[text,[hash of text]]``: the hash is parsed as the second element
only if the text contains exactly one value.

Spark rejects valid JSON that is nested about 1,000 levels deep, or has a number of over 1,000
digits or a key of over 50,000 characters. Such input is treated as invalid JSON.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    array_size,
    coalesce,
    concat,
    create_map,
    from_json,
    get,
    get_json_object,
    json_object_keys,
    lit,
    map_entries,
    map_values,
    replace,
    schema_of_variant,
    size,
    struct,
    substring,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

# Any value can be cast to string, but only a JSON string can be cast to binary.
STRINGS_ONLY = "binary"

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# JSON type names, keyed by the first three letters of the value's VARIANT schema.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}

# VARIANT schema prefixes that each Spark type accepts without coercion.
_ACCEPTED_TYPE_PREFIXES = {
    "boolean": ["BOO"],
    "bigint": ["BIG"],
    "double": ["BIG", "DEC", "DOU"],
    "string": ["STR"],
}

# All of Spark's serialized forms of null, false, zero and empty values.
_FALSY_LITERALS = ["null", "false", "0", "0.0", "-0.0", '""', "[]", "{}"]


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` with a trailing sentinel.

    Parsing is expensive, so store the result in a column before calling :func:`extract_document`.
    """
    return from_json(_wrap_with_sentinel(text), "array<variant>", _STRICT_PARSE_OPTIONS)


def extract_document(parsed: Column, text: Column) -> Column:
    """Return the document if ``text`` is exactly one JSON object with unique keys, else null."""
    value = get(parsed, 0)
    sentinel = get(parsed, 1)
    is_single_value = try_variant_get(sentinel, "$[0]", "bigint") == xxhash64(text)
    return when(is_single_value & is_object(value), value)


def nested_field(document: Column, path: str, as_type: str = "variant") -> Column:
    """Return the value at a dotted path; null if a key is missing or a parent is not an object."""
    return try_variant_get(document, f"${_to_bracket_path(path)}", as_type)


def string_field(document: Column, path: str) -> Column:
    """Return the value at a dotted path if it is a JSON string, else null."""
    return nested_field(document, path, STRINGS_ONLY).cast("string")


def first_element(document: Column, path: str, as_type: str = "variant") -> Column:
    """Return the first element of the array at ``path``, or null if there is none."""
    return try_variant_get(document, f"${_to_bracket_path(path)}[0]", as_type)


def first_map_value(document: Column, text: Column, path: str) -> Column:
    """Return the first value, in source order, of the object at ``path``; null if there is none.

    VARIANT sorts keys, so ``text`` is reparsed, but only for objects with multiple entries.
    """
    values = nested_field(document, path, "map<string,variant>")
    first_key = get(
        json_object_keys(get_json_object(text, f"${_to_bracket_path(path)}")), 0
    )
    only_value = get(map_values(values), 0)
    return when(_has_multiple_entries(document, path), values[first_key]).otherwise(
        only_value
    )


def object_entries(document: Column, path: str, value_type: str = "variant") -> Column:
    """Return the ``(key, value)`` entries at ``path``, sorted by key; null for a non-object."""
    return map_entries(nested_field(document, path, f"map<string,{value_type}>"))


def entries_in_source_order(
    document: Column, text: Column, path: str, value_type: str = "variant"
) -> Column:
    """Like :func:`object_entries`, but in source order, at the cost of reparsing ``text``."""
    keys = path.split(".")
    schema = "map<string,variant>"
    for key in reversed(keys):
        schema = f"struct<`{key}`:{schema}>"
    parsed = from_json(text, schema)
    for key in keys:
        parsed = parsed[key]
    source_entries = map_entries(parsed.try_cast(f"map<string,{value_type}>"))
    sorted_entries = object_entries(document, path, value_type)
    return when(_has_multiple_entries(document, path), source_entries).otherwise(
        sorted_entries
    )


def has_object(document: Column, path: str) -> Column:
    return nested_field(document, path, "struct<>").isNotNull()


def has_array(document: Column, path: str) -> Column:
    return nested_field(document, path, "array<struct<>>").isNotNull()


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def is_falsy(value: Column) -> Column:
    """Check whether the value is null, false, zero, or an empty string, array or object."""
    return to_json(value).isin(_FALSY_LITERALS)


def matches_type(value: Column, spark_type: str) -> Column:
    """Check whether the value matches ``spark_type`` without coercion.

    For example, ``"7"`` is not a number and ``7.0`` is not a bigint.
    """
    return _variant_type_prefix(value).isin(_ACCEPTED_TYPE_PREFIXES[spark_type])


def is_mistyped(value: Column, spark_type: str) -> Column:
    """Check whether the value is neither a ``spark_type`` nor a JSON null; null if missing."""
    return ~_variant_type_prefix(value).isin(
        "VOI", *_ACCEPTED_TYPE_PREFIXES[spark_type]
    )


def typed_scalar(value: Column, spark_type: str) -> Column:
    """Cast the value to ``spark_type`` if it passes :func:`matches_type`, else return null."""
    return when(matches_type(value, spark_type), value.try_cast(spark_type))


def json_type(value: Column) -> Column:
    """Return the type: ``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object``."""
    type_names = create_map(
        *(lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return when(is_object(value), "object").otherwise(
        type_names[_variant_type_prefix(value)]
    )


def canonical_text(value: Column) -> Column:
    """Serialize a JSON value to a canonical form for equality comparison.

    ``4``, ``4.0`` and ``4e0`` produce the same text, as do a missing value and ``null``.
    """
    quoted = concat(lit('"'), typed_scalar(value, "string"), lit('"'))
    as_double = when(_variant_type_prefix(value) == "DOU", value.try_cast("double"))
    as_decimal = as_double.try_cast("decimal(38,19)")
    normalized = when(
        as_decimal.cast("double") == as_double, as_decimal.cast("variant")
    )
    return coalesce(quoted, to_json(coalesce(normalized, value)), lit("null"))


def filter_typed_entries(entries: Column) -> Column:
    """Filter the output of :func:`object_entries` to values that match the requested type.

    A struct type keeps objects, including empty ones; :data:`STRINGS_ONLY` keeps strings.
    """
    return F.filter(entries, lambda entry: entry["value"].isNotNull())


def string_marks(text: Column) -> Column:
    """Return a mask of the string elements, or null unless ``text`` is exactly one JSON array.

    Arrays of objects, the common case, take a fast path. Other arrays are parsed with a space
    inserted after every quote: Spark strips the quotes, so the leading space identifies strings.
    """
    sentinel = xxhash64(text).cast("string")
    spaced = replace(text, lit('"'), lit('" '))
    sentinel_struct = struct(sentinel.alias("seal"))
    objects = _parse_array_elements(
        text, "struct<seal:string>", sentinel_struct, to_json(sentinel_struct)
    )
    raw_elements = _parse_array_elements(spaced, "string", sentinel, sentinel)
    return coalesce(
        array_repeat(lit(False), array_size(objects)),
        transform(
            raw_elements, lambda element: element.startswith(" ").eqNullSafe(True)
        ),
    )


def element_text(element: Column, is_string: Column) -> Column:
    """Return the JSON text of an array element parsed as a string, quoting it if ``is_string``."""
    quoted = when(is_string, to_json(element.cast("variant")))
    return coalesce(quoted, element, lit("null"))


def json_type_of_text(text: Column) -> Column:
    """Like :func:`json_type`, but for the text of a single valid JSON value."""
    first_char = substring(text, 1, 1)
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char == "n", "null")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def _to_bracket_path(path: str) -> str:
    return "".join(f"['{key}']" for key in path.split(".") if key)


def _has_multiple_entries(document: Column, path: str) -> Column:
    return size(nested_field(document, path, "map<string,struct<>>")) > 1


def _variant_type_prefix(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 3)


def _wrap_with_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(",["), xxhash64(text).cast("string"), lit("]]"))


def _parse_array_elements(
    text: Column, element_type: str, sentinel: Column, sentinel_text: Column
) -> Column:
    """Parse ``text`` as exactly one array of ``element_type``, or return null.

    ``sentinel`` must also be of type ``element_type``.
    """

    def unwrap(parts: Column) -> Column:
        return when(get(get(parts, 1), 0) == sentinel, get(parts, 0))

    wrapped = concat(lit("["), text, lit(",["), sentinel_text, lit("]]"))
    parsed = from_json(wrapped, f"array<array<{element_type}>>", _STRICT_PARSE_OPTIONS)
    # Bind the result through a one-element array so Spark does not reparse it for each reference.
    return transform(array(parsed), unwrap)[0]
