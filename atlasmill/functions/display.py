"""Display formatting for the summary and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collate,
    collect_set,
    format_string,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

# Labels and templates for the summary and the flag panel.
NOT_AVAILABLE = "N/A"
LIST_SEPARATOR = ", "
MISSING_IN_CAPTION = "None"
FLAG_TITLE = "Flag of %s."
FLAG_CAPTION = "Capital: %s | Region: %s"
NO_SELECTION_TITLE = "Select a country to see its flag."
BAD_INDEX_TITLE = "Error loading country data."


def null_to_label(value: Column, label: str = NOT_AVAILABLE) -> Column:
    """Replace null with ``label``. Empty strings are preserved."""
    return coalesce(value, lit(label))


def empty_list_to_label(
    count: Column, joined_text: Column, label: str = NOT_AVAILABLE
) -> Column:
    """Replace an empty list with ``label``. A list containing one empty string is preserved."""
    return when(count == 0, label).otherwise(joined_text)


def string_agg_distinct(
    value: Column, separator: str = LIST_SEPARATOR, collation: str | None = None
) -> Column:
    """Concatenate a group's distinct non-null values in code-point or ``collation`` order."""
    values = collect_set(value)
    if collation is None:
        return array_join(sort_array(values), separator)
    with_sort_keys = transform(
        values,
        lambda text: struct(collate(text, collation).alias("key"), text.alias("text")),
    )
    return array_join(sort_array(with_sort_keys)["text"], separator)


def aggregate_names(value: Column, collation: str | None = None) -> Column:
    """Concatenate a group's distinct names, or return ``N/A`` if there are none."""
    return empty_list_to_label(
        F.count(value), string_agg_distinct(value, collation=collation)
    )


def format_caption(template: str, *values: Column) -> Column:
    """Fill the ``%s`` placeholders in ``template``, rendering nulls as ``None``."""
    return format_string(
        template, *(null_to_label(v, MISSING_IN_CAPTION) for v in values)
    )
