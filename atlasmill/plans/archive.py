"""A typed, nested archive of the country records, including all capitals and Gini years."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, coalesce, col, struct

from atlasmill.functions import json
from atlasmill.model import COUNTRIES, CURRENCIES, LANGUAGES
from atlasmill.operators.parsing import OK, entry_rows, entry_type
from atlasmill.operators.records import load_records
from atlasmill.sources.layout import partition_by_snapshot
from atlasmill.sources.store import Store
from atlasmill.spec import KeyedAttribute

ARCHIVE_TABLE = "archive"


def build_typed_records(feed: DataFrame) -> DataFrame:
    """Extract the ten requested fields from every ``ok`` record. Arrays preserve source order."""
    columns = {
        "ccn3": json.nested_field(col("document"), "ccn3", "string"),
        "name": struct(
            col("country_name").alias("common"),
            col("official_country_name").alias("official"),
        ),
        "flags": struct(col("flag_url").alias("png")),
        "region": col("region"),
        "area": col("area"),
        "population": col("population"),
        "capital": _extract_capitals(),
        "currencies": _rows_in_source_order(
            CURRENCIES, "code:string,name:string,symbol:string"
        ),
        "languages": _rows_in_source_order(LANGUAGES, "code:string,name:string"),
        "gini": _extract_gini_by_year(),
    }
    records = load_records(
        feed, COUNTRIES, [value.alias(name) for name, value in columns.items()]
    )
    return records.filter(col("status") == OK).drop("status")


def archive_records(feed: DataFrame, store: Store) -> None:
    """Overwrite the archive partition of each snapshot in ``feed``, leaving the others unchanged."""
    base_version = store.live()
    files = store.write(ARCHIVE_TABLE, partition_by_snapshot(build_typed_records(feed)))
    if ARCHIVE_TABLE in base_version.tables:
        snapshot_ids = [
            row.snapshot_id for row in feed.select("snapshot_id").distinct().collect()
        ]
        files = (
            base_version.tables[ARCHIVE_TABLE].without_partitions(snapshot_ids) + files
        )
    store.commit(base_version, {ARCHIVE_TABLE: files})


def _extract_capitals() -> Column:
    capitals = json.nested_field(
        col("document"), "capital", f"array<{json.STRINGS_ONLY}>"
    )
    return _or_empty(array_compact(capitals).cast("array<string>"))


def _rows_in_source_order(attribute: KeyedAttribute, fields_ddl: str) -> Column:
    entries = _entries_in_source_order(attribute.path, entry_type(attribute))
    return _or_empty(
        entry_rows(entries, attribute).cast(f"array<struct<{fields_ddl}>>")
    )


def _extract_gini_by_year() -> Column:
    entries = _entries_in_source_order("gini")
    numeric_entries = F.filter(
        entries, lambda entry: json.matches_type(entry["value"], "double")
    )
    return _or_empty(numeric_entries.cast("array<struct<year:string,value:double>>"))


def _entries_in_source_order(path: str, value_type: str = "variant") -> Column:
    return json.entries_in_source_order(
        col("document"), col("record"), path, value_type
    )


def _or_empty(values: Column) -> Column:
    return coalesce(values, array())
