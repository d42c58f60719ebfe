"""Normalize loaded records into star schema tables, without type coercion or validation.

Every row keeps the ``snapshot_id`` and ``ord`` of its source record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, inline

from atlasmill.operators.dedup import dedup_first
from atlasmill.operators.records import load_records
from atlasmill.sources.scratch import materialize
from atlasmill.spec import KeyedAttribute, StarSpec

SOURCE_COLUMNS = ["snapshot_id", "ord"]


def flatten_entity(
    records: DataFrame, spec: StarSpec, *extra_cols: Column | str
) -> DataFrame:
    """Return one flat entity row per record, including any ``extra_cols``."""
    return records.select(*SOURCE_COLUMNS, *spec.columns(spec.entity), *extra_cols)


def build_bridge(
    records: DataFrame,
    spec: StarSpec,
    attribute: KeyedAttribute,
    *extra_cols: Column | str,
) -> DataFrame:
    """Build a bridge table with one row per keyed attribute entry, including any ``extra_cols``."""
    code = attribute.code.name
    codes = col(attribute.table)[code]
    return records.select(
        *SOURCE_COLUMNS, spec.key.name, explode(codes).alias(code), *extra_cols
    )


def explode_entries(records: DataFrame, attribute: KeyedAttribute) -> DataFrame:
    """Explode a keyed attribute into one row per entry, with the values from its source record."""
    return records.select(*SOURCE_COLUMNS, inline(attribute.table))


def build_dimension(records: DataFrame, attribute: KeyedAttribute) -> DataFrame:
    """Build a dimension table from the first entry per snapshot and code, including its nulls."""
    return dedup_first(
        explode_entries(records, attribute), ["snapshot_id", attribute.code.name]
    )


def build_star_tables(records: DataFrame, spec: StarSpec) -> dict[str, DataFrame]:
    """Build all star schema tables. Materialize ``records`` first, since every table reads it."""
    return {
        spec.entity: flatten_entity(records, spec),
        **{attr.table: build_dimension(records, attr) for attr in spec.attributes},
        **{
            spec.link_table(attr): build_bridge(records, spec, attr)
            for attr in spec.attributes
        },
    }


def normalize_star(feed: DataFrame, spec: StarSpec) -> dict[str, DataFrame]:
    """Build the star schema tables for all snapshots in a feed, parsing its JSON only once."""
    return build_star_tables(materialize(load_records(feed, spec)), spec)
