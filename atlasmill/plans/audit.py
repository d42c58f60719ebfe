"""Data quality audits for stored tables with unenforced constraints.

Multi-table reports identify the source table in ``table_name`` and use a single ``code`` column
for all dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    posexplode,
    trim,
    when,
)

from atlasmill.model import COUNTRIES
from atlasmill.operators.compare import changed_keys
from atlasmill.operators.frames import (
    Tables,
    create_local_dataframe,
    union_tables,
    union_all,
)
from atlasmill.operators.integrity import (
    check_foreign_key,
    check_predicates,
    check_primary_key,
)
from atlasmill.spec import KeyedAttribute, StarSpec


def union_star_tables(tables: Tables, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Union star schema tables, mapping dimension columns to a common ``code`` and ``name``."""
    aliases = {attr.code.name: "code" for attr in spec.attributes}
    aliases |= {attr.name_column: "name" for attr in spec.attributes}

    def to_report_column(column: str) -> Column | str:
        return (
            col(column).cast("string").alias(aliases[column])
            if column in aliases
            else column
        )

    return union_tables(
        {
            name: df.select(*map(to_report_column, df.columns))
            for name, df in tables.items()
        }
    )


def count_rows(tables: Tables) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_tables(
        {name: df.agg(count("*").alias("row_count")) for name, df in tables.items()}
    )


def diff_star_tables(old: Tables, new: Tables, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return the ``inserted``, ``deleted`` and ``updated`` primary keys across all tables."""
    keys = spec.primary_keys
    changes = union_star_tables(
        {t: changed_keys(old[t], new[t], keys[t]) for t in spec.tables}, spec
    )
    return changes.select(*changes.drop("action").columns, "action")


def find_key_violations(tables: Tables, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Find null and duplicate primary keys across all tables."""
    violations = {
        name: check_primary_key(tables[name], spec.primary_keys[name])
        for name in spec.tables
    }
    return union_star_tables(violations, spec)


def find_orphan_links(tables: Tables, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return one row per distinct link and missing parent, with ``rule_name`` and ``row_count``."""
    reports = []
    for fk in spec.foreign_keys:
        orphans = check_foreign_key(tables[fk.table], tables[fk.parent], fk.column)
        labelled = orphans.select(
            lit(fk.name).alias("rule_name"), *spec.columns(fk.table)
        )
        reports.append(union_star_tables({fk.table: labelled}, spec))
    orphans = union_all(reports)
    return orphans.groupBy(*orphans.columns).agg(count("*").alias("row_count"))


def find_misspelled_codes(tables: Tables, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Find unknown link codes that match exactly one dimension code, ignoring case and padding.

    Each result includes the matching ``known_code`` and the ``row_count`` of affected links.
    """

    def find_for_attribute(attribute: KeyedAttribute) -> DataFrame:
        code = attribute.code.name
        normalized_code = lower(trim(code)).alias("_plain")
        known_code = when(F.min(code) == F.max(code), F.min(code)).alias("known_code")
        code_lookup = tables[attribute.table].groupBy(normalized_code).agg(known_code)
        links = tables[spec.link_table(attribute)]
        link_counts = links.groupBy(code).agg(
            normalized_code, count("*").alias("row_count")
        )
        return link_counts.join(code_lookup, "_plain").filter(
            col(code) != col("known_code")
        )

    misspelled = union_star_tables(
        {spec.link_table(attr): find_for_attribute(attr) for attr in spec.attributes},
        spec,
    )
    return misspelled.select("table_name", "code", "known_code", "row_count")


def find_range_violations(entities: DataFrame, spec: StarSpec = COUNTRIES) -> DataFrame:
    """Return one row per entity row and violated rule, with the invalid value as a string."""
    bad_values = (
        when(col("rule_name") == rule.name, col(rule.column).cast("string"))
        for rule in spec.rules
    )
    return check_predicates(entities, spec.rules).select(
        "rule_name",
        spec.key.name,
        spec.fields[0].name,
        coalesce(*bad_values).alias("bad_value"),
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute each column's row, null, empty and exact distinct counts and max length in one scan."""
    value = col("value")
    column_key = ["table_name", "column_no"]
    column_stats = (
        union_tables({name: _cells(df) for name, df in tables.items()})
        .groupBy(*column_key, "value")
        .count()
        .groupBy(*column_key)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(value.isNull(), col("count"))).alias("null_count"),
            count(value).alias("distinct_count"),
            F.sum(when(value == "", col("count"))).alias("empty_count"),
            F.max(length(value)).alias("max_length"),
        )
    )
    count_columns = ["row_count", "null_count", "distinct_count", "empty_count"]
    string_metrics = {
        n: when(col("is_text"), col(n)) for n in ("empty_count", "max_length")
    }
    profile = (
        _list_columns(tables)
        .join(column_stats, column_key, "left")
        .fillna(0, count_columns)
    )
    return profile.withColumns(string_metrics).drop("column_no", "is_text")


def _cells(df: DataFrame) -> DataFrame:
    string_values = array(*(col(name).cast("string") for name in df.columns))
    return df.select(posexplode(string_values).alias("column_no", "value"))


def _list_columns(tables: Tables) -> DataFrame:
    columns = [
        (table, position, name, dtype == "string")
        for table, df in tables.items()
        for position, (name, dtype) in enumerate(df.dtypes)
    ]
    schema = "table_name string, column_no int, column_name string, is_text boolean"
    return create_local_dataframe(
        next(iter(tables.values())).sparkSession, columns, schema
    )
