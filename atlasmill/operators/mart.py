"""Denormalize a star schema into the flat export and the summary mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, collect_set, inline_outer

from atlasmill.functions.display import aggregate_names, null_to_label
from atlasmill.operators.frames import Tables, union_all
from atlasmill.operators.joins import join_many_to_many, join_skewed
from atlasmill.spec import Field, KeyedAttribute, StarSpec


def join_dimension(
    df: DataFrame, tables: Tables, attribute: KeyedAttribute
) -> DataFrame:
    """Left join ``df`` to the attribute's dimension table on its code."""
    return join_skewed(df, tables[attribute.table], [attribute.code.name], "left")


def join_bridge(
    entities: DataFrame, bridges: Sequence[DataFrame], spec: StarSpec
) -> DataFrame:
    """Left join entities to their bridge tables, producing every combination of links."""
    return join_many_to_many(entities, bridges, spec.key.name)


def join_star(tables: Tables, spec: StarSpec) -> DataFrame:
    """Return one flat row per entity row and combination of links across its keyed attributes.

    Dimensions are joined last, so only their codes go through the shuffle.
    """
    bridges = [tables[spec.link_table(attr)] for attr in spec.attributes]
    joined = join_bridge(tables[spec.entity], bridges, spec)
    for attribute in spec.attributes:
        joined = join_dimension(joined, tables, attribute)
    return joined.select(
        *(column for name in spec.parents for column in tables[name].columns)
    )


def summary_mart(
    tables: Tables, spec: StarSpec, collation: str | None = None
) -> DataFrame:
    """Return each distinct combination of entity fields, with a name list per keyed attribute.

    The entity key is not a grouping column, so entities with identical fields are merged and their
    names combined. Names from different attributes are zipped, avoiding the cross product of
    :func:`join_star`. The result is evaluated lazily.
    """
    df = tables[spec.entity].select(*spec.columns(spec.entity))
    if spec.attributes:
        names = _names_per_key(tables, spec)
        df = join_skewed(
            df,
            names,
            [spec.key.name],
            "left",
            spread_by=spec.field_names,
            merge_hot_copies=True,
        )
        # Explode first so a group's aggregation state is bounded by its result, not its key count.
        df = df.select(*spec.field_names, inline_outer("_names"))
    return aggregate_summary(df, spec, collation)


def aggregate_summary(
    df: DataFrame, spec: StarSpec, collation: str | None = None
) -> DataFrame:
    """Build the summary from rows with the entity fields and at most one name per attribute."""
    name_aggs = [
        aggregate_names(col(a.name_column), collation).alias(a.table)
        for a in spec.attributes
    ]
    grouped = group_by_attributes(df, spec, *name_aggs)
    display_values = {field.name: shown_value(field) for field in spec.fields}
    return grouped.withColumns(display_values).select(*summary_columns(spec))


def shown_value(field: Field) -> Column:
    """Return a field's display value, replacing null with its placeholder if it has one."""
    value = col(field.name)
    return (
        value if field.placeholder is None else null_to_label(value, field.placeholder)
    )


def group_by_attributes(
    df: DataFrame, spec: StarSpec, *aggregates: Column
) -> DataFrame:
    """Group by the non-key entity fields and apply ``aggregates``. Nulls are grouped together."""
    if not aggregates:
        return df.select(*spec.field_names).distinct()
    return df.groupBy(*spec.field_names).agg(*aggregates)


def summary_columns(spec: StarSpec) -> list[str]:
    """Return the summary columns in order: labelled fields, unlabelled fields, then name lists."""
    fields = sorted(spec.fields, key=lambda field: field.label is None)
    return [
        *(field.name for field in fields),
        *(attr.table for attr in spec.attributes),
    ]


def display_labels(spec: StarSpec) -> dict[str, str]:
    """Map each user-facing summary column to its display label."""
    labels = {field.name: field.label for field in spec.fields}
    labels |= {attr.table: attr.label for attr in spec.attributes}
    return {column: label for column, label in labels.items() if label}


def rename_for_display(summary: DataFrame, spec: StarSpec) -> DataFrame:
    """Rename summary columns to their display labels. Unlabelled columns keep their names."""
    labels = display_labels(spec)
    return summary.toDF(*(labels.get(column, column) for column in summary.columns))


def _names_per_key(tables: Tables, spec: StarSpec) -> DataFrame:
    def lookup_names(attribute: KeyedAttribute) -> DataFrame:
        code = attribute.code.name
        name = attribute.name_column
        names = (
            tables[attribute.table]
            .select(code, col(name).cast("string"))
            .dropna()
            .distinct()
        )
        bridge = tables[spec.link_table(attribute)].select(spec.key.name, code).dropna()
        return join_skewed(bridge, names, [code]).drop(code)

    name_columns = [attr.name_column for attr in spec.attributes]
    return (
        union_all(map(lookup_names, spec.attributes))
        .groupBy(spec.key.name)
        .agg(*(collect_set(name).alias(name) for name in name_columns))
        .select(spec.key.name, arrays_zip(*name_columns).alias("_names"))
    )
