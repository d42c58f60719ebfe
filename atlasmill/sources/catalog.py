"""A star schema's permanent view in a Spark catalog database, for clients that share a metastore.

The view reads either the files of a :class:`~atlasmill.sources.store.Store`, switching versions
atomically, or managed tables in the same database, which are replaced one at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from atlasmill.functions.display import LIST_SEPARATOR, NOT_AVAILABLE
from atlasmill.operators.frames import Tables
from atlasmill.operators.mart import display_labels, summary_columns
from atlasmill.session import map_concurrently
from atlasmill.spec import StarSpec


class CatalogDatabase:
    """A database in the session's current catalog."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark = spark
        self._name = _quote_identifier(name)

    def create(self, location: str | None = None) -> None:
        """Create the database if it does not exist."""
        location_clause = f"LOCATION {_quote_literal(location)}" if location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self._name} {location_clause}")

    def save(self, tables: Tables) -> None:
        """Save each DataFrame as a new managed table named after its key."""
        map_concurrently(
            self.spark,
            lambda name: tables[name]
            .write.format("parquet")
            .saveAsTable(self._qualified(name)),
            tables,
        )

    def load_star(self, tables: Tables, spec: StarSpec) -> None:
        """Replace the star schema's tables and summary view."""
        self.drop_star(spec)
        self.save({name: tables[name] for name in spec.tables})
        self.point_view({name: self._qualified(name) for name in spec.tables}, spec)

    def point_view(self, sources: Mapping[str, str], spec: StarSpec) -> None:
        """Create or alter the summary view over these tables or subqueries, without dropping it."""
        self.create()
        view = self._qualified(spec.view)
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        self.spark.sql(f"{command} VIEW {view} AS {_build_summary_sql(sources, spec)}")

    def drop_star(self, spec: StarSpec) -> None:
        """Drop the view, the link tables and then their parent tables, if they exist."""
        self.spark.sql(f"DROP VIEW IF EXISTS {self._qualified(spec.view)}")
        for name in reversed(spec.tables):
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")

    def existing(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return a DataFrame for each named table or view that exists."""
        exists = self.spark.catalog.tableExists
        qualified = {name: self._qualified(name) for name in names}
        return {
            name: self.spark.table(full_name)
            for name, full_name in qualified.items()
            if exists(full_name)
        }

    def _qualified(self, name: str) -> str:
        return f"{self._name}.{_quote_identifier(name)}"


def build_parquet_query(root: str, folders: Sequence[str], schema: StructType) -> str:
    """Build a subquery that reads the given Parquet folders under ``root``."""
    names = [_quote_identifier(name) for name in schema.names]
    columns = ", ".join(
        f"CAST({name if folders else 'NULL'} AS {column.dataType.simpleString()}) AS {name}"
        for name, column in zip(names, schema, strict=True)
    )
    pattern = _quote_identifier(f"{root}/{{{','.join(folders)}}}")
    return f"(SELECT {columns} {f'FROM parquet.{pattern}' if folders else 'LIMIT 0'})"


def _build_summary_sql(sources: Mapping[str, str], spec: StarSpec) -> str:
    """Express :func:`~atlasmill.operators.mart.summary_mart` in SQL, as permanent views require."""
    join_key = _quote_identifier(spec.key.name)
    column_exprs = {}
    for field in spec.fields:
        expr = _quote_identifier(field.name)
        if field.placeholder is not None:
            expr = f"coalesce({expr}, {_quote_literal(field.placeholder)})"
        column_exprs[field.name] = expr
    link_queries = []
    for attribute in spec.attributes:
        name_expr = (
            f"CASE _attribute WHEN {_quote_literal(attribute.table)} THEN _name END"
        )
        concat_expr = f"array_join(sort_array(collect_set({name_expr})), {_quote_literal(LIST_SEPARATOR)})"
        column_exprs[attribute.table] = (
            f"if(count({name_expr}) = 0, {_quote_literal(NOT_AVAILABLE)}, {concat_expr})"
        )
        link_queries.append(
            f"SELECT DISTINCT {join_key}, {_quote_literal(attribute.table)} AS _attribute,"
            f" string({_quote_identifier(attribute.name_column)}) AS _name"
            f" FROM {sources[spec.link_table(attribute)]}"
            f" JOIN {sources[attribute.table]} USING ({_quote_identifier(attribute.code.name)})"
        )
    labels = display_labels(spec)
    columns = (
        f"{column_exprs[c]} AS {_quote_identifier(labels.get(c, c))}"
        for c in summary_columns(spec)
    )
    join_clause = (
        f"LEFT JOIN ({' UNION ALL '.join(link_queries)}) USING ({join_key})"
        if link_queries
        else ""
    )
    return (
        f"SELECT {', '.join(columns)}"
        f" FROM (SELECT DISTINCT * FROM {sources[spec.entity]}) AS entity {join_clause}"
        f" GROUP BY {', '.join(f'entity.{_quote_identifier(name)}' for name in spec.field_names)}"
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
