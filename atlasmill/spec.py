"""Declarative specs for mapping nested JSON records to a star schema.

A star schema has one entity table, plus one dimension table and one link table per keyed attribute.
Primary and foreign keys are derived from that structure; only range rules are declared explicitly.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

FIRST_ELEMENT = "first_element"
FIRST_VALUE = "first_value"

_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_TYPE_PATTERN = re.compile(
    r"int|bigint|double|boolean|text|varchar\(\d+\)|decimal\(\d+,\d+\)"
)
_PATH_PATTERN = re.compile(r"([\w -]+(\.[\w -]+)*)?")

# Spark types used to hold raw JSON values until they are validated against the declared type.
_RAW_TYPES = {
    "int": "bigint",
    "bigint": "bigint",
    "double": "double",
    "decimal": "double",
    "boolean": "boolean",
    "text": "string",
    "varchar": "string",
}

# Columns that the jobs add to records, tables and reports.
_RESERVED_NAMES = frozenset("""
    ord snapshot_id record document raw_key misshapen first_broken status status_alone
    first_ord first_status same_text skipped field_name json_type
    entity_rows type_errors key_errors link_errors range_errors
    table_name column_name rule_name row_count distinct_rows problem reason bad_value known_code
    action added_in change_type changed_columns version_no valid_from valid_to
    first_snapshot_id previous_snapshot_id snapshot_count written_in
    """.split())

# Cross-table reports alias each dimension's key and first member to these names.
_SHARED_COLUMNS = ("code", "name")


@dataclass(frozen=True)
class Field:
    """A column definition and the JSON path of its source value.

    ``type`` is ``int``, ``bigint``, ``double``, ``boolean``, ``text``, ``varchar(n)`` or
    ``decimal(p,s)``. ``path`` is a dot-separated list of object keys. ``pick`` extracts one value
    from the array (``first_element``) or object (``first_value``) at that path. A field with a
    ``label`` appears in the summary under that heading, with nulls replaced by ``placeholder``.
    """

    name: str
    type: str
    path: str = ""
    pick: str | None = None
    label: str | None = None
    placeholder: str | None = None

    def __post_init__(self) -> None:
        _check_name(self.name)
        if not _TYPE_PATTERN.fullmatch(self.type):
            raise ValueError(f"{self.name}: unknown column type {self.type!r}")
        if not _PATH_PATTERN.fullmatch(self.path):
            raise ValueError(f"{self.name}: {self.path!r} is no dotted path")
        if self.pick not in (None, FIRST_ELEMENT, FIRST_VALUE):
            raise ValueError(f"{self.name}: unknown pick {self.pick!r}")
        if self.placeholder is not None and self.raw_type != "string":
            raise ValueError(f"{self.name}: only text can have a placeholder")
        if self.name in _SHARED_COLUMNS and self.raw_type != "string":
            raise ValueError(f"only text can be called {self.name}")

    @property
    def raw_type(self) -> str:
        return _RAW_TYPES[self.type.partition("(")[0]]

    @property
    def stored_type(self) -> str:
        return "string" if self.raw_type == "string" else self.type

    @property
    def max_length(self) -> int | None:
        base_type, _, size = self.type.partition("(")
        return int(size[:-1]) if base_type == "varchar" else None


@dataclass(frozen=True)
class KeyedAttribute:
    """A JSON object mapping codes to values, normalized into a dimension and a link table.

    The paths of ``members`` are relative to an entry's value, which must then be an object. A
    single member without a path maps to the value itself. The first member is the entry's display
    name in the summary.
    """

    table: str
    path: str
    code: Field
    members: tuple[Field, ...]
    label: str | None = None

    def __post_init__(self) -> None:
        _check_name(self.table)
        if not self.path or not _PATH_PATTERN.fullmatch(self.path):
            raise ValueError(f"{self.table}: {self.path!r} is no dotted path")
        if self.code.raw_type != "string":
            raise ValueError(f"{self.table}: the code must be text")
        if not self.members or any(
            member.pick or "." in member.path for member in self.members
        ):
            raise ValueError(
                f"{self.table}: members must be direct members of an entry"
            )
        if len(self.members) > 1 and not all(member.path for member in self.members):
            raise ValueError(
                f"{self.table}: only a single member may go without a path"
            )
        for position, field in enumerate((self.code, *self.members)):
            if field.name in _SHARED_COLUMNS and position != _SHARED_COLUMNS.index(
                field.name
            ):
                raise ValueError(
                    f"{self.table}: another column is reported as {field.name}"
                )

    @property
    def holds_objects(self) -> bool:
        return bool(self.members[0].path)

    @property
    def name_column(self) -> str:
        return self.members[0].name


@dataclass(frozen=True)
class Rule:
    """A SQL condition on one entity column. As with a SQL ``CHECK`` constraint, null passes."""

    name: str
    column: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """A link table column that references ``parent``, with ``ON DELETE CASCADE`` semantics."""

    table: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"fk_{self.parent}"


@dataclass(frozen=True)
class StarSpec:
    """A star schema definition: the entity's integer key, fields, keyed attributes and rules.

    The first field is a record's display name in the rejects. Published entity files are clustered
    by ``cluster_by`` and sorted by ``order_by``.
    """

    entity: str
    key: Field
    fields: tuple[Field, ...]
    attributes: tuple[KeyedAttribute, ...] = ()
    rules: tuple[Rule, ...] = ()
    cluster_by: str | None = None
    order_by: str | None = None

    def __post_init__(self) -> None:
        _check_name(self.entity)
        if self.key.raw_type != "bigint" or self.key.pick:
            raise ValueError("the key must be a plain int or bigint field")
        if not self.fields or not all(field.path for field in (self.key, *self.fields)):
            raise ValueError(
                "the key and at least one field are needed, each with a path"
            )
        names = [self.entity, *(attribute.table for attribute in self.attributes)]
        names += [field.name for fields in self.parents.values() for field in fields]
        if duplicates := sorted({name for name in names if names.count(name) > 1}):
            raise ValueError(f"names used twice: {', '.join(duplicates)}")
        referenced = {
            self.cluster_by,
            self.order_by,
            *(rule.column for rule in self.rules),
        }
        if unknown := sorted(referenced - {None, self.key.name, *self.field_names}):
            raise ValueError(f"unknown columns: {', '.join(unknown)}")

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> StarSpec:
        """Build a spec from a mapping, such as parsed JSON, that mirrors these classes."""

        def parse_attribute(entry: Mapping[str, Any]) -> KeyedAttribute:
            members = tuple(Field(**member) for member in entry["members"])
            return KeyedAttribute(
                **{**entry, "code": Field(**entry["code"]), "members": members}
            )

        nested = {
            "key": Field(**config["key"]),
            "fields": tuple(Field(**field) for field in config["fields"]),
            "attributes": tuple(map(parse_attribute, config.get("attributes", ()))),
            "rules": tuple(Rule(**rule) for rule in config.get("rules", ())),
        }
        return cls(**{**config, **nested})

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def view(self) -> str:
        return f"{self.entity}_summary"

    def link_table(self, attribute: KeyedAttribute) -> str:
        return f"{self.entity}_{attribute.table}"

    @property
    def parents(self) -> dict[str, tuple[Field, ...]]:
        """The columns of the entity table and of each dimension, key first."""
        dimensions = {
            attr.table: (attr.code, *attr.members) for attr in self.attributes
        }
        return {self.entity: (self.key, *self.fields), **dimensions}

    @property
    def primary_keys(self) -> dict[str, list[str]]:
        """The primary key columns of every table, with parent tables before link tables."""
        parents = {table: [fields[0].name] for table, fields in self.parents.items()}
        links = {
            self.link_table(attr): [self.key.name, attr.code.name]
            for attr in self.attributes
        }
        return parents | links

    @property
    def tables(self) -> list[str]:
        return list(self.primary_keys)

    def columns(self, table: str) -> list[str]:
        if table in self.parents:
            return [field.name for field in self.parents[table]]
        return self.primary_keys[table]

    @property
    def foreign_keys(self) -> list[ForeignKey]:
        return [
            ForeignKey(self.link_table(attr), column, parent)
            for attr in self.attributes
            for column, parent in (
                (self.key.name, self.entity),
                (attr.code.name, attr.table),
            )
        ]


def _check_name(name: str) -> None:
    if not _NAME_PATTERN.fullmatch(name) or name in _RESERVED_NAMES:
        raise ValueError(f"{name!r} is reserved or no lower-case identifier")
