"""Canonical chat turns from JSON records of many layouts, in built-in functions.

A record's fingerprint is a hash of its nested field paths, such as ``messages[].role``, as far as
any layout declares them. The fingerprint selects the layout, and the layout is only a declaration
of where roles and texts stand. A record that no layout claims is reported, never guessed at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    flatten,
    left,
    lit,
    map_entries,
    schema_of_variant,
    sequence,
    sha2,
    sort_array,
    str_to_map,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from atlasmill.llm.expressions import let, with_struct_fields

_TURNS_SCHEMA = "array<struct<role: string, text: string>>"
_NODES_SCHEMA = "array<struct<path: string, value: variant>>"


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role, whose ``texts`` are joined by blank lines.

    At least one of those paths must exist, unless the turn is ``optional``. An optional turn
    without text is left out.
    """

    role: str
    texts: Sequence[str]
    optional: bool = False

    def path_sets(self) -> list[Sequence[str]]:
        return _subsets(self.texts, least=0 if self.optional else 1)

    def turns(self, record: Column) -> Column:
        text = array_join(
            array_remove(_extract_strings(record, self.texts), ""), "\n\n"
        )
        turns = array(struct(lit(self.role).alias("role"), text.alias("text")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class Messages:
    """A turn for each element of the list at ``path``. ``roles`` renames the source's own roles."""

    path: str
    role: str
    texts: Sequence[str]
    roles: Mapping[str, str] = field(default_factory=dict)

    def path_sets(self) -> list[Sequence[str]]:
        choices = _subsets(self.texts, least=1)
        return [
            [f"{self.path}[].{inner}" for inner in (self.role, *texts)]
            for texts in choices
        ]

    def turns(self, record: Column) -> Column:
        def renamed(role: Column) -> Column:
            return coalesce(
                *(when(role == own, to) for own, to in self.roles.items()), role
            )

        def turn(message: Column) -> Column:
            role = let(array_join(_extract_strings(message, [self.role]), ""), renamed)
            text = array_join(_extract_strings(message, self.texts), "")
            return struct(role.alias("role"), text.alias("text"))

        return transform(_values(record, f"{self.path}[]"), turn)


@dataclass(frozen=True)
class Layout:
    """The turns of a record, in order. Its ``ignored`` paths are ones that other layouts read."""

    name: str
    sources: Sequence[Turn | Messages]
    ignored: Sequence[str] = ()

    def path_sets(self) -> list[frozenset[str]]:
        choices = [
            *(source.path_sets() for source in self.sources),
            _subsets(self.ignored, 0),
        ]
        return [frozenset(chain(*chosen)) for chosen in product(*choices)]


_SYSTEM = Turn("system", ["system", "system_prompt"], optional=True)

LAYOUTS = (
    Layout(
        "prompt",
        [
            _SYSTEM,
            Turn("user", ["prompt", "question"]),
            Turn("assistant", ["completion", "response"]),
        ],
    ),
    Layout(
        "instruction",
        [
            _SYSTEM,
            Turn("user", ["instruction", "input", "context"]),
            Turn("assistant", ["output", "response"]),
        ],
    ),
    Layout(
        "messages",
        [_SYSTEM, Messages("messages", "role", ["content", "content[].text"])],
        ignored=["prompt"],
    ),
    Layout(
        "speakers",
        [
            _SYSTEM,
            Messages(
                "conversations",
                "from",
                ["value"],
                {"human": "user", "gpt": "assistant"},
            ),
        ],
    ),
    Layout(
        "parts",
        [
            Turn("system", ["system_instruction.parts[].text"], optional=True),
            Messages("contents", "role", ["parts[].text"], {"model": "assistant"}),
        ],
    ),
)


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and ``turns`` of each JSON ``record``, with no shuffle.

    Layout and turns are null for a record that is null, not JSON or of no declared layout. A null
    or missing role or text becomes empty, and a number its text. Repeated records each get their
    turns. Other columns pass through, unless a result column replaces them.
    """
    claims = _index_layouts_by_fingerprint(layouts)
    declared = sorted(
        {path for each in layouts for paths in each.path_sets() for path in paths}
    )
    depth = max(path.count(".") + path.count("[]") + 1 for path in declared)
    layout_of = str_to_map(
        lit(",".join(f"{key}:{index}" for key, index in claims.items()))
    )

    def convert(record: Column) -> Column:
        def mapped(index: Column) -> Column:
            choices = (
                when(index == str(number), _apply_layout(layout, record))
                for number, layout in enumerate(layouts)
            )
            return coalesce(*choices, _layout_result(lit(None), lit(None)))

        def selected(fingerprint: Column) -> Column:
            return let(layout_of[fingerprint], mapped).withField(
                "fingerprint", fingerprint
            )

        paths = sort_array(array_intersect(field_paths(record, depth), lit(declared)))
        return let(left(sha2(array_join(paths, "\n"), 256), lit(16)), selected)

    return with_struct_fields(records, let(try_parse_json("record"), convert))


def field_paths(record: Column, depth: int) -> Column:
    """The distinct paths of the scalars and nulls of a variant, down to ``depth`` levels."""

    def node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def children(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        fields = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        elements = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                fields, lambda f: node(concat_ws(".", path, f["key"]), f["value"])
            ),
            transform(elements, lambda element: node(concat(path, lit("[]")), element)),
        )

    def descend(nodes: Column, _level: Column) -> Column:
        return flatten(
            transform(nodes, lambda each: coalesce(children(each), array(each)))
        )

    root = array(node(lit(None), record)).cast(_NODES_SCHEMA)
    deepest = aggregate(sequence(lit(1), lit(depth)), root, descend)
    return array_distinct(
        F.filter(deepest, lambda each: children(each).isNull())["path"]
    )


def schema_fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _index_layouts_by_fingerprint(layouts: Sequence[Layout]) -> dict[str, int]:
    """Which layout reads the records of each fingerprint."""
    claims: dict[str, int] = {}
    for index, layout in enumerate(layouts):
        for paths in layout.path_sets():
            if claims.setdefault(schema_fingerprint(paths), index) != index:
                raise ValueError(
                    f"two layouts claim records with the fields {sorted(paths)}"
                )
    return claims


def _apply_layout(layout: Layout, record: Column) -> Column:
    turns = concat(*(source.turns(record) for source in layout.sources))
    return _layout_result(lit(layout.name), turns)


def _layout_result(name: Column, turns: Column) -> Column:
    return struct(
        name.cast("string").alias("layout"), turns.cast(_TURNS_SCHEMA).alias("turns")
    )


def _subsets(paths: Sequence[str], least: int) -> list[Sequence[str]]:
    return [
        each
        for size in range(least, len(paths) + 1)
        for each in combinations(paths, size)
    ]


def _extract_strings(value: Column, paths: Sequence[str]) -> Column:
    """The scalars at all the paths, as text."""
    found = concat(*(_values(value, path) for path in paths))
    scalars = F.filter(
        found, lambda each: ~schema_of_variant(each).rlike("^(ARRAY|OBJECT)")
    )
    return array_compact(transform(scalars, lambda each: each.cast("string")))


def _values(value: Column, path: str) -> Column:
    """An array of everything at a path, in which ``[]`` stands for each element of a list."""
    head, is_list, rest = path.partition("[]")
    at = f"$.{head}" if head else "$"
    if not is_list:
        return array(try_variant_get(value, at, "variant"))
    elements = try_variant_get(value, at, "array<variant>")
    found = transform(elements, lambda each: _values(each, rest.removeprefix(".")))
    return coalesce(flatten(found), array())
