"""Fuzz JSON parsing with corrupted records and bodies, using Python's parser as the reference."""

import json
import random
import re

import pytest

from atlasmill import COUNTRIES
from atlasmill.operators.parsing import parse_records
from tests.support import make_feed_df, split_json_arrays

RECORD = (
    '{"ccn3":"04","name":{"common":"A\\u00e9","official":"B"},"flags":{"png":"p"},"region":"R",'
    '"capital":["C",1],"area":10.5,"population":10,"gini":{"21":1.5,"2":20},"x":[{"a":1,"ab":2}],'
    '"currencies":{"U":{"name":"N","symbol":"S"},"UV":{}},"languages":{"e":"E","ef":"F"}}'
)
TOKEN_PATTERN = re.compile(r'"[^"]*"|[\d.]+|.')
VALUE_PATTERN = re.compile(
    r'(?<=[:\[])(?=("[^"]*"|[\d.]+|\{[^{}]*\}|\[[^\[\]]*\]|\{"U".*\{\}\}))'
)
CORRUPTION_FRAGMENTS = [
    *"{}[],:\"\\'-+.0e \t\n\f\x00\xa0𝔘",
    "",
    "",
    "/**/",
    "NaN",
    "\\x",
    "\\u12",
    "nul",
]
REPLACEMENT_VALUES = [
    "null",
    "true",
    "false",
    "0",
    "-0",
    "0.0",
    "7",
    "-7",
    "7.0",
    "7E1",
    "1e-400",
    "1e400",
]
REPLACEMENT_VALUES += [
    str(2**63 - 1),
    str(2**63),
    "9" * 50,
    '""',
    '"7"',
    '"NaN"',
    "[]",
    "[7]",
    "{}",
    '{"a":7}',
]
REPLACEMENT_VALUES += ["-1e400", '"Infinity"']


def corrupt_json(text, rng):
    """Apply one or two random mutations, each replacing a value or corrupting a token."""
    for _ in range(rng.choice([1, 1, 2])):
        if rng.random() < 0.6:
            start, end = rng.choice(list(VALUE_PATTERN.finditer(text))).span(1)
            text = text[:start] + rng.choice(REPLACEMENT_VALUES) + text[end:]
        else:
            start, end = rng.choice(list(TOKEN_PATTERN.finditer(text))).span()
            start = rng.randint(start, end)
            text = (
                text[:start]
                + rng.choice(CORRUPTION_FRAGMENTS)
                + text[rng.randint(start, end) :]
            )
    return text


def read(text, object_pairs_hook=dict):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text, object_pairs_hook=object_pairs_hook, parse_constant=reject_constant
        )
    except ValueError:
        return None


def without_repeats(pairs):
    if len(dict(pairs)) < len(pairs):
        raise ValueError("repeated key")
    return dict(pairs)


def expected_row(text):
    """Return the expected parse status, followed by the nine column values if the record loads."""
    record = read(text, without_repeats)
    if not isinstance(record, dict):
        return ("malformed",)
    key = record.get("ccn3")
    if (
        type(key) not in (str, int)
        or key == 0
        or not re.fullmatch("[0-9]{1,18}", str(key))
    ):
        return ("invalid_key",)
    name = record.get("name", {})
    flags = record.get("flags", {})
    capitals = record.get("capital") or [None]
    gini = record.get("gini") or {"": None}
    if list(map(type, (name, flags, capitals, gini))) != [dict, dict, list, dict]:
        return ("malformed",)
    string_values = [
        *map(name.get, ("common", "official")),
        capitals[0],
        record.get("region"),
    ]
    numeric_values = [
        record.get("area"),
        record.get("population"),
        next(iter(gini.values())),
    ]
    values = [*string_values, flags.get("png"), *numeric_values]
    allowed_types = [*[{str}] * 5, {int, float}, {int}, {int, float}]
    invalid_fields = [
        n
        for n in ("currencies", "languages")
        if not isinstance(record.get(n, {}), dict)
    ]
    currencies = (
        [] if "currencies" in invalid_fields else record.get("currencies", {}).values()
    )
    currency_values = [
        c.get(field)
        for c in currencies
        if isinstance(c, dict)
        for field in ("name", "symbol")
    ]
    type_checks = [
        *zip(values, allowed_types, strict=True),
        *((value, {str}) for value in currency_values),
    ]
    if any(
        value is not None and type(value) not in types for value, types in type_checks
    ):
        return ("malformed",)
    if not -(2**63) <= (record.get("population") or 0) < 2**63:
        return ("malformed",)
    values = [
        float(v) if float in types and v is not None else v
        for v, types in type_checks[:8]
    ]
    return (f"bad_{invalid_fields[0]}" if invalid_fields else "ok", int(key), *values)


@pytest.mark.parametrize("seed", [1, 2])
def test_parsing_corrupt_records_matches_reference(spark, seed):
    rng = random.Random(seed)
    texts = sorted({corrupt_json(RECORD, rng) for _ in range(6_000)})
    parsed_df = parse_records(make_feed_df(spark, texts), COUNTRIES)
    rows = parsed_df.select(
        "record", "status_alone", *COUNTRIES.columns("countries")
    ).collect()
    assert len(rows) == len(texts) and len({row.status_alone for row in rows}) == 5
    for text, *actual in rows:
        expected = expected_row(text)
        assert tuple(actual[: len(expected)]) == expected, text


def test_splitting_corrupt_bodies_matches_reference(spark):
    rng = random.Random(3)
    texts = sorted(
        {corrupt_json(f'[{RECORD}, "a\\"", 7,[{{}}]]', rng) for _ in range(4_000)}
    )
    for text, elements in zip(texts, split_json_arrays(spark, texts), strict=True):
        expected = read(text, tuple)
        actual = elements and [read(element, tuple) for element in elements]
        assert actual == (expected if isinstance(expected, list) else None), text
