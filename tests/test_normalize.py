"""Normalization and validation tests on synthetic snapshots with hand-computed results."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from atlasmill import COUNTRIES
from atlasmill.operators.column_types import cast_tables
from atlasmill.operators.integrity import count_violations
from atlasmill.operators.mart import summary_mart
from atlasmill.operators.normalize import normalize_star
from atlasmill.plans.feed_quality import compute_record_status
from atlasmill.plans.snapshots import gate_feed
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, make_feed_df, table


def make_country_record(key, name, **fields):
    return {"ccn3": key, "name": {"common": name}, **fields}


DOLLAR = {"name": "Dollar"}
SNAPSHOT = [
    {
        "ccn3": "004",
        "name": {"common": "Arvia", "official": "Republic of Arvia"},
        "capital": ["Alpha", "Beta"],
        "region": "Europe",
        "flags": {"png": "a.png"},
        "area": 1.005,
        "population": 3_000_000_000,
        "gini": {"2019": 31.5, "2010": 40.0},
        "currencies": {
            "USD": {**DOLLAR, "symbol": "$"},
            "EUR": {"name": "Euro", "symbol": "E"},
        },
        "languages": {"fra": "French", "eng": "English"},
    },
    make_country_record("004", "Replay", currencies={"ZZZ": {"name": "Never seen"}}),
    make_country_record("", "Empty key"),
    make_country_record("12a", "Letter in key"),
    {"name": {"common": "No key"}},
    make_country_record(
        "010",
        "Boreal",
        capital=[],
        region="Antarctic",
        area=14_000_000,
        population=0,
        gini={},
    ),
    make_country_record(
        20,
        "Corda",
        region="Europe",
        currencies={
            "EUR": {"name": "Other euro"},
            "USD": DOLLAR,
            "USN": DOLLAR,
            "BAD": "oops",
        },
        languages={"eng": "Other English", "bad": 7},
    ),
    make_country_record("030", "Dunia", currencies={"XXX": {}}),
    make_country_record(
        "040", "Estra", region="Asia", currencies=None, languages={"deu": "German"}
    ),
    make_country_record("050", "Null flags", flags=None),
    make_country_record("050", "Too late"),
    make_country_record("060", "Twin", region="Asia", languages={"eng": "English"}),
    make_country_record("061", "Twin", region="Asia", languages={"fra": "French"}),
    make_country_record(
        "070",
        "Galt",
        region="Africa",
        currencies={"USD": DOLLAR, "XXX": DOLLAR},
        languages=None,
    ),
    make_country_record(0, "Number zero"),
    make_country_record("000", "Zero", region="Africa"),
]


@pytest.fixture(scope="module")
def tables(spark):
    typed_tables = cast_tables(
        normalize_star(make_feed_df(spark, SNAPSHOT), COUNTRIES), COUNTRIES
    )
    return {
        name: df.select(*COUNTRIES.columns(name)) for name, df in typed_tables.items()
    }


def test_record_status_uses_first_record_per_key(spark, store):
    status_df = compute_record_status(make_feed_df(spark, SNAPSHOT), store)
    expected_rejects = {
        **dict.fromkeys((1, 10), "duplicate"),
        **dict.fromkeys((2, 3, 4, 14), "invalid_key"),
        **{9: "malformed", 8: "bad_currencies", 13: "bad_languages"},
    }
    assert to_multiset(status_df) == to_multiset(
        [(n, 1, expected_rejects.get(n, "ok")) for n in range(len(SNAPSHOT))]
    )
    rejects_df = store.table("rejects").select("ord", "status", "country_name")
    assert to_multiset(rejects_df) == to_multiset(
        [(n, s, SNAPSHOT[n]["name"]["common"]) for n, s in expected_rejects.items()]
    )


def test_dimensions_keep_first_entry_even_if_null(tables):
    assert to_multiset(tables["currencies"]) == to_multiset(
        [
            ("EUR", "Euro", "E"),
            ("USD", "Dollar", "$"),
            ("USN", "Dollar", None),
            ("XXX", None, None),
        ]
    )
    assert to_multiset(tables["languages"]) == to_multiset(
        [("eng", "English"), ("fra", "French")]
    )


def test_bridge_tables_contain_expected_pairs(tables):
    currencies = {4: "EUR USD", 20: "EUR USD USN", 30: "XXX", 70: "USD XXX"}
    languages = {4: "eng fra", 20: "eng", 60: "eng", 61: "fra"}
    for name, codes_by_country in (
        ("countries_currencies", currencies),
        ("countries_languages", languages),
    ):
        pairs = [
            (key, code)
            for key, codes in codes_by_country.items()
            for code in codes.split()
        ]
        assert to_multiset(tables[name]) == to_multiset(pairs)


def test_summary_merges_identical_countries_and_deduplicates_attribute_names(tables):
    def make_summary_row(
        name, region, currencies="N/A", languages="N/A", area=None, population=None
    ):
        return (
            name,
            None,
            "N/A",
            region,
            area,
            population,
            None,
            None,
            currencies,
            languages,
        )

    arvia = (
        "Arvia",
        "Republic of Arvia",
        "Alpha",
        "Europe",
        Decimal("1.01"),
        3_000_000_000,
    )
    assert to_multiset(summary_mart(tables, COUNTRIES)) == to_multiset(
        [
            (*arvia, Decimal("31.50"), "a.png", "Dollar, Euro", "English, French"),
            make_summary_row(
                "Boreal", "Antarctic", area=Decimal(14_000_000), population=0
            ),
            make_summary_row("Corda", "Europe", "Dollar, Euro", "English"),
            make_summary_row("Dunia", None),
            make_summary_row("Estra", "Asia"),
            make_summary_row("Galt", "Africa", "Dollar"),
            make_summary_row("Twin", "Asia", languages="English, French"),
            make_summary_row("Zero", "Africa"),
        ]
    )


# Input records and their expected counts: country rows, then type, key, link and range errors.
VALIDATION_CASES = [
    (
        [{"ccn3": "4", "area": 0.005, "gini": {"y": 99.994}, "region": "r" + " " * 99}],
        (1, 0, 0, 0, 0),
    ),
    ([{"ccn3": "4"}, {"ccn3": "4", "area": -1}], (1, 0, 0, 0, 0)),
    ([{"ccn3": "004"}, {"ccn3": "4"}], (2, 0, 2, 0, 0)),
    (
        [{"ccn3": k, "languages": {"en": "E", str(k): "O"}} for k in ("04", 4)],
        (2, 0, 4, 0, 0),
    ),
    ([{"ccn3": "4", "currencies": {"EUR ": {}, "EUR": {}}}], (1, 0, 2, 1, 0)),
    (
        [{"ccn3": "4", "area": 0.004, "population": -1, "gini": {"y": -0.5}}],
        (1, 0, 0, 0, 3),
    ),
    (
        [{"ccn3": "4", "gini": {"y": 99.995}, "population": -1}],
        (1, 1, None, None, None),
    ),
    ([{"ccn3": "2147483648", "currencies": {"EURO": {}}}], (1, 2, None, None, None)),
    ([{"ccn3": "4", "region": "𝔘" * 50}], (1, 0, 0, 0, 0)),
    (["no record"], (0, 0, 0, 0, 0)),
]


def test_quality_gate_counts_errors_by_category(spark):
    validation_df = gate_feed(
        make_feed_df(spark, *(records for records, _ in VALIDATION_CASES))
    )
    assert to_multiset(validation_df) == to_multiset(
        [
            (n, *counts, counts == (1, 0, 0, 0, 0))
            for n, (_, counts) in enumerate(VALIDATION_CASES, 1)
        ]
    )


def test_quality_gate_matches_constraint_checks_on_typed_tables(spark):
    feed_df = table(
        spark, "country_feed", generate_edge_case_tables(seed=2)["country_feed"]
    )
    feed_df = feed_df.withColumn(
        "snapshot_id", col("snapshot_id") * 100 + col("ord") % 11
    )
    cases_df = make_feed_df(spark, *(records for records, _ in VALIDATION_CASES))
    feed_df = feed_df.union(cases_df.withColumn("ord", col("ord") + 10_000))
    typed_tables = cast_tables(normalize_star(feed_df, COUNTRIES), COUNTRIES)
    violations_by_snapshot = count_violations(
        typed_tables, COUNTRIES, ["snapshot_id"]
    ).groupBy("snapshot_id")
    violation_counts_df = violations_by_snapshot.agg(
        *(
            F.sum(when(col("rule_name").startswith(prefix), col("violations")))
            for prefix in ("primary_key", "fk_", "chk_")
        )
    )
    validation_df = gate_feed(feed_df).filter("type_errors = 0 AND entity_rows > 0")
    error_counts = to_multiset(
        validation_df.select("snapshot_id", "key_errors", "link_errors", "range_errors")
    )
    assert all(any(row[index] for row in error_counts) for index in (1, 2, 3))
    assert error_counts <= to_multiset(violation_counts_df)
