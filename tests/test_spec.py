"""Tests for custom star schema specs."""

import json
from decimal import Decimal

import pytest

from atlasmill import COUNTRIES, Field, KeyedAttribute, StarSpec
from atlasmill.plans import refresh
from atlasmill.plans.audit import union_star_tables
from atlasmill.plans.history import build_entity_history
from atlasmill.plans.maintenance import upsert_entities
from atlasmill.queries.loading import refresh_with_quarantine, spec_driven_star
from atlasmill.sources.tables import read_feed
from tests.support import to_multiset, make_feed_df

PRODUCTS_SPEC = {
    "entity": "products",
    "key": {"name": "product_id", "type": "bigint", "path": "ids.own"},
    "fields": [
        {
            "name": "title",
            "type": "varchar(5)",
            "path": "texts",
            "pick": "first_value",
            "label": "T",
        },
        {
            "name": "price",
            "type": "decimal(4,1)",
            "path": "offer.net.amount",
            "label": "Price",
        },
        {"name": "in_stock", "type": "boolean", "path": "in stock"},
    ],
    "attributes": [
        {
            "table": "taxes",
            "path": "offer.taxes",
            "code": {"name": "tax_code", "type": "text"},
            "members": [{"name": "percent", "type": "int"}],
            "label": "Taxes",
        }
    ],
    "rules": [{"name": "chk_price", "column": "price", "condition": "price >= 0.5"}],
}


def test_custom_star_schema_is_normalized_validated_and_published(spark, store):
    spec = StarSpec.from_dict(PRODUCTS_SPEC)
    offer = {"net": {"amount": 0.45}, "taxes": {"vat": 19, "eco": 2, "odd": "7"}}
    texts = {"fr": "Vis", "en": "Screw"}
    records = [
        {"ids": {"own": 1}, "texts": texts, "offer": offer, "in stock": True},
        {"ids": {"own": 2}, "offer": {"taxes": []}},
        {"ids": {"own": 3}, "offer": {"net": 5}},
        {"ids": {"own": 4}, "in stock": "true"},
        {"ids": 5},
    ]
    assert refresh.refresh_latest(make_feed_df(spark, records), store, spec).published
    assert to_multiset(refresh.open_summary(store, spec)) == to_multiset(
        [("Vis", Decimal("0.5"), True, "19, 2"), (None, None, None, "N/A")]
    )
    assert to_multiset(
        refresh.get_rejects_store(store).table("rejects").select("ord", "status")
    ) == to_multiset(
        [(1, "bad_taxes"), (2, "malformed"), (3, "malformed"), (4, "invalid_key")]
    )
    invalid_price_record = {"ids": {"own": 1}, "offer": {"net": {"amount": 0.44}}}
    assert not refresh.refresh_latest(
        make_feed_df(spark, [invalid_price_record]), store, spec
    ).published


def test_attributes_and_rules_are_optional(spark, store):
    spec = StarSpec(
        "things", Field("thing_id", "int", "id"), (Field("word", "text", "word"),)
    )
    assert refresh.refresh_latest(
        make_feed_df(spark, [{"id": "7", "word": "a"}]), store, spec
    ).published
    assert refresh.open_summary(store, spec).collect() == [("a",)]


def test_common_column_names_do_not_collide_with_internal_columns(spark, store):
    column_names = (
        "name",
        "code",
        "count",
        "order",
        "values",
        "least",
        "digest",
        "is_new",
        "before",
    )
    sizes = KeyedAttribute(
        "links", "sizes", Field("key", "text"), (Field("value", "int"),)
    )
    fields = tuple(Field(name, "text", "word") for name in column_names)
    spec = StarSpec("things", Field("id", "int", "id"), fields, (sizes,))
    feed_df = make_feed_df(spark, [{"id": 7, "word": "a", "sizes": {"s": 1}}])
    expected_values = ["a"] * len(column_names)
    assert refresh.refresh_latest(feed_df, store, spec).published
    assert upsert_entities(feed_df, store, spec).collect() == [
        (7, *expected_values, "unchanged")
    ]
    assert build_entity_history(feed_df, spec).collect() == [
        (7, 1, 1, None, *expected_values)
    ]
    union_df = union_star_tables(store.tables(), spec).select("code", "name")
    assert to_multiset(union_df) == to_multiset([("a", "a"), ("s", "1"), ("s", None)])


def test_countries_spec_row_counts_match_quarantine_refresh(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    grouped = spec_driven_star(spark, data_dir, COUNTRIES).groupBy(
        "snapshot_id", "table_name"
    )
    expected_counts_df = refresh_with_quarantine(spark, data_dir).drop("rejected_rows")
    assert to_multiset(grouped.count()) == to_multiset(expected_counts_df)


def test_example_spec_extracts_different_fields_from_same_feed(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    records = {row.ord: row.record for row in read_feed(spark, data_dir).collect()}
    territories = (
        spec_driven_star(spark, data_dir).filter("table_name = 'territories'").collect()
    )
    assert any(row.subregion for row in territories)
    for row in territories:
        record = json.loads(records[row.ord])
        assert row.territory_id == int(record["ccn3"])
        assert row.subregion == record.get("subregion")
        assert row.flag_svg == record.get("flags", {}).get("svg")
        assert row.inhabitants is None or 0 < row.inhabitants == record["population"]


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"entity": "drop table"}, "identifier"),
        (
            {"key": {"name": "product_id", "type": "text", "path": "id"}},
            "int or bigint",
        ),
        (
            {"fields": [{"name": "price", "type": "money", "path": "p"}]},
            "unknown column type",
        ),
        ({"fields": [{"name": "ord", "type": "int", "path": "p"}]}, "reserved"),
        ({"fields": [{"name": "price", "type": "int", "path": "a..b"}]}, "dotted path"),
        (
            {"fields": [{"name": "percent", "type": "int", "path": "p"}]},
            "used twice: percent",
        ),
        (
            {"key": {"name": "code", "type": "int", "path": "id"}},
            "only text can be called code",
        ),
        ({"order_by": "weight"}, "unknown columns: weight"),
    ],
)
def test_invalid_spec_raises_descriptive_error(change, complaint):
    with pytest.raises(ValueError, match=complaint):
        StarSpec.from_dict({**PRODUCTS_SPEC, **change})
