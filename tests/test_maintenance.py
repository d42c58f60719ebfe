"""Check the stored results and idempotency of deletes, repairs and merges."""

import pytest
from pyspark.sql.functions import col

from atlasmill import COUNTRIES
from atlasmill.operators.integrity import validate_star
from atlasmill.operators.mart import summary_mart
from atlasmill.plans import maintenance
from atlasmill.plans.audit import find_orphan_links
from atlasmill.plans.refresh import read_live_star
from tests.awkward_tables import generate_edge_case_tables
from tests.support import to_multiset, contents, table


@pytest.fixture(scope="module")
def inputs(spark):
    return {
        name: table(spark, name, rows)
        for name, rows in generate_edge_case_tables(seed=3).items()
    }


@pytest.fixture
def star(inputs, store):
    tables = {name: inputs[name] for name in COUNTRIES.tables}
    store.publish(tables)
    return tables


def test_delete_by_predicate_cascades_without_creating_orphans(star, store):
    delete_requests = (
        star["countries"].filter(col("region") == "North").select("country_code")
    )
    maintenance.apply_delete_requests(delete_requests, store)
    live_tables = read_live_star(store)
    deleted_keys = {row.country_code for row in delete_requests.collect()} - {None}
    for name in ("countries", "countries_currencies", "countries_languages"):
        expected = [
            row for row in star[name].collect() if row.country_code not in deleted_keys
        ]
        assert to_multiset(live_tables[name]) == to_multiset(expected)
    assert to_multiset(live_tables["currencies"]) == to_multiset(star["currencies"])
    assert to_multiset(find_orphan_links(live_tables)) <= to_multiset(
        find_orphan_links(star)
    )


def test_incremental_summary_matches_full_rebuild(inputs, star, store):
    store.publish({COUNTRIES.view: summary_mart(star, COUNTRIES)})
    requests = inputs["delete_requests"]
    assert maintenance.delete_from_mart(requests, star, store).count() > 0
    assert maintenance.delete_from_mart(requests, star, store).count() == 0
    maintenance.apply_delete_requests(requests, store)
    assert to_multiset(store.table(COUNTRIES.view)) == to_multiset(
        summary_mart(read_live_star(store), COUNTRIES)
    )


def test_repair_reconciles_row_counts_and_is_idempotent(star, store):
    maintenance.repair_star(star, store)
    repaired = read_live_star(store)
    assert validate_star(repaired, COUNTRIES).first().all_passed
    quarantine_counts = dict(
        store.table("quarantine").groupBy("table_name").sum("row_count").collect()
    )
    for name in COUNTRIES.tables:
        assert repaired[name].count() + quarantine_counts[name] == star[name].count()

    maintenance.repair_star(repaired, store)
    assert contents(read_live_star(store)) == contents(repaired)
    assert store.table("quarantine").isEmpty()


def test_upsert_publishes_reported_rows_and_is_idempotent(inputs, star, store):
    merged = to_multiset(
        maintenance.upsert_entities(inputs["country_feed"], store).drop("action")
    )
    assert (
        to_multiset(store.table("countries"))
        == merged
        != to_multiset(star["countries"])
    )
    rerun_df = maintenance.upsert_entities(inputs["country_feed"], store)
    assert {row.action for row in rerun_df.collect()} == {"kept", "unchanged"}
    assert to_multiset(store.table("countries")) == merged


def test_merge_dimensions_is_idempotent(inputs, star, store):
    merged = maintenance.merge_dimensions(inputs["country_feed"], store)
    maintenance.merge_dimensions(inputs["country_feed"], store)
    for name, df in merged.items():
        assert (
            to_multiset(star[name])
            < to_multiset(df.drop("added_in"))
            == to_multiset(store.table(name))
        )


def test_sync_links_reports_exact_changes_and_is_idempotent(inputs, star, store):
    for name, changes_df in maintenance.sync_links(
        inputs["country_feed"], store
    ).items():
        before, after = set(to_multiset(star[name])), set(
            to_multiset(store.table(name))
        )
        expected = [(*pair, "inserted") for pair in after - before]
        expected += [(*pair, "deleted") for pair in before - after]
        assert expected and to_multiset(changes_df) == to_multiset(expected)
    rerun_changes = maintenance.sync_links(inputs["country_feed"], store)
    assert all(changes_df.isEmpty() for changes_df in rerun_changes.values())
