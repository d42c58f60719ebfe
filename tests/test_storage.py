"""Tests for versioned stores, scratch space, clustered layouts and catalog databases."""

import json
import uuid
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from atlasmill import COUNTRIES
from atlasmill.queries.feed import response_check
from atlasmill.sources import scratch
from atlasmill.sources.catalog import CatalogDatabase
from atlasmill.sources.layout import cluster_for_write, read_cluster
from atlasmill.sources.store import ConcurrentCommitError, NotPublishedError
from atlasmill.sources.tables import read_table
from atlasmill.sources.views import create_view, scan_view
from tests.awkward_tables import REGIONS, generate_edge_case_tables
from tests.support import to_multiset, table, write_table


def local(uri):
    return Path(unquote(urlparse(uri).path))


@pytest.fixture(scope="module")
def star(spark):
    rows_by_table = generate_edge_case_tables(seed=5)
    return {name: table(spark, name, rows_by_table[name]) for name in COUNTRIES.tables}


def test_written_tables_are_invisible_until_committed(spark, store):
    files = store.write("numbers", spark.range(3))
    with pytest.raises(NotPublishedError):
        store.table("numbers")
    store.commit(store.live(), {"numbers": files}, reason="first load")
    assert store.table("numbers").count() == 3
    assert store.live().notes == {"reason": "first load"}


def test_publish_preserves_other_tables_and_older_versions(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(2)})
    store.publish({"a": spark.range(0)})
    assert {name: df.count() for name, df in store.tables().items()} == {"a": 0, "b": 2}
    assert store.table("a").columns == ["id"]
    assert store.table("a", store.version(1)).count() == 1


def test_commit_from_stale_base_version_is_rejected(spark, store):
    base_version = store.publish({"a": spark.range(1)})
    store.publish({"a": spark.range(2)}, base_version)
    with pytest.raises(ConcurrentCommitError):
        store.publish({"a": spark.range(3)}, base_version)
    assert store.table("a").count() == 2


def test_restore_creates_new_version_from_existing_files(spark, store):
    first_version = store.publish({"a": spark.range(1)})
    store.publish({"a": spark.range(2)})
    restored = store.restore(1)
    assert (restored.number, restored.tables, restored.notes) == (
        3,
        first_version.tables,
        {"restored": 1},
    )
    with pytest.raises(NotPublishedError, match="no version 9"):
        store.restore(9)


def test_unused_folders_are_not_referenced_by_retained_versions(spark, store):
    first_version = store.publish({"a": spark.range(1), "b": spark.range(1)})
    second_version = store.publish({"a": spark.range(2)})
    store.derived_from(second_version).publish({"c": spark.range(1)})
    store.restore(1)
    assert store.unused_folders(keep=2) == []
    unused = [
        path.removeprefix(f"{store.root}/") for path in store.unused_folders(keep=1)
    ]
    assert unused == ["derived/000000000002", *second_version.tables["a"].folders]
    assert (
        store.table("a", second_version).count() == 2
        and store.live().tables == first_version.tables
    )


def test_live_version_tracks_latest_commit(store):
    for version_number in range(20):
        assert store.live().number == version_number
        store.commit(store.live(), {})


def test_scratch_scope_removes_only_its_own_tables(spark):
    single_row_df = spark.range(1, numPartitions=1)
    (unscoped_file,) = scratch.materialize(single_row_df).inputFiles()
    with scratch.scratch_scope(spark):
        (scoped_file,) = scratch.materialize_all({"a": single_row_df})["a"].inputFiles()
        assert local(scoped_file).exists()
    assert local(unscoped_file).exists() and not local(scoped_file).exists()


def test_cluster_requires_shared_scratch_directory(spark, monkeypatch):
    monkeypatch.setattr(scratch, "SETTING", "spark.unset.for.this.test")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.scratch_path(spark, "rows")


def test_region_read_prunes_files_from_other_regions(star, store):
    countries_df = star["countries"]
    files = store.write("countries", cluster_for_write(countries_df, COUNTRIES))
    for region in {*REGIONS, "Nowhere"}:
        region_df = read_cluster(store, files, COUNTRIES, region)
        assert to_multiset(region_df) == to_multiset(
            [row for row in countries_df.collect() if row.region == region]
        )
        for path in region_df.inputFiles():
            assert set(pq.ParquetFile(local(path)).read()["region"].to_pylist()) == {
                region
            }


def test_large_region_is_split_into_files_sorted_by_population(
    spark, store, as_if_large
):
    population = when(col("id") % 2 == 0, 500).otherwise(F.abs(F.hash("id")) % 1000)
    countries_df = spark.range(8000).select(
        col("id").alias("country_code"),
        lit("Vast").alias("region"),
        population.alias("population"),
    )
    paths = store.read(
        store.write("countries", cluster_for_write(countries_df, COUNTRIES))
    ).inputFiles()
    populations_per_file = [
        pq.ParquetFile(local(path)).read()["population"].to_pylist() for path in paths
    ]
    assert all(values == sorted(values) for values in populations_per_file)
    assert max(map(len, populations_per_file)) < 2000


def test_catalog_view_matches_summary_and_drop_removes_only_star_tables(
    spark, star, tmp_path
):
    database = CatalogDatabase(spark, f"test_{uuid.uuid4().hex}")
    database.create(str(tmp_path / "database"))
    database.save({"bystander": spark.range(1)})
    for _ in range(2):
        database.load_star(star, COUNTRIES)
    view_df = database.existing([COUNTRIES.view])[COUNTRIES.view]
    expected_df = create_view(star, COUNTRIES)
    assert view_df.dtypes == expected_df.dtypes and to_multiset(view_df) == to_multiset(
        expected_df
    )
    database.drop_star(COUNTRIES)
    assert [path.name for path in (tmp_path / "database").iterdir()] == ["bystander"]
