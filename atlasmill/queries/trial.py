"""Temporary stores and databases for queries that publish tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from atlasmill.sources.catalog import CatalogDatabase
from atlasmill.sources.scratch import scratch_path
from atlasmill.sources.store import Store
from atlasmill.sources.tables import read_table


def create_empty_store(spark: SparkSession) -> Store:
    return Store(spark, scratch_path(spark, "store"))


def create_seeded_store(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> Store:
    """Create a store whose live version is a copy of the given input tables."""
    store = create_empty_store(spark)
    store.publish({name: read_table(spark, data_dir, name) for name in table_names})
    return store


def create_trial_database(spark: SparkSession) -> str:
    """Create a catalog database located in the scratch folder and return its name."""
    name = f"trial_{uuid.uuid4().hex}"
    CatalogDatabase(spark, name).create(scratch_path(spark, "database"))
    return name
