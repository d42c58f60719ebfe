"""Helpers for building small test inputs and comparing results regardless of row order."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import col, spark_partition_id

from atlasmill import COUNTRIES
from atlasmill.functions.json import string_marks
from atlasmill.operators.frames import create_local_dataframe
from atlasmill.queries.expected import expected_sql
from atlasmill.sources.files import Folder
from atlasmill.sources.landing import land_pages
from atlasmill.sources.scratch import application_folder, materialize, scratch_path
from atlasmill.sources.tables import SCHEMAS, table_path

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)

# Disable automatic broadcast joins and partition coalescing to simulate plans for large tables.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def hours_after_start(hours):
    return START_TIME + timedelta(hours=hours)


def table(spark, name, rows):
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def write_table(spark, path, name, rows):
    pq.write_table(table(spark, name, rows).toArrow(), path)


def make_feed_row(ordinal, record, snapshot_id=1, landed_at=START_TIME):
    """Build a feed row, serializing the record to JSON unless it is a string or None."""
    text = record if record is None or isinstance(record, str) else json.dumps(record)
    return (ordinal, snapshot_id, landed_at, text)


def make_feed_df(spark, *snapshots):
    """Build a feed from one record list per snapshot. Snapshot ids start at 1 and ``ord`` at 0."""
    records = [
        (record, n) for n, snapshot in enumerate(snapshots, 1) for record in snapshot
    ]
    return table(
        spark,
        "country_feed",
        [make_feed_row(i, *entry) for i, entry in enumerate(records)],
    )


def make_country_row(
    code, name=None, *, capital=None, region=None, area=None, population=None, gini=None
):
    area, gini = (
        None if value is None else Decimal(str(value)) for value in (area, gini)
    )
    return (code, name, None, capital, region, None, area, population, gini)


def make_star_schema(spark, **rows_by_table):
    """Build the five star schema tables, leaving unspecified tables empty."""
    return {
        name: table(spark, name, rows_by_table.get(name, []))
        for name in COUNTRIES.tables
    }


def to_multiset(rows):
    """Convert a DataFrame or a list of rows to a multiset of tuples."""
    return Counter(
        map(_plain, rows if isinstance(rows, list) else rows.toArrow().to_pylist())
    )


def contents(tables):
    return {name: to_multiset(rows) for name, rows in tables.items()}


def assert_matches_sql(spark, query, data_dir):
    result = query(spark, str(data_dir))
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
        reference = connection.sql(expected_sql(query))
        assert result.columns == reference.columns
        actual = to_multiset(result)
        expected = to_multiset(reference.fetchall())
    assert (
        actual == expected
    ), f"extra {list(actual - expected)[:3]}, missing {list(expected - actual)[:3]}"


def assert_rows(actual_df, schema, expected):
    """Assert that column names, column types and rows match, ignoring row order."""
    assert (
        actual_df.dtypes
        == create_local_dataframe(actual_df.sparkSession, [], schema).dtypes
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def split_json_arrays(spark, bodies):
    """Return each body's elements as JSON text, or None if the body is not a single JSON array."""
    string_marks_col = string_marks(col("body")).alias("string_marks")
    pages = create_local_dataframe(
        spark, enumerate(bodies), "page_no int, body string"
    ).select("*", string_marks_col)
    valid_pages = materialize(pages).dropna()
    records_by_page = {
        row.page_no: [] for row in valid_pages.select("page_no").collect()
    }
    for page_no, _, record in sorted(
        land_pages(valid_pages, scratch_path(spark, "pages")).collect()
    ):
        records_by_page[page_no].append(record)
    return [records_by_page.get(i) for i in range(len(bodies))]


def list_scratch_tables(spark):
    return set(Folder(spark, application_folder(spark)).matches("*"))


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _plain(value):
    if isinstance(value, dict):
        return _plain(list(value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_plain, value))
    if isinstance(value, float):
        return float(f"{value:.14g}")
    return value.timestamp() if isinstance(value, datetime) else value
