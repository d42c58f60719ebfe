"""Readers for the input tables, using explicit schemas to avoid schema inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atlasmill.model import COUNTRIES

SCHEMAS = {
    "country_feed": "ord bigint, snapshot_id bigint, landed_at timestamp, record string",
    "fetch_responses": (
        "response_id bigint, page_no bigint, attempt int, fetched_at timestamp, "
        "http_status int, body string"
    ),
    "snapshot_schedule": "snapshot_id bigint, scheduled_at timestamp",
    "countries": (
        "country_code bigint, country_name string, official_country_name string, capital string, "
        "region string, flag_url string, area decimal(12,2), population bigint, gini decimal(4,2)"
    ),
    "currencies": "currency_code string, currency_name string, currency_symbol string",
    "languages": "language_code string, language_name string",
    "countries_currencies": "country_code bigint, currency_code string",
    "countries_languages": "country_code bigint, language_code string",
    "browse_requests": (
        "request_id bigint, requested_at timestamp, region_filter string, sort_column string, "
        "sort_desc boolean, page_index int, selected_rows array<int>"
    ),
    "delete_requests": (
        "delete_id bigint, requested_at timestamp, country_code bigint, currency_code string, "
        "language_code string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's ``<name>.parquet`` file or folder."""
    return f"{data_dir}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet files at ``path`` with the schema of the named input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_feed")


def read_star(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the five stored tables of the country star schema."""
    return {name: read_table(spark, data_dir, name) for name in COUNTRIES.tables}
