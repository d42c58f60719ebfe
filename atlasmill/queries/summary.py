"""Queries for the summary mart and its underlying joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from atlasmill.functions import display
from atlasmill.model import COUNTRIES, CURRENCIES, LANGUAGES
from atlasmill.operators import mart
from atlasmill.plans.refresh import open_summary
from atlasmill.queries.trial import create_seeded_store
from atlasmill.sources import views
from atlasmill.sources.tables import read_star, read_table
from atlasmill.spec import KeyedAttribute


def summary_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's attributes with its currency and language names."""
    return mart.summary_mart(read_star(spark, data_dir), COUNTRIES)


def summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``countries_summary`` view over the stored tables and query it."""
    return views.scan_view(create_view(spark, data_dir), COUNTRIES)


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the summary view and return it with the display labels that SQL clients see."""
    return views.create_view(read_star(spark, data_dir), COUNTRIES)


def scan_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored tables to a temporary store and read its summary view."""
    return open_summary(create_seeded_store(spark, data_dir, COUNTRIES.tables))


def rename_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the country code and rename the remaining country columns to their display labels."""
    countries = read_table(spark, data_dir, "countries")
    return mart.rename_for_display(countries.drop("country_code"), COUNTRIES)


def join_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the full star schema into one row per country, currency and language."""
    return mart.join_star(read_star(spark, data_dir), COUNTRIES)


def star_join_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flat export: :func:`join_star` with only each country's code, name and region."""
    tables = read_star(spark, data_dir)
    tables["countries"] = tables["countries"].select(
        "country_code", "country_name", "region"
    )
    return mart.join_star(tables, COUNTRIES)


def join_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join countries to their currency codes. Countries without a currency get null."""
    tables = read_star(spark, data_dir)
    return mart.join_bridge(
        tables["countries"], [tables["countries_currencies"]], COUNTRIES
    )


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join language links to their language names. Orphaned links get null."""
    return _join_link_names(spark, data_dir, LANGUAGES)


def group_by_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the country rows in each summary group."""
    countries = read_table(spark, data_dir, "countries")
    return mart.group_by_attributes(countries, COUNTRIES, count("*").alias("row_count"))


def count_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the links with a non-null currency name for each linked country code."""
    named_link_count = count("currency_name").alias("named_links")
    return (
        _join_link_names(spark, data_dir, CURRENCIES)
        .groupBy("country_code")
        .agg(named_link_count)
    )


def string_agg_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the distinct language names for each linked country code."""
    names = display.string_agg_distinct(col("language_name")).alias("languages")
    return (
        _join_link_names(spark, data_dir, LANGUAGES).groupBy("country_code").agg(names)
    )


def empty_list_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency names for each linked country code, or ``N/A`` if all are null."""
    names = display.aggregate_names(col("currency_name")).alias("currencies")
    return (
        _join_link_names(spark, data_dir, CURRENCIES).groupBy("country_code").agg(names)
    )


def null_to_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's capital, replacing null with ``N/A`` as the summary does."""
    capital = display.null_to_label(col("capital")).alias("capital")
    return read_table(spark, data_dir, "countries").select("country_code", capital)


def _join_link_names(
    spark: SparkSession, data_dir: str, attribute: KeyedAttribute
) -> DataFrame:
    tables = read_star(spark, data_dir)
    return mart.join_dimension(
        tables[COUNTRIES.link_table(attribute)], tables, attribute
    )
