"""Integrity checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from atlasmill.model import COUNTRIES
from atlasmill.operators import integrity
from atlasmill.plans import audit
from atlasmill.sources.tables import read_star, read_table


def validate_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each of the twelve constraints, with an overall pass/fail result."""
    return integrity.validate_star(read_star(spark, data_dir), COUNTRIES)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate primary keys in all five tables."""
    output_columns = [
        "table_name",
        "country_code",
        "code",
        "problem",
        "row_count",
        "distinct_rows",
    ]
    return audit.find_key_violations(read_star(spark, data_dir)).select(*output_columns)


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that reference a missing country, currency or language."""
    return audit.find_orphan_links(read_star(spark, data_dir))


def misspelled_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find correctable orphan codes that differ from a known code only in case or padding."""
    return audit.find_misspelled_codes(read_star(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return countries whose area, population or gini is out of range, with the invalid value."""
    violations = audit.find_range_violations(read_table(spark, data_dir, "countries"))
    return violations.withColumn("bad_value", col("bad_value").cast("decimal(21,2)"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and string lengths for every stored column."""
    return audit.profile_columns(read_star(spark, data_dir))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate country codes in the countries table."""
    return integrity.check_primary_key(
        read_table(spark, data_dir, "countries"), ["country_code"]
    )


def check_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find composite keys in the language links that contain nulls or are duplicated."""
    links = read_table(spark, data_dir, "countries_languages")
    return integrity.check_primary_key(links, ["country_code", "language_code"])


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency link rows, as stored, that reference an unknown country."""
    tables = read_star(spark, data_dir)
    links = tables["countries_currencies"]
    countries = tables["countries"]
    return integrity.check_foreign_key(links, countries, "country_code")


def check_predicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full country rows that violate a range rule, once per violated rule."""
    return integrity.check_predicates(
        read_table(spark, data_dir, "countries"), COUNTRIES.rules
    )
