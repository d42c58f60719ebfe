"""Reports, graph analysis, approximate aggregations and models for the country data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from atlasmill.plans import models, networks, reports, sketches
from atlasmill.sources.tables import read_feed, read_star, read_table


def region_top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most populous countries in each region."""
    return reports.region_top_countries(read_table(spark, data_dir, "countries"))


def merged_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct country codes that the summary merges because all their attributes match."""
    return reports.merged_countries(read_table(spark, data_dir, "countries"))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate country count, population, area, density and inequality by region and overall."""
    return reports.region_totals(read_table(spark, data_dir, "countries"))


def currency_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country count and population for each currency, including unused currencies."""
    return reports.currency_usage(read_star(spark, data_dir))


def region_top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five languages in each region by country count."""
    return reports.region_top_languages(read_star(spark, data_dir))


def language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-occurring language pairs and the overlap between their sets of countries."""
    return networks.compute_language_pairs(
        read_table(spark, data_dir, "countries_languages")
    )


def currency_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of countries linked by shared currencies."""
    return networks.find_currency_zones(read_star(spark, data_dir))


def language_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shared-language hops from each country to one that uses the most common language."""
    return networks.compute_language_hops(read_star(spark, data_dir))


def country_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve which codes refer to the same country by linking shared official names and flags."""
    return networks.resolve_country_identities(read_feed(spark, data_dir))


def approx_region_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of population, area and gini for each region."""
    return sketches.estimate_region_quantiles(read_table(spark, data_dir, "countries"))


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-snapshot and cumulative counts of distinct raw keys."""
    return sketches.estimate_distinct_keys(read_feed(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high-frequency raw keys in the feed, such as a replayed country or the empty key."""
    return sketches.find_hot_keys(read_feed(spark, data_dir))


def approx_language_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many countries share at least one language with each country."""
    return sketches.estimate_language_reach(
        read_table(spark, data_dir, "countries_languages")
    )


def impute_gini(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's Gini index from its region, area and population."""
    return models.impute_gini(read_table(spark, data_dir, "countries"))


def predict_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each country's region from its currencies and languages."""
    return models.predict_region(read_star(spark, data_dir))


def country_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster countries into four peer groups by size and density."""
    return models.cluster_peer_groups(read_table(spark, data_dir, "countries"))
