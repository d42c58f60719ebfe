"""Approximate aggregations with mergeable sketches, which avoid shuffling every distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    struct,
    xxhash64,
)

from atlasmill.functions import json
from atlasmill.model import COUNTRIES
from atlasmill.operators.joins import join_skewed
from atlasmill.operators.parsing import with_document
from atlasmill.sources.scratch import materialize, materialize_all

PERCENTILES = (10, 25, 50, 75, 90, 99)

# Bounds the relative rank error of each percentile at 1/2000.
QUANTILE_ACCURACY = 2_000

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
HLL_PRECISION = 14

# Limits each sketch to 4 KB so that sketches for a few thousand languages can still be broadcast.
REACH_PRECISION = 12

# Minimum fraction of rows for a key to be reported. With 2,000 counters the count error is under
# 0.1% of the rows, so every key above 0.5% is reported and no key below 0.25% is.
HOT_KEY_MIN_SHARE = 0.00375
HOT_KEY_COUNTERS = 2_000

# Each input partition produces a sketch. Pre-aggregate them into this many groups before the final
# merge so that no single task receives them all.
NUM_MERGE_GROUPS = 512


def estimate_region_quantiles(countries: DataFrame) -> DataFrame:
    """Estimate the :data:`PERCENTILES` of population, area and gini for each region."""
    measures = [
        col(name).cast("double").alias(name) for name in ("population", "area", "gini")
    ]
    estimates = percentile_approx(
        "value", [pct / 100 for pct in PERCENTILES], QUANTILE_ACCURACY
    )
    estimates_by_pct = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        countries.select("region", *measures)
        .unpivot("region", None, "measure", "value")
        .dropna(subset="value")
        .groupBy("region", "measure")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", explode(estimates_by_pct).alias("pct", "estimate"))
        .select("region", "measure", "pct", "value_count", "estimate")
    )


def estimate_distinct_keys(feed: DataFrame) -> DataFrame:
    """Estimate the per-snapshot and cumulative counts of distinct string keys."""
    # Prefix the key because the sketch ignores empty strings, which must be counted here.
    prefixed_key = concat(lit("="), "key")
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("snapshot_id"))
    return (
        _extract_string_keys(feed)
        .groupBy("snapshot_id", "merger")
        .agg(hll_sketch_agg(prefixed_key, HLL_PRECISION).alias("sketch"))
        .groupBy("snapshot_id")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .select(
            "snapshot_id",
            hll_sketch_estimate("sketch").alias("snapshot_keys"),
            hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
        )
    )


def find_hot_keys(feed: DataFrame) -> DataFrame:
    """Return the feed's high-frequency string keys with their ``estimated_rows``."""
    counters = expr(f"approx_top_k_accumulate(key, {HOT_KEY_COUNTERS})")
    merged_counters = expr(f"approx_top_k_combine(counters, {HOT_KEY_COUNTERS})")
    return (
        _extract_string_keys(feed)
        .dropna(subset="key")
        .groupBy("merger")
        .agg(counters.alias("counters"), count("*").alias("rows"))
        # Group by a constant: a global aggregate would fail on empty input, with no sketch to merge.
        .groupBy(lit(True))
        .agg(merged_counters.alias("counters"), F.sum("rows").alias("rows"))
        .select(
            inline(expr(f"approx_top_k_estimate(counters, {HOT_KEY_COUNTERS})")), "rows"
        )
        .filter(col("count") >= col("rows") * HOT_KEY_MIN_SHARE)
        .select(
            col("item").alias(COUNTRIES.key.path), col("count").alias("estimated_rows")
        )
    )


def estimate_language_reach(links: DataFrame) -> DataFrame:
    """Estimate how many countries share at least one language with each country.

    Builds an HLL sketch of the countries for each language, then unions the sketches once per
    distinct language set, identified by a 128-bit fingerprint. The union's estimate is corrected
    using the error of the individual sketches, measured against exact counts.
    """
    links = materialize(links.dropna().distinct())
    fingerprint = struct(
        *(
            bit_xor(xxhash64(lit(salt), "language_code")).alias(salt)
            for salt in ("a", "b")
        )
    )
    aggregates = materialize_all(
        {
            "countries": links.groupBy("country_code").agg(
                count("*").alias("language_count"), fingerprint.alias("languages")
            ),
            "sketches": links.groupBy("language_code").agg(
                hll_sketch_agg("country_code", REACH_PRECISION).alias("sketch"),
                count("*").alias("users"),
            ),
        }
    )
    countries = aggregates["countries"]
    sketches = aggregates["sketches"].withColumn(
        "estimated_users", hll_sketch_estimate("sketch")
    )
    representatives = countries.groupBy("languages").agg(
        F.min("country_code").alias("country_code")
    )
    representative_links = join_skewed(
        links, representatives, ["country_code"], spread_by=["language_code"]
    )
    correction = F.sum("users") / F.sum("estimated_users")
    estimate = F.round(hll_sketch_estimate(hll_union_agg("sketch")) * correction)
    reach = (
        join_skewed(
            representative_links,
            sketches,
            ["language_code"],
            spread_by=["country_code"],
        )
        .groupBy("country_code", "languages")
        .agg(estimate.cast("bigint").alias("reach"))
        .drop("country_code")
    )
    country_reach = join_skewed(
        countries, reach, ["languages"], spread_by=["country_code"]
    )
    return country_reach.drop("languages")


def _extract_string_keys(feed: DataFrame) -> DataFrame:
    """Extract each row's ``key``; null if the record is malformed or the key is not a JSON string."""
    key = json.string_field(col("document"), COUNTRIES.key.path)
    keys = with_document(feed).select("snapshot_id", key.alias("key"))
    return keys.withColumn("merger", spark_partition_id() % NUM_MERGE_GROUPS)
