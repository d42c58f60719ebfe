"""Impute missing values in the country table and cluster countries into peer groups.

The models exclude countries with duplicate codes. Countries whose code is divisible by five are
held out as a test set, so every result shows how the model performs on unseen rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    first,
    lit,
    log,
    min_by,
    sqrt,
    struct,
    var_pop,
    when,
)

from atlasmill.model import COUNTRIES
from atlasmill.operators.frames import Tables
from atlasmill.operators.joins import join_skewed
from atlasmill.plans.audit import union_star_tables
from atlasmill.sources.scratch import materialize

HOLD_OUT_EVERY = 5
NUM_PEER_GROUPS = 4


def impute_gini(countries: DataFrame) -> DataFrame:
    """Predict the Gini index by least squares, with per-region intercepts and shared slopes.

    The features are log area and log population, centered on their region means. Missing features
    default to the region mean, and unseen regions use the global means. Fitting takes two
    aggregations; only their results are collected to the driver.
    """
    features = ["log_area", "log_population"]
    df = materialize(
        _filter_unique_keys(countries, "region", "area", "population", "gini").select(
            "country_code",
            "region",
            "gini",
            _split(col("gini") >= 0, "impute"),
            log("area").alias("log_area"),
            log("population").alias("log_population"),
        )
    )
    train = df.filter(col("split") == "train")
    mean_exprs = [
        avg(col(name).cast("double")).alias(f"mean_{name}")
        for name in ("gini", *features)
    ]
    global_means = train.agg(*mean_exprs).first()
    region_means = materialize(train.groupBy("region").agg(*mean_exprs))
    df = join_skewed(df, region_means, ["region"], "left", null_safe=True)

    def get_mean(name: str) -> Column:
        return coalesce(
            f"mean_{name}", lit(global_means[f"mean_{name}"]).cast("double")
        )

    def center(name: str) -> Column:
        return coalesce(col(name) - get_mean(name), lit(0.0))

    centered = [center(name) for name in features]
    slopes = _fit_least_squares(
        df.filter(col("split") == "train"), centered, center("gini")
    )
    estimate = get_mean("gini") + sum(
        x * slope for x, slope in zip(centered, slopes, strict=True)
    )
    clipped = when(estimate < 0, 0.0).when(estimate > 100, 100.0).otherwise(estimate)
    prediction = F.round(clipped, 6).alias("predicted_gini")
    return df.select("country_code", "split", "gini", prediction)


def predict_region(tables: Tables) -> DataFrame:
    """Predict each country's region by a weighted vote over its currencies and languages.

    Each code votes for its most frequent region, weighted by that region's share of the countries
    using the code. Countries with no known code fall back to the most frequent region overall.
    """
    df = materialize(
        _filter_unique_keys(tables["countries"], "region").select(
            "country_code", _split(col("region") != "", "predict"), "region"
        )
    )
    train = df.filter(col("split") == "train").drop("split")
    link_tables = {
        name: tables[name] for name in map(COUNTRIES.link_table, COUNTRIES.attributes)
    }
    links = materialize(union_star_tables(link_tables).dropna().distinct())
    code_keys = ["table_name", "code"]
    # Add one to the denominator to down-weight rare codes. Decimals make sums order-independent.
    weight = (F.max("count") / (F.sum("count") + 1)).cast("decimal(7,6)")
    votes = materialize(
        join_skewed(links, train, ["country_code"], spread_by=code_keys)
        .groupBy(*code_keys, "region")
        .count()
        .groupBy(*code_keys)
        .agg(_argmax_region("count").alias("region"), weight.alias("weight"))
    )
    top_regions = (
        join_skewed(links, votes, code_keys, spread_by=["country_code"])
        .groupBy("country_code", "region")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("country_code")
        .agg(_argmax_region("weight").alias("elected"))
    )
    fallback_region = (
        train.groupBy("region").count().agg(_argmax_region("count")).first()[0]
    )
    prediction = coalesce("elected", lit(fallback_region)).alias("predicted_region")
    return df.join(top_regions, "country_code", "left").select(*df.columns, prediction)


def cluster_peer_groups(
    countries: DataFrame, num_groups: int = NUM_PEER_GROUPS
) -> DataFrame:
    """Cluster countries by log area and log density with k-means.

    Groups are numbered from 1, ordered by their minimum country code.
    """
    area = col("area").cast("double")
    population = col("population")
    points = materialize(
        _filter_unique_keys(countries, "area", "population")
        .filter((area > 0) & (population > 0))
        .select(
            "country_code",
            log(area).alias("log_area"),
            log(population / area).alias("log_density"),
        )
    )
    rms_radius = points.agg(sqrt(var_pop("log_area") + var_pop("log_density"))).first()[
        0
    ]
    if not rms_radius:
        return points.withColumn("peer_group", lit(1))
    vectors = points.withColumn(
        "features", array_to_vector(array("log_area", "log_density"))
    )
    model = KMeans(k=num_groups, seed=1, maxIter=100, tol=rms_radius / 1000).fit(
        vectors
    )
    clustered = model.transform(vectors)
    min_codes = (
        clustered.groupBy("prediction")
        .agg(F.min("country_code").alias("first"))
        .collect()
    )
    cluster_order = [
        row.prediction for row in sorted(min_codes, key=lambda row: row.first)
    ]
    group_id = array_position(lit(cluster_order), col("prediction")).cast("int")
    return clustered.select(*points.columns, group_id.alias("peer_group"))


def _filter_unique_keys(countries: DataFrame, *columns: str) -> DataFrame:
    return (
        countries.dropna(subset="country_code")
        .groupBy("country_code")
        .agg(count("*").alias("rows"), *(first(name).alias(name) for name in columns))
        .filter(col("rows") == 1)
        .drop("rows")
    )


def _split(is_labeled: Column, unlabeled_split: str) -> Column:
    is_held_out = col("country_code") % HOLD_OUT_EVERY == 0
    labeled_split = when(is_held_out, "test").otherwise("train")
    return when(is_labeled, labeled_split).otherwise(unlabeled_split).alias("split")


def _fit_least_squares(
    df: DataFrame, features: list[Column], target: Column
) -> list[float]:
    """Solve the normal equations for the slopes, with a small ridge term to avoid singularity."""
    products = [
        coalesce(F.sum(x * y), lit(0.0)) for x in features for y in (*features, target)
    ]
    sums = np.reshape(df.agg(array(*products)).first()[0], (len(features), -1))
    return np.linalg.solve(sums[:, :-1] + np.eye(len(features)), sums[:, -1]).tolist()


def _argmax_region(score_col: str) -> Column:
    """Aggregate to the highest-scoring region, breaking ties by ascending code point order."""
    return min_by("region", struct(-col(score_col), "region"))
