"""Check sketch estimates against exact counts and evaluate models on held-out rows."""

import json
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from atlasmill.plans import models, sketches
from atlasmill.sources.tables import read_star
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    to_multiset,
    make_country_row,
    make_feed_df,
    make_star_schema,
    table,
)


@pytest.fixture(scope="module")
def sample(spark, data_root):
    return read_star(spark, str(data_root / "sf0.1"))


@pytest.fixture(scope="module", params=["sample", "awkward"])
def star(request, spark, sample):
    return (
        sample
        if request.param == "sample"
        else make_star_schema(spark, **generate_edge_case_tables(seed=7))
    )


@pytest.fixture(scope="module")
def keys():
    """Return string keys for three snapshots: many rare, and some near the hot-key threshold."""
    rng = random.Random(1)
    frequent_key_counts = {"004": 6000, "": 300, "near": 125, "far": 55, "𝔘 ": 200}
    skewed_keys = [str(rng.randrange(10**6)) for _ in range(16_000)]
    skewed_keys += Counter(frequent_key_counts).elements()
    return [[], skewed_keys, [*skewed_keys[:500], "", "new"]]


@pytest.fixture(scope="module")
def feed(spark, keys):
    ignored_records = (
        ['{"ccn3":4}'] * 500 + ['{"ccn3":"x","ccn3":"x"}'] * 500 + ["cut {", None]
    )
    return make_feed_df(
        spark,
        *(
            [json.dumps({"ccn3": k}) for k in snapshot] + ignored_records
            for snapshot in keys
        ),
    )


def test_distinct_keys(feed, keys):
    seen = set()
    for row, snapshot in zip(
        sorted(sketches.estimate_distinct_keys(feed).collect()), keys, strict=True
    ):
        seen |= set(snapshot)
        assert row.snapshot_keys == pytest.approx(len(set(snapshot)), rel=0.03)
        assert row.keys_so_far == pytest.approx(len(seen), rel=0.03)


def test_empty_string_counts_as_distinct_key(spark):
    assert sketches.estimate_distinct_keys(
        make_feed_df(spark, [{"ccn3": ""}])
    ).collect() == [(1, 1, 1)]


def test_hot_keys(feed, keys):
    exact = Counter(key for snapshot in keys for key in snapshot)
    estimates = dict(sketches.find_hot_keys(feed).collect())
    assert estimates.keys() == {"004", "", "near", "𝔘 "}
    assert all(
        abs(estimates[key] - exact[key]) <= 0.001 * exact.total() for key in estimates
    )


def test_region_quantiles(star):
    values = defaultdict(list)
    for row in star["countries"].collect():
        for measure in ("population", "area", "gini"):
            if row[measure] is not None:
                values[row.region, measure].append(float(row[measure]))
    estimates = sketches.estimate_region_quantiles(star["countries"]).collect()
    assert len(estimates) == 6 * len(values)
    for row in estimates:
        exact = np.array(values[row.region, row.measure])
        assert row.value_count == len(exact)
        assert (exact < row.estimate).sum() <= (row.pct + 0.1) / 100 * len(exact) + 1
        assert (exact <= row.estimate).sum() >= (row.pct - 0.1) / 100 * len(exact) - 1


def test_language_reach(star):
    languages_by_country = defaultdict(set)
    countries_by_language = defaultdict(set)
    for code, language in star["countries_languages"].dropna().collect():
        languages_by_country[code].add(language)
        countries_by_language[language].add(code)
    actual = sketches.estimate_language_reach(star["countries_languages"]).collect()
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [(c, len(langs)) for c, langs in languages_by_country.items()]
    )
    estimates = {
        (frozenset(languages_by_country[row.country_code]), row.reach) for row in actual
    }
    assert len(estimates) == len(set(map(frozenset, languages_by_country.values())))
    for languages, reach in estimates:
        exact = len(set().union(*(countries_by_language[lang] for lang in languages)))
        assert reach == pytest.approx(exact, rel=0.05, abs=2)


def test_gini_imputation_beats_mean_baseline_on_held_out_rows(sample):
    rows = models.impute_gini(sample["countries"]).toPandas().astype({"gini": float})
    test = rows[rows.split == "test"]
    train_mean = rows[rows.split == "train"].gini.mean()
    assert np.linalg.norm(test.predicted_gini - test.gini) < 0.5 * np.linalg.norm(
        train_mean - test.gini
    )


def test_gini_is_predicted_for_all_rows_without_test_set_leakage(star):
    countries = star["countries"]
    is_held_out = (col("country_code") % 5 == 0) & (col("gini") >= 0)
    perturbed_df = countries.withColumn(
        "gini", when(is_held_out, 1).otherwise(col("gini"))
    )
    before, after = (
        to_multiset(models.impute_gini(df).drop("gini"))
        for df in (countries, perturbed_df)
    )
    assert before == after
    assert all(0 <= predicted <= 100 for *_, predicted in before)


def test_region_prediction_accuracy_on_held_out_rows(sample):
    test = models.predict_region(sample).where("split = 'test'").toPandas()
    assert (test.region == test.predicted_region).mean() > 0.8


def test_region_prediction_learns_from_training_rows_only(spark):
    regions = {1: "East", 2: "West", 3: "West", 5: "Held out", 6: None, 7: "", 8: None}
    invalid_key_rows = [(9, "A"), (9, "A"), (None, "B")]
    currencies = [(1, "AAA"), (5, "AAA"), (5, "NEW"), (6, "AAA"), (8, "NEW"), (8, None)]
    tables = make_star_schema(
        spark,
        countries=[
            make_country_row(c, region=r)
            for c, r in [*regions.items(), *invalid_key_rows]
        ],
        countries_currencies=currencies,
        countries_languages=[(2, "AAA"), (7, "AAA")],
    )
    predictions = models.predict_region(tables).select(
        "country_code", "split", "predicted_region"
    )
    assert to_multiset(predictions) == to_multiset(
        [
            (1, "train", "East"),
            (2, "train", "West"),
            (3, "train", "West"),
            (5, "test", "East"),
        ]
        + [(6, "predict", "East"), (7, "predict", "West"), (8, "predict", "West")]
    )


def test_predictions_are_null_without_training_rows(spark):
    tables = make_star_schema(
        spark,
        countries=[
            make_country_row(5, region="A", gini=30),
            make_country_row(6, gini=-1),
        ],
    )
    assert to_multiset(
        models.impute_gini(tables["countries"]).drop("gini")
    ) == to_multiset([(5, "test", None), (6, "impute", None)])
    assert {
        row.predicted_region for row in models.predict_region(tables).collect()
    } == {None}


def test_peer_groups_are_compact_and_numbered_by_min_country_code(sample):
    rows = (
        models.cluster_peer_groups(sample["countries"])
        .toPandas()
        .sort_values("country_code")
    )
    assert list(rows.peer_group.unique()) == [1, 2, 3, 4]
    points = rows[["log_area", "log_density"]].to_numpy()
    centroids = (
        rows.groupby("peer_group")[["log_area", "log_density"]].mean().to_numpy()
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), rows.peer_group - 1]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() > 0.99
    assert (
        assigned_sq_distances.sum() < 0.25 * ((points - points.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("areas", [[5, 5, 5], [900, 5, 900, 5]])
def test_identical_points_share_a_peer_group(spark, areas):
    countries = [
        make_country_row(n, area=area, population=10)
        for n, area in enumerate([*areas, 0, None])
    ]
    actual = sorted(
        models.cluster_peer_groups(table(spark, "countries", countries)).collect()
    )
    assert [row.peer_group for row in actual] == [
        1 + (area != areas[0]) for area in areas
    ]
