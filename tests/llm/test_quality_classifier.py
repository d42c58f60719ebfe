"""Tests for quality classifier held-out accuracy, calibration and co-training."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from atlasmill.llm.arrays import RaggedArray
from atlasmill.llm.logistic import (
    Classifier,
    Examples,
    fit_calibrated,
    probability,
    fit_logistic_regression,
)
from atlasmill.llm.quality_classifier import CoTrainingConfig, classify, co_train
from atlasmill.llm.quality_views import content_terms
from atlasmill.llm.queries import classifier_predictions, run_quality_classifier
from atlasmill.llm.tables import SCHEMAS, read_documents, read_table
from atlasmill.operators.frames import create_local_dataframe
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_texts,
    prose,
    collect_rows,
    load_sample_texts,
    with_conflicting_columns,
)


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, bad boolean")


def test_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = rng.random(20_000) < probability(features @ [2, -1] + 0.5)
    assert fit_logistic_regression(features, labels) == pytest.approx(
        [2, -1, 0.5], abs=0.08
    )


def test_log_odds_sums_weights_of_matching_terms_only():
    classifier = Classifier(np.array([3, 2**30 + 7]), np.array([1.0, 10.0]), -0.5)
    rows = [[], [3], [], [7, 2**16 + 3], [3, 5, 2**30 + 7], [2**31 - 1], []]
    actual = classifier.log_odds(
        RaggedArray.from_lists(pa.array(rows, pa.list_(pa.int32())))
    )
    assert actual.tolist() == [-0.5, 0.5, -0.5, -0.5, 10.5, -0.5, -0.5]


@pytest.fixture(scope="module")
def insult_classifier():
    """Train a classifier on texts where every fourth contains a variant of a synthetic insult."""
    is_bad = np.arange(200) % 4 == 0
    texts = [
        prose(n, 80) + bad * f" blockh{prose(n, 1)}"
        for n, bad in enumerate(is_bad.tolist())
    ]
    examples = Examples(list(content_terms(pa.array(texts))), is_bad)
    return fit_calibrated(examples, examples.take(np.arange(0)), 0)[0]


def test_detects_unseen_word_variants(insult_classifier):
    texts = [
        f"{prose(300, 80)} {word}" for word in ("Blockheads", "blockheaded", "blossom")
    ]
    log_odds = insult_classifier.log_odds(content_terms(pa.array(texts)))
    assert (log_odds > 0).tolist() == [True, True, False]


def test_large_vocabulary_does_not_collide_with_predictive_terms(insult_classifier):
    numbers = " ".join(map(str, range(2_000_000)))
    assert insult_classifier.log_odds(content_terms(pa.array([numbers])))[0] < 0


def test_held_out_accuracy_and_calibration(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = read_table(spark, data_dir, "labels")
    is_held_out = col("doc_id") % 3 == 0
    scored_df = run_quality_classifier(
        read_documents(spark, data_dir), labels.where(~is_held_out)
    )
    rows = (
        scored_df.drop("text")
        .join(labels.where(is_held_out), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert ((rows.p_junk > 0.5) == (rows.quality == 0)).mean() > 0.99
    assert rows.kept[(rows.quality == 1) & (rows.toxic == 0)].mean() > 0.98
    assert rows.kept[rows.toxic == 1].mean() < 0.1
    assert rows.p_junk.mean() == pytest.approx((rows.quality == 0).mean(), abs=0.01)
    assert rows.p_toxic.mean() == pytest.approx(rows.toxic.mean(), abs=0.02)


def test_co_training_learns_unlabelled_signals_across_views(spark):
    """Labelled spam has the term "pills" and source "farm"; unlabelled spam has only one of them."""

    def make_documents_df(specs):
        rows = [
            (n, f"{prose(n, 60)} {offer}", "xx", source, 400)
            for n, (offer, source) in specs
        ]
        return create_local_dataframe(spark, rows, SCHEMAS["documents"])

    labelled = [("", "news"), ("pills", "farm")] * 150
    docs = make_documents_df(
        enumerate(labelled + [("loans", "farm"), ("pills", "mill"), ("", "news")] * 150)
    )
    labels = make_labels_df(spark, [(n, bool(n % 2)) for n in range(300)])
    baseline, co_trained = (
        classify(
            make_documents_df([(999, ("loans", "mill"))]),
            co_train(docs, labels, config),
        ).first()
        for config in (CoTrainingConfig(rounds=0), CoTrainingConfig())
    )
    assert baseline.kept and baseline.p_bad_content < 0.1 and baseline.p_bad_page < 0.6
    assert (
        not co_trained.kept
        and co_trained.p_bad_content > 0.9
        and co_trained.p_bad_page > 0.9
    )


def test_edge_case_rows_and_labels_with_conflicting_columns(spark):
    texts = [
        (junk if n % 4 == 0 else prose)(n, 80) for n in range(120)
    ] + make_edge_case_texts()
    ids = [n if n < 120 else (None, 500)[n % 2] for n in range(len(texts))]
    base_df = documents(spark, texts, ids)
    docs = with_conflicting_columns(
        base_df.union(base_df), "kept", "labels", "document", "page"
    )
    labels = [(n, n % 4 == 0) for n in range(80)] + [
        (1, None),
        (4, False),
        (None, True),
        (-1, True),
    ]
    rows = collect_rows(
        classify(
            docs,
            co_train(docs, make_labels_df(spark, labels), CoTrainingConfig(rounds=1)),
        )
    )
    assert [row["kept"] for row in rows[:120]] == [n % 4 != 0 for n in range(120)]
    assert rows[: len(texts)] == rows[len(texts) :]
    assert all(0 <= row["p_bad"] <= 1 and row["page"] == "own" for row in rows)


@pytest.mark.parametrize("marks", [[], [(0, False)], [(0, None)]])
def test_keeps_all_documents_when_none_are_labelled_bad(spark, marks):
    docs = documents(spark, [prose(0, 30), junk(1, 30), None])
    model = co_train(docs, make_labels_df(spark, marks), CoTrainingConfig(rounds=1))
    assert all(row["kept"] for row in collect_rows(classify(docs, model)))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        classify(docs, co_train(docs, make_labels_df(spark, [(0, True)]))).collect()
        == []
    )


def test_classifier_predictions_query(spark, sample_dir):
    rows = collect_rows(classifier_predictions(spark, sample_dir), "doc_id")
    assert [row["doc_id"] for row in rows] == list(load_sample_texts(sample_dir))
    assert 0.6 < np.mean([row["kept"] for row in rows]) < 0.95
