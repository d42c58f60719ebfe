"""Test unigram scores, the model's gradient and normalization, and held-out likelihood."""

import random
import zlib
from collections import Counter
from dataclasses import replace
from math import isfinite, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from atlasmill.llm.arrays import RaggedArray
from atlasmill.llm.language_model import LanguageModelConfig, score_documents
from atlasmill.llm.log_bilinear import LogBilinear
from atlasmill.llm.queries import language_model_scores
from atlasmill.llm.vocabulary import SYMBOL_DTYPE, count_words, collect_head_vocabulary
from tests.llm.support import (
    documents,
    lower_words,
    make_edge_case_texts,
    prose,
    collect_rows,
    load_sample_texts,
    with_conflicting_columns,
)

SMALL_SETTINGS = LanguageModelConfig(symbol_words=24, word_classes=8, dim=8, rounds=2)


def assert_unigram_columns(rows, texts, held_out):
    tokens = [[*lower_words(text), None] for text in texts]
    counts = Counter(
        token
        for doc_tokens, is_held_out in zip(tokens, held_out)
        if not is_held_out
        for token in doc_tokens
    )
    total = counts.total() + len(counts) + 1
    for row, doc_tokens, is_held_out in zip(rows, tokens, held_out, strict=True):
        actual = [
            row[name] for name in ("held_out", "n_tokens", "n_known", "train_tokens")
        ]
        assert actual == [
            is_held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        ]
        assert row["base_score"] == pytest.approx(
            sum(log10((counts[t] + 1) / total) for t in doc_tokens)
        )
        assert isfinite(row["score"]) and row["score"] < 0


def make_random_model():
    rng = np.random.default_rng(1)
    model = LogBilinear.initial(rng.dirichlet(np.ones(7)), context=2, dim=3)
    return replace(model, weights=rng.normal(0, 0.7, len(model.weights)))


def test_contrastive_loss_gradient_matches_finite_differences():
    model = make_random_model()
    rng = np.random.default_rng(2)
    contexts = rng.integers(8, size=(10, 2))
    symbols = rng.integers(7, size=(2, 5))
    noise = rng.integers(7, size=(2, 4))

    def loss(weights):
        perturbed = replace(model, weights=weights)
        scores = perturbed.predict(contexts)[1] @ perturbed.tables(weights)[
            2
        ].T - np.log(4 * model.noise)
        target_scores = np.take_along_axis(scores, symbols.reshape(-1, 1), axis=1)
        noise_scores = np.take_along_axis(scores, np.repeat(noise, 5, axis=0), axis=1)
        return (
            np.logaddexp(0, -target_scores).sum() + np.logaddexp(0, noise_scores).sum()
        )

    deltas = 1e-6 * np.eye(len(model.weights))
    numerical_gradient = [
        (loss(model.weights + delta) - loss(model.weights - delta)) / 2e-6
        for delta in deltas
    ]
    assert model.gradient(contexts, symbols, noise) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_probabilities_sum_to_one_and_contexts_respect_document_boundaries():
    model = make_random_model()
    log_probs = model.log_probabilities(np.tile([3, 7], (7, 1)), np.arange(7))
    assert np.exp(log_probs).sum() == pytest.approx(1)
    contexts = model.contexts(RaggedArray.from_lengths(np.array([1, 2, 3, 4]), [3, 1]))
    assert contexts.tolist() == [[7, 7], [1, 7], [2, 1], [7, 7]]


def test_within_class_probabilities_sum_to_one_including_unseen_word(spark):
    vocabulary = collect_head_vocabulary(
        count_words(documents(spark, [prose(1, 500)]), 4), 10_000, 6, 4
    )
    words = [word.decode() for word in vocabulary.words.to_pylist()]
    encoded = vocabulary.encode(pa.array(words))
    end_log_prob = encoded["log_shares"][words.index("")]
    word_probs = 10 ** (
        encoded["log_shares"] - end_log_prob * np.array([word != "" for word in words])
    )
    symbols = [
        row[0] for row in RaggedArray.from_binary(encoded["symbols"], SYMBOL_DTYPE)
    ]
    unseen_probs = np.append(1 / vocabulary.masses[:4], np.zeros(6))
    assert np.bincount(symbols, word_probs) + unseen_probs == pytest.approx(1)


def test_head_vocabulary_and_join_give_same_scores_on_edge_cases(spark, as_if_large):
    texts = make_edge_case_texts()
    docs_df = with_conflicting_columns(
        documents(spark, texts), "score", "row", "symbols"
    )
    held_out = when(col("doc_id") % 4 == 1, True)
    head_only_rows = collect_rows(
        score_documents(docs_df, held_out, SMALL_SETTINGS), "doc_id"
    )
    joined_df = score_documents(
        docs_df.repartition(5), held_out, replace(SMALL_SETTINGS, head_words=60)
    )
    assert_unigram_columns(
        head_only_rows, texts, [n % 4 == 1 for n in range(len(texts))]
    )
    for row, expected in zip(
        collect_rows(joined_df, "doc_id"), head_only_rows, strict=True
    ):
        assert row == pytest.approx(expected)


def test_learned_word_order_generalizes_to_held_out_text(spark):
    rng = random.Random(0)

    def make_cyclic_sequence(n_words):
        steps = rng.choices([1, 2], k=n_words)
        return [f"w{pos % 20}" for pos in np.cumsum(steps) + rng.randrange(20)]

    held_out_words = make_cyclic_sequence(500)
    texts = [
        held_out_words,
        rng.sample(held_out_words, 500),
        *(make_cyclic_sequence(500) for _ in range(200)),
    ]
    docs_df = documents(spark, [" ".join(words) for words in texts])
    two_task_config = replace(SMALL_SETTINGS, least_tokens_per_task=30_000)
    scored_df = score_documents(docs_df, col("doc_id") < 2, two_task_config)
    ordered, shuffled = collect_rows(scored_df, "doc_id")[:2]
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert shuffled["score"] < ordered["base_score"] < 2 * ordered["score"]


def test_handles_duplicates_null_ids_and_empty_training_set(spark):
    texts = ["a b", "a b", "a b"]
    docs_df = documents(spark, texts, [1, 1, None])
    for is_held_out in (False, True):
        assert_unigram_columns(
            collect_rows(score_documents(docs_df, lit(is_held_out), SMALL_SETTINGS)),
            texts,
            [is_held_out] * 3,
        )
    assert (
        score_documents(documents(spark, []), lit(False), SMALL_SETTINGS).collect()
        == []
    )


def test_query_outperforms_unigram_baseline(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    rows = collect_rows(language_model_scores(spark, sample_dir), "doc_id")
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts]
    assert_unigram_columns(rows, texts.values(), held_out)
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
