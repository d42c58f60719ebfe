"""Check text counts against reference SQL and log ratios against Python n-gram counts."""

import re
from collections import Counter
from itertools import pairwise
from math import log

import pytest

from atlasmill.llm import quality_rules
from atlasmill.llm.quality_rules import (
    apply_rules,
    fit_log_ratios,
    select_trusted_documents,
)
from atlasmill.llm.queries import quality_rule_results
from atlasmill.llm.tables import read_table
from tests.llm.support import (
    documents,
    junk,
    make_edge_case_texts,
    prose,
    collect_rows,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import get_physical_plan


def assert_counts_match_sql(result, docs):
    expected = run_reference_sql("text_counts", docs)
    assert collect_rows(result.select(*expected[0]), "doc_id") == expected


def ngrams(text):
    tokens = re.findall(r"\w+|[^\w\s]+", text or "")
    return [*tokens, *pairwise([None, *tokens])]


def test_counts_match_known_values(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        f"{eight_gram} x {eight_gram} y",
        "z " * 9,
        "z " * 8,
        "é🙂 <b>\n \né🙂 <b>\n \n#",
        None,
    ]
    columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    actual = apply_rules(documents(spark, texts), [0]).select(*columns).collect()
    assert actual[:3] == [(18, 18, 0, 0, 16), (9, 9, 0, 0, 9), (8, 8, 0, 0, 0)]
    assert actual[3:] == [(5, 11, 5, 1, 0), (0, 0, 0, 0, 0)]


def test_edge_case_texts_with_conflicting_columns(spark):
    docs = documents(
        spark, [*make_edge_case_texts(), prose(1, 50) + prose(2, 300) + prose(1, 50)]
    )
    scored_df = apply_rules(
        with_conflicting_columns(docs, "kept", "N_WORDS"), fit_log_ratios(docs, docs)
    )
    assert_counts_match_sql(scored_df, docs)
    assert scored_df.filter("kept = base_failed OR log_ratio <> 0").isEmpty()
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scored_df))


def test_log_ratio_matches_python_reference(spark):
    raw = ["a b a b c", "a b. c", "a ### b ###", "a ### b ###", None, "c c"]
    raw_counts, target_counts = (
        Counter(g for text in corpus for g in ngrams(text)) for corpus in (raw, raw[:2])
    )
    scale = target_counts.total() / raw_counts.total()
    weights = {
        gram: log((target_counts[gram] + 1) / (n * scale + 1))
        for gram, n in raw_counts.items()
    }
    expected = [
        sum(map(weights.get, ngrams(text))) / max(len(ngrams(text)), 1) for text in raw
    ]
    docs = documents(spark, raw, [1, 2, 3, 3, None, 4])
    ratios = fit_log_ratios(docs, documents(spark, raw[:2]), prior_count=1)
    actual = [row["log_ratio"] for row in collect_rows(apply_rules(docs, ratios))]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_rejects_junk_and_keeps_clean_text_outside_target_corpus(spark):
    docs = documents(spark, [(junk if n >= 90 else prose)(n, 120) for n in range(108)])
    scored_df = apply_rules(docs, fit_log_ratios(docs, docs.filter("doc_id < 30")))
    assert [row["kept"] for row in collect_rows(scored_df, "doc_id")] == [True] * 90 + [
        False
    ] * 18


@pytest.mark.parametrize("bound", [2, 3])
def test_trusted_ids_are_broadcast_only_within_threshold(
    spark, as_if_large, monkeypatch, bound
):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_IDS", bound)
    trusted_df = select_trusted_documents(
        documents(spark, ["a", "b"]), documents(spark, [""] * 3, [1, 1, None])
    )
    assert ("Broadcast" in get_physical_plan(trusted_df)) == (bound == 3)
    assert trusted_df.select("text").collect() == [("b",)]


def test_empty_tables(spark):
    docs = documents(spark, [junk(0, 50)])
    empty_df = documents(spark, [])
    assert not any(fit_log_ratios(docs, empty_df)) and not any(
        fit_log_ratios(empty_df, docs)
    )
    assert apply_rules(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []


def test_quality_rule_results_query(spark, sample_dir):
    result = quality_rule_results(spark, sample_dir)
    assert_counts_match_sql(result, read_table(spark, sample_dir, "documents"))
    labels = read_table(spark, sample_dir, "labels")
    labelled_df = result.filter("NOT base_failed").join(labels, "doc_id")
    assert all(row["kept"] == row["quality"] for row in collect_rows(labelled_df))
