"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from atlasmill.llm.minhash import MinHash
from atlasmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from atlasmill.llm.queries import near_duplicate_components
from atlasmill.operators import joins
from tests.llm.support import (
    documents,
    apply_random_edits,
    lower_words,
    make_edge_case_texts,
    prose,
    load_sample_texts,
    with_conflicting_columns,
)


def brute_force_groups(texts, shingle_size):
    shingles = {}
    for doc_id, text in texts.items():
        words = lower_words(text)
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return sorted(
        (n, len(shingles[n]), min(groups[n]), n == min(groups[n])) for n in texts
    )


def hard_texts():
    """Build star, chain, near-threshold, shared-passage and heavily duplicated test documents."""
    star_center, base_text, passage = (prose(seed, 150) for seed in (101, 102, 103))
    chain = [prose(104, 150)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], step, 3))
    numbered_words = [f"n{n}" for n in range(104)]
    texts = [
        *make_edge_case_texts(),
        *chain,
        star_center,
        *(apply_random_edits(star_center, seed, 4) for seed in range(40)),
        *(apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(60)),
        *(passage + prose(seed, seed % 60) for seed in range(200, 260)),
        *[prose(105, 50), prose(105, 50).upper()] * 60,
        *(" ".join(numbered_words[:end]) for end in (103, 83, 66)),
    ]
    return dict(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def collect_duplicate_groups(spark, texts, **options):
    docs_df = with_conflicting_columns(
        documents(spark, list(texts.values()), list(texts)), "label", "kept"
    )
    return sorted(
        near_duplicate_groups(docs_df, MinHash(shingle_words=4), **options).collect()
    )


def test_hard_cases_match_brute_force(spark):
    texts = hard_texts()
    assert collect_duplicate_groups(spark, texts) == brute_force_groups(texts, 4)


def test_hard_cases_match_brute_force_with_small_blocks_and_salted_joins(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 10)
    texts = hard_texts()
    assert collect_duplicate_groups(spark, texts, block_size=2) == brute_force_groups(
        texts, 4
    )


def test_match_counts_follow_binomial_distribution_used_for_threshold():
    minhash = MinHash(shingle_words=1)
    match_counts = []
    for pair in range(400):
        words = [f"{pair}.{n}" for n in range(100)]
        texts = pa.array([" ".join(words[:90]), " ".join(words[10:])])
        match_counts.append(
            np.equal(*minhash.signatures(minhash.shingle_sets(texts))).sum()
        )
    assert np.mean(match_counts) == pytest.approx(128 * 0.8, abs=0.7)
    assert np.var(match_counts) == pytest.approx(128 * 0.8 * 0.2, rel=0.2)
    assert 64 < minhash.min_matches < min(match_counts)
    with pytest.raises(ValueError):
        MinHash(size=4)


def test_drop_near_duplicates_handles_duplicate_rows_and_null_ids(spark):
    text = prose(1, 200)
    texts = [
        text,
        text,
        apply_random_edits(text, 1, 1),
        apply_random_edits(text, 1, 1),
        text,
        None,
        None,
    ]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [1, 1, 2, 2, None, 3, 4]), "kept"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        3,
        4,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    actual = sorted(near_duplicate_components(spark, sample_dir).collect())
    assert actual == brute_force_groups(load_sample_texts(sample_dir), 4)
