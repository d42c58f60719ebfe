"""Test Order MinHash against a reference implementation and check its sensitivity to changes."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from atlasmill.llm.fingerprints import (
    OrderMinHash,
    fingerprint_similarity,
    with_fingerprint,
)
from atlasmill.operators.frames import create_local_dataframe
from tests.llm.support import (
    documents,
    apply_random_edits,
    make_edge_case_texts,
    prose,
    collect_rows,
    with_conflicting_columns,
    words_of,
)

HIGH_PRECISION_MINHASH = OrderMinHash(size=512)


def signature_similarity(first, second, minhash=HIGH_PRECISION_MINHASH):
    return np.mean(minhash.signature(first) == minhash.signature(second))


def reference_numbered_kmers(text, k):
    occurrences = Counter()
    for start in range(max(len(text) - k, 0) + 1):
        kmer = text[start : start + k]
        yield kmer, occurrences[kmer]
        occurrences[kmer] += 1


def reference_kmer_tuples(text, minhash):
    kmers = list(reference_numbered_kmers(text, minhash.k))
    hashes = minhash.numbered_kmers(text).tolist()
    for multiplier in minhash.multipliers.tolist():
        ranked = sorted(
            range(len(kmers)), key=lambda pos: hashes[pos] * multiplier % 2**32
        )
        yield [kmers[pos] for pos in sorted(ranked[: minhash.tuple_length])]


def test_hashes_map_one_to_one_to_numbered_kmers():
    minhash = OrderMinHash(k=3)
    pairs = {
        pair
        for text in [
            "",
            "\0",
            "a",
            "ab",
            "aaaaaa",
            "abababab",
            "🙂é🙂é🙂é",
            prose(1, 300),
        ]
        for pair in zip(
            reference_numbered_kmers(text, 3), minhash.numbered_kmers(text), strict=True
        )
    }
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@pytest.mark.parametrize("n_words", [3, 60, 700])
def test_signatures_match_where_ordered_tuples_match(n_words):
    minhash = OrderMinHash(k=4, tuple_length=3)
    words = words_of(prose(2, n_words))
    texts = [" ".join(words), " ".join(words[n_words // 3 :] + words[: n_words // 3])]
    expected = [
        a == b
        for a, b in zip(*(reference_kmer_tuples(text, minhash) for text in texts))
    ]
    assert np.equal(*map(minhash.signature, texts)).tolist() == expected


def test_similarity_decreases_with_edits_reordering_and_repetition():
    text = " ".join(words_of(prose(3, 600)))
    similarities = [
        signature_similarity(text, apply_random_edits(text, 0, n_edits))
        for n_edits in (0, 5, 40, 200, 600)
    ]
    assert (
        similarities == sorted(similarities, reverse=True)
        and similarities[0] == 1
        and similarities[-1] < 0.01
    )
    swapped = text[len(text) // 2 :] + text[: len(text) // 2]
    assert (
        signature_similarity(text, swapped, OrderMinHash(tuple_length=1, size=512))
        > 0.98
    )
    assert 0.35 < signature_similarity(text, swapped) < 0.65
    assert signature_similarity(text, text * 3) < 0.2


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    texts = make_edge_case_texts()
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "fingerprint"
    )
    rows = collect_rows(with_fingerprint(docs_df))
    expected = [OrderMinHash().signature(text or "").tobytes() for text in texts]
    assert [row["fingerprint"] for row in rows] == expected
    assert len(set(expected)) == len({text or "" for text in texts})
    assert with_fingerprint(docs_df.limit(0)).collect() == []


def test_similarity_of_serialized_fingerprints(spark):
    text = prose(4, 200)
    first, second = (
        HIGH_PRECISION_MINHASH.signature(variant).tobytes()
        for variant in (text, text[100:])
    )
    pairs_df = create_local_dataframe(
        spark, zip([first] * 3, [first, second, None]), "a binary, b binary"
    )
    rows = pairs_df.select(
        F.hex("a").alias("a"), fingerprint_similarity(col("a"), col("b"))
    ).collect()
    assert [row[1] for row in rows] == [1, signature_similarity(text, text[100:]), None]
