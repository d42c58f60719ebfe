"""Test speculative BPE against the tokenizers library and a reference merge implementation."""

import random
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given

from atlasmill.llm import bpe
from atlasmill.llm.queries import BYTE_BPE, WORD_BPE, bpe_round_trip
from atlasmill.llm.tokens import read_tokenizer_definition, resolve_tokenizer_path
from atlasmill.operators.frames import create_local_dataframe
from tests.llm.support import (
    TEXTS_STRATEGY,
    HYPOTHESIS_SETTINGS,
    documents,
    reference_token_ids,
    library_tokenizer,
    make_edge_case_texts,
    pack_uint32,
    prose,
    collect_rows,
    load_sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def codec():
    return bpe.BpeCodec(read_tokenizer_definition(resolve_tokenizer_path(BYTE_BPE)))


def reference_bpe_merge(word, merges):
    parts = list(word)
    while candidates := [
        (merges.index(p), pos) for pos, p in enumerate(pairwise(parts)) if p in merges
    ]:
        pos = min(candidates)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return parts


@pytest.mark.parametrize("seed", range(12))
def test_merge_table_matches_reference_on_random_vocabularies(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    pairs = []
    while len(tokens) < 16:
        pair = tuple(
            rng.choices(tokens, [1 / len(token) ** 2 for token in tokens], k=2)
        )
        if "".join(pair) not in tokens:
            tokens.append("".join(pair))
            pairs.append(pair)
    merges = bpe.MergeTable({token: id_ for id_, token in enumerate(tokens)}, pairs)
    reachable_ids = [
        id_
        for id_, token in enumerate(tokens)
        if reference_bpe_merge(token, pairs) == [token]
    ]
    assert merges.unreachable() == set(range(len(tokens))) - set(reachable_ids)
    left, right = np.array(list(product(reachable_ids, reachable_ids))).T
    for a, b, is_compatible in zip(left, right, merges.compatible(left, right)):
        word = tokens[a] + tokens[b]
        expected = [tokens.index(part) for part in reference_bpe_merge(word, pairs)]
        assert is_compatible == (expected == [a, b])
        assert merges.apply([tokens.index(letter) for letter in word]) == expected


def test_only_incorrect_proposals_are_flagged_for_remerging(codec):
    words = sorted(
        {word for word in prose(1, 3000).split() if word.isascii() and word.isalpha()}
    )
    proposed = codec.matcher.propose(words)
    mismatches = [
        n
        for n, word in enumerate(words)
        if list(proposed[n]) != reference_token_ids(BYTE_BPE, word)
    ]
    assert codec.failing_words(proposed).tolist() == mismatches
    assert 0 < len(mismatches) < len(words)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_random_texts_match_reference_and_round_trip(codec, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in ids] == [
        reference_token_ids(BYTE_BPE, text) for text in texts
    ]
    assert codec.decode(ids) == [text or "" for text in texts]


def test_handles_edge_cases_duplicates_and_conflicting_columns(spark):
    texts = make_edge_case_texts()
    path = resolve_tokenizer_path(BYTE_BPE)
    docs_df = with_conflicting_columns(
        documents(spark, texts, [None] * len(texts)), "IDS", "decoded"
    )
    rows = collect_rows(bpe.decode(bpe.encode(docs_df, path), path))
    assert [row["ids"] for row in rows] == [
        pack_uint32(reference_token_ids(BYTE_BPE, text)) for text in texts
    ]
    assert [row["decoded"] for row in rows] == [text or "" for text in texts]
    assert {row["a.b"] for row in rows} == {"own"} and "IDS" not in rows[0]
    assert bpe.round_trip(docs_df.limit(0), path).collect() == []


def test_decodes_truncated_sequences_and_unknown_ids(spark):
    cases = [reference_token_ids(BYTE_BPE, "数据 🙂")[1:-1], [64, 10**6, 65], []]
    ids_df = create_local_dataframe(
        spark, [*((pack_uint32(ids),) for ids in cases), (None,)], "ids binary"
    )
    expected = [
        library_tokenizer(BYTE_BPE).decode(ids, skip_special_tokens=False)
        for ids in cases
    ]
    decoded_df = bpe.decode(ids_df.coalesce(1), resolve_tokenizer_path(BYTE_BPE))
    assert [row["decoded"] for row in collect_rows(decoded_df)] == [*expected, ""]


def test_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeCodec(read_tokenizer_definition(resolve_tokenizer_path(WORD_BPE)))


def test_query_matches_reference_tokenizer(spark, sample_dir):
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_uint32(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in load_sample_texts(sample_dir).items()
        for ids in [reference_token_ids(BYTE_BPE, text)]
    ]
    assert sorted(bpe_round_trip(spark, sample_dir).collect()) == expected
