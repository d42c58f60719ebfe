"""Check that chunked tokenization matches the reference tokenizer's ids for the full text."""

import pyarrow as pa
import pytest
from hypothesis import given

from atlasmill.llm import tasks, tokens
from atlasmill.llm.arrays import RaggedArray, hash_rows, split_runs
from atlasmill.llm.queries import BYTE_BPE, WORD_BPE
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TEXTS_STRATEGY,
    HYPOTHESIS_SETTINGS,
    reference_token_ids,
    words_of,
)


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def encoding(request, spark):
    return (
        request.param,
        tokens.broadcast_library_encoder(
            spark, tokens.resolve_tokenizer_path(request.param)
        ).value,
    )


def assert_matches_reference_tokenizer(tokenizer_name, encoder, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        reference_token_ids(tokenizer_name, text) for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_random_texts_match_reference_tokenizer(encoding, texts):
    assert_matches_reference_tokenizer(*encoding, texts)


def test_cache_eviction_does_not_change_token_ids(encoding, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 0)
    for _ in range(2):
        assert_matches_reference_tokenizer(*encoding, EDGE_CASE_TEXTS)


def test_hash_collisions_do_not_change_token_ids(encoding, monkeypatch):
    monkeypatch.setattr(tokens, "hash_rows", lambda rows: hash_rows(rows) % 3)
    for _ in range(2):
        assert_matches_reference_tokenizer(*encoding, EDGE_CASE_TEXTS)


def test_only_known_tokenizers_are_split_safe():
    definition = tokens.read_tokenizer_definition(
        tokens.resolve_tokenizer_path(BYTE_BPE)
    )
    assert tokens.is_split_safe(definition)
    assert not tokens.is_split_safe(definition | {"normalizer": {"type": "Strip"}})
    token_with_space = definition["added_tokens"][0] | {"content": "two words"}
    assert not tokens.is_split_safe(definition | {"added_tokens": [token_with_space]})


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_word_splitting_and_hashing(texts):
    words, offsets = split_runs(
        RaggedArray.from_binary(pa.array([""] + texts, pa.string())[1:])
    )
    decoded = [word.tobytes().decode() for word in words]
    assert [decoded[start:end] for start, end in zip(offsets, offsets[1:])] == list(
        map(words_of, texts)
    )
    hashes = hash_rows(words).tolist()
    assert len(set(hashes)) == len(set(decoded)) == len(set(zip(hashes, decoded)))


def test_slices_are_bounded_and_complete(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_BYTES", 10)
    texts = pa.array(["abcd", None, "abcd", "x" * 50, "", "ab", "abcdefgh", "abc"])
    chunks = [texts[row_slice].to_pylist() for row_slice in tasks.slice_by_bytes(texts)]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(filter(None, chunk[1:]))) < 10 for chunk in chunks)
