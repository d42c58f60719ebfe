"""Text tokenization with a cache, so each distinct word is encoded only once per worker."""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from atlasmill.llm.arrays import (
    TOKEN_ID,
    WHITE_SPACE,
    RaggedArray,
    byte_lookup_table,
    hash_rows,
)

CACHE_BYTES = 96 * 2**20

_PIECES_PER_CALL = 256
_LETTERS = byte_lookup_table(string.ascii_letters.encode())

# Normalizer and pre-tokenizer steps for which no token crosses a ``_find_split_points`` boundary:
# byte-level BPE, and lowercased BPE with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPLIT_SAFE_STEPS = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {"pattern": {"Regex": _WORD_PATTERN}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_definition(path: str) -> dict:
    """Parse a ``tokenizer.json`` file. It only needs to be accessible from the driver."""
    return json.loads(Path(path).read_text(encoding="utf-8"))


def broadcast_library_encoder(spark: SparkSession, path: str) -> Broadcast[TextEncoder]:
    """Broadcast an encoder backed by the ``tokenizers`` library. It adds no special tokens."""
    definition = read_tokenizer_definition(path)
    encoder = TextEncoder(
        _LibraryPieceEncoder(json.dumps(definition)), is_split_safe(definition)
    )
    return spark.sparkContext.broadcast(encoder)


def is_split_safe(definition: dict) -> bool:
    """Return whether encoding piece by piece is known to match encoding the whole text."""
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if step := definition[stage]:
            steps += step.get(steps_key, [step])
    is_known = any(
        len(known) == len(steps)
        and all(a | b == a for a, b in zip(steps, known, strict=True))
        for known in _SPLIT_SAFE_STEPS
    )
    return is_known and all(map(_is_token_split_safe, definition["added_tokens"]))


class TextEncoder:
    """Splits texts into roughly word-sized pieces and caches the token ids of each piece.

    When broadcast, each Python worker keeps one instance for the duration of a job. Pieces are
    looked up by hash and verified byte for byte. The cache resets above :data:`CACHE_BYTES`.
    """

    def __init__(
        self, encode_pieces: Callable[[list[str]], RaggedArray], cut: bool
    ) -> None:
        self._encode_pieces = encode_pieces
        self._cut = cut
        self._forget()

    def encode(self, column: pa.Array) -> RaggedArray:
        """Return the token ids of each text, treating null as empty."""
        texts = RaggedArray.from_binary(column)
        split_points = (
            _find_split_points(texts) if self._cut else np.unique(texts.offsets)
        )
        pieces = RaggedArray(texts.values, split_points).to_binary().dictionary_encode()
        cache_rows = self._rows_of(pieces.dictionary).take(pieces.indices.to_numpy())
        return self._ids.take(cache_rows).merged(
            np.searchsorted(split_points, texts.offsets)
        )

    def encode_with_end(self, column: pa.Array, end_id: int) -> RaggedArray:
        """Return the token ids of each text with ``end_id`` appended."""
        ids = self.encode(column)
        return RaggedArray.from_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _forget(self) -> None:
        """Reset the cache to the empty piece, whose sentinel hash keeps lookups in bounds."""
        self._pieces = RaggedArray.from_lengths(np.empty(0, np.uint8), [0])
        self._ids = RaggedArray.from_lengths(np.empty(0, TOKEN_ID), [0])
        self._hashes, self._rows = np.array([2**64 - 1], np.uint64), np.zeros(
            1, np.int32
        )

    def _rows_of(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache row of each piece, encoding and inserting any cache misses."""
        cache_arrays = (self._pieces, self._ids, self._hashes, self._rows)
        if sum(array.nbytes for array in cache_arrays) > CACHE_BYTES:
            self._forget()
        hashes = hash_rows(RaggedArray.from_binary(unique_pieces))
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = np.searchsorted(self._hashes, hashes[order])
        cache_rows = self._rows[positions]
        is_miss = pc.not_equal(self._pieces.to_binary().take(cache_rows), unique_pieces)
        misses = order[is_miss.to_numpy(zero_copy_only=False)[order]]
        if len(misses):
            new_pieces = unique_pieces.take(misses)
            cache_rows[misses] = len(self._ids) + np.arange(len(misses))
            texts = [
                p.decode(errors="replace")
                for p in new_pieces.to_numpy(zero_copy_only=False)
            ]
            self._ids = self._ids.followed_by(self._encode_pieces(texts))
            self._pieces = self._pieces.followed_by(RaggedArray.from_binary(new_pieces))
            self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
            self._rows = np.insert(self._rows, positions[misses], cache_rows[misses])
        return cache_rows


class _LibraryPieceEncoder:
    def __init__(self, definition: str) -> None:
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def __call__(self, pieces: list[str]) -> RaggedArray:
        ids, lengths = [], []
        for start in range(0, len(pieces), _PIECES_PER_CALL):
            batch = pieces[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_ID))
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return RaggedArray.from_lengths(np.concatenate(ids), np.concatenate(lengths))


def _find_split_points(texts: RaggedArray) -> np.ndarray:
    """Return offsets of text boundaries, whitespace runs, and punctuation after an ASCII letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), texts.values])
    pos = np.flatnonzero(texts.values < ord("0"))
    is_split = np.zeros(len(texts.values) + 1, bool)
    is_split[pos] = after_letter = _LETTERS.take(padded[pos + 2])
    pos = pos[~after_letter]
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three with E1, E2 or E3.
    may_follow_space = (
        (padded[pos + 2] <= ord(" "))
        | (padded[pos + 1] == 0xC2)
        | np.isin(padded[pos], (0xE1, 0xE2, 0xE3))
    )
    is_split[pos] = WHITE_SPACE[padded[pos + 3]] & ~may_follow_space
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


def _is_token_split_safe(added_token: dict) -> bool:
    is_context_sensitive = any(
        added_token[flag] for flag in ("single_word", "lstrip", "rstrip")
    )
    return not is_context_sensitive and min(added_token["content"]) >= "0"
