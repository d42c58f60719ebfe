"""Speculative byte-level BPE: tokenize greedily, verify, and fall back to exact BPE on failure.

A token sequence is the BPE encoding of a word if and only if every adjacent pair is the BPE
encoding of its own bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
The longest-match candidate can therefore be verified pairwise, vectorized across all words.

No step shuffles. Every input row, including duplicates, produces an output row, and empty input
produces empty output. Null or empty text has no ids, and texts and words may be of any length.
Other columns pass through unless overwritten by an output column of the same name.
"""

from __future__ import annotations

import heapq
import re
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from atlasmill.llm.arrays import TOKEN_ID, RaggedArray, lengths_to_offsets
from atlasmill.llm.tasks import ColumnBatch, with_computed_columns
from atlasmill.llm.tokens import TextEncoder, is_split_safe, read_tokenizer_definition

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SYMBOL_TO_BYTE = dict(zip(count(0x100), sorted(set(range(256)) - set(_PRINTABLE))))

# Each added token gets a unique symbol, starting at this code point. No token contains symbol 0.
_FIRST_ADDED_SYMBOL = 0x10000
_NO_MERGE_RANK = np.iinfo(np.int32).max


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Added tokens in the text map to their own ids."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(texts: pa.Array) -> ColumnBatch:
        return {"ids": codec.value.encode(texts).to_binary()}

    return with_computed_columns(docs, encode_batch, "ids binary", "text")


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` text column.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    codec = _broadcast_codec(df, tokenizer_path)

    def decode_batch(ids: pa.Array) -> ColumnBatch:
        return {"decoded": codec.value.decode(RaggedArray.from_binary(ids, TOKEN_ID))}

    return with_computed_columns(df, decode_batch, "decoded string", "ids")


def round_trip(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine :func:`encode` and :func:`decode` in one Python worker per task instead of two."""
    codec = _broadcast_codec(docs, tokenizer_path)

    def round_trip_batch(texts: pa.Array) -> ColumnBatch:
        ids = codec.value.encode(texts)
        return {"ids": ids.to_binary(), "decoded": codec.value.decode(ids)}

    return with_computed_columns(
        docs, round_trip_batch, "ids binary, decoded string", "text"
    )


class MergeTable:
    """BPE merge rules, mapping each token pair to its rank and merged token."""

    def __init__(self, vocabulary: dict[str, int], merges: list) -> None:
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        rules = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self._by_pair = {
            (a, b): (rank, merged_id) for rank, (a, b, merged_id) in enumerate(rules)
        }
        left_ids, right_ids, self._made = np.array(rules, np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left_ids << 32 | right_ids)
        self._left, self._right, self._rank = np.full(
            (3, max(vocabulary.values()) + 1), -1
        )
        ranks = np.arange(len(rules))
        self._left[self._made], self._right[self._made] = left_ids, right_ids
        self._rank[self._made] = ranks
        in_order = np.maximum(self._rank[left_ids], self._rank[right_ids]) < ranks
        if not in_order.all() or (self._rank[self._made] != ranks).any():
            raise ValueError("each merge must make a new token of two earlier ones")

    def unreachable(self) -> set[int]:
        """Return the ids of tokens that BPE never emits because their bytes merge differently."""
        merged, unreachable_ids = self._made, set()
        is_compatible = self.compatible(
            self._left[merged], self._right[merged], self._rank[merged]
        )
        for (a, b), (rank, token) in self._by_pair.items():
            if not is_compatible[rank] or a in unreachable_ids or b in unreachable_ids:
                unreachable_ids.add(token)
        return unreachable_ids

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Check, per token pair, that no merge ranked below ``rank_limit`` crosses its boundary.

        The merges on either side of the boundary are undone, latest first. A cross-boundary merge
        would have applied if it ranks before the one just undone; BPE breaks ties by taking the
        leftmost pair.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            boundary_rank = self._pairs.get_indexer(left << 32 | right)
            crossed = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_compatible[pending[crossed]] = False
            is_active = ~crossed & (
                np.maximum(self._rank[left], self._rank[right]) >= 0
            )
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
            left_is_later = self._rank[left] > self._rank[right]
            rank_limit = np.where(
                left_is_later, self._rank[left], self._rank[right] + 1
            )
            left = np.where(left_is_later, self._right[left], left)
            right = np.where(left_is_later, right, self._left[right])
        return is_compatible

    def apply(self, tokens: list[int]) -> list[int]:
        """Run exact BPE on the single-byte tokens of one word in O(n log n) time."""
        lookup, size = self._by_pair.get, len(tokens)
        tokens = [*tokens, None]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (merge, pos)
            for pos in range(size - 1)
            if (merge := lookup((tokens[pos], tokens[pos + 1])))
        ]
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if lookup((tokens[pos], tokens[right_pos])) is not merge:
                continue
            tokens[pos], tokens[right_pos] = merge[1], None
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for start in (prev_pos[pos], pos):
                if start >= 0 and (
                    merge := lookup((tokens[start], tokens[next_pos[start]]))
                ):
                    heapq.heappush(heap, (merge, start))
        return [token for token in tokens if token is not None]


class TokenTrie:
    """A token trie with traversal vectorized across all positions in a batch of words."""

    def __init__(self, vocabulary: dict[str, int]) -> None:
        prefixes = sorted(
            {token[: end + 1] for token in vocabulary for end in range(len(token))}
        )
        node_ids = {prefix: node for node, prefix in enumerate([*prefixes, ""])}
        self._root = node_ids[""]
        self._edges = pd.Index(
            [node_ids[prefix[:-1]] << 32 | ord(prefix[-1]) for prefix in prefixes]
        )
        self._token_at = np.array([vocabulary.get(prefix, -1) for prefix in prefixes])

    def propose(self, words: list[str]) -> RaggedArray:
        """Tokenize each word from left to right by greedy longest match."""
        text = "".join(f"{word}\0" for word in words)
        symbols = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        tokens, jumps = self._longest_from_each(symbols)
        is_start = np.zeros(len(symbols), bool)
        frontier = word_starts[:-1]
        while not is_start[frontier].all():
            is_start[frontier] = True
            frontier, jumps = jumps[is_start], jumps[jumps]
        starts = np.flatnonzero(is_start & (symbols > 0))
        return RaggedArray(tokens[starts], np.searchsorted(starts, word_starts))

    def _longest_from_each(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token at each position and its exclusive end offset."""
        active = np.arange(len(symbols))
        tokens = np.full(len(symbols), -1)
        ends = active.copy()
        nodes = np.full(len(symbols), self._root)
        depth = 0
        while len(active):
            nodes = self._edges.get_indexer(nodes << 32 | symbols[active + depth])
            active = active[nodes >= 0]
            nodes = nodes[nodes >= 0]
            depth = depth + 1
            node_tokens = self._token_at[nodes]
            matched = active[node_tokens >= 0]
            tokens[matched], ends[matched] = (
                node_tokens[node_tokens >= 0],
                matched + depth,
            )
        return tokens, ends


class BpeCodec:
    """Encoder and decoder for the ``tokenizer.json`` of a plain byte-level BPE.

    Only pre-tokenization is delegated to the tokenizers library, because word splitting must use
    exactly the same Unicode version.
    """

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        options = (
            "dropout",
            "ignore_merges",
            "continuing_subword_prefix",
            "end_of_word_suffix",
        )
        is_plain = model["type"] == "BPE" and not any(map(model.get, options))
        if not is_plain or definition["normalizer"] or not is_split_safe(definition):
            raise ValueError("only plain byte-level BPE is supported")
        if not model["vocab"].keys() >= set(ByteLevel.alphabet()):
            raise ValueError("the vocabulary must have a token for every byte")
        added_tokens = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        self._symbol_of_added = dict(
            zip(added_tokens, map(chr, count(_FIRST_ADDED_SYMBOL)))
        )
        longest_first = map(re.escape, sorted(added_tokens, key=len, reverse=True))
        self._added = re.compile(f"({'|'.join(longest_first) or '(?!)'})")
        self._splitter = ByteLevel(add_prefix_space=False)
        self._id_of_symbol = {
            symbol: model["vocab"][symbol] for symbol in ByteLevel.alphabet()
        }
        self.merges = MergeTable(model["vocab"], model["merges"])
        unreachable = self.merges.unreachable()
        self.matcher = TokenTrie(
            {
                token: id_
                for token, id_ in model["vocab"].items()
                if id_ not in unreachable
            }
            | {
                self._symbol_of_added[content]: id_
                for content, id_ in added_tokens.items()
            }
        )
        self._spellings = _spellings(model["vocab"], added_tokens)
        self._texts = TextEncoder(self._encode_pieces, cut=True)

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._texts.encode(texts)

    def decode(self, ids: RaggedArray) -> list[str]:
        clipped_ids = np.minimum(ids.values, len(self._spellings) - 1)
        texts = self._spellings.take(clipped_ids).merged(ids.offsets)
        return [text.tobytes().decode(errors="replace") for text in texts]

    def failing_words(self, candidates: RaggedArray) -> np.ndarray:
        """Return the indices of words that contain an incompatible pair of adjacent tokens."""
        row_ids = candidates.owners
        pair_starts = np.flatnonzero(row_ids[1:] == row_ids[:-1])
        codes, pairs = pd.factorize(
            candidates.values[pair_starts] << 32 | candidates.values[pair_starts + 1]
        )
        is_compatible = self.merges.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        return np.flatnonzero(np.bincount(row_ids[pair_starts[~is_compatible[codes]]]))

    def _encode_pieces(self, pieces: list[str]) -> RaggedArray:
        words, piece_offsets = [], [0]
        for piece in pieces:
            words += self._words(piece)
            piece_offsets.append(len(words))
        candidates = self.matcher.propose(words)
        invalid_rows = self.failing_words(candidates)
        fallback_ids, lengths = [], []
        for row in invalid_rows.tolist():
            tokens = self.merges.apply(
                [self._id_of_symbol[symbol] for symbol in words[row]]
            )
            fallback_ids += tokens
            lengths.append(len(tokens))
        row_ids = np.arange(len(words))
        row_ids[invalid_rows] = len(words) + np.arange(len(invalid_rows))
        combined = candidates.followed_by(
            RaggedArray.from_lengths(np.array(fallback_ids, np.int64), lengths)
        )
        return (
            RaggedArray(combined.values.astype(TOKEN_ID), combined.offsets)
            .take(row_ids)
            .merged(piece_offsets)
        )

    def _words(self, piece: str) -> list[str]:
        words = []
        for part in self._added.split(piece):
            if part in self._symbol_of_added:
                words.append(self._symbol_of_added[part])
            else:
                words += [word for word, _ in self._splitter.pre_tokenize_str(part)]
        return words


def _broadcast_codec(df: DataFrame, tokenizer_path: str) -> Broadcast[BpeCodec]:
    return df.sparkSession.sparkContext.broadcast(
        BpeCodec(read_tokenizer_definition(tokenizer_path))
    )


def _spellings(vocabulary: dict[str, int], added_tokens: dict[str, int]) -> RaggedArray:
    """Build the id-to-bytes lookup table, with a trailing empty row for out-of-range ids."""
    bytes_by_id = {id_: content.encode() for content, id_ in added_tokens.items()}
    for token, id_ in vocabulary.items():
        if id_ not in bytes_by_id:
            bytes_by_id[id_] = token.translate(_SYMBOL_TO_BYTE).encode("latin-1")
    return RaggedArray.from_binary(
        pa.array([bytes_by_id.get(id_, b"") for id_ in range(max(bytes_by_id) + 2)])
    )
