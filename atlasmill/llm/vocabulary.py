"""Count words across a corpus and encode texts as language model symbols.

A text's tokens are its ASCII-lowercased words followed by one end token. The most frequent tokens
get their own symbols. Every other token maps to a word class based on its first two bytes and its
last byte, with a probability within that class proportional to its count plus one (add-one
smoothing). Each class reserves one extra pseudocount for unseen words.

The full word counts stay distributed. Tasks receive only a bounded set of the most frequent words
(the head vocabulary).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from atlasmill.llm.arrays import RaggedArray, lower_ascii, mix64, split_runs
from atlasmill.llm.tasks import ColumnBatch, map_partitions, split_batches, stored

SYMBOL_DTYPE = np.dtype("<u2")
ENCODED_SCHEMA = (
    "symbols binary, n_tokens bigint, n_known bigint, log_counts double, log_shares double, "
    "rare_words array<binary>"
)

_MAX_HEAD_WORD_LENGTH = 64


@dataclass(frozen=True)
class HeadVocabulary:
    """The most frequent tokens by descending count, with totals for the full vocabulary.

    ``masses`` holds the smoothed count of each symbol: classes first, then words.
    """

    words: pa.Array
    counts: np.ndarray
    n_classes: int
    masses: np.ndarray
    n_tokens: int
    n_distinct: int

    def encode(self, texts: pa.Array) -> ColumnBatch:
        """Encode texts as :data:`ENCODED_SCHEMA` columns. Sums exclude ``rare_words`` counts."""
        tokens, starts = _tokenize(texts)
        ranks = (
            pc.index_in(tokens.to_binary(), self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        in_head = ranks < len(self.words)
        is_symbol = ranks < len(self.masses) - self.n_classes
        symbols = np.where(
            is_symbol,
            self.n_classes + ranks,
            _assign_word_classes(tokens, self.n_classes),
        )
        log_counts = np.log10(np.append(self.counts, 0) + 1)[ranks]
        text_symbols = RaggedArray(symbols.astype(SYMBOL_DTYPE), starts)
        rare_indices = np.flatnonzero(~in_head)
        rare_starts = pa.array(np.searchsorted(rare_indices, starts), pa.int32())
        return {
            "symbols": text_symbols.to_binary(),
            "n_tokens": text_symbols.lengths,
            "n_known": text_symbols.sums(in_head),
            "log_counts": text_symbols.sums(log_counts),
            "log_shares": text_symbols.sums(
                log_counts - np.log10(self.masses)[symbols]
            ),
            "rare_words": pa.ListArray.from_arrays(
                rare_starts, tokens.to_binary().take(rare_indices)
            ),
        }


def count_words(docs: DataFrame, n_classes: int) -> DataFrame:
    """Materialize ``(word, word_class, count)`` for all tokens. The end token is the empty word."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for batch in split_batches(batches, "text"):
            words, counts = (
                _tokenize(batch["text"])[0].to_binary().value_counts().flatten()
            )
            classes = _assign_word_classes(RaggedArray.from_binary(words), n_classes)
            yield {"word": words, "word_class": classes, "count": counts}

    schema = "word binary, word_class int, count bigint"
    partial_counts = map_partitions(docs.select("text"), count_partition, schema)
    return stored(
        partial_counts.groupBy("word", "word_class").agg(F.sum("count").alias("count"))
    )


def collect_head_vocabulary(
    counts: DataFrame, max_size: int, n_symbol_words: int, n_classes: int
) -> HeadVocabulary:
    """Collect up to ``max_size`` of the most frequent short words, plus per-class totals."""
    short_words = counts.filter(octet_length("word") <= _MAX_HEAD_WORD_LENGTH)
    # Safe to collect: N tokens have fewer than sqrt(2 N) distinct counts.
    histogram = short_words.groupBy(col("count").alias("level")).count().toArrow()
    histogram = histogram.sort_by([("level", "descending")])
    exceeds_limit = np.cumsum(histogram["count"].to_numpy()) > max_size
    max_excluded_count = int(
        histogram["level"].to_numpy()[exceeds_limit].max(initial=0)
    )
    head = short_words.filter(col("count") > max_excluded_count).toArrow()
    head = head.sort_by([("count", "descending"), ("word", "ascending")])

    token_counts, distinct_counts = np.zeros((2, n_classes), np.int64)
    for class_id, *totals in (
        counts.groupBy("word_class").agg(F.sum("count"), count("*")).collect()
    ):
        token_counts[class_id], distinct_counts[class_id] = totals
    symbol_words = head[:n_symbol_words]
    class_masses = token_counts + distinct_counts + 1
    word_masses = symbol_words["count"].to_numpy() + 1
    np.subtract.at(class_masses, symbol_words["word_class"].to_numpy(), word_masses)
    return HeadVocabulary(
        words=head["word"].combine_chunks().cast(pa.large_binary()),
        counts=head["count"].to_numpy(),
        n_classes=n_classes,
        masses=np.concatenate([class_masses, word_masses]),
        n_tokens=int(token_counts.sum()),
        n_distinct=int(distinct_counts.sum()),
    )


def _tokenize(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the tokens of all texts and the starting token offset of each text."""
    words, starts = split_runs(lower_ascii(RaggedArray.from_binary(texts)))
    token_offsets = np.insert(words.offsets, starts[1:], words.offsets[starts[1:]])
    return RaggedArray(words.values, token_offsets), starts + np.arange(len(starts))


def _assign_word_classes(words: RaggedArray, n_classes: int) -> np.ndarray:
    padded = np.pad(words.values, (0, 2))
    starts = words.offsets[:-1]
    lengths = words.lengths
    hash_keys = np.zeros(len(words), np.uint64)
    for positions, min_length in (
        (starts, 1),
        (starts + 1, 2),
        (starts + lengths - 1, 3),
    ):
        hash_keys = hash_keys << 8 | padded[positions] * (lengths >= min_length)
    return (mix64(hash_keys) % n_classes).astype(np.int32)
