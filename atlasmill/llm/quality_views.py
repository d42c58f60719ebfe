"""Feature hashing for the two co-training views of a document: content and page."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, log2, xxhash64
from pyspark.sql.types import NumericType

from atlasmill.llm.arrays import (
    WHITE_SPACE,
    RaggedArray,
    byte_lookup_table,
    hash_prefixes,
    hash_rows,
    lower_ascii,
    mix64,
    odd_multipliers,
    run_start_mask,
    split_runs,
)

# Wide enough that hash collisions with a predictive term are rare, even in very long texts.
TERM_BITS = 31

# Inflections of a word share a prefix, so a few labelled forms generalize to the others.
_STEM_BYTES = (4, 6, 8)

_PUNCTUATION = byte_lookup_table(string.punctuation.encode())
_WORD_BYTES = ~(_PUNCTUATION | WHITE_SPACE)
_COUNTED_BYTE_CLASSES = (
    _PUNCTUATION,
    byte_lookup_table(string.ascii_uppercase.encode()),
    byte_lookup_table(b"0123456789"),
)

# A ratio emits one term for each threshold it reaches. Hashed term ids start after these terms.
_RATIO_THRESHOLDS = np.array(
    [0.02, 0.05, 0.08, 0.11, 0.14, 0.17, 0.2, 0.25, 0.35, 0.5, 0.7]
)
_HASHED_TERM_OFFSET = 64

_RATIO_BINS = 25


def content_terms(column: pa.Array) -> RaggedArray:
    """Extract each full text's distinct words, stems, punctuation runs and five thresholded ratios.

    The ratios are punctuation, uppercase letters, digits and words per byte, and the fraction of
    words that repeat the previous word.
    """
    texts = RaggedArray.from_binary(column)
    word_bytes, word_starts = split_runs(lower_ascii(texts), _WORD_BYTES)
    runs, run_starts = split_runs(texts, _PUNCTUATION)
    words = RaggedArray(hash_rows(word_bytes), word_starts)
    punctuation = RaggedArray(hash_rows(runs), run_starts)
    word_rows = words.owners
    is_repeat = ~(run_start_mask(words.values) | run_start_mask(word_rows))
    counts = [
        *(
            texts.sums(byte_class.take(texts.values))
            for byte_class in _COUNTED_BYTE_CLASSES
        ),
        words.lengths,
    ]
    ratios = [count / np.maximum(texts.lengths, 1) for count in counts]
    ratios.append(words.sums(is_repeat) / np.maximum(words.lengths, 1))
    row_indices, ratio_terms = np.nonzero(
        np.hstack([ratio[:, None] >= _RATIO_THRESHOLDS for ratio in ratios])
    )

    hashed = [
        _pack_row_terms(word_rows, words.values),
        _pack_row_terms(punctuation.owners, punctuation.values),
    ]
    hashed += [
        _pack_row_terms(word_rows[indices], stems)
        for indices, stems in hash_prefixes(word_bytes, _STEM_BYTES)
    ]
    pairs = np.sort(np.concatenate([row_indices << TERM_BITS | ratio_terms, *hashed]))
    pairs = pairs[run_start_mask(pairs)]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << TERM_BITS)
    return RaggedArray((pairs & (2**TERM_BITS - 1)).astype(np.int32), offsets)


def hash_metadata(docs: DataFrame, metadata_columns: Sequence[str]) -> Column:
    """Hash each metadata column. Numbers are binned on a log scale, and null is a distinct value."""

    def bin_if_numeric(name: str) -> Column:
        if not isinstance(docs.schema[name].dataType, NumericType):
            return col(name)
        return F.round(2 * log2(F.abs(col(name).cast("double")) + 1))

    return array(*(xxhash64(bin_if_numeric(name)) for name in metadata_columns)).cast(
        "array<bigint>"
    )


def page_terms(column: pa.Array, metadata: pa.ListArray) -> RaggedArray:
    """Extract one term for each :func:`hash_metadata` value and each layout feature.

    The layout features are line count, mean line length, compression ratio, and compression ratio
    crossed with text size.
    """
    texts = RaggedArray.from_binary(column)
    codec = pa.Codec("zstd", compression_level=1)
    sizes = texts.lengths + 1
    line_counts = texts.sums(texts.values == ord("\n")) + 1
    compression_bins = np.minimum(
        [_RATIO_BINS * len(codec.compress(text)) for text in texts] // sizes, 255
    )
    layout = [
        2 * np.log2(line_counts),
        2 * np.log2(sizes / line_counts),
        compression_bins,
    ]
    layout.append(np.log2(sizes).astype(np.int64) << 8 | compression_bins)
    metadata_hashes = metadata.flatten().to_numpy().reshape(len(texts), -1)
    features = np.hstack(
        [metadata_hashes, np.column_stack(layout).astype(np.int64)]
    ).view(np.uint64)
    terms = mix64(features + odd_multipliers(features.shape[1])) >> (64 - TERM_BITS)
    return RaggedArray.from_lengths(
        terms.astype(np.int32).ravel(), np.full(*features.shape)
    )


def _pack_row_terms(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each row index into the high bits and its hashed term id into the low bits."""
    terms = (hashes >> (64 - TERM_BITS)).view(np.int64)
    return row_indices << TERM_BITS | np.maximum(terms, _HASHED_TERM_OFFSET)
