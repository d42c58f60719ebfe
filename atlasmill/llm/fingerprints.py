"""Order MinHash: text fingerprints that are sensitive to edits and reordering.

For each hash function, the k-mers with the smallest hashes are kept in their original text
order, and that tuple is hashed (Marçais et al., "Locality-sensitive hashing for the
edit distance", 2019). Duplicate k-mers are numbered by occurrence, so their frequency counts too.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    lit,
    octet_length,
    sequence,
    substring,
)

from atlasmill.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    mix64,
    odd_multipliers,
    run_start_mask,
)
from atlasmill.llm.expressions import let
from atlasmill.llm.tasks import ColumnBatch, with_computed_columns

_HASH_DTYPE = np.dtype("<u4")

# Maximum hashes held in memory per text, unless a single hash function produces more.
_HASH_BATCH_SIZE = 2**17


@dataclass(frozen=True)
class OrderMinHash:
    """Builds signatures of ``size`` hashed tuples of ``tuple_length`` k-mers (``k`` code points)."""

    k: int = 8
    tuple_length: int = 2
    size: int = 64

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_length, self.size) < 1:
            raise ValueError("k, tuple_length and size must be positive")

    def signature(self, text: str) -> np.ndarray:
        kmers = self.numbered_kmers(text)
        tuple_hashes = np.zeros(self.size, np.uint64)
        for selected_kmers in kmers[np.sort(self._least_positions(kmers), axis=0)]:
            tuple_hashes = tuple_hashes * GOLDEN_RATIO_64 + selected_kmers
        return mix64(tuple_hashes + self.multipliers).astype(_HASH_DTYPE)

    def numbered_kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer together with its occurrence index, in text order."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        k = min(self.k, len(code_points))
        n_kmers = len(code_points) - k + 1
        hashes = np.full(n_kmers, k + 1, np.uint64)
        for offset in range(k):
            hashes *= GOLDEN_RATIO_64
            hashes += code_points[offset : offset + n_kmers]
        # Pack the position into the low bits so one sort orders by k-mer, then by position.
        n_bits = n_kmers.bit_length()
        positions = np.arange(n_kmers, dtype=np.uint64)
        sorted_keys = np.sort(
            (hashes * GOLDEN_RATIO_64) >> n_bits << n_bits | positions
        )
        ranks = positions - np.maximum.accumulate(
            positions * run_start_mask(sorted_keys >> n_bits)
        )
        duplicate_indices = np.flatnonzero(ranks > 0)
        hashes[sorted_keys[duplicate_indices] & (2**n_bits - 1)] += mix64(
            ranks[duplicate_indices]
        )
        return mix64(hashes)

    @cached_property
    def multipliers(self) -> np.ndarray:
        """Hash function ``i`` multiplies the low 32 bits of a k-mer's hash by multiplier ``i``."""
        return odd_multipliers(self.size).astype(np.uint32)

    def _least_positions(self, kmers: np.ndarray) -> np.ndarray:
        """Return the positions of the k-mers with the smallest hashes, one column per function."""
        positions = np.empty((min(self.tuple_length, len(kmers)), self.size), np.int64)
        low_bits = kmers.astype(np.uint32)
        batch_size = max(1, _HASH_BATCH_SIZE // len(kmers))
        for start in range(0, self.size, batch_size):
            hashes = self.multipliers[start : start + batch_size, None] * low_bits
            func_indices = np.arange(len(hashes))
            for row in positions:
                row[start : start + batch_size] = min_positions = hashes.argmin(axis=1)
                hashes[func_indices, min_positions] = 2**32 - 1
        return positions


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a binary fingerprint of each row's full text, without a shuffle.

    Identical texts get identical fingerprints, and null is treated as empty. A text shorter than
    ``k`` is a single k-mer, and memory use scales only with the longest text. All rows are kept,
    including duplicates. Other columns pass through, and an existing ``output_col`` is replaced.
    """

    def compute_fingerprints(column: pa.Array) -> ColumnBatch:
        texts = (
            raw.tobytes().decode(errors="replace")
            for raw in RaggedArray.from_binary(column)
        )
        return {output_col: [hasher.signature(text).tobytes() for text in texts]}

    return with_computed_columns(
        df, compute_fingerprints, f"`{output_col}` binary", text_col
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuple hashes (0 to 1), or null if either input is null."""
    width = _HASH_DTYPE.itemsize

    def compute_similarity(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return substring(pair[0], start, width) == substring(pair[1], start, width)

        starts = sequence(lit(1), octet_length(pair[0]), lit(width))
        n_matches = aggregate(
            starts, lit(0), lambda acc, x: acc + matches_at(x).cast("int")
        )
        return n_matches / array_size(starts)

    # Bind the inputs first: inside a lambda, a column name could resolve to a lateral column alias.
    return let(array(left, right), compute_similarity)
