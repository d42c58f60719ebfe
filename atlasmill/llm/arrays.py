"""Ragged arrays backed by flat NumPy buffers, with vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

TOKEN_ID = np.dtype("<u4")

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def byte_lookup_table(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table for membership in ``byte_values``."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = byte_lookup_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: ArrayLike) -> RaggedArray:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> RaggedArray:
        """Read the bytes of a string or binary column as ``dtype``. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        itemsize = np.dtype(dtype).itemsize
        if itemsize > 1 and (np.diff(offsets) % itemsize).any():
            raise ValueError(f"a value is not a whole number of {itemsize}-byte items")
        return cls(values.view(dtype), (offsets - offsets[0]) // itemsize)

    @classmethod
    def from_lists(cls, column: pa.ListArray) -> RaggedArray:
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return cls.from_lengths(column.flatten().to_numpy(), lengths)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def nbytes(self) -> int:
        return self.values.nbytes + self.offsets.nbytes

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        nonempty = self.lengths > 0
        totals[nonempty] = np.add.reduceat(
            weights, self.offsets[:-1][nonempty], dtype=totals.dtype
        )
        return totals

    def take(self, indices: ArrayLike) -> RaggedArray:
        return RaggedArray.from_binary(
            self.to_binary().take(indices), self.values.dtype
        )

    def merged(self, row_offsets: np.ndarray) -> RaggedArray:
        """Concatenate the rows between consecutive ``row_offsets`` into one row each."""
        return RaggedArray(self.values, self.offsets[row_offsets])

    def followed_by(self, other: RaggedArray) -> RaggedArray:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return RaggedArray(np.concatenate([self.values, other.values]), offsets)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64, copy=False) * self.values.itemsize
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(n)`` for each ``n`` in ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def split_runs(
    texts: RaggedArray, byte_table: np.ndarray = ~WHITE_SPACE
) -> tuple[RaggedArray, np.ndarray]:
    """Split texts into maximal runs of the bytes selected by ``byte_table`` (words by default).

    Return the runs and each text's offset into them.
    """
    in_run = byte_table.take(texts.values)
    continues = np.zeros(len(in_run) + 1, bool)
    continues[1:-1] = in_run[1:] & in_run[:-1]
    continues[texts.offsets] = False
    starts = np.flatnonzero(in_run & ~continues[:-1])
    ends = np.flatnonzero(in_run & ~continues[1:]) + 1
    runs = RaggedArray.from_lengths(texts.values[in_run], ends - starts)
    return runs, np.searchsorted(starts, texts.offsets)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def odd_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each defining a permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64) | 1


def hash_rows(rows: RaggedArray) -> np.ndarray:
    """Compute a 64-bit hash of each row of bytes, in eight-byte chunks."""
    windows = _sliding_uint64(rows.values)
    starts = rows.offsets[:-1]
    lengths = rows.lengths

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        return mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_rows = np.flatnonzero(lengths > 8)
    extra_chunks = (lengths[long_rows] - 1) // 8
    row_ids = np.repeat(long_rows, extra_chunks)
    offsets = 8 + 8 * segment_positions(extra_chunks)
    np.add.at(
        hashes,
        row_ids,
        hash_chunks(starts[row_ids] + offsets, lengths[row_ids] - offsets),
    )
    return hashes


def hash_prefixes(
    rows: RaggedArray, sizes: Iterable[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and prefix hashes for each size (up to 8 bytes), skipping shorter rows."""
    prefixes = _sliding_uint64(rows.values)[rows.offsets[:-1]]
    lengths = rows.lengths
    for size in sizes:
        row_ids = np.flatnonzero(lengths >= size)
        yield row_ids, mix64(prefixes[row_ids] & _LOW_BYTE_MASKS[size])


def _sliding_uint64(values: np.ndarray) -> np.ndarray:
    """Return the zero-padded eight-byte window at each offset as a little-endian uint64."""
    padded = np.concatenate([values, np.zeros(8, np.uint8)])
    return np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
