"""Word shingling, MinHash signatures, and the similarity join within one block of signatures."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa

from atlasmill.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    hash_rows,
    lower_ascii,
    mix64,
    odd_multipliers,
    run_start_mask,
    split_runs,
)

_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Signatures have ``size`` coordinates. A pair exactly at the threshold falls below
    :attr:`min_matches` with probability at most ``miss_chance``; more similar pairs far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    size: int = 128
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                "signatures of this size cannot find pairs with these settings"
            )

    @cached_property
    def min_matches(self) -> int:
        """Minimum number of matching signature coordinates for an exact set comparison."""
        p_match, size = self.percent / 100, self.size
        pmf = (
            comb(size, n) * p_match**n * (1 - p_match) ** (size - n)
            for n in range(size)
        )
        return sum(cdf <= self.miss_chance for cdf in accumulate(pmf))

    def shingle_sets(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words, starts = split_runs(lower_ascii(RaggedArray.from_binary(texts)))
        padding = self.shingle_words - 1
        n_words = np.diff(starts)
        padded = np.insert(hash_rows(words), np.repeat(starts[1:], padding), 0)
        hashes = np.zeros(len(padded) - padding, np.uint64)
        for offset in range(self.shingle_words):
            hashes = mix64(
                hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
            )
        padded_starts = starts[:-1] + padding * np.arange(len(n_words))
        ends = padded_starts + np.maximum(n_words - padding, n_words > 0)
        sorted_hashes = (
            np.sort(hashes[start:end])
            for start, end in zip(padded_starts, ends, strict=True)
        )
        sets = [row[run_start_mask(row)] for row in sorted_hashes]
        return RaggedArray.from_lengths(
            np.concatenate(sets), [len(row) for row in sets]
        )

    def signatures(self, sets: RaggedArray) -> RaggedArray:
        """Compute each set's signature, packing each coordinate-value pair into one integer."""
        multipliers = odd_multipliers(self.size)[:, None]
        min_hashes = np.full((len(sets), self.size), 2**64 - 1, np.uint64)
        for signature, shingles in zip(min_hashes, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        pairs = min_hashes.view(np.int64) << self.size.bit_length() | np.arange(
            self.size
        )
        return RaggedArray.from_lengths(pairs.ravel(), np.full(len(sets), self.size))


def cluster_block(block: pa.Table, hasher: MinHash) -> pa.Table:
    """Merge the clusters linked by similar documents in a block and return ``(label, merged)``.

    Each row has its current cluster ``label``, a ``prefix``, a ``signature`` and ``shingles``.
    ``posted`` rows are indexed by prefix entry, and ``probe`` rows merge their posting lists to get
    candidates. Candidates already in the probe's cluster are skipped. For the rest, collisions
    beyond the prefix are counted from the signatures, to avoid scanning those long posting lists.
    """
    columns = {name: block[name].combine_chunks() for name in block.column_names}
    labels = columns["label"].to_numpy()
    signatures = columns["signature"].flatten().to_numpy().reshape(len(labels), -1)
    prefixes = _to_dense_ids(RaggedArray.from_lists(columns["prefix"]))
    inverted_index = _build_inverted_index(prefixes, block["posted"].to_numpy())
    sets = _to_dense_ids(RaggedArray.from_binary(columns["shingles"], np.uint64))
    merged = labels.copy()
    for probe in np.flatnonzero(block["probe"].to_numpy()):
        postings = np.concatenate(
            [inverted_index[entry] for entry in prefixes[probe].tolist()]
        )
        has_collision = np.bincount(postings, minlength=len(labels)) > 0
        candidates = np.flatnonzero(has_collision & (merged != merged[probe]))
        n_matches = np.count_nonzero(
            signatures[candidates] == signatures[probe], axis=1
        )
        similar = _verify_candidates(
            sets, probe, candidates[n_matches >= hasher.min_matches], hasher.percent
        )
        if len(similar):
            connected_labels = merged[np.append(similar, probe)]
            merged[np.isin(merged, connected_labels)] = connected_labels.min()
    changed = merged != labels
    return pa.table({"label": labels[changed], "merged": merged[changed]})


def _to_dense_ids(rows: RaggedArray) -> RaggedArray:
    """Replace each distinct value with a dense integer ID, starting from 0."""
    return RaggedArray(
        np.unique(rows.values, return_inverse=True)[1].astype(np.int32), rows.offsets
    )


def _build_inverted_index(prefixes: RaggedArray, is_indexed: np.ndarray) -> RaggedArray:
    """Map each prefix entry to the posting list of indexed rows that contain it."""
    row_indices = prefixes.owners
    entries = prefixes.values[is_indexed[row_indices]]
    rows = row_indices[is_indexed[row_indices]]
    lengths = np.bincount(entries, minlength=prefixes.values.max() + 1)
    return RaggedArray.from_lengths(rows[np.argsort(entries)], lengths)


def _verify_candidates(
    sets: RaggedArray, probe: int, candidates: np.ndarray, threshold_pct: int
) -> np.ndarray:
    """Return the candidates whose exact Jaccard similarity to the probe meets the threshold."""
    if not len(candidates):
        return candidates
    in_probe = np.zeros(len(sets.values), bool)
    in_probe[sets[probe]] = True
    candidate_sets = sets.take(candidates)
    intersection = candidate_sets.sums(in_probe.take(candidate_sets.values))
    union = len(sets[probe]) + candidate_sets.lengths - intersection
    return candidates[
        (intersection > 0) & (100 * intersection >= threshold_pct * union)
    ]
