"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A piece longer than ``capacity / (k + 1)`` and at most ``capacity / k`` is in size class ``k``, and
a sequence of that class holds exactly ``k`` pieces. This needs no coordination between workers and
only one open sequence per class, so there is no shuffle and memory does not grow with the input.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from atlasmill.llm.arrays import TOKEN_ID
from atlasmill.llm.tasks import ColumnBatch, map_partitions, split_batches
from atlasmill.llm.tokens import broadcast_library_encoder

SEQUENCE_SCHEMA = (
    "sequence_id bigint, n_tokens bigint, ids binary, pieces array<struct<"
    "doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)

_SEQUENCES_PER_WORKER = 2**32


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Pack documents into one row per sequence, with its token ``ids`` and document ``pieces``.

    Each document is tokenized and terminated with ``end_id``. It is split only if its length would
    leave more than the fraction ``max_padding`` of a sequence in its size class empty; with 1,
    only if it exceeds the capacity. ``n_tokens`` is the sequence length before padding. Sequences
    are padded to capacity unless that length is a power of two. Sequence ids are unique but not
    consecutive, and depend on the input partitioning; a retried task produces the same sequences.

    A null or empty text encodes to just ``end_id``, and a long text spans as many sequences as it
    needs. Duplicate rows and rows with a null id are all packed. Other columns are ignored, and
    empty input produces no sequences.
    """
    if capacity < 1 or not 0 <= max_padding <= 1:
        raise ValueError("capacity must be positive, and max_padding between 0 and 1")
    encoder = broadcast_library_encoder(docs.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        packer = HarmonicPacker(capacity, max_padding)
        sequence_ids = count(TaskContext.get().partitionId() * _SEQUENCES_PER_WORKER)
        for batch in split_batches(batches, "text"):
            token_ids = encoder.value.encode_with_end(batch["text"], end_id)
            documents = zip(batch["doc_id"].to_pylist(), token_ids, strict=True)
            completed = [
                pieces for document in documents for pieces in packer.add(*document)
            ]
            yield _sequences_to_rows(completed, sequence_ids, capacity, pad_id)
        yield _sequences_to_rows(packer.close(), sequence_ids, capacity, pad_id)

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return map_partitions(sorted_docs, pack_partition, SEQUENCE_SCHEMA)


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


class HarmonicPacker:
    """Packs the documents of one partition, keeping one open sequence per size class."""

    def __init__(self, capacity: int, max_padding: float) -> None:
        self._capacity = capacity
        self._open: dict[int, list[Piece]] = defaultdict(list)
        lengths = np.arange(1, capacity + 1)
        within_padding_limit = capacity % lengths <= max_padding * capacity
        self._longest_snug = [
            0,
            *np.maximum.accumulate(lengths * within_padding_limit).tolist(),
        ]

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> Iterator[list[Piece]]:
        """Add a document and yield any sequences it completes."""
        start = 0
        while start < len(token_ids):
            length = self._longest_snug[min(len(token_ids) - start, self._capacity)]
            size_class = self._capacity // length
            pieces = self._open[size_class]
            pieces.append(
                Piece(
                    doc_id,
                    start,
                    len(token_ids),
                    token_ids[start : start + length].copy(),
                )
            )
            if len(pieces) == size_class:
                yield self._open.pop(size_class)
            start += length

    def close(self) -> list[list[Piece]]:
        """Pack the remaining pieces of all size classes together using first-fit decreasing."""
        remaining = [piece for pieces in self._open.values() for piece in pieces]
        free_space = np.full(len(remaining), self._capacity)
        sequences: dict[int, list[Piece]] = defaultdict(list)
        for piece in sorted(remaining, key=lambda piece: -len(piece.ids)):
            first_fit = int(np.argmax(free_space >= len(piece.ids)))
            free_space[first_fit] -= len(piece.ids)
            sequences[first_fit].append(piece)
        self._open.clear()
        return list(sequences.values())


def _sequences_to_rows(
    sequences: list[list[Piece]],
    sequence_ids: Iterator[int],
    capacity: int,
    pad_id: int,
) -> ColumnBatch:
    columns = {"sequence_id": [], "n_tokens": [], "ids": [], "pieces": []}
    for pieces in sequences:
        *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
        padding = np.full(
            0 if n_tokens.bit_count() == 1 else capacity - n_tokens, pad_id, TOKEN_ID
        )
        columns["sequence_id"].append(next(sequence_ids))
        columns["n_tokens"].append(n_tokens)
        columns["ids"].append(b"".join([*(piece.ids for piece in pieces), padding]))
        columns["pieces"].append(
            [
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
                for piece, offset in zip(pieces, offsets, strict=True)
            ]
        )
    return columns
