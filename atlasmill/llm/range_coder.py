"""A range coder for token ids, driven by an adaptive mix of order-0, order-1 and order-2 models.

Each block starts from an empty model and has its own checksums, so blocks are encoded and decoded
independently. Its ids are split into equal-length lanes, each with its own range coder. The lanes
advance in lockstep and update one shared model, so every step is a few vectorized operations.

Block layout (little-endian): CRC-32 of the remaining bytes, header, per-lane word counts (uint16),
and the 32-bit words in lane order.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

from atlasmill.llm.arrays import TOKEN_ID, lengths_to_offsets

MAX_ALPHABET = 2**19

# Header fields: magic bytes, number of ids, alphabet size, CRC-32 of the ids.
_HEADER, _MARK = struct.Struct("<4sIII"), b"CMR1"
_CHECKSUM = struct.Struct("<I")

_LANE_LENGTH = 512
_REFIT_STEPS = (1, 4, 16, 48, 128, 256)
_ORDER_0_BITS = 20
_WEIGHT_BITS = 8
_ORDER_2_BITS = 18
_TOTAL_BITS = _ORDER_0_BITS + _WEIGHT_BITS

# The range stays between 2**31 and 2**63, leaving the top bit of a uint64 free for a carry.
_FULL_RANGE, _LEAST_RANGE = 2**63, 2**31
_WORD = np.dtype("<u4")


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress any number of token ids into a block. Ids must be below :data:`MAX_ALPHABET`."""
    ids = np.ascontiguousarray(ids, TOKEN_ID)
    alphabet_size = int(ids.max(initial=0)) + 1
    if alphabet_size > MAX_ALPHABET:
        raise ValueError(f"token ids must be below {MAX_ALPHABET}")
    lanes, steps = _block_shape(len(ids))
    grid = np.pad(ids, (0, lanes * steps - len(ids))).reshape(lanes, steps)
    model = _ContextMixer(lanes, alphabet_size)
    encoder = _Encoder(lanes, steps)
    for step_ids in np.ascontiguousarray(grid.T, np.int32):
        model.predict()
        encoder.narrow(*model.observe(step_ids))
    counts, words = encoder.finish()
    header = _HEADER.pack(_MARK, len(ids), alphabet_size, zlib.crc32(ids))
    body = header + counts.astype("<u2").tobytes() + words.tobytes()
    return _CHECKSUM.pack(zlib.crc32(body)) + body


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises :class:`CorruptBlockError` if either checksum fails."""
    body = memoryview(block)[_CHECKSUM.size :]
    if body[: len(_MARK)] != _MARK or _CHECKSUM.unpack_from(block) != (
        zlib.crc32(body),
    ):
        raise CorruptBlockError("the stored bytes do not match their checksum")
    _, n_ids, alphabet_size, ids_checksum = _HEADER.unpack_from(body)
    lanes, steps = _block_shape(n_ids)
    counts = np.frombuffer(body, "<u2", lanes, _HEADER.size)
    words = np.frombuffer(body, _WORD, offset=_HEADER.size + counts.nbytes)
    model = _ContextMixer(lanes, alphabet_size)
    decoder = _Decoder(counts, words)
    grid = np.empty((steps, lanes), np.int32)
    for step_ids in grid:
        model.predict()
        step_ids[:] = model.id_at(decoder.points())
        decoder.narrow(*model.observe(step_ids))
    ids = np.ascontiguousarray(grid.T, TOKEN_ID).ravel()[:n_ids]
    if zlib.crc32(ids) != ids_checksum:
        raise CorruptBlockError("the decoded ids do not match their checksum")
    return ids


def _block_shape(n_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps for a block of ``n_ids`` ids."""
    lanes = max(1, -(-n_ids // _LANE_LENGTH))
    return lanes, -(-n_ids // lanes)


class _ContextMixer:
    """Models each lane's next id, using integer arithmetic so encoder and decoder agree exactly.

    The order-1 and order-2 models each predict one id, with a confidence from 0 to 3 that rises on
    a hit and falls on a miss. The mixture is the order-0 distribution plus extra mass on the two
    predictions, weighted by their past hit rate in the same state (confidences and agreement).
    """

    _STATES = 32

    def __init__(self, lanes: int, alphabet_size: int) -> None:
        self._slots = np.zeros(2**_ORDER_2_BITS + alphabet_size, np.int32)
        self._contexts = np.zeros((2, lanes), np.int64)
        self._counts = np.zeros(alphabet_size, np.int64)
        self._outcomes = np.zeros((self._STATES, 4), np.int64)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._step = 0
        self._refit()

    def predict(self) -> None:
        if self._step in _REFIT_STEPS:
            self._learn()
            self._refit()
        self._entries = self._slots.take(self._contexts)
        self._guesses, self._confidence = self._entries >> 2, self._entries & 3
        predictions_agree = self._guesses[0] == self._guesses[1]
        self._state = (
            self._confidence[0] * 4 + self._confidence[1]
        ) * 2 + predictions_agree
        self._extras = self._extra_mass.take(self._state, axis=1)
        self._weight = (
            2**_TOTAL_BITS - self._extras[0] - self._extras[1]
        ) >> _ORDER_0_BITS

    def id_at(self, points: np.ndarray) -> np.ndarray:
        """Find the id whose interval contains each point: subtract extra mass, then use order 0."""
        if self._id_of_point is None:
            ids = np.arange(
                len(self._sizes), dtype=np.min_scalar_type(len(self._sizes))
            )
            self._id_of_point = np.repeat(ids, self._sizes)
        starts = self._weight * self._starts.take(self._guesses)
        second_is_lower = self._guesses[1] < self._guesses[0]
        starts[0] += self._extras[1] * second_is_lower
        starts[1] += self._extras[0] * ~second_is_lower
        extra_below = np.minimum(np.maximum(points - starts, 0), self._extras)
        order_0_points = (points - extra_below[0] - extra_below[1]) / self._weight
        return self._id_of_point.take(order_0_points.astype(np.int64))

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and size of each id's predicted interval, and update the model."""
        hits = self._guesses == ids
        index = ids.astype(np.int64)
        extra_below = self._extras * (self._guesses < ids)
        extra_hit = self._extras * hits
        starts = (
            self._weight * self._starts.take(index) + extra_below[0] + extra_below[1]
        )
        sizes = self._weight * self._sizes.take(index) + extra_hit[0] + extra_hit[1]

        confidence = np.minimum(self._confidence + hits + hits - 1, 3)
        updated = self._entries - self._confidence + confidence
        self._slots[self._contexts] = updated + (confidence < 0) * (
            (ids << 2) - updated
        )
        self._contexts[1] = (self._contexts[0] * 40503 + index) & (2**_ORDER_2_BITS - 1)
        self._contexts[0] = index + 2**_ORDER_2_BITS
        if self._step < _REFIT_STEPS[-1]:
            self._unlearned.append((ids, (self._state * 2 + hits[1]) * 2 + hits[0]))
        self._step += 1
        return starts.astype(np.uint64), sizes.astype(np.uint64)

    def _learn(self) -> None:
        """Update per-state outcome counts, and order-0 counts for ids both predictions missed."""
        ids, outcomes = map(np.concatenate, zip(*self._unlearned, strict=True))
        self._outcomes += np.bincount(outcomes, minlength=self._outcomes.size).reshape(
            -1, 4
        )
        self._counts += np.bincount(ids[outcomes & 3 == 0], minlength=len(self._counts))
        self._unlearned.clear()

    def _refit(self) -> None:
        smoothed = 64 * self._counts + 1
        sizes = 1 + smoothed * (2**_ORDER_0_BITS - len(smoothed)) // smoothed.sum()
        self._sizes, self._starts = sizes.astype(np.int32), lengths_to_offsets(
            sizes
        ).astype(np.int32)
        self._id_of_point = None
        hits = np.stack(
            [self._outcomes[:, 1], self._outcomes[:, 2] + self._outcomes[:, 3]]
        )
        weights = (hits << _WEIGHT_BITS) // (self._outcomes.sum(axis=1) + 1)
        self._extra_mass = (weights << _ORDER_0_BITS).astype(np.int32)


class _Encoder:
    """Range encoder that emits words with a 33rd carry bit and propagates carries at the end."""

    def __init__(self, lanes: int, steps: int) -> None:
        self._low = np.zeros(lanes, np.uint64)
        self._range = np.full(lanes, _FULL_RANGE, np.uint64)
        self._words = np.empty((steps + 2, lanes), np.uint64)
        self._counts = np.zeros(lanes, np.int64)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        unit = self._range >> _TOTAL_BITS
        self._low += unit * starts
        self._range = unit * sizes
        self._shift_out(np.flatnonzero(self._range < _LEAST_RANGE))

    def finish(self) -> tuple[np.ndarray, np.ndarray]:
        """Flush the encoder and return the per-lane word counts and the concatenated words."""
        for _ in range(2):
            self._shift_out(np.arange(len(self._low)))
        max_count = self._counts.max()
        words = self._words[:max_count].T[np.arange(max_count) < self._counts[:, None]]
        while (carries := words >> 32).any():
            words &= 0xFFFFFFFF
            words[:-1] += carries[1:]
        return self._counts, words.astype(_WORD)

    def _shift_out(self, lanes: np.ndarray) -> None:
        low = self._low[lanes]
        counts = self._counts[lanes]
        self._words[counts, lanes] = low >> 31
        self._counts[lanes] = counts + 1
        self._low[lanes] = (low & (_LEAST_RANGE - 1)) << 32
        self._range[lanes] <<= 32


class _Decoder:
    """Range decoder that tracks ``code - low`` per lane, with one more bit than the encoder."""

    def __init__(self, counts: np.ndarray, words: np.ndarray) -> None:
        self._words = words.astype(np.uint64)
        lane_starts = lengths_to_offsets(counts)[:-1]
        self._code = self._words[lane_starts] << 32 | self._words[lane_starts + 1]
        self._next = lane_starts + 2
        self._unit = np.full(len(counts), _FULL_RANGE >> _TOTAL_BITS, np.uint64)

    def points(self) -> np.ndarray:
        return ((self._code >> 1) // self._unit).astype(np.int32)

    def narrow(self, starts: np.ndarray, sizes: np.ndarray) -> None:
        self._code -= (self._unit * starts) << 1
        ranges = self._unit * sizes
        lanes = np.flatnonzero(ranges < _LEAST_RANGE)
        read_offsets = self._next[lanes]
        self._code[lanes] = self._code[lanes] << 32 | self._words[read_offsets]
        self._next[lanes] = read_offsets + 1
        ranges[lanes] <<= 32
        self._unit = ranges >> _TOTAL_BITS
