"""Encode and decode blocks of token ids with a static range asymmetric numeral system, rANS (Duda, 2013).

Token ``i`` belongs to lane ``i % lanes``. The interleaved lanes each have their own coder state and share one
stream of 32-bit words, so each step codes one token per lane. The block layout is little-endian:

- a header: the magic bytes, the table's CRC-32, and the numbers of tokens, lanes and steps per segment;
- a checkpoint per segment: its offset in the stream, the CRC-32 of its ids, and the state of every lane;
- the stream, followed by the CRC-32 of all preceding bytes.

Each segment can be decoded independently, starting from its checkpoint.
"""

from __future__ import annotations

import struct
import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from leadtime.llm.arrays import lengths_to_bounds

LANES = 1024
SEGMENT_STEPS = 256

_MAGIC = b"rANS"
_HEADER = struct.Struct("<4sIQII")
_WORD_BITS = 32
_STATE_BITS = 63
_STATE_LOWER_BOUND = 1 << (_STATE_BITS - _WORD_BITS)


class CorruptBlockError(ValueError):
    """Raised when a block does not match its checksums or its frequency table."""


@dataclass(frozen=True)
class FrequencyTable:
    """The quantized frequency (slot count) of each token id. Frequencies sum to a power of two."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot per observed id, then at least 15 times as many more by the largest remainder method."""
        observed_ids = np.flatnonzero(counts)
        remaining_slots = (1 << max(18, len(observed_ids).bit_length() + 4)) - len(
            observed_ids
        )
        quotas = counts[observed_ids] / max(counts.sum(), 1) * remaining_slots
        slots = quotas.astype(np.int64)
        slots[
            np.argsort(slots - quotas, kind="stable")[: remaining_slots - slots.sum()]
        ] += 1
        frequencies = np.zeros(len(counts), np.int64)
        frequencies[observed_ids] = slots + 1
        return cls(frequencies)

    @cached_property
    def bits(self) -> int:
        return int(self.frequencies.sum()).bit_length() - 1

    @cached_property
    def first_slots(self) -> np.ndarray:
        return lengths_to_bounds(self.frequencies)

    @cached_property
    def slot_owners(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.uint32), self.frequencies
        )

    @cached_property
    def checksum(self) -> int:
        return _checksum(self.frequencies)


def encode(
    ids: np.ndarray,
    table: FrequencyTable,
    max_lanes: int = LANES,
    steps: int = SEGMENT_STEPS,
) -> bytes:
    """Encode token ids as one block. Short blocks use fewer lanes to limit the overhead of storing lane states."""
    frequencies = table.frequencies[ids]
    first_slots = table.first_slots[ids]
    if not frequencies.all():
        raise ValueError("The frequency table lacks one of the ids.")
    num_lanes = min(max_lanes, len(ids) // steps + 1)
    segment_size = num_lanes * steps
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, _STATE_LOWER_BOUND, np.int64)
    words, words_written = [np.empty(0, "<u4")], 0
    # rANS is last-in, first-out: encode in reverse so that decoding runs forwards.
    for pos in reversed(range(0, len(ids), num_lanes)):
        frequency = frequencies[pos : pos + num_lanes]
        state = states[: len(frequency)]
        (renorm_lanes,) = (state >> (_STATE_BITS - table.bits) >= frequency).nonzero()
        words.append(state[renorm_lanes].astype("<u4"))
        words_written += len(renorm_lanes)
        state[renorm_lanes] >>= _WORD_BITS
        quotient, remainder = np.divmod(state, frequency)
        state[:] = (
            (quotient << table.bits) + remainder + first_slots[pos : pos + num_lanes]
        )
        if pos % segment_size == 0:
            checkpoints[pos // segment_size] = (
                words_written,
                _checksum(ids[pos : pos + segment_size]),
                states,
            )
    checkpoints["place"] = words_written - checkpoints["place"]
    header = _HEADER.pack(_MAGIC, table.checksum, len(ids), num_lanes, steps)
    body = header + checkpoints.tobytes() + np.concatenate(words[::-1]).tobytes()
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return a block's token ids at positions ``[start, end)``, decoding only the segments that contain them."""
    body = memoryview(block)[:-4]
    if len(body) < _HEADER.size or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError(
            "The bytes of a token block do not match their checksum."
        )
    magic, table_checksum, count, num_lanes, steps = _HEADER.unpack_from(body)
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError(
            "A token block was not written with this frequency table."
        )
    segment_size = num_lanes * steps
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(num_lanes), -(-count // segment_size), _HEADER.size
    )
    words = np.frombuffer(body[_HEADER.size + checkpoints.nbytes :], "<u4")
    end = count if end is None else end
    aligned_start = start - start % segment_size
    segments = [
        _decode_segment(
            checkpoints[pos // segment_size],
            words,
            min(segment_size, count - pos),
            table,
        )
        for pos in range(aligned_start, end, segment_size)
    ]
    return np.concatenate([np.empty(0, "<u4"), *segments])[
        start - aligned_start : end - aligned_start
    ]


def _decode_segment(
    checkpoint: np.void, words: np.ndarray, count: int, table: FrequencyTable
) -> np.ndarray:
    state = checkpoint["states"].astype(np.int64)
    word_offset = int(checkpoint["place"])
    ids = np.empty(count, "<u4")
    for pos in range(0, count, len(state)):
        state = state[: count - pos]
        slots = state & ((1 << table.bits) - 1)
        ids[pos : pos + len(state)] = tokens = table.slot_owners[slots].astype(np.intp)
        state = (
            table.frequencies[tokens] * (state >> table.bits)
            + slots
            - table.first_slots[tokens]
        )
        (renorm_lanes,) = (state < _STATE_LOWER_BOUND).nonzero()
        state[renorm_lanes] = (
            state[renorm_lanes] << _WORD_BITS
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    if _checksum(ids) != checkpoint["checksum"]:
        raise CorruptBlockError(
            "The ids decoded from a token block do not match their checksum."
        )
    return ids


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<i8", (num_lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(values, "<u4"))
