"""Pack many small integer records into binary payloads, which are much cheaper to shuffle than individual rows.

Integers are varint-encoded: seven bits per byte, least significant bits first. All payloads in a batch are encoded
or decoded in one pass, so even a single-record payload costs no more than a plain row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from leadtime.llm.arrays import lengths_to_bounds, run_bounds
from leadtime.llm.batches import to_binary_array, flatten_bytes


def group_by_bucket(
    bucket_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct bucket ids, the record indices sorted by bucket, and each bucket's bounds in them."""
    sorted_keys = np.sort(bucket_ids << 32 | np.arange(len(bucket_ids)))
    bounds = run_bounds(sorted_keys >> 32)
    return sorted_keys[bounds[:-1]] >> 32, sorted_keys & 0xFFFFFFFF, bounds


def pack(bounds: np.ndarray, *fields: np.ndarray, ascending: bool = False) -> pa.Array:
    """Encode one payload per segment of records. Set ``ascending`` to delta-encode a mostly ascending first field."""
    records = np.stack([field.astype(np.int64) for field in fields], axis=1)
    if ascending:
        records[1:, 0] = np.diff(records[:, 0])
        records[bounds[:-1], 0] = fields[0][bounds[:-1]]
    values = records.view(np.uint64).ravel()
    byte_lengths = np.ones(records.size, np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_lengths += values >= 1 << bits
    byte_bounds = lengths_to_bounds(byte_lengths)
    data = np.empty(byte_bounds[-1], np.uint8)
    positions = byte_bounds[:-1]
    while len(values):
        has_continuation = values > 127
        data[positions] = values.astype(np.uint8) | has_continuation.view(np.uint8) << 7
        (pending,) = has_continuation.nonzero()
        values = values[pending] >> 7
        positions = positions[pending] + 1
    return to_binary_array(data, byte_bounds[bounds * len(fields)])


def unpack_payloads(
    payloads: pa.Array, num_fields: int, ascending: bool = False
) -> tuple[np.ndarray, ...]:
    """Decode payloads into their record bounds and signed 64-bit fields. Payloads must not be empty."""
    data, byte_bounds = flatten_bytes(payloads)
    (ends,) = (data < 128).nonzero()
    values = data[ends].astype(np.int64)
    (pending,) = (data[ends - 1] > 127).nonzero()
    positions = ends[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        (still_pending,) = (data[positions - 1] > 127).nonzero()
        pending = pending[still_pending]
        positions = positions[still_pending] - 1
    bounds, (first, *rest) = (
        np.searchsorted(ends, byte_bounds) // num_fields,
        values.reshape(-1, num_fields).T,
    )
    if ascending:
        prefix_sums = lengths_to_bounds(first)
        first = prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
    return bounds, first, *rest
