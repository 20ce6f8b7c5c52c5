"""Split texts into overlapping, content-defined tiles, so equal strings split the same way wherever they occur.

A *window* is any substring of the minimum repeat length. Its *anchor* is its minimizer: the substring of about
half that length with the smallest hash (winnowing; Schleimer et al., 2003). Consecutive windows usually
share an anchor, and together form a *tile*. Each window belongs to exactly one tile, and equal windows belong
to tiles with equal anchors, so each anchor can be searched for repeats independently.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from leadtime.llm.arrays import concat_ranges, run_bounds, splitmix64
from leadtime.llm.batches import flatten_bytes

_WINDOWS_PER_BATCH = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Tiles(NamedTuple):
    """The tiles of a batch as parallel arrays: text row index, start byte in that text, length and anchor hash."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_into_tiles(texts: pa.Array, window_size: int) -> Tiles:
    """Return the tiles of the texts in order. ``window_size`` must be at least 8 bytes; shorter texts have no tiles."""
    data, bounds = flatten_bytes(texts)
    words_per_anchor = max(1, window_size // 16)
    n_windows = max(len(data) - window_size + 1, 0)
    # View the eight bytes starting at each position as one 64-bit word.
    uint64_view = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    def hash_kgrams(positions: slice | np.ndarray) -> np.ndarray:
        hashes = uint64_view[positions] * _HASH_MULTIPLIER
        for word_index in range(1, words_per_anchor):
            hashes ^= hashes >> 32
            hashes += uint64_view[8 * word_index :][positions]
            hashes *= _HASH_MULTIPLIER
        return hashes

    kgrams_per_window = window_size - 8 * words_per_anchor + 1
    anchor_positions = np.empty(n_windows, np.int32)
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, n_windows)
        anchor_positions[start:end] = start + _sliding_argmin(
            hash_kgrams(slice(start, end + kgrams_per_window - 1)), kgrams_per_window
        )
    boundary_windows = np.minimum(np.diff(bounds), window_size - 1)
    boundary_windows = concat_ranges(bounds[1:] - boundary_windows, boundary_windows)
    anchor_positions[boundary_windows[boundary_windows < n_windows]] = -1

    tile_bounds = run_bounds(anchor_positions)
    is_valid = anchor_positions[tile_bounds[:-1]] >= 0
    starts = tile_bounds[:-1][is_valid]
    window_counts = np.diff(tile_bounds)[is_valid]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return Tiles(
        rows,
        starts - bounds[rows],
        window_counts + window_size - 1,
        splitmix64(hash_kgrams(anchor_positions[starts])),
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum hash in each sliding window, doubling the covered width each step."""
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width = width + step
    return keys & _POSITION_MASK
