"""Find maximal repeats in short strings with an enhanced suffix array (Abouelhoda, Kurtz and Ohlebusch, 2004)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from leadtime.llm.arrays import lengths_to_bounds, owners, concat_ranges, segment_sums

# Left-context sentinel for a suffix at the start of its string, or for suffixes preceded by different bytes.
DIVERSE = -1
ALL_OFFSETS = -1


class Repeats(NamedTuple):
    """Repeat ``i`` is ``lengths[i]`` bytes long and occurs at the ``strings`` and ``offsets`` within its ``bounds``."""

    lengths: np.ndarray
    bounds: np.ndarray
    strings: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class SuffixArray:
    """Sorted suffixes of at least ``min_length`` bytes. ``common`` is the longest common prefix (LCP) array."""

    min_length: int
    strings: np.ndarray
    offsets: np.ndarray
    common: np.ndarray
    left: np.ndarray

    @classmethod
    def build(
        cls,
        data: np.ndarray,
        bounds: np.ndarray,
        min_length: int,
        suffix_offsets: np.ndarray | int = ALL_OFFSETS,
    ) -> SuffixArray:
        """Sort the suffixes of strings that are short enough to be compared as fixed-width keys.

        ``suffix_offsets`` gives the offset of the single suffix to include for each string, or ``ALL_OFFSETS``.
        """
        sizes = np.diff(bounds)
        counts = np.where(
            suffix_offsets == ALL_OFFSETS, np.maximum(sizes - min_length + 1, 0), 1
        )
        string_ids = owners(lengths_to_bounds(counts))
        offsets = concat_ranges(np.maximum(suffix_offsets, 0), counts)
        starts = bounds[string_ids] + offsets
        lengths = sizes[string_ids] - offsets

        width = sizes.max(initial=0) + 1
        keys = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, width)), width
        )[starts]
        keys *= np.tri(width, k=-1, dtype=np.uint8)[lengths]
        order = np.lexsort((lengths, keys.view(f"S{width}").ravel()))
        keys, lengths = keys[order], lengths[order]

        mismatches = keys[1:] != keys[:-1]
        mismatches[:, -1] = True
        lcp = np.zeros(len(order), np.int64)
        lcp[1:] = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        left_bytes = np.where(offsets > 0, data[starts - 1].astype(np.int16), DIVERSE)
        return cls(
            min_length, string_ids[order], offsets[order], lcp, left_bytes[order]
        )

    def maximal_repeats(self) -> Repeats:
        """Return all occurrences of each repeat of at least ``min_length`` bytes that cannot be extended either way."""
        lcp = np.where(self.common >= self.min_length, self.common, 0)
        # Skip top-level intervals whose suffixes all follow the same byte: they contain no left-diverse interval.
        top_level_bounds = np.append(np.flatnonzero(lcp == 0), len(lcp))
        is_left_diverse = (lcp > 0) & (
            (self.left != np.roll(self.left, 1)) | (self.left == DIVERSE)
        )
        candidates = np.flatnonzero(
            np.repeat(
                segment_sums(is_left_diverse, top_level_bounds) > 0,
                np.diff(top_level_bounds),
            )
        )

        intervals = _left_diverse_intervals(
            lcp[candidates].tolist(), self.left[candidates].tolist()
        )
        lengths, starts, ends = np.array(list(intervals), np.int64).reshape(-1, 3).T
        members = candidates[concat_ranges(starts, ends - starts)]
        return Repeats(
            lengths,
            lengths_to_bounds(ends - starts),
            self.strings[members],
            self.offsets[members],
        )


def _left_diverse_intervals(
    lcp: list[int], left_bytes: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up and yield ``(length, start, end)`` for each left-diverse interval.

    The stack holds the open intervals: their prefix length, first suffix, and left context so far.
    """
    stack = [[0, 0, DIVERSE]]
    for end, (next_lcp, left_byte) in enumerate(zip([*lcp[1:], 0], left_bytes), 1):
        start = end - 1
        while next_lcp < stack[-1][0]:
            length, start, interval_left_byte = stack.pop()
            left_byte = left_byte if left_byte == interval_left_byte else DIVERSE
            if left_byte == DIVERSE:
                yield length, start, end
        if next_lcp > stack[-1][0]:
            stack.append([next_lcp, start, left_byte])
        elif left_byte != stack[-1][2]:
            stack[-1][2] = DIVERSE
