"""Byte-pair encoding (BPE) merges using segment trees: ``O(n log n)`` for an ``n``-byte piece, however repetitive.

Each piece has a tree with one leaf per byte position. A leaf packs the rank of the token pair starting there into
its high 32 bits and the position into its low 32 bits, so the minimum at the root is the leftmost lowest-rank pair.
A merge updates three leaves: those of the merged token, the removed token and the preceding active token.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from leadtime.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums

NO_TOKEN = -1
NO_RANK = (1 << 31) - 1

# Below this many unfinished pieces, a vectorized step over all trees is slower than processing them one by one.
_SIDE_BY_SIDE = 24
_POSITIONS_PER_BATCH = 1 << 17
_POSITION_MASK = (1 << 32) - 1


class PairRanks:
    """Merge ranks for all token pairs whose concatenation is a token. The rank is also the merged token's id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self.by_pair = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs, self._ranks = np.array(
            [*sorted(self.by_pair.items()), (NO_RANK << 32, NO_RANK)]
        ).T.copy()

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or ``NO_RANK`` if it cannot be merged."""
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK)


def merge_pieces(
    ids: np.ndarray, bounds: np.ndarray, pairs: PairRanks
) -> tuple[np.ndarray, np.ndarray]:
    """Apply BPE merges to each piece until none remain, and return the resulting token ids and piece bounds."""
    merged = ids.astype(np.int32)
    lengths = np.diff(bounds)
    # Each tree has at least one padding leaf, which separates its piece from the next.
    heights = np.frexp(lengths)[1]
    for height in np.unique(heights[lengths > 1]).tolist():
        piece_indices = np.flatnonzero(heights == height)
        batch_size = max(_POSITIONS_PER_BATCH >> height, 1)
        for pieces in np.split(
            piece_indices, range(batch_size, len(piece_indices), batch_size)
        ):
            input_indices, leaf_indices = (
                concat_ranges(starts, lengths[pieces])
                for starts in (bounds[pieces], np.arange(len(pieces)) << height)
            )
            tokens = np.full(len(pieces) << height, NO_TOKEN)
            tokens[leaf_indices] = ids[input_indices]
            _Forest(tokens, height, pairs).merge_all()
            merged[input_indices] = tokens[leaf_indices]
    is_active = merged != NO_TOKEN
    return merged[is_active], lengths_to_bounds(segment_sums(is_active, bounds))


class _Forest:
    """Equal-height segment trees over ``tokens``, stored by level. Active positions form a circular doubly linked list."""

    def __init__(self, tokens: np.ndarray, height: int, pairs: PairRanks) -> None:
        positions = np.arange(len(tokens))
        self._tokens, self._pairs = tokens, pairs
        self._before = np.roll(positions, 1)
        self._after = np.roll(positions, -1)
        self._levels = [pairs.of(tokens, tokens[self._after]) << 32 | positions]
        for _ in range(height):
            self._levels.append(
                np.minimum(self._levels[-1][::2], self._levels[-1][1::2])
            )

    def merge_all(self) -> None:
        """Apply all merges in place, leaving each token at its first byte's position and ``NO_TOKEN`` elsewhere."""
        roots = self._levels[-1]
        while len(unfinished := np.flatnonzero(roots < NO_RANK << 32)) >= _SIDE_BY_SIDE:
            self._merge_each_once(roots[unfinished])
        for piece in unfinished.tolist():
            self._finish(piece)

    def _merge_each_once(self, root_keys: np.ndarray) -> None:
        rank = root_keys >> 32
        pos = root_keys & _POSITION_MASK
        prev_pos = self._before[pos]
        removed_pos = self._after[pos]
        next_pos = self._after[removed_pos]
        self._tokens[pos], self._tokens[removed_pos] = rank, NO_TOKEN
        self._after[pos], self._before[next_pos] = next_pos, pos
        left_rank = self._pairs.of(self._tokens[prev_pos], rank)
        right_rank = self._pairs.of(rank, self._tokens[next_pos])
        for node, new_rank in (
            (removed_pos, NO_RANK),
            (pos, right_rank),
            (prev_pos, left_rank),
        ):
            self._levels[0][node] = min_key = new_rank << 32 | node
            for children, parents in pairwise(self._levels):
                min_key = np.minimum(min_key, children[node ^ 1])
                node = node >> 1
                parents[node] = min_key

    def _finish(self, piece: int) -> None:
        tokens, prev_links, next_links, *levels = map(
            memoryview, (self._tokens, self._before, self._after, *self._levels)
        )
        level_pairs = list(pairwise(levels))
        get_rank = self._pairs.by_pair.get
        while (rank := levels[-1][piece] >> 32) < NO_RANK:
            pos = levels[-1][piece] & _POSITION_MASK
            prev_pos = prev_links[pos]
            removed_pos = next_links[pos]
            next_pos = next_links[removed_pos]
            tokens[pos], tokens[removed_pos] = rank, NO_TOKEN
            next_links[pos], prev_links[next_pos] = next_pos, pos
            for node, pair in (
                (removed_pos, None),
                (pos, rank << 32 | tokens[next_pos]),
                (prev_pos, tokens[prev_pos] << 32 | rank),
            ):
                levels[0][node] = min_key = get_rank(pair, NO_RANK) << 32 | node
                for children, parents in level_pairs:
                    min_key = min(min_key, children[node ^ 1])
                    node = node >> 1
                    if parents[node] == min_key:
                        break
                    parents[node] = min_key
