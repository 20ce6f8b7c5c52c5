"""BM25 inverted index with batched query evaluation using block-max WAND (Ding and Suel, 2011).

Scores are normalized so that a query containing every term of an entry scores 1. A single threshold therefore
works for both short and long entries. Search returns every entry that meets it, rather than only the top k.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from leadtime.llm.arrays import owners, concat_ranges, run_bounds, segment_sums

K1 = 1.2
B = 0.75
BLOCK_ENTRIES = 4

_BOUNDS_PER_BATCH = 1 << 19
# Upper bounds and scores are summed in different orders, so allow for rounding error to avoid pruning a match.
_SCORE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class CollectionStats:
    """Entry and word counts of a collection, with the document frequency (``holders``) of each sorted term."""

    entries: int
    words: int
    terms: np.ndarray
    holders: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, bounds: np.ndarray) -> CollectionStats:
        """Compute statistics from word hashes, split into entries by ``bounds``."""
        terms, term_ids = np.unique(words, return_inverse=True)
        return cls(
            len(bounds) - 1,
            len(words),
            terms,
            np.bincount(np.unique(term_ids << 32 | owners(bounds)) >> 32),
        )


class InvertedIndex:
    """Postings sorted by term and entry, with each term's maximum impact per block of consecutive entries."""

    def __init__(
        self,
        words: np.ndarray,
        bounds: np.ndarray,
        block_entries: int = BLOCK_ENTRIES,
        whole: CollectionStats | None = None,
    ) -> None:
        """Build the index from a non-empty array of word hashes, split into entries by ``bounds``.

        When indexing one shard of a collection, pass the global statistics as ``whole`` for term weighting.
        """
        whole = whole or CollectionStats.of(words, bounds)
        self._terms, terms = np.unique(words, return_inverse=True)
        self._block_entries = block_entries
        lengths = np.diff(bounds)
        self._blocks = -(-len(lengths) // block_entries)
        self._stride = self._blocks * block_entries

        postings, term_freq = np.unique(
            terms * self._stride + owners(bounds), return_counts=True
        )
        terms, entries = np.divmod(postings, self._stride)
        doc_freq = whole.holders[np.searchsorted(whole.terms, self._terms)][terms]
        idf = np.log1p((whole.entries - doc_freq + 0.5) / (doc_freq + 0.5))
        mean_length = whole.words / whole.entries
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * lengths[entries] / mean_length))
        )
        impacts = weights / np.bincount(entries, weights)[entries]
        self._postings = np.append(postings, np.iinfo(np.int64).max)
        self._impacts = np.append(impacts, 0)

        runs = run_bounds(postings // block_entries)
        block_terms, self._term_blocks = np.divmod(
            postings[runs[:-1]] // block_entries, self._blocks
        )
        self._block_max = np.maximum.reduceat(impacts, runs[:-1])
        self._posting_max = np.repeat(self._block_max, np.diff(runs))
        self._term_bounds = run_bounds(block_terms)

        # Store the block maxima of the few common terms densely, so that one matrix product can sum them.
        is_common = np.diff(self._term_bounds) * 4 > self._blocks
        self._common_rows = np.where(is_common, np.cumsum(is_common) - 1, -1)
        self._common_max = np.zeros((is_common.sum(), self._blocks), np.float32)
        mask = is_common[block_terms]
        self._common_max[
            self._common_rows[block_terms[mask]], self._term_blocks[mask]
        ] = self._block_max[mask]

    def term_numbers(self, words: np.ndarray) -> np.ndarray:
        """Return the term id of each word hash, or -1 if it is not in the index."""
        positions = np.searchsorted(self._terms[:-1], words)
        return np.where(self._terms[positions] == words, positions, -1)

    def search(
        self, terms: np.ndarray, bounds: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` meeting a positive threshold. Each query lists distinct term ids."""
        matches = []
        batch_size = max(1, _BOUNDS_PER_BATCH // self._blocks)
        for start in range(0, len(bounds) - 1, batch_size):
            offsets = bounds[start : start + batch_size + 1]
            upper_bounds = self._block_ceilings(
                terms[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            queries, blocks = np.nonzero(upper_bounds >= threshold - _SCORE_TOLERANCE)
            for lane_start in range(0, len(queries), 1 << 14):
                lanes = slice(lane_start, lane_start + (1 << 14))
                matches += self._wand(
                    terms, bounds, start + queries[lanes], blocks[lanes], threshold
                )
        return matches

    def scores(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score one query against the given entries, without applying a threshold."""
        keys = entries[:, None] + terms * self._stride
        cursors = np.searchsorted(self._postings, keys)
        return (
            (self._impacts[cursors] * (self._postings[cursors] == keys))
            .sum(axis=1)
            .round(9)
        )

    def _block_ceilings(self, terms: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Compute a score upper bound per query and block by summing block maxima, without reading any postings."""
        queries = owners(bounds)
        rows = self._common_rows[terms]
        query_matrix = np.zeros((len(bounds) - 1, len(self._common_max)), np.float32)
        query_matrix[queries[rows >= 0], rows[rows >= 0]] = 1
        queries = queries[rows < 0]
        terms = terms[rows < 0]
        counts = self._term_bounds[terms + 1] - self._term_bounds[terms]
        positions = concat_ranges(self._term_bounds[terms], counts)
        flat_indices = (
            np.repeat(queries * self._blocks, counts) + self._term_blocks[positions]
        )
        rare_term_sums = np.bincount(
            flat_indices, self._block_max[positions], len(query_matrix) * self._blocks
        )
        return query_matrix @ self._common_max + rare_term_sums.reshape(
            -1, self._blocks
        )

    def _wand(
        self,
        terms: np.ndarray,
        bounds: np.ndarray,
        queries: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> list[tuple[int, int, float]]:
        """Run WAND on the unpruned blocks. Each lane is one (query, block) pair, with a cursor per term."""
        counts = bounds[queries + 1] - bounds[queries]
        lanes = np.repeat(np.arange(len(queries)), counts)
        base_keys = terms[concat_ranges(bounds[queries], counts)] * self._stride
        targets = blocks * self._block_entries
        ends = (blocks + 1) * self._block_entries
        matches = []
        while len(lanes):
            # Advance each cursor to its lane's target, drop those past the block, and sort the rest by entry.
            cursors = np.searchsorted(self._postings, base_keys + targets[lanes])
            entries = self._postings[cursors] - base_keys
            (active,) = np.nonzero(entries < ends[lanes])
            active = active[
                np.argsort(
                    lanes[active] * self._stride + entries[active], kind="stable"
                )
            ]
            lanes = lanes[active]
            base_keys = base_keys[active]
            entries = entries[active]
            cursors = cursors[active]

            # The pivot is the first entry where the cumulative maxima meet the threshold; no earlier one can match.
            runs = run_bounds(lanes)
            maxima = self._posting_max[cursors]
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= np.repeat((upper_bounds - maxima)[runs[:-1]], np.diff(runs))
            meets_threshold = upper_bounds >= threshold - _SCORE_TOLERANCE
            pivots = ends.copy()
            np.minimum.at(pivots, lanes[meets_threshold], entries[meets_threshold])
            has_pivot = (pivots < ends)[lanes]
            lanes = lanes[has_pivot]
            base_keys = base_keys[has_pivot]

            keys = base_keys + pivots[lanes]
            cursors = np.searchsorted(self._postings, keys)
            runs = run_bounds(lanes)
            scores = segment_sums(
                self._impacts[cursors] * (self._postings[cursors] == keys), runs
            ).round(9)
            hits = lanes[runs[:-1]][scores >= threshold]
            matches += zip(
                queries[hits].tolist(),
                pivots[hits].tolist(),
                scores[scores >= threshold].tolist(),
            )
            targets = pivots + 1
        return matches
