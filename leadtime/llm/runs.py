"""An inverted index of word n-grams for finding exact matches in other texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from leadtime.llm.arrays import split_by_size, concat_ranges, run_bounds, segment_sums
from leadtime.llm.words import hash_ngrams

_POSTINGS_PER_BATCH = 1 << 19


class NgramIndex:
    """Positions of n-grams in an array of word hashes, sorted by n-gram hash."""

    def __init__(
        self,
        words: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        """Index every n-gram in the segments given by ``starts`` and ``lengths``. ``sizes`` is each segment's n."""
        counts = np.maximum(lengths - sizes + 1, 0)
        positions = concat_ranges(starts, counts)
        sizes = np.repeat(sizes, counts)
        self._distinct_sizes = np.unique(sizes).tolist()
        hashes = np.empty(len(positions), np.uint64)
        for size in self._distinct_sizes:
            hashes[sizes == size] = hash_ngrams(words, size)[positions[sizes == size]]
        order = np.argsort(hashes)
        self._bounds = run_bounds(hashes[order])
        self._hashes = hashes[order[self._bounds[:-1]]]
        self._places = positions[order].astype(np.int32)
        self._sizes = sizes[order].astype(np.int32)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted positions in ``words`` where an indexed n-gram starts, and the matching n-gram ids."""
        matches = [np.empty(0, np.int64)]
        for size in self._distinct_sizes:
            hashes = hash_ngrams(words, size)
            ngram_ids = np.searchsorted(self._hashes[:-1], hashes)
            (positions,) = np.nonzero(self._hashes[ngram_ids] == hashes)
            matches.append(positions << 32 | ngram_ids[positions])
        return np.divmod(np.sort(np.concatenate(matches)), 1 << 32)

    def postings(
        self, text_ids: np.ndarray, ngram_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of ``(text_id, ngram_id, position, size)`` postings for the n-grams each text contains.

        Postings are sorted by text and position, and a text is never split across batches.
        """
        text_ids, ngram_ids = np.divmod(np.unique(text_ids << 32 | ngram_ids), 1 << 32)
        counts = self._bounds[ngram_ids + 1] - self._bounds[ngram_ids]
        bounds = run_bounds(text_ids)
        for start, end in split_by_size(
            segment_sums(counts, bounds), _POSTINGS_PER_BATCH
        ):
            matches = np.arange(bounds[start], bounds[end])
            postings = concat_ranges(self._bounds[ngram_ids[matches]], counts[matches])
            matches = np.repeat(matches, counts[matches])
            order = np.argsort(text_ids[matches] << 32 | self._places[postings])
            postings = postings[order]
            matches = matches[order]
            yield text_ids[matches], ngram_ids[matches], self._places[
                postings
            ], self._sizes[postings]
