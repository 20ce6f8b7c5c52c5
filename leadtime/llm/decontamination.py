"""Detect benchmark items leaked into training documents: retrieve candidates, then verify n-gram overlap.

Passages are retrieved by BM25 score and by the n-grams they share with an item. BM25 alone is not
enough, because a quote made of common words can carry almost none of an entry's term weight.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    xxhash64,
)

from leadtime.llm.arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    segment_sums,
)
from leadtime.llm.batches import map_texts
from leadtime.llm.bm25 import CollectionStats, InvertedIndex
from leadtime.llm.documents import staged, select_texts
from leadtime.llm.parcels import group_by_bucket
from leadtime.llm.runs import NgramIndex
from leadtime.llm.words import NON_ALPHANUMERIC, Words, hash_ngrams

MIN_SCORE = 0.5
INDEX_BYTES = 4 << 20

# Items are indexed in entries of at most this many words. Passages are twice as long and overlap by half,
# so a quoted entry is always fully contained in one passage.
ENTRY_WORDS = 32

OVERLAP_NGRAM_SIZE = 4
MIN_QUOTE_WORDS = 13
MIN_SHARED_WORDS = 6
QUESTION_ONLY_THRESHOLD = 0.7
QUESTION_WITH_ANSWER_THRESHOLD = 0.5

# One field always holds at least half of a leak's shared words, so shorter fields need no lookup.
_MIN_FIELD_WORDS = math.ceil(MIN_SHARED_WORDS / 2)

_METRIC_TYPES = {
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "shared_words": "long",
    "quoted": "boolean",
}


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return the ``match_items`` rows whose overlap qualifies as a leak.

    A leak is a quote of ``MIN_QUOTE_WORDS`` consecutive words, or at least ``MIN_SHARED_WORDS`` shared words covering
    most of the question, or half of both the question and the answer. Leaks are found regardless of BM25 score.
    """
    is_leaked = _is_leak(
        *map(col, ("question_overlap", "answer_overlap", "shared_words", "quoted"))
    )
    return match_items(docs, items, min_score, index_bytes).where(is_leaked)


def match_items(
    docs: DataFrame,
    items: DataFrame,
    min_score: float = MIN_SCORE,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Match every passage of every text against a benchmark's ``(item_id, question, answer)`` rows.

    Returns one row per document and item where a passage reaches the relative BM25 score ``min_score``, or
    shares an n-gram with the item in a context that qualifies as a leak. Each row has the best ``score`` and
    overlap metrics for those passages, extended by up to the item's length on each side. ``question_overlap`` and
    ``answer_overlap`` are the fractions of words covered by 4-grams found in that context, or null for a field
    with no words. Case and ASCII punctuation are ignored.

    The texts are never shuffled. The index is broadcast one shard at a time, each covering about ``index_bytes`` of
    items, so a larger benchmark takes one corpus scan per shard. Term weights are computed over the whole
    benchmark, so results do not depend on the sharding.

    Null or empty texts and items, and empty tables, produce no matches. Items are deduplicated. Every document
    row is searched in full and independently, including duplicates and rows with a null id.
    """
    fields = [
        make_valid_utf8(coalesce(col(name).cast("string"), lit("")))
        for name in ("question", "answer")
    ]
    items = items.select(
        col("item_id").cast("long"), array(*fields).alias("fields")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(octet_length(concat_ws("", "fields")))).first()[0] or 0
    )
    num_shards = max(1, math.ceil(total_bytes / index_bytes))
    items = items.withColumn(
        "part", pmod(xxhash64("item_id", "fields"), lit(num_shards))
    )
    shard_matches = (
        _search(
            select_texts(docs),
            items.where(col("part") == shard).toArrow(),
            global_stats,
            min_score,
        )
        for shard, global_stats in enumerate(_count_terms(items, num_shards))
    )
    return reduce(lambda acc, df: acc.unionByName(df), shard_matches)


def _count_terms(items: DataFrame, num_shards: int) -> Iterator[CollectionStats]:
    """Yield benchmark-wide collection statistics for each shard, restricted to the terms in that shard."""

    def count_batch_terms(batch: pa.RecordBatch) -> dict:
        shard_ids, order, bounds = group_by_bucket(batch["part"].to_numpy())
        shard_stats = []
        for start, end in pairwise(bounds):
            words = Words.split(
                batch["text"].take(order[start:end]), NON_ALPHANUMERIC, lower=True
            )
            shard_stats.append(
                CollectionStats.of(
                    words.distinct_hashes()[words.codes],
                    _split_into_entries(words.counts)[1],
                )
            )
        return {
            "part": shard_ids,
            "entries": [stats.entries for stats in shard_stats],
            "words": [stats.words for stats in shard_stats],
            "term": [stats.terms.view(np.int64) for stats in shard_stats],
            "holders": [stats.holders for stats in shard_stats],
        }

    texts = items.select("part", concat_ws(" ", "fields").alias("text"))
    schema = (
        "part long, entries long, words long, term array<long>, holders array<long>"
    )
    partial_counts = staged(map_texts(texts, count_batch_terms, schema), "term-counts")
    num_entries, num_words = (
        total or 0
        for total in partial_counts.agg(F.sum("entries"), F.sum("words")).first()
    )
    by_term = partial_counts.select(
        "part", inline(arrays_zip("term", "holders"))
    ).groupBy("term")
    totals = staged(
        by_term.agg(
            F.sum("holders").alias("holders"), collect_set("part").alias("parts")
        ),
        "terms",
    )
    for shard in range(num_shards):
        shard_totals = (
            totals.where(array_contains("parts", shard)).drop("parts").toArrow()
        )
        terms = shard_totals["term"].to_numpy().view(np.uint64)
        order = np.argsort(terms)
        yield CollectionStats(
            num_entries,
            num_words,
            terms[order],
            shard_totals["holders"].to_numpy()[order],
        )


def _split_into_entries(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split items by word count into evenly sized entries. Return each entry's item index and the entry bounds."""
    entry_counts = -(-lengths // ENTRY_WORDS)
    item_indices = owners(lengths_to_bounds(entry_counts))
    return item_indices, lengths_to_bounds(
        (lengths[item_indices] + concat_ranges(0, entry_counts))
        // entry_counts[item_indices]
    )


def _is_leak[T: (Column, np.ndarray, float)](
    question_overlap: T, answer_overlap: T, shared_words: T, quoted: T
) -> T:
    meets_threshold = (question_overlap >= QUESTION_ONLY_THRESHOLD) | (
        (question_overlap >= QUESTION_WITH_ANSWER_THRESHOLD)
        & (answer_overlap >= QUESTION_WITH_ANSWER_THRESHOLD)
    )
    return quoted | (meets_threshold & (shared_words >= MIN_SHARED_WORDS))


def _search(
    texts: DataFrame, items: pa.Table, whole: CollectionStats, min_score: float
) -> DataFrame:
    """Materialize the matches for one shard of items, and destroy its broadcast index before the next is built."""
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items, whole)
    )

    def search_passages(batch: pa.RecordBatch) -> dict:
        benchmark = broadcast_index.value
        rows, item_indices, *metrics = (
            np.array(benchmark.matches(batch["text"], min_score), float)
            .reshape(-1, 7)
            .T
        )
        score, question_overlap, answer_overlap, shared_words, quoted = metrics
        return {
            "doc_id": batch["doc_id"].take(rows.astype(np.int64)),
            "item_id": benchmark.ids.take(item_indices.astype(np.int64)),
            "score": score,
            "question_overlap": pa.array(question_overlap, from_pandas=True),
            "answer_overlap": pa.array(answer_overlap, from_pandas=True),
            "shared_words": shared_words.astype(np.int64),
            "quoted": quoted.astype(bool),
        }

    metrics_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _METRIC_TYPES.items()
    )
    try:
        return staged(
            map_texts(
                texts, search_passages, f"doc_id long, item_id long, {metrics_schema}"
            ),
            "matches",
        )
    finally:
        broadcast_index.destroy()


class _BenchmarkIndex:
    """A shard of tokenized items, question then answer, with a BM25 index of their entries and an n-gram index."""

    def __init__(self, items: pa.Table, whole: CollectionStats) -> None:
        self.ids = items["item_id"].combine_chunks()
        words = Words.split(
            items["fields"].combine_chunks().flatten(), NON_ALPHANUMERIC, lower=True
        )
        self._words = words.distinct_hashes()[words.codes]
        self._field_bounds = words.bounds
        item_lengths = np.diff(words.bounds[::2])
        self._entry_items, entry_bounds = _split_into_entries(item_lengths)
        self._index = (
            InvertedIndex(self._words, entry_bounds, whole=whole)
            if len(self._words)
            else None
        )

        # Index the n-grams that ``_compute_overlap`` compares: short ones per field and quote-length ones per item.
        (field_indices,) = np.nonzero(words.counts >= _MIN_FIELD_WORDS)
        self._runs = NgramIndex(
            self._words,
            np.append(words.bounds[field_indices], words.bounds[:-1:2]),
            np.append(words.counts[field_indices], item_lengths),
            np.append(
                np.minimum(words.counts[field_indices], OVERLAP_NGRAM_SIZE),
                np.full_like(item_lengths, MIN_QUOTE_WORDS),
            ),
        )

    def matches(self, texts: pa.Array, min_score: float) -> list[tuple]:
        """Return ``(text_index, item_index, *metrics)`` for each text and item matched by a passage."""
        if self._index is None:
            return []
        words = Words.split(texts, NON_ALPHANUMERIC, lower=True)
        distinct_hashes = words.distinct_hashes()
        passage_counts = np.maximum((words.counts - 1) // ENTRY_WORDS, 1)
        rows = owners(lengths_to_bounds(passage_counts))
        starts = words.bounds[rows] + concat_ranges(0, passage_counts) * ENTRY_WORDS
        ends = np.minimum(starts + 2 * ENTRY_WORDS, words.bounds[rows + 1])
        terms, term_bounds = _distinct_terms(
            self._index.term_numbers(distinct_hashes)[words.codes], starts, ends
        )
        word_hashes = distinct_hashes[words.codes]

        def measure_overlap(item: int, first_passage: int, last_passage: int) -> tuple:
            item_start, answer_start, item_end = self._field_bounds[
                2 * item : 2 * item + 3
            ]
            context_start = max(
                starts[first_passage] - (item_end - item_start),
                words.bounds[rows[first_passage]],
            )
            context_end = min(
                ends[last_passage] + (item_end - item_start),
                words.bounds[rows[first_passage] + 1],
            )
            return _compute_overlap(
                word_hashes[context_start:context_end],
                self._words[item_start:answer_start],
                self._words[answer_start:item_end],
            )

        def find_first_leak(item: int, candidate_passages: np.ndarray) -> int | None:
            return next(
                (
                    passage
                    for passage in candidate_passages
                    if _is_leak(*measure_overlap(item, passage, passage))
                ),
                None,
            )

        retrieved, best_scores = defaultdict(list), {}
        for passage, entry, score in self._index.search(terms, term_bounds, min_score):
            pair = rows[passage], self._entry_items[entry]
            retrieved[pair].append(passage)
            best_scores[pair] = max(score, best_scores.get(pair, 0))

        for row, item, positions in self._suspects(word_hashes, words.bounds):
            candidate_passages = np.union1d(
                ends.searchsorted(positions, "right"),
                starts.searchsorted(positions, "right") - 1,
            )
            if (first_leak := find_first_leak(item, candidate_passages)) is None:
                continue
            retrieved[row, item] += [
                first_leak,
                find_first_leak(item, candidate_passages[::-1]),
            ]
            if (row, item) not in best_scores:
                entries = np.arange(*self._entry_items.searchsorted([item, item + 1]))
                queries = (
                    terms[term_bounds[passage] : term_bounds[passage + 1]]
                    for passage in candidate_passages
                )
                best_scores[row, item] = max(
                    self._index.scores(query, entries).max() for query in queries
                )
        return [
            (*pair, best_scores[pair], *measure_overlap(pair[1], min(hits), max(hits)))
            for pair, hits in retrieved.items()
        ]

    def _suspects(
        self, word_hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield candidate text-item pairs with the start positions of their shared n-grams.

        A pair is a candidate if those n-grams would qualify as a leak when found close together.
        """
        positions, ngram_ids = self._runs.find(word_hashes)
        hit_bounds = positions.searchsorted(bounds)
        field_lengths = np.diff(self._field_bounds).reshape(-1, 2)
        for rows, posting_ngram_ids, offsets, ngram_sizes in self._runs.postings(
            owners(hit_bounds), ngram_ids
        ):
            items, field_indices = np.divmod(
                self._field_bounds.searchsorted(offsets, "right") - 1, 2
            )
            pair_bounds = run_bounds(rows << 32 | items)
            is_short = ngram_sizes < MIN_QUOTE_WORDS
            offset_deltas = np.diff(
                (rows << 32 | offsets)[is_short], append=np.iinfo(np.int64).max
            )
            pair_field_ids = (2 * owners(pair_bounds) + field_indices)[is_short]
            lengths = field_lengths[items[pair_bounds[:-1]]]
            covered_words = np.bincount(
                pair_field_ids,
                np.minimum(offset_deltas, ngram_sizes[is_short]),
                lengths.size,
            ).reshape(-1, 2)
            covered_words = np.where(lengths < _MIN_FIELD_WORDS, lengths, covered_words)
            overlap_ratios = covered_words / np.maximum(lengths, 1)
            quoted = segment_sums(~is_short, pair_bounds) > 0
            for pair in np.flatnonzero(
                _is_leak(*overlap_ratios.T, covered_words.sum(axis=1), quoted)
            ):
                start, end = pair_bounds[pair : pair + 2]
                text_slice = slice(*hit_bounds[rows[start] : rows[start] + 2])
                yield rows[start], items[start], positions[text_slice][
                    np.isin(ngram_ids[text_slice], posting_ngram_ids[start:end])
                ]


def _distinct_terms(
    terms: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's distinct indexed terms as a flat array, along with the passage bounds in that array."""
    width = 2 * ENTRY_WORDS
    padded = np.pad(terms.astype(np.int32), (0, width))
    windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
    windows[np.arange(width) >= (ends - starts)[:, None]] = -1
    windows.sort(axis=1)
    is_first_occurrence = np.diff(windows, axis=1, prepend=np.int32(-1)) > 0
    return windows[is_first_occurrence].astype(np.int64), lengths_to_bounds(
        is_first_occurrence.sum(axis=1)
    )


def _compute_overlap(
    context: np.ndarray, question: np.ndarray, answer: np.ndarray
) -> tuple[float, float, int, bool]:
    """Return question and answer overlap ratios, the shared word count, and whether ``context`` quotes the item."""

    def match_ngrams(field: np.ndarray, ngram_size: int) -> np.ndarray:
        return np.isin(hash_ngrams(field, ngram_size), hash_ngrams(context, ngram_size))

    def count_shared_words(field: np.ndarray) -> int:
        ngram_size = min(OVERLAP_NGRAM_SIZE, len(field))
        return ngram_size and np.count_nonzero(
            np.convolve(match_ngrams(field, ngram_size), np.ones(ngram_size))
        )

    shared_counts = [count_shared_words(field) for field in (question, answer)]
    overlap_ratios = (
        count / len(field) if len(field) else math.nan
        for count, field in zip(shared_counts, (question, answer))
    )
    return (
        *overlap_ratios,
        sum(shared_counts),
        match_ngrams(np.concatenate([question, answer]), MIN_QUOTE_WORDS).any(),
    )
