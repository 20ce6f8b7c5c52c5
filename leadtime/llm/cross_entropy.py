"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

The target and background n-gram models are *matched*: they share the same vocabulary, order and
smoothing, and the background counts are scaled to the target's size. A document resembles the target
if the target model predicts it better than the background model does.

The vocabulary and n-gram counts grow with the corpus, so both stay distributed. The corpus is stored in
*chunks*. Each chunk's distinct words and local counts are hash-partitioned into buckets, which aggregate the
counts and return token ids. N-grams follow the same route and come back with global counts, which are used to
score the chunk. Each word or n-gram is shuffled once per chunk, regardless of its frequency.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from leadtime.llm.arrays import (
    lengths_to_bounds,
    assign_buckets,
    owners,
    run_bounds,
    splitmix64,
    segment_sums,
)
from leadtime.llm.batches import (
    Batches,
    repartition_by_group_id,
    map_batches,
    map_texts,
    rebatch_by_key,
)
from leadtime.llm.documents import staged, select_texts
from leadtime.llm.parcels import group_by_bucket, pack, unpack_payloads
from leadtime.llm.words import Words

ORDER = 2
MAX_ORDER = 3
MIN_WORD_COUNT = 2
# Dirichlet prior strength: the number of context observations that carry the same weight as the next lower order.
CONTEXT_PRIOR = 200.0
CHUNK_BYTES = 6 << 20
TOKENS_PER_BUCKET = 1 << 21

BEGIN, END, UNKNOWN, _FIRST_WORD = 1, 2, 3, 4

_PAYLOAD_SCHEMA = "bucket long, chunk long, parcel binary"
_DOCUMENTS_SCHEMA = "doc_ids array<long>, in_target array<boolean>, lengths array<long>"


def cross_entropy_difference(
    docs: DataFrame,
    is_target: Column,
    order: int = ORDER,
    vocabulary_size: int | None = None,
    chunk_bytes: int = CHUNK_BYTES,
    tokens_per_bucket: int = TOKENS_PER_BUCKET,
) -> DataFrame:
    """Return ``(doc_id, in_target, n_tokens, target_bits, background_bits, score)`` for every row.

    The target model is trained on rows where ``is_target`` is true, and the background model on all rows. Tokens are
    lowercased words split on ASCII whitespace, plus an end token. The vocabulary contains all words that occur at
    least twice in the target; other words map to a single unknown token. If ``vocabulary_size`` is set, this minimum
    count is raised until the vocabulary fits. Each order is smoothed towards the next lower one with a Dirichlet
    prior. Scoring is leave-one-out: a document's own counts are excluded. Bits are averaged per token, and ``score``
    is ``target_bits - background_bits``, so lower scores are closer to the target.

    A null or empty text consists of the end token only, and long texts are scored in full. A null ``is_target`` is
    treated as false; with no target rows, all scores are 0. Duplicate rows and rows with null ids are each counted
    and scored. Empty input produces no rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(
            f"Models have an order of 1 to {MAX_ORDER}, not order {order}."
        )
    word_chunks = _store_chunks(
        select_texts(docs, in_target=coalesce(is_target, lit(False))), chunk_bytes
    )
    totals = word_chunks.agg(
        count("*"), *map(F.sum, ("distinct_words", "target_tokens", "tokens"))
    ).first()
    num_chunks, num_words, target_tokens, total_tokens = (
        total or 0 for total in totals
    )
    token_chunks = _encode_chunks(
        word_chunks,
        num_chunks,
        max(1, math.ceil(num_words / tokens_per_bucket)),
        vocabulary_size,
    )
    num_outcomes = (token_chunks.agg(F.sum("new_words")).first()[0] or 0) + 2
    model_params = _ModelParams(
        order,
        num_outcomes,
        target_tokens,
        total_tokens,
        math.ceil(total_tokens * order / tokens_per_bucket),
    )

    partial_counts = map_batches(
        token_chunks, model_params.count_grams, _PAYLOAD_SCHEMA
    )
    global_counts = map_batches(
        repartition_by_group_id(partial_counts, "bucket", model_params.buckets),
        model_params.add_up_grams,
        _PAYLOAD_SCHEMA,
    )
    return map_batches(
        _with_bucket_results(token_chunks, global_counts, num_chunks),
        model_params.score_chunks,
        "doc_id long, in_target boolean, n_tokens long, target_bits double, background_bits double",
    ).withColumn("score", col("target_bits") - col("background_bits"))


def _store_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Tokenize the documents and materialize one row per chunk.

    ``parcel`` holds each document's tokens between begin and end tokens, encoded against the chunk-local ``words``.
    """

    def tokenize_chunk(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"], lower=True)
        local_ids = words.codes + _FIRST_WORD
        delimited_ids = np.insert(
            local_ids,
            np.repeat(words.bounds, 2)[1:-1],
            np.tile([BEGIN, END], len(batch)),
        )
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)
        token_counts = words.counts + 1
        return {
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "in_target": [in_target],
            "lengths": [token_counts],
            "tokens": [token_counts.sum()],
            "target_tokens": [token_counts[in_target].sum()],
            "distinct_words": [len(words.distinct)],
            "words": [words.distinct_hashes().view(np.int64)],
            "seen": [
                np.bincount(
                    words.codes[np.repeat(in_target, words.counts)],
                    minlength=len(words.distinct),
                )
            ],
            "parcel": pack(lengths_to_bounds([len(delimited_ids)]), delimited_ids),
        }

    counts_schema = "tokens long, target_tokens long, distinct_words long, words array<long>, seen array<long>"
    chunks = map_texts(
        texts,
        tokenize_chunk,
        f"{_DOCUMENTS_SCHEMA}, {counts_schema}, parcel binary",
        chunk_bytes,
    )
    position_cols = {
        "task": spark_partition_id(),
        "turn": monotonically_increasing_id() % (1 << 33),
    }
    staged_chunks = staged(chunks.withColumns(position_cols), "word-chunks")
    num_partitions = (staged_chunks.agg(F.max("task")).first()[0] or 0) + 1
    return staged_chunks.withColumn(
        "chunk", col("turn") * num_partitions + col("task")
    ).drop(*position_cols)


def _encode_chunks(
    word_chunks: DataFrame,
    num_chunks: int,
    num_buckets: int,
    vocabulary_size: int | None,
) -> DataFrame:
    """Materialize the chunks with global token ids. Their ``new_words`` values sum to the vocabulary size."""
    vocabulary = _Vocabulary(num_buckets)
    partial_counts = map_batches(
        word_chunks.select("chunk", "words", "seen"), vocabulary.ask, _PAYLOAD_SCHEMA
    )
    partial_counts = repartition_by_group_id(
        partial_counts, "bucket", num_buckets, "chunk"
    )
    if vocabulary_size is not None:
        # There are at most about sqrt(tokens) distinct counts, so the unpartitioned window stays small.
        histogram = (
            map_batches(partial_counts, vocabulary.list_counts, "seen long")
            .groupBy("seen")
            .count()
        )
        cumulative = histogram.withColumn(
            "words", F.sum("count").over(Window.orderBy(desc("seen")))
        )
        min_count = (
            cumulative.filter(col("words") > vocabulary_size)
            .agg(F.max("seen") + 1)
            .first()[0]
        )
        vocabulary = _Vocabulary(num_buckets, min_count or MIN_WORD_COUNT)
    id_mappings = map_batches(
        partial_counts, vocabulary.answer, f"{_PAYLOAD_SCHEMA}, new_words long"
    )
    chunks_with_mappings = _with_bucket_results(
        word_chunks.drop("words", "seen"), id_mappings, num_chunks
    )
    schema = f"chunk long, {_DOCUMENTS_SCHEMA}, new_words long, parcel binary"
    return staged(
        map_batches(chunks_with_mappings, vocabulary.encode, schema), "token-chunks"
    )


def _with_bucket_results(
    chunks: DataFrame, bucket_results: DataFrame, num_chunks: int
) -> DataFrame:
    """Co-partition chunks with their bucket results: each chunk row comes first, then its results in bucket order."""
    return repartition_by_group_id(
        chunks.unionByName(bucket_results, allowMissingColumns=True),
        "chunk",
        num_chunks,
        asc_nulls_first("bucket"),
    )


@dataclass(frozen=True)
class _Vocabulary:
    """A sharded vocabulary of words with a target count of ``least`` or more. Each bucket assigns its own ids."""

    buckets: int
    least: int = MIN_WORD_COUNT

    def ask(self, batches: Batches) -> Batches:
        """Yield one payload per chunk and bucket, with chunk-local word ids, word hashes and target counts."""
        for batch in batches:
            for row, chunk_id in enumerate(batch["chunk"]):
                word_hashes, target_counts = (
                    batch[name][row].values.to_numpy() for name in ("words", "seen")
                )
                buckets, order, bounds = group_by_bucket(
                    assign_buckets(word_hashes.view(np.uint64), self.buckets)
                )
                payloads = pack(
                    bounds,
                    order,
                    word_hashes[order],
                    target_counts[order],
                    ascending=True,
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "chunk": pa.repeat(chunk_id, len(payloads)),
                        "parcel": payloads,
                    }
                )

    def list_counts(self, batches: Batches) -> Batches:
        """Yield the total target count of each vocabulary word."""
        for bucket in rebatch_by_key(batches, "bucket"):
            *_, word_hashes, target_counts = unpack_payloads(bucket["parcel"], 3)
            totals = np.bincount(
                np.unique(word_hashes, return_inverse=True)[1], target_counts
            ).astype(np.int64)
            yield pa.record_batch({"seen": totals[totals >= self.least]})

    def answer(self, batches: Batches) -> Batches:
        """Map each chunk's words to global ids. ``new_words`` counts each vocabulary word in its first chunk only."""
        for bucket in rebatch_by_key(batches, "bucket"):
            bounds, local_ids, word_hashes, target_counts = unpack_payloads(
                bucket["parcel"], 3, ascending=True
            )
            _, first_indices, inverse = np.unique(
                word_hashes, return_index=True, return_inverse=True
            )
            totals = np.bincount(inverse, target_counts)
            # Ids are interleaved across buckets. Frequent words get the lowest ids, which pack into fewer bytes.
            vocab_indices = np.argsort(-totals, kind="stable")[
                : np.count_nonzero(totals >= self.least)
            ]
            global_ids = np.full(len(totals), UNKNOWN)
            global_ids[vocab_indices] = (
                _FIRST_WORD
                + bucket["bucket"][0].as_py()
                + np.arange(len(vocab_indices)) * self.buckets
            )
            yield pa.record_batch(
                {
                    "bucket": bucket["bucket"],
                    "chunk": bucket["chunk"],
                    "parcel": pack(
                        bounds, local_ids, global_ids[inverse], ascending=True
                    ),
                    "new_words": np.bincount(
                        owners(bounds)[first_indices[vocab_indices]],
                        minlength=len(bucket),
                    ),
                }
            )

    def encode(self, batches: Batches) -> Batches:
        """Replace chunk-local word ids with the global ids from the bucket results that follow each chunk row."""
        for rows in rebatch_by_key(batches, "chunk"):
            bounds, tokens = unpack_payloads(rows["parcel"][:1], 1)
            id_mapping = np.arange(tokens.max() + 1)
            if len(rows) > 1:
                _, local_ids, global_ids = unpack_payloads(
                    rows["parcel"][1:], 2, ascending=True
                )
                id_mapping[local_ids + _FIRST_WORD] = global_ids
            passthrough_cols = {
                name: rows[name][:1]
                for name in ("chunk", "doc_ids", "in_target", "lengths")
            }
            new_words = sum(rows["new_words"][1:].to_pylist())
            yield pa.record_batch(
                {
                    **passthrough_cols,
                    "new_words": [new_words],
                    "parcel": pack(bounds, id_mapping[tokens]),
                }
            )


@dataclass(frozen=True)
class _Chunk:
    ids: np.ndarray
    bounds: np.ndarray
    in_target: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, row: int) -> _Chunk:
        _, ids = unpack_payloads(batch["parcel"][row : row + 1], 1)
        lengths, in_target = (
            batch[name][row].values.to_numpy(False) for name in ("lengths", "in_target")
        )
        return cls(ids, lengths_to_bounds(lengths + 1), in_target)

    def per_token(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(self.bounds))


@dataclass(frozen=True)
class _ModelParams:
    """Parameters shared by the target and background models, excluding the n-gram counts."""

    order: int
    outcomes: int
    target_tokens: int
    tokens: int
    buckets: int

    def count_grams(self, batches: Batches) -> Batches:
        """Yield one payload per chunk and bucket, with sorted n-grams and their target and total counts."""
        for batch in batches:
            for row, chunk_id in enumerate(batch["chunk"]):
                chunk = _Chunk.of(batch, row)
                ngrams, ngram_indices, _ = self._distinct_grams(chunk)
                target_indices = ngram_indices[:, chunk.per_token(chunk.in_target)]
                target_counts, total_counts = (
                    np.bincount(indices.ravel(), minlength=ngrams.shape[1])
                    for indices in (target_indices, ngram_indices)
                )
                buckets, order, bounds = self._deal(ngrams)
                payloads = pack(
                    bounds,
                    *ngrams[:, order],
                    target_counts[order],
                    total_counts[order],
                    ascending=True,
                )
                yield pa.record_batch(
                    {
                        "bucket": buckets,
                        "chunk": pa.repeat(chunk_id, len(payloads)),
                        "parcel": payloads,
                    }
                )

    def add_up_grams(self, batches: Batches) -> Batches:
        """Aggregate each bucket and yield global target and background counts per chunk, in input n-gram order."""
        for bucket in rebatch_by_key(batches, "bucket"):
            bounds, *ngrams, target_counts, total_counts = unpack_payloads(
                bucket["parcel"], self.order + 2, ascending=True
            )
            order, ngram_indices = np.lexsort(ngrams[::-1]), np.zeros(
                len(total_counts), np.int64
            )
            ngram_indices[order[1:]] = np.cumsum(
                np.any([np.diff(ids[order]) != 0 for ids in ngrams], axis=0)
            )
            payloads = pack(
                bounds,
                *(
                    np.bincount(ngram_indices, counts)[ngram_indices]
                    for counts in (target_counts, total_counts)
                ),
            )
            yield pa.record_batch(
                {
                    "bucket": bucket["bucket"],
                    "chunk": bucket["chunk"],
                    "parcel": payloads,
                }
            )

    def score_chunks(self, batches: Batches) -> Batches:
        """Score the documents in each chunk, using the bucket results that follow the chunk row."""
        for rows in rebatch_by_key(batches, "chunk"):
            chunk = _Chunk.of(rows, 0)
            ngrams, ngram_indices, in_doc_counts = self._distinct_grams(chunk)
            totals = np.empty((2, ngrams.shape[1]), np.int64)
            totals[:, self._deal(ngrams)[1]] = unpack_payloads(rows["parcel"][1:], 2)[
                1:
            ]
            in_background = np.ones_like(chunk.in_target)
            scale = self.target_tokens / self.tokens
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_ids"][0].values,
                    "in_target": chunk.in_target,
                    "n_tokens": rows["lengths"][0].values,
                    "target_bits": self._bits(
                        chunk,
                        totals[0],
                        ngram_indices,
                        in_doc_counts,
                        chunk.in_target,
                        self.target_tokens,
                        1,
                    ),
                    "background_bits": self._bits(
                        chunk,
                        totals[1],
                        ngram_indices,
                        in_doc_counts,
                        in_background,
                        self.tokens,
                        scale,
                    ),
                }
            )

    def _deal(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hashes = reduce(
            lambda acc, ids: splitmix64(acc ^ ids), ngrams.view(np.uint64), np.uint64(0)
        )
        return group_by_bucket(assign_buckets(hashes, self.buckets))

    def _distinct_grams(
        self, chunk: _Chunk
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted distinct n-grams and, per order and token, the n-gram's index and in-document count.

        Each n-gram is a column of token ids, left-padded with zeros for lower orders. Positions before the start of a
        document are padded with begin tokens.
        """
        distinct_ngrams = np.empty((self.order, 0), np.int64)
        doc_indices = owners(chunk.bounds).astype(np.int32)
        ngram_indices, in_doc_counts = np.empty(
            (2, self.order, len(chunk.ids)), np.int32
        )
        prev_positions = np.arange(len(chunk.ids), dtype=np.int32) - (
            chunk.ids != BEGIN
        )
        for level in range(self.order):
            keys = (
                ngram_indices[level - 1, prev_positions].astype(np.int64) << 32
                | ngram_indices[0]
                if level
                else chunk.ids
            )
            order = np.argsort(keys, kind="stable")
            group_bounds = run_bounds(keys[order])
            group_ids = owners(group_bounds)
            ngram_indices[level, order] = group_ids + distinct_ngrams.shape[1]
            run_lengths = np.diff(run_bounds(group_ids << 32 | doc_indices[order]))
            in_doc_counts[level, order] = np.repeat(run_lengths, run_lengths)
            ngrams = np.zeros((self.order, len(group_bounds) - 1), np.int64)
            positions = order[group_bounds[:-1]]
            for lag in range(level + 1):
                ngrams[-1 - lag], positions = (
                    chunk.ids[positions],
                    prev_positions[positions],
                )
            distinct_ngrams = np.hstack([distinct_ngrams, ngrams])
        return distinct_ngrams, ngram_indices, in_doc_counts

    def _bits(
        self,
        chunk: _Chunk,
        totals: np.ndarray,
        ngram_indices: np.ndarray,
        in_doc_counts: np.ndarray,
        in_training_set: np.ndarray,
        num_tokens: int,
        scale: float,
    ) -> np.ndarray:
        """Return each document's cross-entropy under one model, excluding its own counts if ``in_training_set``."""
        lengths = np.diff(chunk.bounds) - 1
        leave_out_mask = chunk.per_token(in_training_set)
        probs = 1 / self.outcomes
        prior = self.outcomes / 2
        context_counts = chunk.per_token(
            (num_tokens - lengths * in_training_set) * scale
        )
        for level in range(self.order):
            ngram_counts = (
                totals[ngram_indices[level]] - in_doc_counts[level] * leave_out_mask
            ) * scale
            probs = (ngram_counts + prior * probs) / (context_counts + prior)
            context_counts = np.roll(ngram_counts, 1)
            prior = CONTEXT_PRIOR
        probs[chunk.bounds[:-1]] = 1
        return -segment_sums(np.log2(probs), chunk.bounds) / lengths
