"""Exact counts of all frequent phrases (word n-grams), per language.

Each slice of a few megabytes is pre-aggregated within its task. Its distinct phrases are shuffled as
newline-delimited text, in one payload per bucket. Phrases are therefore matched by text, unaffected by hash
collisions, and even the most frequent phrase contributes only one line per slice.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, coalesce, lit, octet_length, split

from leadtime.llm.arrays import (
    lengths_to_bounds,
    assign_buckets,
    owners,
    concat_ranges,
    run_bounds,
    splitmix64,
    segment_sums,
)
from leadtime.llm.batches import (
    Batches,
    to_binary_array,
    repartition_by_group_id,
    flatten_bytes,
    map_batches,
    slice_batch,
    rebatch_by_key,
)
from leadtime.llm.documents import optional_text, staged, select_texts
from leadtime.llm.parcels import group_by_bucket, pack, unpack_payloads
from leadtime.llm.words import Words, hash_ngrams, is_in_byte_set
from leadtime.llm.workers import release_free_memory

# Phrases never span a phrase delimiter; word delimiters only separate words.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_DELIMITERS = b" \t"
UNDETERMINED = "und"

SLICE_BYTES = 4 << 20


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return ``(lang, words, count)`` for each phrase of up to ``max_words`` words seen at least ``min_count`` times.

    ASCII letters are lowercased, and overlapping occurrences are all counted. The empty phrase holds the
    total word count of its language. Every subphrase of a returned phrase is therefore also in the result.
    """
    texts_df = select_texts(
        docs, lang=coalesce(optional_text(docs, "lang"), lit(UNDETERMINED))
    ).drop("doc_id")
    num_buckets = math.ceil(
        (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1) / slice_bytes
    )

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            codes, order, bounds = group_by_bucket(
                languages.indices.to_numpy().astype(np.int64)
            )
            for code, row_indices in zip(codes, np.split(order, bounds[1:-1])):
                for batch_slice in slice_batch(
                    batch.take(row_indices), "text", slice_bytes
                ):
                    yield _build_bucket_payloads(
                        batch_slice["text"],
                        languages.dictionary[code],
                        max_words,
                        num_buckets,
                    )
            release_free_memory()

    def merge_counts(batches: Batches) -> Batches:
        return (
            _filter_frequent_phrases(bucket, min_count)
            for bucket in rebatch_by_key(batches, "bucket")
        )

    payloads_df = map_batches(
        texts_df,
        compute_partial_counts,
        "bucket long, lang string, lines binary, counts binary",
    )
    counts_df = map_batches(
        repartition_by_group_id(payloads_df, "bucket", num_buckets),
        merge_counts,
        "lang string, line string, count long",
    )
    words = array_remove(split("line", r"[\n ]"), "").alias("words")
    return staged(counts_df.select("lang", words, "count"), "phrase-counts")


def _build_bucket_payloads(
    texts: pa.Array, lang: pa.Scalar, max_words: int, num_buckets: int
) -> pa.RecordBatch:
    """Build one row per non-empty hash bucket, holding its distinct phrases (newline-prefixed) and their counts."""
    data, bounds = flatten_bytes(pc.ascii_lower(texts))
    segment_bounds = np.sort(
        np.append(bounds, np.flatnonzero(is_in_byte_set(data, PHRASE_DELIMITERS)))
    )
    words = Words.split(
        to_binary_array(data, segment_bounds), PHRASE_DELIMITERS + WORD_DELIMITERS
    )
    starts, sizes, hashes, counts = map(
        np.concatenate, zip(*_distinct_phrases(words, max_words))
    )
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang.as_py().encode()))
    bucket_ids, order, payload_bounds = group_by_bucket(
        assign_buckets(splitmix64(hashes + seed), num_buckets)
    )

    # The empty phrase is represented by an empty sentinel word appended after all other words.
    vocabulary = pa.concat_arrays([words.distinct, pa.array([""])])
    prefixed_words = pa.concat_arrays(
        [pc.binary_join_element_wise(prefix, vocabulary, "") for prefix in " \n"]
    )
    word_codes = np.append(words.codes, np.int32(len(words.distinct)))[
        concat_ranges(starts[order], sizes[order])
    ]
    line_bounds = lengths_to_bounds(sizes[order])
    word_codes[line_bounds[:-1]] += len(vocabulary)
    lines, word_bounds = flatten_bytes(prefixed_words.take(word_codes))
    return pa.record_batch(
        {
            "bucket": bucket_ids,
            "lang": pa.repeat(lang, len(bucket_ids)),
            "lines": to_binary_array(lines, word_bounds[line_bounds[payload_bounds]]),
            "counts": pack(payload_bounds, counts[order]),
        }
    )


def _distinct_phrases(words: Words, max_words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the distinct phrases of each length as arrays of (start of one occurrence, words to emit, hash, count)."""
    total_words = np.array([len(words.codes)])
    yield total_words, np.ones(1, int), np.zeros(1, np.uint64), total_words

    hashes = words.distinct_hashes()[words.codes]
    ends = np.repeat(words.bounds[1:], words.counts)
    starts = np.arange(len(hashes))
    phrase_ids = np.zeros(len(hashes), np.int64)
    for size in range(1, max_words + 1):
        starts = starts[starts + size <= ends[starts]]
        keys = phrase_ids[starts] << 32 | words.codes[starts + size - 1]
        order = np.argsort(keys)
        runs = run_bounds(keys[order])
        sorted_starts = starts[order]
        phrase_ids[sorted_starts] = owners(runs)
        phrase_starts = sorted_starts[runs[:-1]]
        yield phrase_starts, np.full(len(phrase_starts), size), hash_ngrams(
            hashes, size
        )[phrase_starts], np.diff(runs)


def _filter_frequent_phrases(bucket: pa.RecordBatch, min_count: int) -> pa.RecordBatch:
    data, bounds = flatten_bytes(bucket["lines"])
    lines, (_, counts) = Words.cut(data, bounds, data == ord("\n")), unpack_payloads(
        bucket["counts"], 1
    )
    languages = bucket["lang"].dictionary_encode()
    # Prefilter before sorting: few phrases reach min_count even when summed across all languages.
    is_candidate = (np.bincount(lines.codes, counts) >= min_count)[lines.codes]
    keys = (
        np.repeat(languages.indices.to_numpy().astype(np.int64) << 32, lines.counts)
        | lines.codes
    )[is_candidate]
    order = np.argsort(keys)
    runs = run_bounds(keys[order])
    totals = segment_sums(counts[is_candidate][order], runs)
    frequent_keys = keys[order[runs[:-1]]][totals >= min_count]
    return pa.record_batch(
        {
            "lang": languages.dictionary.take(frequent_keys >> 32),
            "line": lines.distinct.take(frequent_keys & 0xFFFFFFFF),
            "count": totals[totals >= min_count],
        }
    )
