from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array_join, col, concat_ws, lit, sequence, transform

from leadtime.llm import queries
from leadtime.llm.cross_entropy import CONTEXT_PRIOR, cross_entropy_difference
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample_rows


def reference_scores(rows, order, vocabulary_size):
    doc_words = [
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()) for _, text, _ in rows
    ]
    in_target = [bool(flag) for _, _, flag in rows]
    word_counts = Counter(
        word for words, flag in zip(doc_words, in_target) if flag for word in words
    )
    min_count = next(
        n
        for n in range(2, 10**6)
        if sum(count >= n for count in word_counts.values()) <= vocabulary_size
    )
    num_outcomes = sum(count >= min_count for count in word_counts.values()) + 2

    def extract_ngrams(words):
        tokens = (
            ["<begin>"] * order
            + [
                word if word_counts[word] >= min_count else "<unknown>"
                for word in words
            ]
            + ["<end>"]
        )
        ends = range(order, len(tokens) + 1)
        return [
            [tuple(tokens[end - size : end]) for size in range(1, order + 1)]
            for end in ends
        ]

    doc_ngrams = [extract_ngrams(words) for words in doc_words]
    doc_counts = [
        Counter(ngram for ngrams in doc for ngram in ngrams)
        + Counter({(): len(doc) - 1})
        for doc in doc_ngrams
    ]
    target, background = (
        sum(
            (c for c, flag in zip(doc_counts, in_target) if flag or include_all),
            Counter(),
        )
        for include_all in (0, 1)
    )

    def compute_cross_entropy(doc, counts, held_out_counts, scale):
        total_bits = 0
        for ngrams in doc[1:]:
            probability = 1 / num_outcomes
            for ngram in ngrams:
                prior = num_outcomes / 2 if len(ngram) == 1 else CONTEXT_PRIOR
                ngram_count, context_count = (
                    (counts[key] - held_out_counts[key]) * scale
                    for key in (ngram, ngram[:-1])
                )
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
            total_bits -= math.log2(probability)
        return total_bits / (len(doc) - 1)

    for (doc_id, _, _), doc, counts, flag in zip(
        rows, doc_ngrams, doc_counts, in_target
    ):
        target_bits = compute_cross_entropy(
            doc, target, counts if flag else Counter(), 1
        )
        background_bits = compute_cross_entropy(
            doc, background, counts, target[()] / background[()]
        )
        yield doc_id, flag, len(
            doc
        ) - 1, target_bits, background_bits, target_bits - background_bits


@pytest.mark.parametrize(("order", "vocabulary_size"), [(1, 1000), (2, 1000), (3, 40)])
def test_chunked_and_bucketed_scores_match_reference(
    spark, many_partitions, order, vocabulary_size
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 12_000),
        *(generate_text(seed, 80).title() for seed in range(1, 30)),
    ]
    rows = [(n, text, [True, False, None][n % 3]) for n, text in enumerate(texts)]
    rows += [(None, "ta ne", True), rows[12], rows[13]]
    docs_df = documents(spark, rows, "good boolean")
    actual_df = cross_entropy_difference(
        docs_df, col("good"), order, vocabulary_size, 2000, tokens_per_bucket=3000
    )
    assert_same_rows(
        actual_df.collect(), reference_scores(rows, order, vocabulary_size)
    )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_when_vocabulary_spans_buckets(
    spark, many_partitions, order
):
    texts = [
        " " * 3000,
        None,
        " " * 3000,
        *(generate_text(seed, 150) for seed in range(24)),
    ]
    rows = [(n, text, n % 2 == 0) for n, text in enumerate(texts)]
    docs_df = documents(spark, rows, "good boolean")
    actual_df = cross_entropy_difference(
        docs_df, col("good"), order, chunk_bytes=2000, tokens_per_bucket=100
    )
    assert_same_rows(actual_df.collect(), reference_scores(rows, order, math.inf))


def test_distinguishes_rare_target_words_from_unknown_words_in_large_vocabulary(spark):
    num_groups, words_per_doc = 2100, 1000
    words = transform(
        sequence(lit(1), lit(words_per_doc)),
        lambda n: concat_ws("w", col("id") % num_groups, n),
    )
    target_df = spark.range(2 * num_groups).select(
        col("id").alias("doc_id"), array_join(words, " ").alias("text")
    )
    docs_df = target_df.unionByName(
        documents(spark, [(-1, "7w7"), (-2, "junk")]).select("doc_id", "text")
    )
    scored_df = cross_entropy_difference(docs_df, col("doc_id") >= 0).filter(
        "doc_id < 0"
    )

    def compute_expected_bits(word_count):
        num_outcomes = num_groups * words_per_doc + 2
        num_docs = 2 * num_groups
        p_word, p_end = (
            (count + 0.5) / (num_docs * (words_per_doc + 1) + num_outcomes / 2)
            for count in (word_count, num_docs)
        )
        return (
            -math.log2(
                p_word
                * p_end
                * CONTEXT_PRIOR**2
                / (num_docs + CONTEXT_PRIOR)
                / (word_count + CONTEXT_PRIOR)
            )
            / 2
        )

    actual = {row.doc_id: row.target_bits for row in scored_df.collect()}
    assert actual == pytest.approx(
        {-1: compute_expected_bits(2), -2: compute_expected_bits(0)}, rel=1e-12
    )


def test_handles_empty_target_empty_input_and_invalid_order(spark):
    scored_df = cross_entropy_difference(
        documents(spark, [(1, "a b"), (2, None)]), lit(False)
    )
    assert [row.score for row in scored_df.collect()] == [0, 0]
    assert cross_entropy_difference(documents(spark, []), lit(True)).collect() == []
    with pytest.raises(ValueError, match="order 4"):
        cross_entropy_difference(documents(spark, []), lit(True), order=4)


def test_query_ranks_held_out_documents_by_quality(spark, small_data):
    scored = queries.target_likeness(spark, small_data).collect()
    scores = {row.doc_id: row.score for row in scored if not row.in_target}
    held_out = [
        row for row in sample_rows(small_data, "labels") if row["doc_id"] in scores
    ]
    good_scores, bad_scores = (
        [scores[row["doc_id"]] for row in held_out if row["quality"] == quality]
        for quality in (1, 0)
    )
    assert len(scored) == len(sample_rows(small_data))
    assert np.less.outer(good_scores, bad_scores).mean() >= 0.85
