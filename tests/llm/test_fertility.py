from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import explode, expr

from leadtime.llm import queries
from leadtime.llm.fertility import (
    METRIC_SPECS,
    apply_bands,
    evaluate_quality,
    fit_bands,
    compute_text_metrics,
)
from leadtime.llm.vocabularies import load_vocabulary, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    sample_rows,
    read_sample_texts,
)

RUSSIAN_SYLLABLES = ("но", "ка", "ви", "про", "ст", "ле", "да", "ми")
CONSONANT_PAIRS = ("xq", "zk", "vj", "qw", "kx", "jz", "wq", "zv")


@pytest.fixture
def vocabularies():
    return [get_vocabulary_path(name) for name in queries.FERTILITY_VOCABULARIES]


def compute_base_counts(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def reference_metrics(text: str, paths: list[str]) -> list[float]:
    """Return the token count and the three quality metrics, tokenizing each word separately."""
    words, stats = text.split(), []
    for vocabulary in map(load_vocabulary, paths):
        ids = [token for encoded in vocabulary.encode_each(words) for token in encoded]
        windows = [ids[: start + 128][-128:] for start in range(0, len(ids), 128)]
        bits = [
            -sum(
                n / len(part) * math.log2(n / len(part)) for n in Counter(part).values()
            )
            for part in windows
        ]
        stats.append(
            (
                len(ids),
                vocabulary.fallbacks[ids].sum(),
                np.mean(bits) / math.log2(len(windows[0])),
            )
        )
    n_tokens, n_fallbacks, entropy = np.mean(stats, axis=0)
    return [n_tokens, sum(map(len, words)) / n_tokens, n_fallbacks / n_tokens, entropy]


def reference_outliers(row, all_rows: list) -> list[str]:
    def fit_band(peers: list, metric) -> np.ndarray:
        q1, median, q3 = np.quantile(
            [round(peer[metric.name] + 1e-12, 3) for peer in peers], [0.25, 0.5, 0.75]
        )
        return np.array(
            [median, max(5 * min(median - q1, q3 - median) / 0.6745, metric.min_margin)]
        )

    script_rows = [
        peer for peer in all_rows if peer.script == row.script and not peer.base_failed
    ]
    group = [
        peer for peer in script_rows if row.lang is not None and peer.lang == row.lang
    ] or script_rows
    weight = len(group) ** 2 / (len(group) ** 2 + 64)
    outliers = []
    for metric in METRIC_SPECS:
        unpooled = fit_band(group, metric)
        pooled = fit_band(script_rows, metric)
        value = row[metric.name]
        centre = weight * unpooled[0] + (1 - weight) * pooled[0]
        margin = unpooled[1] ** weight * pooled[1] ** (1 - weight) * math.sqrt(
            1 + 8 / len(group)
        ) + abs(centre - unpooled[0])
        margin *= math.sqrt(1 + metric.noisy_tokens / row.n_tokens)
        upper_bound = (
            metric.high if metric.floor_only else min(centre + margin, metric.high)
        )
        if not max(centre - margin, metric.low) <= value <= upper_bound:
            outliers.append(metric.name)
    return outliers


def test_metrics_and_filter_results_match_reference(
    spark, many_partitions, vocabularies
):
    rng = random.Random(1)
    languages = [("soft", SYLLABLES)] * 12 + [
        ("terse", CONSONANT_PAIRS),
        ("ru", RUSSIAN_SYLLABLES),
        (None, RUSSIAN_SYLLABLES),
        (None, CONSONANT_PAIRS),
    ]
    # Deliberately corrupt some of the documents.
    corruptions = [("", "")] * 8 + [
        (" ", " | "),
        ("a", "\U0001f9a9"),
        ("e", "E"),
        ("t", "Ã©"),
        ("s", "$"),
    ]
    rows = [
        (
            seed,
            generate_text(seed, rng.choice([8, 30, 100, 400]), syllables).replace(
                *rng.choice(corruptions)
            ),
            lang,
        )
        for seed, (lang, syllables) in enumerate(rng.choices(languages, k=150))
    ]
    results = (
        evaluate_quality(documents(spark, rows, "Lang string"), vocabularies)
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        [row.n_tokens, *(row[metric.name] for metric in METRIC_SPECS)]
        for row in results
    ]
    np.testing.assert_allclose(
        actual, [reference_metrics(text, vocabularies) for _, text, _ in rows]
    )
    assert [row.outliers for row in results] == [
        reference_outliers(row, results) for row in results
    ]
    assert [row.kept for row in results] == [
        not row.base_failed and not row.outliers for row in results
    ]
    assert 10 < sum(bool(row.outliers) for row in results) < 60


def test_filter_results_are_stable_across_rare_language_sample_sizes(
    spark, vocabularies
):
    rows = [(-seed, generate_text(seed, 120), "soft") for seed in range(1, 501)]
    rows += [
        (seed, generate_text(seed, (40, 120, 900)[seed % 3], CONSONANT_PAIRS), "terse")
        for seed in range(1, 61)
    ]
    # Add one deliberately corrupted document.
    rows.append((0, generate_text(1, 300).replace("lum", "\U0001f9a9"), "soft"))
    metrics_df = compute_text_metrics(
        documents(spark, rows, "lang string"), vocabularies
    )
    # Bands are fitted independently per script, so 60 synthetic scripts simulate 60 corpora.
    corpora_df = metrics_df.withColumn(
        "script", explode(expr("sequence(greatest(doc_id, 1), 60L)"))
    )
    rejected = (
        apply_bands(corpora_df, fit_bands(corpora_df))
        .filter("NOT kept")
        .select("script", "doc_id")
        .collect()
    )
    assert sorted(rejected) == [(size, 0) for size in range(1, 61)]


def test_base_counts_match_reference_for_edge_cases(spark, vocabularies):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\na\r\n\na <b> #",
        "x x x x x x",
        "x x x x x",
        generate_text(1, 40_000),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    results = evaluate_quality(documents(spark, rows), vocabularies).collect()
    assert Counter(row[:6] for row in results) == Counter(
        (doc_id, *compute_base_counts(text)) for doc_id, text in rows
    )
    assert [(row.n_words, row.band) for row in results if row.kept] == [
        (40_000, "script")
    ]
    assert {
        (row.chars_per_token, row.token_entropy, row.kept)
        for row in results
        if not row.n_words
    } == {(None, None, False)}


def test_metrics_match_sentencepiece_output(spark):
    path = get_vocabulary_path("piece_bpe_32k.model")
    text = "the cat saw the \U0001f9a9 and the ᚠᚢᚦ"
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = processor.encode(text)
    entropy = -sum(
        count / len(ids) * math.log2(count / len(ids))
        for count in Counter(ids).values()
    )
    (row,) = compute_text_metrics(documents(spark, [(1, text)]), [path]).collect()
    assert row.chars_per_token == pytest.approx(len(text.replace(" ", "")) / len(ids))
    assert (
        0
        < row.fallback_share
        == pytest.approx(sum(map(processor.is_byte, ids)) / len(ids))
    )
    assert row.token_entropy == pytest.approx(entropy / math.log2(len(ids)))


def test_bands_are_fitted_per_language_and_script(spark, vocabularies):
    rows = [(doc_id, generate_text(doc_id, 300), "soft") for doc_id in range(40)]
    rows += [
        (doc_id, generate_text(doc_id, 300, CONSONANT_PAIRS), "terse")
        for doc_id in range(40, 80)
    ]
    rows += [
        (doc_id, generate_text(doc_id, 300, RUSSIAN_SYLLABLES), None)
        for doc_id in range(80, 120)
    ]
    # Deliberately corrupted rows: a wrong label, out-of-vocabulary characters, and a symbol after every word.
    rows += [
        (-1, generate_text(1, 300, CONSONANT_PAIRS), "soft"),
        (-2, generate_text(2, 300).replace("lum", "\U0001f9a9"), "soft"),
        (-3, generate_text(3, 300).replace(" ", " | "), "soft"),
    ]
    results = {
        row.doc_id: row
        for row in evaluate_quality(
            documents(spark, rows, "lang string"), vocabularies
        ).collect()
    }
    assert {doc_id for doc_id, row in results.items() if not row.kept} == {-1, -2, -3}
    assert not any(row.base_failed for row in results.values())
    for doc_id, metric in (
        (-1, "chars_per_token"),
        (-2, "fallback_share"),
        (-3, "token_entropy"),
    ):
        assert metric in results[doc_id].outliers
    assert [(results[n].script, results[n].band) for n in (0, 80)] == [
        ("Latin", "language"),
        ("Cyrillic", "script"),
    ]


def test_empty_input_returns_no_rows(spark, vocabularies):
    assert evaluate_quality(documents(spark, []), vocabularies).collect() == []


def test_quality_rules_job_keeps_good_documents_and_drops_bad_ones(spark, small_data):
    results = {
        row.doc_id: row for row in queries.quality_rules(spark, small_data).collect()
    }
    for doc_id, text in read_sample_texts(small_data):
        counts = compute_base_counts(text)
        assert results[doc_id][1:7] == (
            *counts,
            counts[0] < 10 or 100 * counts[4] > 20 * counts[0],
        )
    labelled = [
        (row["quality"], results[row["doc_id"]])
        for row in sample_rows(small_data, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.2 * confusion_matrix[0, False]
