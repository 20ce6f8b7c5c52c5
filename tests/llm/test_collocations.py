from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from leadtime.llm import queries, ranking
from leadtime.llm.collocations import (
    get_top_collocations,
    find_collocations,
    score_phrases,
)
from leadtime.sources.tables import create_small_dataframe
from tests.comparison import assert_matches_sql, get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample_rows


def reference_collocations(rows, max_words=3, min_count=10):
    """Yield each language's collocations in descending score order.

    Each row is (language, phrase, count, total words, score, split position, left count, right count).
    """
    counts_by_lang = defaultdict(Counter)
    for _, text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(1, max_words + 1):
                counts_by_lang["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    for lang, freq in sorted(counts_by_lang.items()):
        total_words = sum(count for phrase, count in freq.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in freq.items()
            if len(phrase) > 1 and count >= min_count
        }
        subphrases = (
            (p[start:end], p)
            for p in candidates
            for start in range(len(p))
            for end in range(start + 2, len(p) + 1)
        )
        scored = []
        for p in candidates - {
            sub
            for sub, parent in subphrases
            if sub != parent and 2 * freq[parent] >= freq[sub]
        }:
            splits = (
                (
                    10**6 * freq[p] ** 2 // (freq[p[:k]] * freq[p[k:]]),
                    k,
                    freq[p[:k]],
                    freq[p[k:]],
                )
                for k in range(1, len(p))
            )
            scored.append((lang, " ".join(p), freq[p], total_words, *min(splits)))
        yield sorted(scored, key=lambda row: (-row[4], -row[2], row[1].encode()))


@pytest.fixture
def tiny_slices(spark, many_partitions):
    """Shrink Arrow batches and shuffle partitions so that one phrase's extensions span several of each."""
    overrides = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def test_edge_case_scores_match_reference(spark, many_partitions):
    fragments = [
        "New York ",
        "new york city ",
        "a ",
        "a\x01 ",
        "a\x00 b\t",
        "É ",
        "é ",
        "\U0001f600 Ａ ",
        ".",
        "\x0b",
    ]
    texts = [*EDGE_CASE_TEXTS, "x " * 50, generate_text(1, 30_000)]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=200)) for seed in range(30)
    ]
    rows = [
        (doc_id, text, ("en", None, "und", "", "a b\n")[doc_id % 5])
        for doc_id, text in enumerate(texts)
    ]
    rows += (
        [(None, "said twice", "xx")] * 10
        + [(1, "said less", "xx")] * 9
        + [(2, "rare", "yy"), (3, None, "zz")]
    )
    actual_df = find_collocations(
        documents(spark, rows, "lang string"), slice_bytes=20_000
    )
    expected = list(reference_collocations(rows))
    assert sorted(actual_df.collect()) == sorted(
        row for lang_rows in expected for row in lang_rows
    )
    assert get_top_collocations(actual_df, 4).orderBy("lang", "rank").collect() == [
        (*row, rank)
        for lang_rows in expected
        for rank, row in enumerate(lang_rows[:4], 1)
    ]


@pytest.mark.parametrize("max_words", [3, 5])
def test_cursor_state_carries_across_partitions_for_frequent_phrase(
    spark, tiny_slices, max_words
):
    texts = [f"of the w{i}, v{i} in a" for i in range(40)] * 2 + [
        "of the zenith, zero in a"
    ] * 80
    texts += [" ".join(random.Random(seed).choices("pq", k=9)) for seed in range(8)]
    rows = [(doc_id, text, "en") for doc_id, text in enumerate(texts)]
    (expected,) = reference_collocations(rows, max_words, 2)
    assert not {"of the", "in a"} & {row[1] for row in expected}
    assert sorted(
        find_collocations(documents(spark, rows, "lang string"), max_words, 2).collect()
    ) == sorted(expected)


def test_scoring_is_exact_beyond_64_bits_and_avoids_hash_join(spark):
    phrase_count = 10**15 - 1
    left_count = 10**15
    right_count = 10**15 - 1
    counts = [
        ("en", [], 9 * 10**15),
        ("en", ["x"], left_count),
        ("en", ["y"], right_count),
        ("en", ["x", "y"], phrase_count),
    ]
    scored_df = score_phrases(
        create_small_dataframe(
            spark, counts, "lang string, words array<string>, count long"
        ),
        2,
    )
    assert scored_df.select("phrase", "score").collect() == [("x y", 999_999)]
    assert "Hash" not in get_physical_plan(scored_df)


def test_salted_top_k_returns_top_rows_per_group(spark, many_partitions):
    df = spark.range(400).selectExpr("id", "if(id < 2, NULL, id % 7 = 0) AS kind")
    actual_df = ranking.top_k_per_group(df, "kind", [-col("id")], 3)
    expected = [(None, 1, 0), (False, 398, 397, 396), (True, 399, 392, 385)]
    assert set(actual_df.collect()) == {
        (n, kind, rank) for kind, *ids in expected for rank, n in enumerate(ids, 1)
    }


def test_handles_empty_input_missing_lang_column_and_invalid_max_words(spark):
    assert (
        get_top_collocations(find_collocations(documents(spark, [])), 5).collect() == []
    )
    (row,) = find_collocations(documents(spark, [(1, "a b.")] * 10)).collect()
    assert row[:3] == ("und", "a b", 10)
    with pytest.raises(ValueError, match="two words"):
        find_collocations(documents(spark, []), max_words=1)


def test_query_ranks_collocations_per_language(spark, small_data):
    rows = [
        (row["doc_id"], row["text"], row["lang"]) for row in sample_rows(small_data)
    ]
    assert queries.phrase_collocations(spark, small_data).orderBy(
        "lang", "rank"
    ).collect() == [
        (lang, rank, phrase, count, left_count, right_count, total_words, score)
        for lang_rows in reference_collocations(rows)
        for rank, (
            lang,
            phrase,
            count,
            total_words,
            score,
            _,
            left_count,
            right_count,
        ) in enumerate(lang_rows[:2000], 1)
    ]


def test_query_matches_reference_sql(spark, small_data):
    assert_matches_sql(
        queries.phrase_collocations(spark, small_data),
        queries.PHRASE_COLLOCATIONS_SQL,
        small_data,
    )
