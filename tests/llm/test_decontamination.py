from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from leadtime.llm import queries
from leadtime.llm.arrays import lengths_to_bounds
from leadtime.llm.bm25 import InvertedIndex
from leadtime.llm.decontamination import find_leaks, match_items
from leadtime.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_rows,
    read_sample_texts,
    write_corpus,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def compute_relative_scores(entries: list[list[int]], query: set[int]) -> list[float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    avg_length = np.mean(list(map(len, entries)))
    scores = []
    for entry in entries:
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (
                term_freq
                * 2.2
                / (term_freq + 1.2 * (0.25 + 0.75 * len(entry) / avg_length))
            )
            for term, term_freq in Counter(entry).items()
        }
        scores.append(
            sum(weights[term] for term in query & weights.keys())
            / sum(weights.values())
        )
    return scores


@pytest.mark.parametrize(
    ("block_entries", "threshold"),
    [(1, 0.5), (4, 0.05), (4, 0.5), (16, 0.7), (500, 1.0)],
)
def test_pruned_search_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(block_entries)
    entries = [(rng.zipf(1.3, rng.integers(1, 9)) % 90).tolist() for _ in range(150)]
    search_queries = [
        set((rng.zipf(1.3, size % 40) % 120).tolist()) for size in range(80)
    ]
    index = InvertedIndex(
        np.concatenate(entries),
        lengths_to_bounds(list(map(len, entries))),
        block_entries,
    )
    query_term_ids = [
        [term for term in index.term_numbers(np.array(sorted(query))) if term >= 0]
        for query in search_queries
    ]
    actual = index.search(
        np.array(sum(query_term_ids, [])),
        lengths_to_bounds(list(map(len, query_term_ids))),
        threshold,
    )

    scored = [
        (n, *pair)
        for n, query in enumerate(search_queries)
        for pair in enumerate(compute_relative_scores(entries, query))
    ]
    expected = {
        (query, entry): score
        for query, entry, score in scored
        if round(score, 9) >= threshold
    }
    assert len(actual) == len(expected) > 0
    assert {(query, entry): score for query, entry, score in actual} == pytest.approx(
        expected
    )


@pytest.mark.parametrize("index_bytes", [1 << 20, 600])
def test_detects_leaks_at_any_offset_and_ignores_clean_documents(spark, index_bytes):
    question = generate_text(1, 30)
    long_item = generate_text(2, 200)
    short_question = "Which made up river flows through the old town of Quellhaven?"
    answer = "The Marnow"
    items = [
        (1, question, None),
        (1, question, None),
        (2, long_item, ""),
        (3, short_question, answer),
    ]
    items += [(4, None, None), (5, "x", "a")]
    texts = {
        **{
            offset: f"{generate_text(offset, offset)} {question} {generate_text(9, 70)}"
            for offset in range(100, 134)
        },
        200: f"{generate_text(3, 50_000)} {question.upper().replace(' ', ' | ')}",
        201: " ".join(long_item.split()[70:130]),
        202: "They ask which made up river flows through the hills: the Marnow.",
        300: "They ask which made up river flows through the hills of an old town.",
        301: " ".join(sorted(question.split())),
        **dict(enumerate(EDGE_CASE_TEXTS)),
        **{seed: generate_text(seed, 400) for seed in range(400, 430)},
    }
    docs_df = documents(spark, [*texts.items(), (None, question), (100, texts[100])])
    leaks = find_leaks(
        docs_df,
        create_small_dataframe(spark, items, ITEM_SCHEMA),
        index_bytes=index_bytes,
    ).collect()

    expected = [
        *((doc_id, 1) for doc_id in (*range(100, 134), 100, 200, None)),
        (201, 2),
        (202, 3),
    ]
    assert Counter(row[:2] for row in leaks) == Counter(expected)
    assert {row[2:] for row in leaks if row.item_id == 1} == {(1, 1, None, 30, True)}
    assert [row[3:] for row in leaks if row.item_id == 3] == [(7 / 11, 1, 9, False)]


def reference_contamination(
    text: list[str], question: list[str], answer: list[str]
) -> tuple | None:
    """Return (question overlap, answer overlap, shared word count, quoted) if the text leaks the item, else None.

    The text must be short enough to fit in a single context window.
    """

    def count_covered_words(field: list[str], size: int) -> int:
        ngrams = [text[start : start + size] for start in range(len(text) - size + 1)]
        return len(
            {
                start + i
                for start in range(len(field))
                if field[start : start + size] in ngrams
                for i in range(size)
            }
        )

    covered_counts = [
        count_covered_words(field, min(4, len(field))) for field in (question, answer)
    ]
    question_overlap, answer_overlap = (
        count / len(field) if field else None
        for count, field in zip(covered_counts, (question, answer))
    )
    is_quoted = count_covered_words(question + answer, 13) > 0
    if is_quoted or (
        sum(covered_counts) >= 6
        and (
            question_overlap >= 0.7 or min(question_overlap, answer_overlap or 0) >= 0.5
        )
    ):
        return question_overlap, answer_overlap, sum(covered_counts), is_quoted
    return None


def test_leaks_match_brute_force_reference(spark):
    rng = random.Random(1)

    def generate_words(count: int) -> list[str]:
        return [f"w{int(rng.paretovariate(0.6)) % 60}" for _ in range(count)]

    def make_noisy_excerpt(item: list[str]) -> list[str]:
        noise_rate = rng.choice([0, 0.05, 0.2])
        start = rng.choice([0, 0, 3, 8])
        return [
            "changed" if rng.random() < noise_rate else word
            for word in item[start:][: rng.choice([10, 14, 40])]
        ]

    items = [
        (
            generate_words(rng.randint(3, 25)),
            generate_words(rng.choice([0, 1, 2, 5, 12])),
        )
        for _ in range(40)
    ]
    texts = [
        generate_words(rng.randint(0, 12))
        + make_noisy_excerpt(sum(rng.choice(items), []))
        + generate_words(12)
        for _ in range(300)
    ]
    items_df = create_small_dataframe(
        spark, [(n, *map(" ".join, item)) for n, item in enumerate(items)], ITEM_SCHEMA
    )
    actual = (
        find_leaks(documents(spark, enumerate(map(" ".join, texts))), items_df)
        .drop("score")
        .collect()
    )
    reference_results = (
        (n, m, reference_contamination(text, *item))
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
    )
    assert sorted(actual) == [
        (doc_id, item_id, *leak) for doc_id, item_id, leak in reference_results if leak
    ]
    assert 50 < len(actual) < 250


def test_flags_13_gram_but_not_12_gram_overlap_at_every_offset(spark):
    words = [f"w{n}" for n in range(96)]
    items_df = create_small_dataframe(
        spark, [(1, " ".join(words[:60]), " ".join(words[60:]))], ITEM_SCHEMA
    )
    quotes = [
        (size, offset) for size in (13, 12) for offset in range(len(words) - size + 1)
    ]
    texts = [
        " ".join(
            ["pad"] * (7 * offset % 97)
            + words[offset : offset + size]
            + ["pad"] * (offset % 3 * 40)
        )
        for size, offset in quotes
    ]
    leaks = find_leaks(documents(spark, list(enumerate(texts))), items_df).collect()

    expected_scores = {
        offset: max(Counter(n // 32 for n in range(offset, offset + 13)).values()) / 32
        for size, offset in quotes
        if size == 13
    }
    assert len(leaks) == len(expected_scores)
    assert {row.doc_id: row.score for row in leaks if row.quoted} == pytest.approx(
        expected_scores
    )


def test_detects_leaked_question_despite_low_bm25_score(spark):
    answer = " ".join(f"a{n}" for n in range(24))
    items = [
        (1, "how many legs has a made up beast", answer),
        (2, "it is one of the most of all r1 r2 r3", None),
    ]
    items += [
        (3, "who is it", f"it is one of {answer}"),
        (4, "it is one of the r4 r5 r6 r7 r8", "most"),
    ]
    items += [(n, f"all it most is the one of who f{n}", None) for n in range(10, 40)]
    texts = [
        "how many legs has a made up beast",
        "it is one of the most of all",
        "who is it? it is one of",
        f"how many legs has {generate_text(1, 500)} a made up beast",
    ]
    leaks = find_leaks(
        documents(spark, list(enumerate(texts))),
        create_small_dataframe(spark, items, ITEM_SCHEMA),
    ).collect()
    assert sorted((*row[:2], row.shared_words) for row in leaks) == [
        (0, 1, 8),
        (1, 2, 8),
        (1, 4, 6),
        (2, 3, 7),
    ]
    assert all(0 < row.score < 0.5 for row in leaks)


@pytest.mark.parametrize("index_bytes", [1 << 20, 500])
def test_scores_are_independent_of_index_sharding(spark, index_bytes):
    rng = np.random.default_rng(3)
    entries = [(rng.zipf(1.3, rng.integers(4, 30)) % 90).tolist() for _ in range(40)]
    search_queries = [set((rng.zipf(1.3, 60) % 90).tolist()) for _ in range(20)]
    items = [
        (n, " ".join(f"w{term}" for term in entry[:-1]), f"w{entry[-1]}")
        for n, entry in enumerate(entries)
    ]
    docs_df = documents(
        spark,
        [
            (n, " ".join(f"w{term}" for term in query))
            for n, query in enumerate(search_queries)
        ],
    )
    actual = match_items(
        docs_df,
        create_small_dataframe(spark, items, ITEM_SCHEMA),
        index_bytes=index_bytes,
    ).collect()

    scored = [
        (n, *pair)
        for n, query in enumerate(search_queries)
        for pair in enumerate(compute_relative_scores(entries, query))
    ]
    expected = {
        (doc_id, item_id): score
        for doc_id, item_id, score in scored
        if round(score, 9) >= 0.5
    }
    assert expected
    assert {row[:2]: row.score for row in actual} == pytest.approx(expected)


def test_reordered_words_are_retrieved_but_not_flagged_as_leak(spark):
    question = generate_text(1, 30)
    docs_df = documents(spark, [(1, " ".join(sorted(question.split())))])
    (match,) = match_items(
        docs_df, create_small_dataframe(spark, [(7, question, None)], ITEM_SCHEMA)
    ).collect()
    assert match == (1, 7, 1, 0, None, 0, False)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_leaks(
            documents(spark, [(1, "text")]),
            create_small_dataframe(spark, [], ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert (
        find_leaks(
            documents(spark, []),
            create_small_dataframe(spark, [(1, "q", "a")], ITEM_SCHEMA),
        ).collect()
        == []
    )


def test_benchmark_items_are_split_on_answer_delimiter(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [], ["Why? Answer: because", "All question", None]
    )
    assert queries.benchmark_items(spark, data_dir).collect() == [
        (0, "Why?", " because"),
        (1, "All question", None),
        (2, None, None),
    ]


def test_query_finds_quoted_benchmark_items(spark, small_data):
    items = sample_rows(small_data, "benchmark")
    quoted_pairs = {
        (n, item["item_id"])
        for n, text in read_sample_texts(small_data)
        for item in items
        if item["text"] in text
    }
    actual = {row[:2] for row in queries.benchmark_leaks(spark, small_data).collect()}
    assert quoted_pairs
    assert quoted_pairs <= actual
    assert len(actual) <= 1.1 * len(quoted_pairs)


def test_broadcasts_one_index_shard_at_a_time(spark, monkeypatch):
    events = []
    original_broadcast = SparkContext.broadcast
    original_destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: events.append("sent") or original_broadcast(*args),
    )
    monkeypatch.setattr(
        Broadcast,
        "destroy",
        lambda *args: events.append("released") or original_destroy(*args),
    )
    questions = {
        item_id: " ".join(f"w{item_id}x{i}" for i in range(20)) for item_id in range(8)
    }
    items_df = create_small_dataframe(
        spark, [(*item, None) for item in questions.items()], ITEM_SCHEMA
    )
    docs_df = create_small_dataframe(
        spark, list(questions.items()), "doc_id long, text string"
    )

    leaks_df = find_leaks(docs_df, items_df, index_bytes=400)
    assert events == ["sent", "released"] * 3
    assert sorted(leaks_df.select("doc_id", "item_id").collect()) == [
        (item_id, item_id) for item_id in questions
    ]
