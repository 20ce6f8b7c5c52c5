from __future__ import annotations

import math
import random
from collections import Counter
from itertools import islice, permutations
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from leadtime.llm import automaton, queries
from leadtime.llm.automaton import SuffixAutomaton
from leadtime.llm.language import identify_languages, build_language_references
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, sample_rows

# Synthetic languages. The first two use the same letters.
SYLLABLES_BY_LANGUAGE = {
    "ab": ("ta", "ne", "ri", "so"),
    "ba": ("at", "en", "ir", "os"),
    "el": ("κα", "λη", "μέ", "ρα"),
}


def find_greedy_starts(text: str | bytes, reference: str | bytes) -> list[int]:
    starts, pos = [], 0
    while pos < len(text):
        starts.append(pos)
        pos += max(
            size
            for size in range(1, len(text) - pos + 1)
            if size == 1 or text[pos:][:size] in reference
        )
    return starts


@pytest.mark.parametrize("side_by_side", [0, 3, 64])
@settings(deadline=None, max_examples=300)
@given(
    st.text("abc", max_size=30),
    st.text("aaabbcd", min_size=1, max_size=60),
    st.integers(1, 12),
)
def test_vectorized_parse_matches_sequential_greedy_parse(
    side_by_side, reference, text, lanes
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(automaton, "_STEPS_SIDE_BY_SIDE", side_by_side)
        mask = SuffixAutomaton.build(reference.encode()).phrase_starts(
            np.frombuffer(text.encode(), np.uint8), lanes
        )
    assert np.flatnonzero(mask).tolist() == find_greedy_starts(text, reference)


def test_parses_long_periodic_text_when_lanes_never_synchronize():
    mask = SuffixAutomaton.build(b"a" * 7).phrase_starts(
        np.full(2_000_000, ord("a"), np.uint8)
    )
    assert (np.flatnonzero(mask) == np.arange(0, 2_000_000, 7)).all()


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (seed, generate_text(seed, 200, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for seed in range(8)
    ]
    return documents(
        spark,
        [*rows, *rows[:3], (1, "ta", "tiny"), (2, None, "none"), (3, "ta ne", None)],
        "lang string",
    )


def test_identifies_language_of_unseen_and_edge_case_texts(spark, labelled):
    references = build_language_references(labelled, reference_bytes=2560)
    assert sorted(reference.lang for reference in references.collect()) == [
        "ab",
        "ba",
        "el",
        "tiny",
    ]
    rows = [
        (None, generate_text(20, 30, SYLLABLES_BY_LANGUAGE["ba"])),
        *[(-1, generate_text(21, 30, SYLLABLES_BY_LANGUAGE["el"]).upper())] * 2,
    ]
    rows += [
        (
            -2,
            f"{generate_text(22, 3000, SYLLABLES_BY_LANGUAGE['ba'])} {generate_text(23, 60_000, SYLLABLES_BY_LANGUAGE['ab'])}",
        ),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    predictions = identify_languages(documents(spark, rows), references).collect()

    synthetic_counts = Counter(
        row[:2] for row in predictions if (row.doc_id or 0) < 0 or row.doc_id is None
    )
    assert synthetic_counts == {(None, "ba"): 1, (-1, "el"): 2, (-2, "ab"): 1}
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(0, 0), (1, 0), (2, 0), (4, 0)}
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.mark.parametrize("group_bytes", [1 << 20, 1])
def test_predictions_match_greedy_parse_regardless_of_language_grouping(
    spark, group_bytes
):
    def make_text(seed: int, n_words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcé", k=3)) for _ in range(n_words))

    train_texts = {
        "p": make_text(1, 30),
        "q": make_text(2, 40),
        "r": make_text(3, 50),
        "twin of q": make_text(2, 40),
    }
    rows = [
        *((seed, make_text(seed, 1 + seed % 9)) for seed in range(10, 50)),
        *[(None, train_texts["q"])] * 2,
    ]
    expected = [(7, "und", 0.0, None)]
    for doc_id, text in rows:
        data, references = f" {text}".encode(), {
            lang: f" {sample}".encode() for lang, sample in train_texts.items()
        }
        costs = {
            lang: math.log2(len(reference) + 256)
            for lang, reference in references.items()
        }
        bits = {
            lang: len(find_greedy_starts(data, references[lang])) * costs[lang]
            for lang in train_texts
        }
        best_lang = min(bits, key=bits.get)
        total_weight = sum(
            2 ** ((bits[best_lang] - lang_bits) / max(costs.values()))
            for lang_bits in bits.values()
        )
        expected.append(
            (doc_id, best_lang, 1 / total_weight, bits[best_lang] / len(data))
        )

    references = build_language_references(
        documents(
            spark,
            [(1, text, lang) for lang, text in train_texts.items()],
            "lang string",
        )
    )
    predictions = identify_languages(
        documents(spark, [*rows, (7, "123")]), references, group_bytes
    ).collect()
    assert_same_rows(predictions, expected)
    assert {row.lang_pred for row in predictions} == {"p", "q", "r", "und"}


def test_language_ties_are_broken_alphabetically(spark):
    docs = documents(
        spark, [(1, "same words", "b"), (2, "same words", "a")], "lang string"
    )
    assert {
        row[1:3]
        for row in identify_languages(docs, build_language_references(docs)).collect()
    } == {("a", 0.5)}


def test_empty_training_set_produces_no_references(spark):
    empty_references = build_language_references(documents(spark, [], "lang string"))
    assert empty_references.collect() == []
    assert identify_languages(documents(spark, []), empty_references).collect() == []
    assert identify_languages(
        documents(spark, [(1, "words")]), empty_references
    ).collect() == [(1, "und", 0, None)]


def test_unused_reference_budget_is_reallocated_to_longer_texts(spark):
    texts = [
        ("short", "ab" * 400),
        ("mixed", "cd" * 50),
        ("mixed", "ef" * 9000),
        ("mixed", "é" * 9000),
    ]
    train_df = documents(
        spark, [(1, text, lang) for lang, text in texts], "lang string"
    )
    references = {
        row.lang: row
        for row in build_language_references(train_df, reference_bytes=4100).collect()
    }
    assert {lang: row.size for lang, row in references.items()} == {
        "short": 801,
        "mixed": 4100,
    }
    parse = SuffixAutomaton.from_bytes(references["mixed"].automaton).phrase_starts
    samples = "cd" * 48, "ef" * 990, "é" * 990, "ef" * 1010
    assert [
        parse(np.frombuffer(sample.encode(), np.uint8)).sum() for sample in samples
    ] == [1, 1, 1, 2]


def test_distinguishes_300_languages(spark):
    names = map("".join, islice(permutations("abcdefghij", 4), 0, 4800, 16))
    rows = [
        (seed, generate_text(seed, 150, (name, name[:3])), name)
        for name in names
        for seed in range(3)
    ]
    docs = documents(spark, rows, "lang string")
    references = build_language_references(docs.filter("doc_id > 0"))
    held_out_df = docs.filter("doc_id = 0").withColumn("doc_id", xxhash64("lang"))
    group_bytes = references.agg(F.sum("table_bytes")).first()[0] // 3
    predictions = identify_languages(held_out_df, references, group_bytes=group_bytes)
    assert predictions.filter("doc_id = xxhash64(lang_pred)").count() == 300


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = [
        "el" if crc32(str(doc_id).encode()) % 4 == 2 else "ab" for doc_id in range(20)
    ]
    rows = [
        (doc_id, generate_text(doc_id, 50, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for doc_id, lang in enumerate(labels)
    ]
    documents(spark, rows, "lang string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        row[1:3] for row in queries.language_id(spark, str(tmp_path)).collect()
    } == {(False, "ab"), (True, "ab")}


def test_language_id_job_is_accurate_on_held_out_documents(spark, small_data):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows(small_data)}
    predictions = queries.language_id(spark, small_data).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (n, crc32(str(n).encode()) % 4 == 2) for n in labels
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
