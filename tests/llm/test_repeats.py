from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtime.llm import queries
from leadtime.llm.batches import flatten_bytes
from leadtime.llm.repeats import find_repeats
from leadtime.llm.suffix_array import SuffixArray
from leadtime.llm.tiles import split_into_tiles
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_texts,
)


def reference_repeat_removal(rows, window_size):
    seen_windows = set()
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + window_size] = b"\1" * window_size
        seen_windows.update(windows)
        retained = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"\1+", removal_mask)
        ], retained


def find_occurrences(substring: bytes, texts: dict[int, bytes]) -> set[tuple[int, int]]:
    return {
        (n, match.start())
        for n, text in texts.items()
        for match in re.finditer(b"(?=%b)" % re.escape(substring), text)
    }


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab\0", max_size=9), max_size=5), st.integers(1, 3))
def test_suffix_array_finds_all_occurrences_of_maximal_repeats(strings, min_length):
    texts = dict(enumerate(string.encode() for string in strings))
    expected = []
    for repeat in {
        text[a:b]
        for text in texts.values()
        for a in range(9)
        for b in range(a + min_length, len(text) + 1)
    }:
        occurrences = find_occurrences(repeat, texts)
        left_contexts = {texts[n][:start][-1:] or n for n, start in occurrences}
        right_contexts = {
            texts[n][start + len(repeat) :][:1] or n for n, start in occurrences
        }
        if len(left_contexts) > 1 and len(right_contexts) > 1:
            expected.append((len(repeat), sorted(occurrences)))

    repeats = SuffixArray.build(
        *flatten_bytes(pa.array(strings, pa.string())), min_length
    ).maximal_repeats()
    members = list(zip(repeats.strings.tolist(), repeats.offsets.tolist()))
    groups = [sorted(members[start:end]) for start, end in pairwise(repeats.bounds)]
    assert sorted(zip(repeats.lengths.tolist(), groups)) == sorted(expected)


@pytest.mark.parametrize("window", [8, 20, 50])
def test_tiles_cover_each_window_once_with_consistent_anchors(window):
    texts = [
        "",
        "short",
        generate_text(1, 7000),
        "ab" * 60,
        f"shifted {generate_text(1, 7000)}",
        "x" * window,
    ]
    tiles = split_into_tiles(pa.array(texts), window)
    anchors = {}
    covered = []
    for row, start, length, anchor in zip(*(column.tolist() for column in tiles)):
        for pos in range(start, start + length - window + 1):
            covered.append((row, pos))
            assert anchors.setdefault(texts[row][pos : pos + window], anchor) == anchor
    assert covered == [
        (row, pos)
        for row, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


@pytest.mark.parametrize(("size", "crowd"), [(50, 1000), (50, 2), (12, 6)])
def test_repeat_removal_matches_reference(spark, many_partitions, size, crowd):
    passage = generate_text(1, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a" * 70,
        f"x{'é' * 30}",
        f"{'é' * 30}è",
        passage[:49],
        passage[:50],
        passage,
    ]
    texts += [
        f"{generate_text(seed, 20)}{passage[seed:]}{generate_text(seed + 99, 5)}"
        for seed in range(2, 30)
    ]
    texts += [replace_random_words(passage, seed, 2) for seed in range(20)]
    texts += [
        "".join(random.Random(seed).choices(["abab", "abba" * 4, "\0" * 9], k=30))
        for seed in range(12)
    ]
    texts += [generate_text(40, 30) * 2, f"{generate_text(41, 30_000)} {passage}"]
    rows = list(zip(random.Random(1).sample(range(-(2**40), 2**40), len(texts)), texts))
    docs = documents(spark, [*rows, rows[-2], (rows[-1][0], ""), (None, texts[-2])])
    actual = (
        find_repeats(docs, size, crowd, bytes_per_bucket=20_000)
        .remove()
        .orderBy("doc_id")
        .collect()
    )
    assert actual == list(reference_repeat_removal(rows, size))


def test_splitting_skewed_anchors_preserves_tile_groups(spark):
    texts = [
        "".join(random.Random(seed).choices(["abab", "abba" * 2, "c"], k=25))
        for seed in range(25)
    ]

    def collect_groups(max_tiles_per_anchor: int) -> list:
        occurrences = defaultdict(list)
        for row in (
            find_repeats(documents(spark, enumerate(texts)), 16, max_tiles_per_anchor)
            .tile_groups()
            .collect()
        ):
            occurrences[row.group_id].append(row[1:])
        return sorted(map(sorted, occurrences.values()))

    assert collect_groups(3) == collect_groups(10_000) != []


@pytest.mark.parametrize("crowd", [1000, 1])
def test_nested_repeats_form_separate_groups_with_all_occurrences(spark, crowd):
    passage = generate_text(1, 120)
    short_passage = generate_text(2, 12)
    texts = {
        n: f"{'<[{('[n] * (n + 1)}{passage}{'>]})'[n]}{generate_text(10 + n, 30)}"
        for n in range(4)
    }
    texts |= {
        4: f"1{short_passage}2{short_passage}3",
        5: f"4{short_passage}5",
        6: generate_text(3, 20) * 2,
    }
    substring = passage[100:700]
    suffix = passage[-150:]
    texts |= {8: f"é{substring}6", 9: suffix}
    index = find_repeats(
        documents(spark, [*texts.items(), (7, texts[0])]), max_tiles_per_anchor=crowd
    )
    groups = defaultdict(set)
    for row in index.groups().collect():
        groups[row.group_id, row.length, row.n_occurrences].add((row.doc_id, row.start))
    encoded_texts = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert sorted((*key[1:], occurrences) for key, occurrences in groups.items()) == [
        (len(repeat), count, find_occurrences(repeat.encode(), encoded_texts))
        for repeat, count in (
            (short_passage, 3),
            (suffix, 5),
            (substring, 5),
            (passage, 4),
        )
    ]
    assert index.copies.collect() == [(7, 0)]


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(documents(spark, [])).remove().collect() == []


def test_repeat_removal_job_hashes_retained_bytes(spark, tiny_data):
    assert queries.repeat_removal(spark, tiny_data).orderBy("doc_id").collect() == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_repeat_removal(
            read_sample_texts(tiny_data), 50
        )
    ]
