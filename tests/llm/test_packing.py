from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtime.llm import queries
from leadtime.llm.packing import OpenWindows, assemble_sequences, pack_documents
from leadtime.llm.vocabularies import load_vocabulary, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        ids = [
            *load_vocabulary(get_vocabulary_path("word_bpe_49k.json")).encode_each(
                [text or ""]
            )[0],
            1,
        ]
        for start in range(0, len(ids), capacity):
            chunk = np.array(ids[start : start + capacity], "<u4")
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def sequence_lengths(chunks) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    totals = []
    for _, group in groupby(
        sorted((row.sequence_id, row.offset, row.length) for row in chunks),
        lambda row: row[0],
    ):
        _, offsets, lengths = zip(*group)
        assert list(offsets) == list(accumulate(lengths[:-1], initial=0))
        totals.append(sum(lengths))
    return totals


@settings(deadline=None)
@given(
    st.integers(1, 17).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=40)
        )
    )
)
def test_place_selects_best_fit_window(case):
    capacity, lengths = case
    windows, free_space = OpenWindows(capacity), {}
    for length in lengths:
        best_fit_space = min(
            (space for space in free_space.values() if space >= length),
            default=capacity,
        )
        window, offset = windows.place(length)
        assert free_space.get(window, capacity) == best_fit_space == capacity - offset
        free_space[window] = best_fit_space - length


def test_packing_edge_cases_is_lossless_and_independent_of_row_order(
    spark, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        *(generate_text(seed, seed % 25) for seed in range(80)),
    ]
    rows = [(None, "no id"), (-5, "twice"), (-5, "twice"), *enumerate(texts)]
    packed_df, packed_reversed_df = (
        pack_documents(
            documents(spark, input_rows),
            get_vocabulary_path("word_bpe_49k.json"),
            1,
            60,
            docs_per_pool=30,
        )
        for input_rows in (rows, rows[::-1])
    )
    chunks = packed_df.collect()
    assert Counter((*row[:4], row.ids) for row in chunks) == Counter(
        expected_pieces(rows, 60)
    )
    assert max(sequence_lengths(chunks)) == 60
    assert Counter(packed_reversed_df.collect()) == Counter(chunks)


def best_fit_decreasing(chunks: list[tuple], capacity: int) -> list[list[tuple]]:
    """Pack ``(doc_id, start, length)`` chunks by scanning all windows, preferring the most recently used on ties."""
    windows = []
    for chunk in sorted(chunks, key=lambda chunk: (-chunk[2], *chunk)):
        loads = [sum(length for *_, length in window) for window in windows]
        candidates = [
            (load, index)
            for index, load in enumerate(loads)
            if load + chunk[2] <= capacity
        ]
        windows.append(
            [*(windows.pop(max(candidates)[1]) if candidates else []), chunk]
        )
    return sorted(windows)


def test_each_pool_matches_reference_best_fit_decreasing(spark, many_partitions):
    rng = random.Random(1)
    rows = [(doc_id, "a " * int(rng.expovariate(1 / 20))) for doc_id in range(400)]
    packed_df = pack_documents(
        documents(spark, rows),
        get_vocabulary_path("word_bpe_49k.json"),
        1,
        50,
        docs_per_pool=150,
    )
    pools = defaultdict(lambda: defaultdict(list))
    for row in packed_df.orderBy("offset").collect():
        pools[row.sequence_id >> 32][row.sequence_id].append(row[:3])
    assert len(pools) == 3
    for windows in pools.values():
        assert sorted(windows.values()) == best_fit_decreasing(
            sum(windows.values(), []), 50
        )


def test_packs_longest_chunks_first_and_pads_sequences(spark):
    rows = [
        (doc_id, "a " * (length - 1)) for doc_id, length in enumerate([2, 7, 4, 4, 6])
    ]
    packed_df = pack_documents(
        documents(spark, rows), get_vocabulary_path("word_bpe_49k.json"), 1, capacity=10
    )
    sequences = (
        assemble_sequences(packed_df, pad_id=9, capacity=10)
        .orderBy("sequence_id")
        .collect()
    )
    assert [row[1:4] for row in sequences] == [
        (9, [1, 0], [0, 7]),
        (10, [4, 2], [0, 6]),
        (4, [3], [0]),
    ]
    assert [np.frombuffer(row.ids, "<u4")[-1] for row in sequences] == [9, 1, 1]
    assert [len(row.ids) for row in sequences] == [40, 40, 16]


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            documents(spark, []), get_vocabulary_path("word_bpe_49k.json"), 1
        ).collect()
        == []
    )


def test_sequence_packing_job_packs_all_tokens_with_little_padding(spark, tiny_data):
    chunks = queries.sequence_packing(spark, tiny_data).collect()
    expected = expected_pieces(read_sample_texts(tiny_data), 2048)
    assert sorted(row[:5] for row in chunks) == sorted(
        (*row[:3], zlib.crc32(row[4]), row[3]) for row in expected
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048
    assert sum(lengths) > 0.97 * 2048 * len(lengths)
