from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtime.llm import documents as inputs
from leadtime.llm import vocabularies
from leadtime.llm.arrays import lengths_to_bounds
from leadtime.llm.batches import slice_batch, rebatch_by_key
from leadtime.llm.parcels import pack, unpack_payloads
from leadtime.llm.vocabularies import load_vocabulary, get_vocabulary_path
from leadtime.llm.words import Words
from tests.comparison import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

LONGS = st.integers(-(2**63), 2**63 - 1)
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\xa0 　'stlAb1.,<|>é́àΣ中\x00", max_size=30
)


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, max_size=6))
def test_word_splitting_matches_regex(texts):
    words = Words.split(pa.array(["skipped", *texts])[1:])
    actual = [
        words.distinct.take(words.codes[start:end]).to_pylist()
        for start, end in pairwise(words.bounds)
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]


@pytest.mark.parametrize(
    "name",
    [
        "byte_bpe_50k.json",
        "word_bpe_49k.json",
        "byte_bpe_multi_50k.tiktoken",
        "piece_bpe_32k.model",
    ],
)
@settings(deadline=None, max_examples=300)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=5))
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    vocabulary = load_vocabulary(get_vocabulary_path(name))
    token_ids, bounds = vocabulary.encode_texts(pa.array(texts, pa.string()))
    assert [
        token_ids[start:end].tolist() for start, end in pairwise(bounds)
    ] == vocabulary.encode_each(texts)


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(vocabularies, "MEMO_BYTES", 100)
    vocabulary = load_vocabulary(get_vocabulary_path("byte_bpe_50k.json"))
    for text in (generate_text(1, 300), generate_text(2, 300), *EDGE_CASE_TEXTS[1:]):
        assert [
            vocabulary.encode_texts(pa.array([text]))[0].tolist()
        ] == vocabulary.encode_each([text])


def test_load_vocabulary_rejects_unknown_format():
    with pytest.raises(ValueError, match="no vocabulary file"):
        load_vocabulary("words.txt")


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 9), st.integers(1, 9))
def test_rebatch_by_key_preserves_rows_without_splitting_keys(
    keys, batch_size, min_rows
):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    groups = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", min_rows)
    ]
    assert sum(groups, []) == sorted(keys)
    assert all(previous[-1] < current[0] for previous, current in pairwise(groups))
    assert min_rows > 1 or all(len(set(group)) == 1 for group in groups)


def test_slices_exceed_size_limit_by_at_most_one_text():
    batch = pa.record_batch({"text": ["aaaa", "bb", "", "c" * 30, "d"]})
    assert [len(part) for part in slice_batch(batch, "text", 5)] == [2, 2, 1]


@settings(deadline=None)
@given(
    st.lists(st.lists(st.tuples(LONGS, LONGS), min_size=1, max_size=4), max_size=4),
    st.booleans(),
)
def test_pack_unpack_round_trip(record_groups, ascending):
    bounds = lengths_to_bounds(list(map(len, record_groups)))
    fields = np.array(sum(record_groups, []), np.int64).reshape(-1, 2).T
    unpacked = unpack_payloads(pack(bounds, *fields, ascending=ascending), 2, ascending)
    assert [column.tolist() for column in unpacked] == [
        bounds.tolist(),
        *fields.tolist(),
    ]


def test_deduplicate_by_id_keeps_one_row_per_id(spark):
    rows = [
        (1, "a", "x"),
        (1, "b", "y"),
        (1, "b", "z"),
        (1, None, "z"),
        (2, None, None),
        (2, None, None),
    ]
    docs = documents(spark, [*rows, (None, "c", ""), (3, "d", "x")], "lang string")
    deduplicated = inputs.deduplicate_by_id(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row[:3] for row in deduplicated.collect()) == [
        (1, "b", "z"),
        (2, None, None),
        (3, "d", "x"),
    ]


def test_broadcasts_only_small_tables(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(inputs, "MAX_BROADCAST_ITEMS", 3)
    plans = [
        get_physical_plan(
            spark.range(9).join(inputs.beside_texts(spark.range(size)), "id")
        )
        for size in (3, 4)
    ]
    assert ["Broadcast" in plan for plan in plans] == [True, False]


def test_overlapping_stages_restore_session_conf(spark):
    def get_current_conf():
        return {name: spark.conf.get(name) for name in inputs._STAGE_SPARK_CONF}

    original_conf = get_current_conf()
    first_override = inputs._override_stage_conf(spark)
    first_override.__enter__()
    with inputs._override_stage_conf(spark):
        first_override.__exit__(None, None, None)
        assert get_current_conf() == inputs._STAGE_SPARK_CONF != original_conf
    with ThreadPoolExecutor(3) as pool:
        assert list(
            pool.map(
                lambda size: inputs.staged(spark.range(size), "step").count(), range(3)
            )
        ) == [0, 1, 2]
    assert get_current_conf() == original_conf
