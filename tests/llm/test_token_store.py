from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from leadtime.llm import queries, rans
from leadtime.llm.token_store import read_token_store, write_token_store
from leadtime.llm.vocabularies import load_vocabulary, get_vocabulary_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)


def encode_token_bytes(text: str | None) -> bytes:
    (ids,) = load_vocabulary(get_vocabulary_path("byte_bpe_50k.json")).encode_each(
        [text or ""]
    )
    return np.array([*ids, 2], "<u4").tobytes()


def build_frequency_table(ids: np.ndarray) -> rans.FrequencyTable:
    return rans.FrequencyTable.from_counts(np.bincount(ids))


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 0, 7, 70_000]), min_size=1, max_size=90),
    st.integers(1, 5),
    st.integers(1, 5),
)
def test_rans_decodes_full_block_and_subrange(id_list, lanes, steps):
    ids = np.array(id_list)
    table = build_frequency_table(ids)
    block = rans.encode(ids, table, lanes, steps)
    assert rans.decode(block, table).tolist() == id_list
    start, end = len(ids) // 3, len(ids) * 3 // 4
    assert rans.decode(block, table, start, end).tolist() == id_list[start:end]


def test_encoded_block_size_is_close_to_entropy():
    ids = np.random.default_rng(1).zipf(1.2, 600_000) % 50_000
    counts = np.bincount(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    block = rans.encode(ids, build_frequency_table(ids))
    assert entropy_bytes < len(block) < 1.05 * entropy_bytes
    assert (rans.decode(block, build_frequency_table(ids)) == ids).all()


def test_detects_corrupt_block_and_mismatched_frequency_table():
    ids = np.arange(500) % 13
    table = build_frequency_table(ids)
    block = rans.encode(ids, table, 2, 50)
    # Corrupt one word of the stream, then build a second variant with the outer checksum recomputed to match.
    corrupted = block[:-60] + bytes(255 - byte for byte in block[-60:-56]) + block[-56:]
    corrupted_valid_crc = corrupted[:-4] + zlib.crc32(corrupted[:-4]).to_bytes(
        4, "little"
    )
    for payload, decode_table in (
        (corrupted, table),
        (corrupted_valid_crc, table),
        (block[:9], table),
        (block, build_frequency_table(ids[1:])),
    ):
        with pytest.raises(rans.CorruptBlockError):
            rans.decode(payload, decode_table)
    assert (
        rans.decode(corrupted_valid_crc, table, 0, 100).tolist() == ids[:100].tolist()
    )
    with pytest.raises(ValueError, match="lacks"):
        rans.encode(np.array([1]), build_frequency_table(np.array([0, 2])))


def test_edge_case_rows_round_trip_in_doc_id_order(spark, many_partitions, tmp_path):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 60_000)]),
    ]
    rows += [(2**40 + i, generate_text(i, 40)) for i in range(60)]
    write_token_store(
        documents(spark, rows[::-1]),
        str(tmp_path),
        get_vocabulary_path("byte_bpe_50k.json"),
        2,
        300,
    )

    token_counts = [len(encode_token_bytes(text)) // 4 for _, text in rows]
    offsets = accumulate(token_counts, initial=0)
    expected = [
        (doc_id, offset, count, encode_token_bytes(text))
        for (doc_id, text), offset, count in zip(rows, offsets, token_counts)
    ]
    assert read_token_store(spark, str(tmp_path)).orderBy("start").collect() == expected
    rows_in_range = (
        read_token_store(spark, str(tmp_path), (3, 2**40 + 7))
        .orderBy("start")
        .collect()
    )
    assert rows_in_range == [row for row in expected[1:] if 3 <= row[0] <= 2**40 + 7]

    files = sorted((tmp_path / "blocks").glob("part-*"))
    stored_doc_ids = [
        doc_id
        for file in files
        for block in pq.read_table(file)["doc_ids"].to_pylist()
        for doc_id in block
    ]
    assert len(files) > 1
    assert stored_doc_ids == [doc_id for doc_id, _ in rows]


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        get_vocabulary_path("byte_bpe_50k.json"),
        70_000,
    )
    write_token_store(*args)
    assert read_token_store(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(*args)


def test_token_store_job_matches_tokenizer_output(spark, tiny_data):
    encoded_docs = [
        encode_token_bytes(text) for _, text in sorted(read_sample_texts(tiny_data))
    ]
    offsets = accumulate(
        (len(token_bytes) // 4 for token_bytes in encoded_docs), initial=0
    )
    actual = (
        queries.token_store(spark, tiny_data).orderBy("doc_id").drop("doc_id").collect()
    )
    assert actual == [
        (offset, len(token_bytes) // 4, zlib.crc32(token_bytes))
        for offset, token_bytes in zip(offsets, encoded_docs)
    ]
