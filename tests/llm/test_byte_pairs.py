from __future__ import annotations

import base64
import hashlib
import random
import sys
from collections import Counter
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from leadtime.llm import merge_trees, queries
from leadtime.llm.byte_pairs import (
    BytePairCodec,
    decode_documents,
    encode_documents,
    load_codec,
)
from leadtime.llm.splitting import find_matches
from leadtime.llm.vocabularies import get_vocabulary_path
from leadtime.llm.words import RANKS_PATTERN
from leadtime.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
)

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_TEXT_STRATEGY = st.text(
    " \n\t\r\x1c\x85\xa0 　'stlAb1².,<|>é́àΣ中\x00", max_size=40
)


@pytest.fixture(scope="module")
def ranks():
    return get_vocabulary_path(queries.BYTE_PAIR_RANKS)


@cache
def library(path: str, pattern: str = RANKS_PATTERN) -> tiktoken.Encoding:
    vocabulary = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "plain", pat_str=pattern, mergeable_ranks=vocabulary, special_tokens={}
    )


def encode_texts(
    codec: BytePairCodec, texts: list[str], pattern: str = RANKS_PATTERN
) -> list[list[int]]:
    ids, offsets = codec.encode(pa.array(texts, pa.string()), pattern)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def reference_bpe_encode(piece: bytes, vocabulary: dict[bytes, int]) -> list[int]:
    tokens = [piece] if piece in vocabulary else [bytes([byte]) for byte in piece]
    while pairs := [
        (vocabulary[a + b], i)
        for i, (a, b) in enumerate(pairwise(tokens))
        if a + b in vocabulary
    ]:
        i = min(pairs)[1]
        tokens[i : i + 2] = [tokens[i] + tokens[i + 1]]
    return [vocabulary[token] for token in tokens]


@pytest.mark.parametrize("side_by_side", [1, 3, 1000])
@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
    st.lists(st.text("aab", max_size=35), max_size=8),
)
def test_merges_leftmost_lowest_rank_pair_for_any_vocabulary(
    side_by_side, tokens, pieces
):
    vocabulary = BYTE_VOCABULARY | {
        token.encode(): 256 + 2 * i for i, token in enumerate(tokens)
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(merge_trees, "_SIDE_BY_SIDE", side_by_side)
        actual = encode_texts(BytePairCodec(vocabulary), pieces, ".+")
    assert actual == [
        reference_bpe_encode(piece.encode(), vocabulary) for piece in pieces
    ]


@pytest.mark.parametrize("pattern", [RANKS_PATTERN, r"\p{L}+ ?|\p{N}{1,3}"])
@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(exclude_categories=["Cs"]), max_size=20),
        max_size=5,
    )
)
def test_token_ids_match_tiktoken_for_any_text(ranks, pattern, texts):
    assert encode_texts(load_codec(ranks), texts, pattern) == library(
        ranks, pattern
    ).encode_ordinary_batch(texts)


@pytest.mark.parametrize("pattern", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_character_classes_match_tiktoken_for_every_code_point(pattern):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    byte_encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=BYTE_VOCABULARY, special_tokens={}
    )
    (matches,) = find_matches(pattern, [all_chars])
    assert not set("".join(matches)) ^ set(
        byte_encoding.decode(byte_encoding.encode_ordinary(all_chars))
    )


def test_token_ids_match_tiktoken_for_recent_unicode_letters(ranks):
    texts = [
        f"{letter}'s {letter}, a{letter}b 1{letter}2"
        for letter in "\u088f\U00011de0\U000323b0"
    ]
    assert encode_texts(load_codec(ranks), texts) == library(
        ranks
    ).encode_ordinary_batch(texts)


def test_very_long_match_is_encoded_without_splitting(ranks):
    texts = [
        "a" * 150_001,
        " " * 40_000,
        "".join(random.Random(1).choices("etaoin中", k=100_000)),
    ]
    assert encode_texts(load_codec(ranks), texts) == library(
        ranks
    ).encode_ordinary_batch(texts)


def test_edge_case_rows_round_trip(spark, ranks):
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)]),
    ]
    encoded_df = encode_documents(documents(spark, rows), ranks)
    expected = Counter(
        (doc_id, *library(ranks).encode_ordinary(text or "")) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in encoded_df.collect()) == expected
    decoded = decode_documents(encoded_df, ranks).collect()
    assert Counter(map(tuple, decoded)) == Counter(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_decode_returns_raw_bytes_and_rejects_out_of_vocabulary_ids(spark, ranks):
    first_id, *_ = library(ranks).encode_ordinary("\U0001f9a9")
    encoded_df = create_small_dataframe(
        spark, [(1, [first_id]), (2, None)], "doc_id int, ids array<long>"
    )
    assert decode_documents(encoded_df, ranks).collect() == [
        (1, library(ranks).decode_bytes([first_id])),
        (2, b""),
    ]
    for invalid_id in (-1, 50_256):
        with pytest.raises(ValueError, match="another vocabulary"):
            load_codec(ranks).decode(np.array([5, invalid_id]), np.array([0, 2]))


def test_rejects_invalid_ranks_and_patterns(spark, ranks):
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="capturing groups"):
        encode_documents(documents(spark, []), ranks, "(a)b")


def test_empty_input_returns_no_rows(spark, ranks):
    assert (
        decode_documents(encode_documents(documents(spark, []), ranks), ranks).collect()
        == []
    )


def test_query_hashes_token_ids_and_decoded_bytes(spark, tiny_data, ranks):
    expected = []
    for doc_id, text in read_sample_texts(tiny_data):
        ids = library(ranks).encode_ordinary(text)
        digests = (
            hashlib.sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert sorted(queries.byte_pair_encoding(spark, tiny_data).collect()) == sorted(
        expected
    )
