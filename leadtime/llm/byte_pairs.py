"""Byte-level BPE encoding and decoding from a rank file, in a single pass with no shuffle."""

from __future__ import annotations

import base64
from collections.abc import Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leadtime.llm.arrays import lengths_to_bounds, split_by_size, concat_ranges
from leadtime.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    map_batches,
    map_texts,
)
from leadtime.llm.documents import select_texts
from leadtime.llm.merge_trees import NO_TOKEN, PairRanks, merge_pieces
from leadtime.llm.splitting import find_matches
from leadtime.llm.words import RANKS_PATTERN, Words, pretokenize_words
from leadtime.llm.workers import get_or_load_resource

SLICE_BYTES = 4 << 20

_IDS_PER_BATCH = 1 << 20


class BytePairCodec:
    """BPE codec backed by a rank table. A token's rank is its id, and every single byte must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._byte_ids = np.array(
            [ranks.get(bytes([byte]), NO_TOKEN) for byte in range(256)], np.int32
        )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        if self._byte_ids.min() < 0 or len(tokens_by_rank) < len(ranks):
            raise ValueError(
                "The ranks must be distinct, and each of the 256 bytes must have one."
            )
        self._ranks, self._pairs = ranks, PairRanks(ranks)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )

    @classmethod
    def read(cls, path: str) -> BytePairCodec:
        """Load a codec from a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(
        self, texts: pa.Array, pattern: str = RANKS_PATTERN
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode each pattern match independently, returning the flattened token ids and the bounds of each text."""
        # Matches of the default pattern never cross a word boundary, so each distinct word is encoded only once.
        unsplit_texts = Words(texts, np.arange(len(texts)), np.arange(len(texts) + 1))
        words = pretokenize_words(texts) if pattern == RANKS_PATTERN else unsplit_texts
        ids, bounds = self._encode_matches(
            find_matches(pattern, words.distinct.to_numpy(zero_copy_only=False))
        )
        lengths = np.diff(bounds)
        return ids[
            concat_ranges(bounds[words.codes], lengths[words.codes])
        ], lengths_to_bounds(words.totals(lengths))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each segment of ``ids`` to bytes. A segment may start or end inside a multi-byte character."""
        in_range = (ids >= 0) & (ids < len(self._tokens))
        if not in_range.all() or (tokens := self._tokens.take(ids)).null_count:
            raise ValueError(
                "An id has no token in these ranks, so the ids stem from another vocabulary."
            )
        data, token_bounds = flatten_bytes(tokens)
        return to_binary_array(data, token_bounds[bounds])

    def _encode_matches(
        self, matches: list[list[str]]
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces = [piece.encode() for word_matches in matches for piece in word_matches]
        data, bounds = flatten_bytes(pa.array(pieces, pa.large_binary()))
        # A piece already in the vocabulary is emitted as one token, even if no merge sequence would produce it.
        piece_ids = np.array(
            [self._ranks.get(piece, NO_TOKEN) for piece in pieces], np.int32
        )
        lengths = np.where(piece_ids == NO_TOKEN, np.diff(bounds), 1)
        ids = self._byte_ids[data[concat_ranges(bounds[:-1], lengths)]]
        bounds = lengths_to_bounds(lengths)
        ids[bounds[:-1][piece_ids != NO_TOKEN]] = piece_ids[piece_ids != NO_TOKEN]
        ids, bounds = merge_pieces(ids, bounds, self._pairs)
        return ids, bounds[lengths_to_bounds(list(map(len, matches)))]


def load_codec(path: str) -> BytePairCodec:
    """Load a codec, cached per worker while in use. The rank file must be available on every executor."""
    return get_or_load_resource(f"codec of {path}", lambda _: BytePairCodec.read(path))


def encode_documents(
    docs: DataFrame,
    ranks_path: str,
    pattern: str = RANKS_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids)``. With ``round_trip``, also return the bytes ``decoded`` from the ids.

    Within each match of ``pattern``, the lowest-ranked pair is merged first, with ties going to the leftmost.
    Special tokens are treated as ordinary text. Null or empty text yields no ids, invalid UTF-8 is repaired
    first, and texts and matches may be of any length. Duplicate rows and rows with a null ``doc_id`` each produce
    an output row. Empty input returns no rows.
    """
    if regex.compile(pattern).groups:
        raise ValueError(
            "The split pattern may have no capturing groups; write them as (?:...)."
        )

    def merge_byte_pairs(batch: pa.RecordBatch) -> dict:
        codec = load_codec(ranks_path)
        ids, bounds = codec.encode(batch["text"], pattern)
        decoded = {"decoded": codec.decode(ids, bounds)} if round_trip else {}
        return {
            "doc_id": batch["doc_id"],
            "ids": pa.ListArray.from_arrays(bounds, ids),
            **decoded,
        }

    schema = "doc_id long, ids array<int>" + (", decoded binary" if round_trip else "")
    return map_texts(select_texts(docs), merge_byte_pairs, schema, SLICE_BYTES)


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``(doc_id, ids)`` rows to ``(doc_id, decoded)``. Null lists count as empty; unknown ids raise an error."""

    def decode_batches(batches: Batches) -> Batches:
        for batch in batches:
            ids, bounds = flatten_lists(batch["ids"])
            for start, end in split_by_size(np.diff(bounds), _IDS_PER_BATCH):
                offsets = bounds[start : end + 1]
                decoded = load_codec(ranks_path).decode(
                    ids[offsets[0] : offsets[-1]], offsets - offsets[0]
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][start:end], "decoded": decoded}
                )

    typed = encoded.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("ids").cast("array<int>").alias("ids"),
    )
    return map_batches(typed, decode_batches, "doc_id long, decoded binary")
