"""Best-fit-decreasing packing of documents into training sequences (Ding et al., 2024)."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from leadtime.llm.batches import (
    Batches,
    to_binary_array,
    repartition_by_group_id,
    flatten_bytes,
    map_batches,
    slice_batch,
)
from leadtime.llm.vocabularies import tokenize

CAPACITY = 2048
DOCS_PER_POOL = 4096

_POOL_SHIFT = 32


class OpenWindows:
    """The open context windows of one pool, indexed by remaining capacity in a segment tree.

    Each node stores the maximum remaining capacity in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, capacity: int) -> None:
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: defaultdict[int, list[int]] = defaultdict(list)
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window, or to a new one if none fits. Return the window index and offset."""
        if self._tree[1] >= length:
            remaining = self._tightest(length)
            window = self._by_room[remaining].pop()
            self._refresh(remaining)
        else:
            remaining, window = self._capacity, self._opened
            self._opened += 1
        if remaining > length:
            self._by_room[remaining - length].append(window)
            self._refresh(remaining - length)
        return window, self._capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._tree[2 * node] < length)
        return node - self._leaves

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = remaining if self._by_room[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    end_id: int,
    capacity: int = CAPACITY,
    docs_per_pool: int = DOCS_PER_POOL,
) -> DataFrame:
    """Pack all tokens into sequences of at most ``capacity`` tokens, splitting only documents that exceed it.

    An oversized document is split into full-length chunks and a remainder. Chunks are hash-partitioned into
    one pool per ``docs_per_pool`` documents. Spark sorts each pool by descending length, and the chunks are
    streamed through best-fit packing. The result is independent of input partitioning and of the cluster.

    Returns ``(doc_id, start, length, doc_tokens, sequence_id, offset, ids)`` per chunk, with ``ids`` as
    little-endian unsigned 32-bit integers. Sequence ids are unique but not consecutive.

    Every row is treated as a document, including duplicates and rows with a null id. A null or empty text
    yields only ``end_id``, ties in length are broken by ``doc_id``, and an empty input yields no chunks.
    """
    if capacity < 1:
        raise ValueError(f"A sequence must hold at least one token, not {capacity}.")
    num_pools = max(1, math.ceil(docs.count() / docs_per_pool))
    tokens_df, id_dtype = tokenize(docs, vocabulary, end_id)
    bytes_per_id = id_dtype.itemsize
    chunks_df = (
        tokens_df.withColumn("doc_tokens", expr(f"length(ids) div {bytes_per_id}"))
        .withColumn(
            "start", explode(expr(f"sequence(0L, doc_tokens - 1, {capacity}L)"))
        )
        .select(
            pmod(xxhash64("doc_id", "start", "doc_tokens"), lit(num_pools)).alias(
                "pool"
            ),
            "doc_id",
            "start",
            expr(f"least(doc_tokens - start, {capacity}) AS length"),
            "doc_tokens",
            expr(
                f"substring(ids, start * {bytes_per_id} + 1, {capacity * bytes_per_id}) AS ids"
            ),
        )
    )

    def pack_chunks(batches: Batches) -> Batches:
        current_pool = None
        windows = OpenWindows(capacity)
        for batch in batches:
            for batch_slice in slice_batch(batch, "ids"):
                pool_ids = batch_slice["pool"].to_numpy()
                placements = []
                for pool, length in zip(
                    pool_ids.tolist(), batch_slice["length"].to_numpy().tolist()
                ):
                    if pool != current_pool:
                        current_pool = pool
                        windows = OpenWindows(capacity)
                    placements.append(windows.place(length))
                window_ids, offsets = np.array(placements).T
                data, bounds = flatten_bytes(batch_slice["ids"])
                yield pa.record_batch(
                    {
                        **{
                            name: batch_slice[name]
                            for name in ("doc_id", "start", "length", "doc_tokens")
                        },
                        "sequence_id": (pool_ids << _POOL_SHIFT) + window_ids,
                        "offset": offsets,
                        "ids": to_binary_array(
                            data.view(id_dtype).astype("<u4"), bounds // bytes_per_id
                        ),
                    }
                )

    sorted_df = repartition_by_group_id(
        chunks_df, "pool", num_pools, desc("length"), "doc_id", "start", "ids"
    )
    schema = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return map_batches(sorted_df, pack_chunks, schema)


def assemble_sequences(
    chunks_df: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate packed chunks into ``(sequence_id, n_tokens, doc_ids, offsets, ids)``, one row per sequence.

    ``ids`` is padded to ``capacity``, unless the sequence's length is a power of two.
    """
    sequences_df = chunks_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        capacity
    )
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
        call_function(
            "rpad",
            concatenated_ids,
            4 * padded_length,
            lit(pad_id.to_bytes(4, "little")),
        ).alias("ids"),
    )
