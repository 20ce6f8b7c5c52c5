"""Store a corpus as entropy-coded token ids, sharded for parallel reads and writes.

A store is a directory of three Parquet tables, so it works on any file system that Spark supports:

- ``frequencies``: the corpus-wide token frequency table used to encode every block;
- ``blocks``: one file (a *shard*) per ``doc_id`` range. Each row lists whole documents in ascending order
  and holds their token ids as one ``leadtime.llm.rans`` block;
- ``shards``: the global token offset of each shard. It is written last, so a store without it is incomplete.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from leadtime.llm import rans
from leadtime.llm.arrays import lengths_to_bounds
from leadtime.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    map_batches,
    slice_batch,
)
from leadtime.llm.documents import SMALL_ROW_GROUPS, beside_texts, staged
from leadtime.llm.vocabularies import load_vocabulary, tokenize

BLOCK_TOKENS = 1 << 20

_BLOCK_SCHEMA = (
    "shard int, start_in_shard long, n_tokens long, min_id long, max_id long,"
    " doc_ids array<long>, lengths array<long>, block binary"
)


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: str,
    end_id: int,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new directory, sorted by ``doc_id``.

    Each row is a document, including duplicates. Null doc ids sort first, and ties are broken by a hash
    of the tokens. A null or empty text yields only ``end_id``, and an empty input yields an empty store.
    A block ends with the document that takes it past ``block_tokens``, however long that document is.
    """
    spark = docs.sparkSession
    tokens_df, token_dtype = tokenize(docs, vocabulary, end_id)
    tokens_df = staged(tokens_df, "tokens")
    counts = _count_ids(
        tokens_df, token_dtype, max(load_vocabulary(vocabulary).size, end_id + 1)
    )
    freq_table = rans.FrequencyTable.from_counts(counts)

    def encode_blocks(batches: Batches) -> Batches:
        offset = 0
        for batch in batches:
            for chunk in slice_batch(batch, "ids", block_tokens * token_dtype.itemsize):
                data, bounds = flatten_bytes(chunk["ids"])
                token_ids = data.view(token_dtype)
                id_range = pc.min_max(chunk["doc_id"])
                yield pa.record_batch(
                    {
                        "shard": chunk["shard"][:1],
                        "start_in_shard": [offset],
                        "n_tokens": [len(token_ids)],
                        "min_id": pa.repeat(id_range["min"], 1),
                        "max_id": pa.repeat(id_range["max"], 1),
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(chunk)], chunk["doc_id"]
                        ),
                        "lengths": [np.diff(bounds) // token_dtype.itemsize],
                        "block": [rans.encode(token_ids, freq_table)],
                    }
                )
                offset += len(token_ids)

    frequencies = pa.table(
        {"token": np.arange(len(counts)), "frequency": freq_table.frequencies}
    )
    spark.createDataFrame(frequencies).coalesce(1).write.parquet(f"{path}/frequencies")

    sort_keys = ("doc_id", xxhash64("ids"))
    sorted_df = tokens_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    blocks_df = map_batches(
        sorted_df.withColumn("shard", spark_partition_id()),
        encode_blocks,
        _BLOCK_SCHEMA,
    )
    blocks_df.write.options(**SMALL_ROW_GROUPS).parquet(
        f"{path}/blocks", compression="none"
    )

    # The unpartitioned window is safe because its input has only one row per file.
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes_df = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def read_token_store(
    spark: SparkSession, path: str, id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Decode a store into ``(doc_id, start, n_tokens, ids)``. A corrupt block raises ``CorruptBlockError``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit
    integers. If ``id_range`` (inclusive ``doc_id`` bounds) is given, blocks outside it are skipped and
    decoding starts at the nearest checkpoint.
    """
    frequencies = spark.read.parquet(f"{path}/frequencies").toArrow().sort_by("token")
    freq_table = rans.FrequencyTable(frequencies["frequency"].to_numpy())

    def decode_blocks(batches: Batches) -> Batches:
        for batch in batches:
            for offset, doc_ids, lengths, block in zip(*batch.columns):
                start, end = _find_range_bounds(doc_ids.values, id_range)
                bounds = lengths_to_bounds(lengths.values.to_numpy())[start : end + 1]
                token_ids = rans.decode(
                    block.as_py(), freq_table, bounds[0], bounds[-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[start:end],
                        "start": offset.as_py() + bounds[:-1],
                        "n_tokens": np.diff(bounds),
                        "ids": to_binary_array(token_ids, bounds - bounds[0]),
                    }
                )

    blocks_df = _read_blocks(spark, path).join(
        beside_texts(spark.read.parquet(f"{path}/shards")), "shard"
    )
    if id_range:
        blocks_df = blocks_df.filter(
            (col("max_id") >= id_range[0]) & (col("min_id") <= id_range[1])
        )
    with_offsets_df = blocks_df.select(
        expr("shard_start + start_in_shard AS start"), "doc_ids", "lengths", "block"
    )
    return map_batches(
        with_offsets_df,
        decode_blocks,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def _find_range_bounds(
    doc_ids: pa.Array, id_range: tuple[int, int] | None
) -> tuple[int, int]:
    """Return the slice bounds of ``id_range`` in ``doc_ids``, which must be sorted ascending with nulls first."""
    if not id_range:
        return 0, len(doc_ids)
    valid_ids = doc_ids.drop_null().to_numpy()
    n_nulls = doc_ids.null_count
    return n_nulls + np.searchsorted(valid_ids, id_range[0]), n_nulls + np.searchsorted(
        valid_ids, id_range[1], "right"
    )


def _count_ids(
    tokens_df: DataFrame, token_dtype: np.dtype, vocab_size: int
) -> np.ndarray:
    """Count occurrences of each token id in the corpus. Each task pre-aggregates to one row per distinct id."""

    def count_partition(batches: Batches) -> Batches:
        partial_counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slice_batch(batch, "ids"):
                partial_counts += np.bincount(
                    flatten_bytes(chunk["ids"])[0].view(token_dtype),
                    minlength=vocab_size,
                )
        yield pa.record_batch(
            {
                "token": np.flatnonzero(partial_counts),
                "seen": partial_counts[partial_counts > 0],
            }
        )

    partial_counts_df = map_batches(
        tokens_df.select("ids"), count_partition, "token long, seen long"
    )
    totals = (
        partial_counts_df.groupBy("token").agg(F.sum("seen").alias("seen")).toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["token"].to_numpy()] = totals["seen"].to_numpy()
    return counts
