"""Streaming sort-merge joins of phrases with their prefixes or suffixes, without hashing (Heafield et al., 2013).

In lexicographic word order, a phrase comes after its prefixes and immediately before its extensions. The streams for
all phrase lengths can therefore be merged with one cursor each: the cursors for shorter lengths always point to
the prefixes of the current phrase. Reversing the words does the same for suffixes.

Spark splits the sorted data into evenly sized partitions, which may divide the extensions of a very common word.
Two counts per phrase length and partition carry the cursor state across partition boundaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from leadtime.llm.arrays import lengths_to_bounds
from leadtime.llm.batches import Batches, map_batches
from leadtime.sources.workspace import checkpoint

CountsBySlice = dict[int, np.ndarray]


def join_prefixes(phrases: DataFrame, max_words: int, output_col: str) -> DataFrame:
    """Add the counts of each phrase's proper prefixes (empty prefix first) as ``output_col`` and update ``extension``.

    ``phrases`` has ``(lang, words, count, extension)`` and must include every prefix of each phrase. ``extension``
    is raised to the maximum count among the phrase's one-word extensions. Other columns are passed through.
    """
    with_size = phrases.withColumn("size", F.size("words"))
    # Range boundaries are sampled, so checkpoint to ensure that both reads see the same partitions.
    checkpointed = checkpoint(
        with_size.repartitionByRange("lang", "words").sortWithinPartitions(
            "lang", "words"
        )
    )
    partitioned = checkpointed.withColumn("slice", spark_partition_id())
    preceding, following = _compute_boundary_counts(partitioned, max_words + 2)

    def merge_partition(batches: Batches) -> Batches:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            partition_id = batch["slice"][0].as_py()
            combined = pa.concat_batches(
                [*(pending.drop_columns(output_col) for pending in buffered), batch]
            )
            joined = _fill_prefix_counts(
                combined, preceding[partition_id][:max_words], output_col
            )
            # Buffer each phrase until one of equal or shorter length follows, since more extensions may still arrive.
            sizes = combined["size"].to_numpy()
            is_complete = np.append(
                np.minimum.accumulate(sizes[:0:-1])[::-1] <= sizes[:-1], False
            )
            yield joined.filter(is_complete)
            buffered = [joined.filter(~is_complete)]
        for pending in buffered:
            following_counts = following[partition_id][pending["size"].to_numpy() + 1]
            yield _with_extensions(
                pending, np.maximum(pending["extension"].to_numpy(), following_counts)
            )

    schema = f"{partitioned.schema.toNullable().toDDL()}, {output_col} array<long>"
    return map_batches(partitioned, merge_partition, schema).drop("size", "slice")


def _fill_prefix_counts(
    batch: pa.RecordBatch, preceding: np.ndarray, output_col: str
) -> pa.RecordBatch:
    """Fill prefix and extension counts with one cursor per length. Before its first phrase, each uses ``preceding``."""
    sizes = batch["size"].to_numpy()
    counts = batch["count"].to_numpy()
    extensions = batch["extension"].to_numpy().copy()
    cursor_counts = np.empty((len(batch), len(preceding)), np.int64)
    for size, preceding_count in enumerate(preceding):
        cursor = np.maximum.accumulate(
            np.where(sizes == size, np.arange(len(batch)), -1)
        )
        cursor_counts[:, size] = np.where(cursor < 0, preceding_count, counts[cursor])
        is_extension = (sizes == size + 1) & (cursor >= 0)
        np.maximum.at(extensions, cursor[is_extension], counts[is_extension])
    prefix_counts = pa.ListArray.from_arrays(
        lengths_to_bounds(sizes),
        cursor_counts[np.arange(len(preceding)) < sizes[:, None]],
    )
    return _with_extensions(batch, extensions).append_column(output_col, prefix_counts)


def _with_extensions(batch: pa.RecordBatch, extensions: np.ndarray) -> pa.RecordBatch:
    index = batch.schema.get_field_index("extension")
    return batch.set_column(index, batch.field(index), pa.array(extensions))


def _compute_boundary_counts(
    df: DataFrame, num_lengths: int
) -> tuple[CountsBySlice, CountsBySlice]:
    """Return, per partition and length, the last count before it and the maximum after it until a shorter phrase."""

    def summarize_partition(batches: Batches) -> Batches:
        (leading_max, last_counts), partition_ids, min_size = (
            np.zeros((2, num_lengths), np.int64),
            [],
            num_lengths,
        )
        for batch in batches:
            sizes = batch["size"].to_numpy()
            counts = batch["count"].to_numpy()
            partition_ids = batch["slice"][:1]
            is_leading = sizes <= np.minimum.accumulate(np.minimum(sizes, min_size))
            np.maximum.at(leading_max, sizes[is_leading], counts[is_leading])
            for size in np.unique(sizes):
                last_counts[size], min_size = counts[sizes == size][-1], min(
                    min_size, size
                )
        if len(partition_ids):
            yield pa.record_batch(
                {
                    "slice": partition_ids,
                    "opening": [leading_max],
                    "closing": [last_counts],
                }
            )

    schema = "slice int, opening array<long>, closing array<long>"
    summaries = sorted(
        map_batches(
            df.select("slice", "size", "count"), summarize_partition, schema
        ).collect()
    )
    preceding = {}
    before = np.zeros(num_lengths, np.int64)
    for partition_id, _, last_counts in summaries:
        preceding[partition_id], before = before, np.where(
            last_counts, last_counts, before
        )
    following = {}
    after = np.zeros(num_lengths, np.int64)
    for partition_id, leading_max, last_counts in reversed(summaries):
        should_propagate = np.arange(num_lengths) <= np.flatnonzero(last_counts)[0]
        following[partition_id], after = after, np.maximum(
            leading_max, after * should_propagate
        )
    return preceding, following
