"""A MinHash LSH forest (Bawa, Condie and Ganesan, 2005) that generates candidate groups of similar texts.

Each tree is a prefix trie over one slice of every text's MinHash signature. It is stored as a sorted table of
leaves, so a node is a contiguous range of leaves. Two texts with Jaccard similarity ``s`` share a
prefix of ``d`` digits in a given tree with probability ``s ** d``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    element_at,
    inline,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from leadtime.llm.arrays import lengths_to_bounds, concat_ranges, splitmix64
from leadtime.llm.batches import map_texts
from leadtime.llm.documents import staged
from leadtime.llm.words import Words, hash_ngrams

TREES = 32
MAX_DEPTH = 32
TARGET_RECALL = 0.99
SPARE_LEVELS = 3
SPARSE_NODE = 16

_DIGIT_BITS = 16


def shingle_hashes(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of lowercased ``size``-word shingles and per-text bounds. Shorter texts yield one shingle."""
    words = Words.split(texts, lower=True)
    padding = np.maximum(size - words.counts, 0)
    hashes = np.insert(
        words.distinct_hashes()[words.codes], np.repeat(words.bounds[1:], padding), 0
    )
    counts = words.counts + padding - size + 1
    return hash_ngrams(hashes, size)[
        concat_ranges(lengths_to_bounds(words.counts + padding)[:-1], counts)
    ], lengths_to_bounds(counts)


def depth_for_recall(threshold: float, target_recall: float, trees: int) -> int:
    """Return the largest prefix depth that achieves ``target_recall`` for pairs at the similarity threshold."""
    for depth in range(MAX_DEPTH, 0, -1):
        if 1 - (1 - threshold**depth) ** trees >= target_recall:
            return depth
    raise ValueError(
        f"{trees} trees cannot reach a recall of {target_recall} at a similarity of {threshold}."
    )


def find_candidate_nodes(
    texts: DataFrame,
    shingle_size: int,
    threshold: float,
    target_recall: float = TARGET_RECALL,
    trees: int = TREES,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, node, leader, crowded)`` for each tree in which a text shares its final node.

    Each text starts at the depth required for the target recall. Its prefix is then shortened by up to
    ``SPARE_LEVELS`` more levels, as long as the parent node holds at most ``SPARSE_NODE`` texts. This raises recall
    well above the target where that is cheap, without letting shared boilerplate create oversized nodes. ``leader``
    is the node's smallest id, and ``crowded`` flags nodes that still hold more than ``SPARSE_NODE`` texts.
    """
    depth = depth_for_recall(threshold, target_recall, trees)
    spare_levels = min(SPARE_LEVELS, depth - 1)
    signatures = staged(
        _compute_tree_labels(texts, shingle_size, trees, depth, spare_levels),
        "forest-labels",
    )
    entries = signatures.select(
        "doc_id", "n_shingles", inline(arrays_zip("stem", "tail"))
    )
    # Materialize aggregates before joining them back, so Spark can split partitions skewed by large nodes.
    shared_stems = staged(
        entries.groupBy("stem").count().filter("count > 1"), "shared-stems"
    )
    # The number of shared stems grows with the corpus, so always use a sort-merge join.
    entries = staged(
        entries.join(shared_stems.hint("merge"), "stem", "left_semi"), "forest-entries"
    )

    def get_ancestor(levels: int) -> Column:
        prefix = shiftright("tail", levels * _DIGIT_BITS)
        node_window = (
            Window.partitionBy("stem")
            .orderBy(prefix)
            .rangeBetween(Window.currentRow, Window.currentRow)
        )
        return struct(
            xxhash64("stem", prefix, lit(levels)).alias("node"),
            F.sum("size").over(node_window).alias("size"),
            F.min("leader").over(node_window).alias("leader"),
        )

    leaves = entries.groupBy("stem", "tail").agg(
        count("*").alias("size"), F.min("doc_id").alias("leader")
    )
    paths = leaves.select(
        "stem", "tail", array(*map(get_ancestor, range(spare_levels + 1))).alias("path")
    )
    eligible_nodes = F.filter(
        "path", lambda node, level: (level == 0) | (node["size"] <= SPARSE_NODE)
    )
    nodes = paths.select(
        "stem", "tail", element_at(eligible_nodes, -1).alias("end")
    ).filter("end.size > 1")
    members = entries.join(staged(nodes, "forest-nodes"), ["stem", "tail"])
    is_oversized = (col("end.size") > SPARSE_NODE).alias("crowded")
    return staged(
        members.select("doc_id", "n_shingles", "end.node", "end.leader", is_oversized),
        "forest-members",
    )


def _compute_tree_labels(
    texts: DataFrame, shingle_size: int, trees: int, depth: int, spare_levels: int
) -> DataFrame:
    """Compute each text's path per tree: ``tail`` packs the last ``spare_levels`` digits, ``stem`` hashes the rest."""
    multipliers = splitmix64(np.arange(depth * trees)).astype(np.uint32) | 1

    def compute_signatures(batch: pa.RecordBatch) -> dict:
        shingles, bounds = shingle_hashes(batch["text"], shingle_size)
        odd_hashes = splitmix64(shingles).astype(np.uint32) | 1
        permuted = np.empty_like(odd_hashes)
        minhashes = [
            np.minimum.reduceat(np.multiply(odd_hashes, factor, permuted), bounds[:-1])
            for factor in multipliers
        ]
        digits = np.reshape(minhashes, (depth, trees, -1)).transpose(0, 2, 1)
        stems = splitmix64(np.arange(trees))
        tails = np.zeros((len(batch), trees), np.int64)
        for digit in digits[: depth - spare_levels]:
            stems = splitmix64(stems ^ digit)
        for digit in digits[depth - spare_levels :]:
            tails = tails << _DIGIT_BITS | splitmix64(digit).astype(np.uint16)
        offsets = np.arange(len(batch) + 1) * trees
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(bounds),
            "stem": pa.ListArray.from_arrays(offsets, stems.ravel().view(np.int64)),
            "tail": pa.ListArray.from_arrays(offsets, tails.ravel()),
        }

    return map_texts(
        texts,
        compute_signatures,
        "doc_id long, n_shingles long, stem array<long>, tail array<long>",
        1 << 19,
    )
