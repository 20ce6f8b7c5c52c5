"""Exact length and prefix filtering, which prunes pairs of texts that cannot be similar (Xiao et al., 2008).

Each text's shingles are ordered from rarest to most frequent. The overlap of two texts is bounded by the number of
shingles either has left, starting at their first common shingle. Each shingle of a text therefore has a ``reach``:
the maximum size of a set that could meet the threshold if this were the first common shingle. In a similar pair,
the smaller text's reach at that shingle is at least its own size, making it a *host* (the ``hosts`` column).

Pages from one site share boilerplate, whose shingles are frequent and so sort last, where they have no host. Such
pages need not be compared with each other. If a nearly empty page does host the boilerplate, they only need to be
compared with that page.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, expr, floor, row_number

from leadtime.llm.arrays import lengths_to_bounds, owners, segment_sums
from leadtime.llm.batches import map_texts
from leadtime.llm.documents import staged
from leadtime.llm.forest import shingle_hashes

# Loosen the bounds so that rounding never drops a pair exactly at the threshold.
_EPSILON = 1e-6


def build_shingle_sets(texts_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``(doc_id, shingles)`` with the distinct shingle hashes of each text."""

    def hash_shingles(batch: pa.RecordBatch) -> dict:
        shingles, bounds = shingle_hashes(batch["text"], shingle_words)
        sorted_hashes = shingles[np.lexsort((shingles, owners(bounds)))].view(np.int64)
        is_first = sorted_hashes != np.roll(sorted_hashes, 1)
        is_first[bounds[:-1]] = True
        hash_sets = pa.ListArray.from_arrays(
            lengths_to_bounds(segment_sums(is_first, bounds)), sorted_hashes[is_first]
        )
        return {"doc_id": batch["doc_id"], "shingles": hash_sets}

    return map_texts(texts_df, hash_shingles, "doc_id long, shingles array<long>")


def find_rare_shingle_nodes(shingle_sets_df: DataFrame, threshold: float) -> DataFrame:
    """Return the prefix shingles that can produce candidate pairs, as ``(doc_id, n_shingles, node, leader, hosts)``.

    ``node`` is a shingle hash and ``leader`` is the lowest ``doc_id`` among its hosts. The input is the materialized
    output of ``build_shingle_sets``. Any two sets that meet the threshold share a node that at least one of them hosts.
    """
    sized_df = shingle_sets_df.withColumn("n_shingles", F.size("shingles").cast("long"))
    postings_df = sized_df.select(
        "doc_id", "n_shingles", explode("shingles").alias("node")
    )
    # Both shingle tables grow with the corpus. Materializing them lets Spark split skewed join partitions.
    shared_df = staged(
        postings_df.groupBy("node").count().filter("count > 1"), "shared-shingles"
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "node")
    ranked_df = postings_df.join(shared_df.hint("merge"), "node").withColumn(
        "rest", row_number().over(frequency_window)
    )

    size = col("n_shingles")
    remaining = col("rest") + _EPSILON
    max_match_size = (floor(remaining * (1 + threshold) / threshold) - size).alias(
        "reach"
    )
    prefixes_df = ranked_df.filter(remaining >= threshold * size).select(
        "doc_id", size, "node", max_match_size
    )
    prefixes_df = staged(prefixes_df, "rarest-shingles").withColumn(
        "hosts", col("reach") >= size
    )
    stats_df = prefixes_df.groupBy("node").agg(
        count("*").alias("holders"),
        expr("min(doc_id) FILTER (WHERE hosts) AS leader"),
        expr("min(n_shingles) FILTER (WHERE hosts) AS least_size"),
        expr("max(reach) FILTER (WHERE hosts) AS most_reach"),
    )
    stats_df = staged(
        stats_df.filter("holders > 1 AND leader IS NOT NULL"), "hosted-shingles"
    )
    candidates_df = prefixes_df.join(stats_df.hint("merge"), "node").filter(
        "reach >= least_size AND n_shingles <= most_reach"
    )
    return staged(
        candidates_df.select("doc_id", size, "node", "leader", "hosts"),
        "shingle-members",
    )
