"""Operators for building and describing a directed graph.

The input is an edge list of *entries* ``(src, dst, weight)``, which may contain duplicate pairs. A null
``dst`` only declares that the page ``src`` exists. A *link* is a distinct ``(src, dst)`` pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    sort_array,
    when,
    xxhash64,
)

from leadtime.operators.skew import ROWS_PER_SALT, HotKeys
from leadtime.sources.workspace import checkpoint, checkpoint_with_metrics

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15

_MIN_LINKS_PER_TASK = 100_000
_MAX_LINKS_PER_TASK = 4_000_000


def weighted_links(entries: DataFrame) -> DataFrame:
    """Return one row per link, with the summed ``weight`` of its entries."""
    return (
        entries.filter("dst IS NOT NULL")
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def merge_entries(entries: DataFrame) -> DataFrame:
    """Sum weights per pair like ``weighted_links``, but keep one null-``dst`` row for each page that has any."""
    return entries.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def page_totals(merged_df: DataFrame) -> DataFrame:
    """Compute ``out_degree`` and ``out_weight`` per page from ``merge_entries`` output, including dangling pages."""
    endpoints_df = merged_df.selectExpr(
        "stack(2, src, bigint(dst IS NOT NULL), coalesce(weight, 0L), dst, 0L, 0L) AS (page_id, links, weight)"
    )
    return (
        endpoints_df.filter("page_id IS NOT NULL")
        .groupBy("page_id")
        .agg(F.sum("links").alias("out_degree"), F.sum("weight").alias("out_weight"))
    )


def out_degrees(entries: DataFrame) -> DataFrame:
    """Compute the ``out_degree`` of each page with at least one outgoing link."""
    return (
        weighted_links(entries)
        .groupBy(col("src").alias("page_id"))
        .agg(count("*").alias("out_degree"))
    )


def count_graph_elements(entries: DataFrame) -> DataFrame:
    """Compute exact line, page and link counts in one pass. ``entries`` should include the malformed lines."""
    pairs_df = entries.groupBy("src", "dst").agg(
        F.sum("weight").alias("weight"), count_if("starts_line").alias("lines")
    )
    endpoints_df = pairs_df.selectExpr(
        "stack(2, src, bigint(dst IS NOT NULL), weight, lines, dst, 0L, 0L, 0L) AS (page_id, links, weight, lines)"
    )
    pages_df = endpoints_df.groupBy("page_id").agg(
        *(F.sum(name).alias(name) for name in ("links", "weight", "lines"))
    )
    return pages_df.selectExpr(
        "coalesce(sum(lines), 0) AS line_count",
        "coalesce(sum(lines) FILTER (WHERE page_id IS NULL), 0) AS malformed_lines",
        "count(page_id) AS page_count",
        "count_if(links > 0) AS linking_pages",
        "count_if(links = 0 AND page_id IS NOT NULL) AS dangling_pages",
        "coalesce(sum(links), 0) AS link_count",
        "coalesce(sum(weight), 0) AS total_weight",
    )


def estimate_graph_size(entries: DataFrame) -> DataFrame:
    """Estimate "pages", "linking_pages" and "links" with HyperLogLog sketches, without shuffling the entries."""
    is_link = isnotnull("dst")
    sketch_inputs = {
        "sources": col("src"),
        "targets": col("dst"),
        "linking": when(is_link, col("src")),
        "pairs": when(is_link, xxhash64("src", "dst")),
    }
    sketches_df = entries.agg(
        *(
            hll_sketch_agg(value, _SKETCH_BITS).alias(name)
            for name, value in sketch_inputs.items()
        )
    )
    unpivoted_df = sketches_df.selectExpr(
        "stack(3, 'pages', hll_union(sources, targets), 'linking_pages', linking, 'links', pairs) AS (quantity, sketch)"
    )
    return unpivoted_df.select(
        "quantity", hll_sketch_estimate("sketch").alias("estimate")
    )


def adjacency_list(entries: DataFrame) -> DataFrame:
    """Return each page with its sorted ``neighbours``, its ``out_degree`` and a uniform initial ``page_rank``.

    This export format has one row per page, mirroring the lines of a link file. The ranking
    jobs do not use it: they work on one row per link.
    """
    endpoints_df = entries.selectExpr(
        "stack(2, src, dst, dst, bigint(NULL)) AS (page_id, neighbour)"
    )
    pages_df = (
        endpoints_df.filter("page_id IS NOT NULL")
        .distinct()
        .groupBy("page_id")
        .agg(
            count("neighbour").alias("out_degree"),
            sort_array(collect_list("neighbour")).alias("neighbours"),
        )
    )
    checkpointed_df, metrics = checkpoint_with_metrics(pages_df, pages=count("*"))
    return checkpointed_df.select(
        "page_id",
        lit(1 / max(metrics["pages"], 1)).alias("page_rank"),
        "out_degree",
        "neighbours",
    )


class Graph:
    """The links and pages of a graph, checkpointed to shared storage for reuse across iterations."""

    def __init__(self, entries: DataFrame, links_per_salt: int = ROWS_PER_SALT) -> None:
        merged_df = checkpoint(merge_entries(entries))
        self.links = merged_df.filter("dst IS NOT NULL")
        self.pages, metrics = checkpoint_with_metrics(
            page_totals(merged_df),
            pages=count("*"),
            dangling=count_if(expr("out_degree = 0")),
            links=F.sum("out_degree"),
            first_linking=F.min(expr("if(out_degree > 0, page_id, NULL)")),
        )
        self.page_count: int = metrics["pages"]
        self.dangling_count: int = metrics["dangling"]
        self.link_count: int = metrics["links"] or 0
        self.first_linking_page: int | None = metrics["first_linking"]
        self._sources = self.pages.filter("out_degree > 0").withColumnRenamed(
            "page_id", "src"
        )
        self.hubs = HotKeys.from_sizes(
            self._sources, ["src"], "out_degree", links_per_salt
        )

    def transitions(self) -> DataFrame:
        """Return the sparse transition matrix, with probabilities ``plain_p`` (unweighted) and ``weighted_p``."""
        return self.hubs.join(self.links, self._sources, spread_by="dst").selectExpr(
            "src",
            "dst",
            "1 / out_degree AS plain_p",
            "weight / out_weight AS weighted_p",
        )

    def cached_by_source(self, links: DataFrame) -> AbstractContextManager[DataFrame]:
        """Cache one row per link for ``follow``, partitioned by source and salted for high-degree pages."""
        return cached_links(
            self.hubs.scatter(links, "dst"), self.hubs.join_columns, self.link_count
        )

    def follow(self, cached_df: DataFrame, sources_df: DataFrame) -> DataFrame:
        """Join ``sources_df`` (one row per ``src``) to its cached outgoing links. Only ``sources_df`` is shuffled."""
        return cached_df.join(
            self.hubs.replicate(sources_df).hint("shuffle_hash"), self.hubs.join_columns
        )


@contextmanager
def cached_links(
    links: DataFrame, join_columns: Sequence[str], size: int
) -> Iterator[DataFrame]:
    """Cache ``links``, partitioned for repeated joins on ``join_columns``. ``size`` is the approximate row count."""
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    target_parallelism = min(parallelism, math.ceil(size / _MIN_LINKS_PER_TASK))
    num_partitions = max(1, target_parallelism, math.ceil(size / _MAX_LINKS_PER_TASK))
    cached_df = links.repartition(num_partitions, *join_columns).persist()
    try:
        # Spark only uses a cached table's partitioning once the cache is materialized.
        cached_df.count()
        yield cached_df
    finally:
        cached_df.unpersist()
