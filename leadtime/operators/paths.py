"""Shortest paths by breadth-first search.

Links are partitioned once. Each iteration joins only the current frontier to them and checkpoints only the next
frontier. Map-side aggregation reduces the links into a high in-degree page to one row per task before the shuffle.
"""

from __future__ import annotations

import logging
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadtime.operators.graph import Graph
from leadtime.sources.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

# The visited set is a union of all frontiers so far. Checkpoint it at this interval to truncate the query plan.
_STEPS_PER_MERGE = 8


def shortest_paths(graph: Graph, sources_df: DataFrame) -> DataFrame:
    """Return every page with its minimum ``hops`` from any ``page_id`` in ``sources_df``, or null if unreachable.

    ``previous_page_id`` is the smallest predecessor ID on a shortest path, and is null for source pages. Path
    length is unbounded, and the farthest reachable page determines the number of iterations.
    """
    visited_df = frontier_df = sources_df.selectExpr(
        "page_id", "0 AS hops", "bigint(NULL) AS previous_page_id"
    ).distinct()
    with graph.cached_by_source(graph.links.select("src", "dst")) as links_df:
        for hops in count(1):
            targets_df = (
                graph.follow(links_df, frontier_df.selectExpr("page_id AS src"))
                .groupBy(col("dst").alias("page_id"))
                .agg(lit(hops).alias("hops"), F.min("src").alias("previous_page_id"))
            )
            frontier_df, metrics = checkpoint_with_metrics(
                _filter_unvisited(targets_df, visited_df), pages=F.count("*")
            )
            if not metrics["pages"]:
                break
            log.info("%d pages are %d hops away", metrics["pages"], hops)
            visited_df = visited_df.unionByName(frontier_df)
            if hops % _STEPS_PER_MERGE == 0:
                visited_df = checkpoint(visited_df.hint("rebalance"))
    return graph.pages.select("page_id").join(visited_df, "page_id", "left")


def _filter_unvisited(targets_df: DataFrame, visited_df: DataFrame) -> DataFrame:
    # Avoid an anti join: Spark may push it below the aggregation, sending all of a page's incoming links to one task.
    joined_df = targets_df.join(
        visited_df.selectExpr("page_id", "hops AS earlier_hops"), "page_id", "left"
    )
    return joined_df.filter("earlier_hops IS NULL").drop("earlier_hops")
