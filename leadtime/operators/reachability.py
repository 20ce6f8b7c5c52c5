"""Strongly connected components: maximal groups of mutually reachable pages.

Most links of a web graph start in one giant component. A forward-backward search from the best connected page (the
pivot) therefore first finds a *core* subset of its component, traversing each link at most once in each direction.
The core is then contracted to a single page.

The remaining work uses *nodes*, which are pages identified by hashed ids. Each node is labelled with the minimum node
that reaches it and the minimum node that it reaches. If the two labels match, it belongs to that node's component.
Otherwise it can share a component only with nodes that have the same label pair, so all its other links are dropped
and the remaining graph is split again. Hashing keeps the number of rounds logarithmic, even on a long chain of
components.

Links of nodes that lack either incoming or outgoing links cannot be on a cycle, and are trimmed before each round.

The loops materialize intermediate results as tables. A checkpoint would inherit Spark's size estimate, whose digit
count doubles with every self-join, until query planning takes longer than execution.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    every,
    expr,
    isnotnull,
    lit,
    struct,
    xxhash64,
)

from leadtime.operators.graph import Graph, cached_links
from leadtime.operators.skew import ROWS_PER_SALT, HotKeys
from leadtime.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    scratch_table,
)

log = logging.getLogger(__name__)

_MIN_NODE_ID = -(1 << 63)
# Trimming continues while a pass retains less than this fraction of links. Long chains are faster to split than trim.
_TRIM_THRESHOLD = 0.5
# The core search continues while its frontier doubles or holds this fraction of the pages, up to _MAX_HOPS hops.
# Pages it does not reach are merged with the core by label propagation, which takes fewer iterations.
_SEARCH_THRESHOLD = 0.01
_MAX_HOPS = 16


def strongly_connected_components(
    graph: Graph, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return ``(page_id, component_id, component_pages, is_closed)`` for every page, including dangling pages.

    ``component_id`` is the minimum page id in the component. ``is_closed`` is true if no link leaves the component,
    so a random walk without teleportation cannot exit it. A page on no cycle forms its own component, and an empty
    graph returns no rows.
    """
    non_self_links = graph.links.filter("src != dst")
    degrees = checkpoint(_degrees(non_self_links))
    best_connected = F.max(struct("through", "page_id"))["page_id"]
    pivot, pivot_hash = degrees.agg(best_connected, xxhash64(best_connected)).first()
    hubs = HotKeys.from_sizes(degrees, ["page_id"], "links", rows_per_salt)
    core, contracted_links = _contract_pivot_component(
        graph,
        non_self_links,
        lit(pivot).cast(non_self_links.schema["src"].dataType),
        hubs,
    )

    def to_node_id(page_col: str) -> Column:
        """Hash a page id, one-to-one for 64-bit values. The pivot maps to the minimum node id, making it a label."""
        return xxhash64(page_col).bitwiseXOR(
            lit(pivot_hash ^ _MIN_NODE_ID).cast("long")
        )

    node_degrees = _degrees(contracted_links).select(
        to_node_id("page_id").alias("node"), "links"
    )
    search = _ComponentSearch(
        HotKeys.from_sizes(node_degrees, ["node"], "links", rows_per_salt),
        rows_per_salt,
    )
    links = contracted_links.select(
        to_node_id("src").alias("src"), to_node_id("dst").alias("dst")
    )
    core_labels = core.select(
        to_node_id("page_id").alias("node"), to_node_id("pivot").alias("label")
    ).filter("node != label")
    labels = search.cycles(links).unionByName(core_labels)
    pages = graph.pages.select("page_id", to_node_id("page_id").alias("node")).join(
        labels, "node", "left"
    )
    pages = checkpoint(pages.withColumn("label", coalesce("label", "node")))

    cross_component_links = search.with_end_labels(
        links, pages.select("node", "label")
    ).filter("src_label != dst_label")
    pages_and_exits = pages.drop("node").unionByName(
        cross_component_links.selectExpr("src_label AS label"), allowMissingColumns=True
    )
    components = pages_and_exits.groupBy("label").agg(
        F.min("page_id").alias("component_id"),
        count("page_id").alias("component_pages"),
        every(isnotnull("page_id")).alias("is_closed"),
    )
    components = checkpoint(components)
    hot_labels = HotKeys.from_sizes(
        components, ["label"], "component_pages", rows_per_salt
    )
    return hot_labels.join(pages, components, spread_by="page_id").drop("label", "node")


def _degrees(links: DataFrame) -> DataFrame:
    """Return each page's total degree as ``links``, and the minimum of its in- and out-degree as ``through``."""
    endpoints = links.selectExpr(
        "stack(2, src, 1L, 0L, dst, 0L, 1L) AS (page_id, leaving, entering)"
    ).groupBy("page_id")
    return endpoints.agg(
        count("*").alias("links"), expr("least(sum(leaving), sum(entering)) AS through")
    )


@dataclass(frozen=True)
class _Arcs:
    """Cached adjacency ``rows`` from the key column of ``hubs`` to ``next``: forward if ``onwards``, else reversed."""

    rows: DataFrame
    hubs: HotKeys

    def follow(self, frontier: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``frontier``, which has one row per key and direction, to its arcs. Only ``frontier`` is shuffled."""
        lookup = self.hubs.replicate(frontier).hint("shuffle_hash")
        return self.rows.join(lookup, [*self.hubs.join_columns, "onwards"], how)


@contextmanager
def _cached_arcs(links: DataFrame, size: int, hubs: HotKeys) -> Iterator[_Arcs]:
    (key,) = hubs.keys
    bidirectional = links.selectExpr(
        f"stack(2, src, true, dst, dst, false, src) AS ({key}, onwards, next)"
    )
    # Spark reshuffles a table for each join unless it is partitioned by all join keys, including the direction.
    with cached_links(
        hubs.scatter(bidirectional, "next"), [*hubs.join_columns, "onwards"], 2 * size
    ) as cached:
        yield _Arcs(cached, hubs)


def _contract_pivot_component(
    graph: Graph, links: DataFrame, pivot: Column, hubs: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the core pages as ``(page_id, pivot)``, and the links left after contracting the core into the pivot."""
    with _cached_arcs(links, graph.link_count, hubs) as arcs:
        start = graph.pages.filter(col("page_id") == pivot)
        visited = frontier = start.selectExpr(
            "page_id", "explode(array(true, false)) AS onwards"
        )
        size = 2
        for _ in range(_MAX_HOPS):
            neighbours = arcs.follow(frontier).selectExpr(
                "next AS page_id", "onwards", "true AS new"
            )
            visits = neighbours.unionByName(
                visited.withColumn("new", lit(False))
            ).groupBy("page_id", "onwards")
            unvisited = visits.agg(every("new").alias("new")).filter("new").drop("new")
            frontier, metrics = checkpoint_with_metrics(unvisited, size=count("*"))
            visited, prev_size, size = (
                visited.unionByName(frontier),
                size,
                metrics["size"],
            )
            if size < min(2 * prev_size, _SEARCH_THRESHOLD * graph.page_count):
                break
        core = checkpoint(
            visited.groupBy("page_id")
            .count()
            .filter("count = 2")
            .select("page_id", pivot.alias("pivot"))
        )
        forward_arcs = arcs.follow(
            core.selectExpr("*", "explode(array(true, false)) AS onwards"), "left"
        ).filter("onwards")
        src_contracted = forward_arcs.selectExpr(
            "nvl(pivot, page_id) AS src", "next AS page_id"
        )
        with_dst_pivot = hubs.join(
            src_contracted.distinct(), core, spread_by="src", how="left"
        )
        contracted_links = (
            with_dst_pivot.selectExpr("src", "nvl(pivot, page_id) AS dst")
            .filter("src != dst")
            .distinct()
        )
        return core, scratch_table(contracted_links, "links")


@dataclass(frozen=True)
class _ComponentSearch:
    """Component search over links between nodes. Every link-to-node join salts the ``hubs``, at either endpoint."""

    hubs: HotKeys
    rows_per_salt: int

    def cycles(self, links: DataFrame) -> DataFrame:
        """Return ``(node, label)`` for at least every node on a cycle; the label is its component's minimum node."""
        resolved = links.selectExpr("src AS node", "dst AS label").limit(0)
        links, size = self._trimmed(links)
        while size:
            log.info("%d links may lie on cycles that are yet to be found", size)
            min_labels = (
                self._lowest_each_way(links, size)
                .groupBy("node")
                .agg(
                    expr("min(label) FILTER (WHERE onwards) AS reaching"),
                    expr("min(label) FILTER (WHERE NOT onwards) AS reached"),
                )
            )
            min_labels = checkpoint(min_labels)
            resolved = resolved.unionByName(
                min_labels.filter("reaching = reached").selectExpr(
                    "node", "reached AS label"
                )
            )
            unresolved = min_labels.filter("reaching != reached").selectExpr(
                "node", "struct(reaching, reached) AS label"
            )
            same_label_links = self.with_end_labels(links, unresolved).filter(
                "src_label = dst_label"
            )
            links, size = self._trimmed(same_label_links.select("src", "dst"))
        return resolved

    def with_end_labels(self, links: DataFrame, labels: DataFrame) -> DataFrame:
        """Inner join both endpoints of each link to ``(node, label)``, adding ``src_label`` and ``dst_label``."""
        for endpoint, other_endpoint in (("src", "dst"), ("dst", "src")):
            joined = self.hubs.join(
                links.withColumn("node", col(endpoint)),
                labels,
                spread_by=other_endpoint,
            )
            links = joined.drop("node").withColumnRenamed("label", f"{endpoint}_label")
        return links

    def _trimmed(self, links: DataFrame) -> tuple[DataFrame, int]:
        links, size = _materialize_and_count(links)
        prev_size = float("inf")
        while 0 < size < _TRIM_THRESHOLD * prev_size:
            endpoints = links.selectExpr(
                "stack(2, src, 1, dst, 2) AS (node, end)"
            ).groupBy("node")
            interior_nodes = endpoints.agg(bit_or("end").alias("label")).filter(
                "label = 3"
            )
            prev_size, (links, size) = size, _materialize_and_count(
                self.with_end_labels(links, interior_nodes).select("src", "dst")
            )
        return links, size

    def _lowest_each_way(self, links: DataFrame, size: int) -> DataFrame:
        """Propagate minimum labels in both directions, returning ``(node, onwards, label)``.

        If ``onwards``, the label is the minimum node that reaches ``node``; otherwise the minimum that it reaches.
        Each iteration propagates changed labels along the links and applies pointer jumping (taking the label of a
        node's label), so a label crosses a long chain or cycle in a logarithmic number of iterations.
        """
        with _cached_arcs(links, size, self.hubs) as arcs:
            nodes = (
                arcs.rows.select("node")
                .distinct()
                .selectExpr("node", "explode(array(true, false)) AS onwards")
            )
            labels = scratch_table(
                nodes.selectExpr("*", "node AS label", "true AS changed"), "labels"
            )
            while not (
                changed_labels := labels.filter("changed").drop("changed")
            ).isEmpty():
                propagated = arcs.follow(changed_labels).selectExpr(
                    "next AS node", "onwards", "label"
                )
                shortcuts = labels.filter("label < node").selectExpr(
                    "node AS label", "onwards", "label AS further"
                )
                hot_labels = HotKeys.estimate(
                    labels, ["label", "onwards"], "node", self.rows_per_salt
                )
                with_shortcuts = hot_labels.join(
                    labels, shortcuts, spread_by="node", how="left"
                )
                jumped_labels = with_shortcuts.selectExpr(
                    "node", "onwards", "nvl(further, label) AS label", "label AS before"
                )
                candidates = jumped_labels.unionByName(
                    propagated, allowMissingColumns=True
                ).groupBy("node", "onwards")
                min_labels = candidates.agg(
                    F.min("label").alias("label"),
                    expr("min(label) < min(before) AS changed"),
                )
                labels = scratch_table(min_labels, "labels")
        return labels


def _materialize_and_count(links: DataFrame) -> tuple[DataFrame, int]:
    materialized = scratch_table(links, "links")
    return materialized, materialized.count()
