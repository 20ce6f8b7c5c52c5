"""Random walks and PageRank.

The transition matrix is partitioned by source once, with the links of hub pages salted across several
tasks. Each iteration then shuffles only one row per page into the join, and pre-aggregated inflow out
of it. Each result is checkpointed, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, xxhash64

from leadtime.operators.graph import Graph
from leadtime.operators.skew import HotKeys
from leadtime.sources.workspace import checkpoint, checkpoint_with_metrics

log = logging.getLogger(__name__)

TELEPORT_PROBABILITY = 0.15

_TOTAL_RANK_TOLERANCE = 1e-6
_EXTRAPOLATION_SPAN = 4


@dataclass(frozen=True)
class _TransitionMatrix:
    """A graph's cached transition probabilities (``shares``). Each dangling page represents ``lumped`` pages."""

    graph: Graph
    shares: DataFrame
    lumped: int = 1

    @property
    def page_count(self) -> int:
        return self.graph.page_count + (self.lumped - 1) * self.graph.dangling_count

    @property
    def pages_of_row(self) -> str:
        """SQL expression for the number of pages that a rank row represents."""
        return f"if(is_linking, 1L, {self.lumped}L)"

    def floor(self, dangling_mass: float, teleport_prob: float) -> float:
        """Return the base rank that an iteration assigns to a page with no inflow."""
        return (teleport_prob + (1 - teleport_prob) * dangling_mass) / self.page_count

    def inflow(self, mass: DataFrame) -> DataFrame:
        """Return one ``(page_id, inflow)`` row per outgoing link of the pages in ``(src, mass)``."""
        return self.graph.follow(self.shares, mass).selectExpr(
            "dst AS page_id", "mass * share AS inflow"
        )


@contextmanager
def _cached_matrix(
    graph: Graph, weighted: bool, lumped: int = 1
) -> Iterator[_TransitionMatrix]:
    with graph.cached_by_source(_transition_probabilities(graph, weighted)) as cached:
        yield _TransitionMatrix(graph, cached, lumped)


def _transition_probabilities(graph: Graph, weighted: bool) -> DataFrame:
    return graph.transitions().select(
        "src", "dst", col("weighted_p" if weighted else "plain_p").alias("share")
    )


def random_walk(
    graph: Graph, initial_mass: DataFrame, steps: int, weighted: bool = False
) -> DataFrame:
    """Return each page's ``mass`` after propagating ``initial_mass``, ``(page_id, mass)``, for ``steps`` steps.

    There is no teleportation: mass that begins a step on a dangling page is lost.
    """
    mass = initial_mass.select("page_id", "mass")
    with _cached_matrix(graph, weighted) as matrix:
        for _ in range(steps):
            inflow = matrix.inflow(mass.withColumnRenamed("page_id", "src"))
            mass = checkpoint(
                inflow.groupBy("page_id").agg(F.sum("inflow").alias("mass"))
            )
    return graph.pages.join(mass, "page_id", "left").selectExpr(
        "page_id", "coalesce(mass, 0D) AS mass"
    )


@dataclass(frozen=True)
class _Ranks:
    """Iteration state: ``(page_id, is_linking, page_rank)`` rows, dangling mass, and the latest maximum change."""

    rows: DataFrame
    dangling: float
    change: float = math.inf


def pagerank(
    graph: Graph,
    iterations: int = 10,
    teleport_prob: float = TELEPORT_PROBABILITY,
    weighted: bool = True,
) -> DataFrame:
    """Compute each page's ``page_rank`` with a fixed number of iterations, starting from uniform ranks.

    An iteration assigns each of the N pages ``teleport_prob / N + (1 - teleport_prob) * (dangling / N + inflow)``,
    where ``dangling`` is the total rank of pages with no outgoing links, and validates that the ranks sum to 1.
    """
    ranks = _uniform_ranks(graph)
    if graph.link_count:
        with _cached_matrix(graph, weighted) as matrix:
            for iteration in range(1, iterations + 1):
                ranks = _pagerank_step(matrix, ranks, teleport_prob, iteration)
    return ranks.rows.select("page_id", "page_rank")


def converged_pagerank(
    graph: Graph,
    tolerance: float = 1e-3,
    teleport_prob: float = TELEPORT_PROBABILITY,
    weighted: bool = True,
    max_iterations: int = 500,
) -> DataFrame:
    """Compute the steady state of ``pagerank`` to within a relative error of ``tolerance`` for every page.

    The steady state is a non-negative linear map of the teleport term ``teleport_prob / N``, and the
    remaining error is the same map of an iteration's change. So once no rank changes by more than
    ``tolerance`` times that term, no rank has a relative error above ``tolerance``.

    All dangling pages distribute their rank identically, so the iterations treat them as one page (lumping, Ipsen
    and Selee, 2007). They are not shuffled individually until the last iteration is repeated on the full graph.
    """
    if not graph.link_count:
        return _uniform_ranks(graph).rows.select("page_id", "page_rank")
    if graph.dangling_count <= 1:
        with _cached_matrix(graph, weighted) as matrix:
            _, converged_ranks = _iterate_until_converged(
                matrix, tolerance, teleport_prob, max_iterations
            )
        return converged_ranks.rows.select("page_id", "page_rank")
    with _cached_matrix(
        _lump_dangling(graph, weighted), weighted=True, lumped=graph.dangling_count
    ) as matrix:
        prev_ranks, _ = _iterate_until_converged(
            matrix, tolerance, teleport_prob, max_iterations
        )
    mass = prev_ranks.rows.filter("is_linking").selectExpr(
        "page_id AS src", "page_rank AS mass"
    )
    inflow = graph.hubs.join(
        _transition_probabilities(graph, weighted), mass, spread_by="dst"
    )
    contributions = inflow.selectExpr(
        "dst AS page_id", f"{1 - teleport_prob!r}D * mass * share AS term"
    ).unionByName(
        graph.pages.select(
            "page_id",
            lit(matrix.floor(prev_ranks.dangling, teleport_prob)).alias("term"),
        )
    )
    return checkpoint(
        contributions.groupBy("page_id").agg(F.sum("term").alias("page_rank"))
    )


def _lump_dangling(graph: Graph, weighted: bool) -> Graph:
    """Return a weighted graph with all dangling pages merged into the one with the lowest id."""
    dangling_pages = graph.pages.filter("out_degree = 0")
    sink_id = dangling_pages.agg(F.min("page_id")).first()[0]
    linking_pages = graph.pages.filter("out_degree > 0").selectExpr(
        "page_id AS dst", "page_id AS kept"
    )
    hot_keys = HotKeys.estimate(
        graph.links.withColumn("link", xxhash64("src", "dst")), ["dst"], "link"
    )
    remapped_links = hot_keys.join(
        graph.links, linking_pages, spread_by="src", how="left"
    ).select(
        "src",
        coalesce("kept", lit(sink_id)).alias("dst"),
        expr("weight" if weighted else "1L").alias("weight"),
    )
    return Graph(
        remapped_links.unionByName(
            dangling_pages.filter(col("page_id") == sink_id).selectExpr(
                "page_id AS src"
            ),
            True,
        )
    )


def _iterate_until_converged(
    matrix: _TransitionMatrix,
    tolerance: float,
    teleport_prob: float,
    max_iterations: int,
) -> tuple[_Ranks, _Ranks]:
    """Iterate from uniform ranks until convergence, and return the ranks before and after the last iteration."""
    uniform_df = _uniform_ranks(matrix.graph).rows.withColumn(
        "page_rank", expr(matrix.pages_of_row) / matrix.page_count
    )
    ranks = anchor_ranks = _Ranks(
        uniform_df, matrix.graph.dangling_count * matrix.lumped / matrix.page_count
    )
    for iteration in range(1, max_iterations + 1):
        if iteration % (_EXTRAPOLATION_SPAN + 1):
            prev_ranks = ranks
            ranks = _pagerank_step(matrix, ranks, teleport_prob, iteration)
        else:
            prev_ranks = _extrapolate(anchor_ranks, ranks, teleport_prob)
            candidate_ranks = _pagerank_step(
                matrix, prev_ranks, teleport_prob, iteration
            )
            # Extrapolation can hurt convergence on longer closed cycles, so accept it only if it reduces the residual.
            ranks = anchor_ranks = (
                candidate_ranks if candidate_ranks.change < ranks.change else ranks
            )
        if ranks.change <= tolerance * teleport_prob / matrix.page_count:
            return prev_ranks, ranks
    raise RuntimeError(f"PageRank has not settled after {max_iterations} iterations.")


def _uniform_ranks(graph: Graph) -> _Ranks:
    initial_rank = 1 / max(graph.page_count, 1)
    ranks_df = graph.pages.select(
        "page_id",
        expr("out_degree > 0 AS is_linking"),
        lit(initial_rank).alias("page_rank"),
    )
    return _Ranks(ranks_df, graph.dangling_count * initial_rank)


def _pagerank_step(
    matrix: _TransitionMatrix, ranks: _Ranks, teleport_prob: float, iteration: int
) -> _Ranks:
    base_rank = matrix.floor(ranks.dangling, teleport_prob)
    page_count_sql = matrix.pages_of_row
    inflow = matrix.inflow(
        ranks.rows.filter("is_linking").selectExpr(
            "page_id AS src", "page_rank AS mass"
        )
    )
    # Union the previous ranks into the same aggregation to retain pages with no inflow and avoid a join.
    updated = (
        inflow.unionByName(ranks.rows, allowMissingColumns=True)
        .groupBy("page_id")
        .agg(
            expr("max(is_linking) AS is_linking"),
            expr("max(page_rank) AS old_rank"),
            expr("coalesce(sum(inflow), 0D) AS inflow"),
        )
        .withColumn(
            "page_rank",
            expr(
                f"{base_rank!r}D * {page_count_sql} + {1 - teleport_prob!r}D * inflow"
            ),
        )
        .drop("inflow")
    )
    checkpointed, metrics = checkpoint_with_metrics(
        updated,
        total=expr("sum(page_rank)"),
        dangling=expr("sum(if(is_linking, 0D, page_rank))"),
        # Ignore floating-point summation error in the ranks of heavily linked pages.
        change=expr(
            f"max(greatest(abs(page_rank - old_rank) - 1e-13 * page_rank, 0D) / {page_count_sql})"
        ),
    )
    total_rank = metrics["total"]
    max_change = metrics["change"]
    log.info(
        "PageRank iteration %d: total rank %.12f, largest change %.3g",
        iteration,
        total_rank,
        max_change,
    )
    if abs(total_rank - 1) > _TOTAL_RANK_TOLERANCE:
        raise RuntimeError(
            f"Ranks sum to {total_rank} instead of 1 after iteration {iteration}."
        )
    return _Ranks(checkpointed.drop("old_rank"), metrics["dangling"], max_change)


def _extrapolate(earlier: _Ranks, later: _Ranks, teleport_prob: float) -> _Ranks:
    """Remove the slowest-decaying error component (power extrapolation, Haveliwala et al., 2003).

    Rank trapped in self-loops and closed 2-cycles converges by a factor of only ``1 - teleport_prob`` per iteration.
    Since this factor is known, two iterates suffice to subtract that component. The total rank is preserved.
    """
    decay = (1 - teleport_prob) ** _EXTRAPOLATION_SPAN
    # Use a union, since joining two iterates would square Spark's size estimate on every extrapolation.
    terms = later.rows.unionByName(
        earlier.rows.withColumn("page_rank", col("page_rank") * -decay)
    )
    ranks_df = checkpoint(
        terms.groupBy("page_id", "is_linking").agg(
            (F.sum("page_rank") / (1 - decay)).alias("page_rank")
        )
    )
    return _Ranks(ranks_df, (later.dangling - earlier.dangling * decay) / (1 - decay))
