"""Jobs that rank the pages of a link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.operators import walks
from leadtime.operators.graph import Graph
from leadtime.operators.joins import broadcast_if_small, filter_by_keys
from leadtime.operators.ordering import top_k
from leadtime.sources.link_files import (
    deduplicate_page_titles,
    read_link_entries,
    parse_title_entries,
)
from leadtime.sources.stored import materialize
from leadtime.sources.tables import read_line_table, create_small_dataframe
from leadtime.sources.workspace import resolve_output_dir

# PageRank scores that match when rounded to this many decimal places are treated as ties.
_RANK_DECIMALS = 12


def random_walk_mass(
    spark: SparkSession, data_dir: str, steps: int = 10, start: int | None = None
) -> DataFrame:
    """Run a random walk without teleportation to show the probability mass distribution and loss at dangling pages.

    The walk begins at page ``start``, which defaults to the lowest page ID with an outgoing link.
    """
    graph = Graph(read_link_entries(spark, data_dir))
    start_page = graph.first_linking_page if start is None else start
    return walks.random_walk(
        graph,
        create_small_dataframe(
            spark, [(start_page, 1.0)], "page_id bigint, mass double"
        ),
        steps,
    )


def pagerank(spark: SparkSession, data_dir: str, iterations: int = 10) -> DataFrame:
    """Run PageRank for a fixed number of iterations, weighting edges by link count."""
    return walks.pagerank(Graph(read_link_entries(spark, data_dir)), iterations)


def pagerank_converged(
    spark: SparkSession, data_dir: str, tolerance: float = 1e-3
) -> DataFrame:
    """Iterate weighted PageRank until every score is provably within a relative tolerance of its steady state."""
    return walks.converged_pagerank(
        Graph(read_link_entries(spark, data_dir)), tolerance
    )


def pagerank_top_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
    k: int = 20,
) -> DataFrame:
    """Materialize the top ``k`` pages with their titles. Later runs reuse the output unless ``refresh`` is set."""

    def build_top_pages() -> DataFrame:
        sort_order = [F.round("page_rank", _RANK_DECIMALS).desc(), "page_id"]
        top_pages = broadcast_if_small(top_k(pagerank(spark, data_dir), sort_order, k))
        entries = parse_title_entries(read_line_table(spark, data_dir, "title_lines"))
        # Add a null-title row per page so that pages missing from the title index are not dropped by the join.
        titles = deduplicate_page_titles(
            filter_by_keys(entries, top_pages, "page_id").unionByName(
                top_pages.select("page_id"), True
            )
        )
        return titles.join(top_pages, "page_id").select(
            "position", "page_id", "title", "page_rank"
        )

    stage = materialize(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/top_{k}_pages",
        build_top_pages,
        refresh,
    )
    return stage.rows.orderBy("position")
