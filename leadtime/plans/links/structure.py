"""Jobs that load a link graph and compute its structural metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, desc

from leadtime.functions.draws import DEFAULT_SEED
from leadtime.operators.graph import (
    Graph,
    adjacency_list,
    estimate_graph_size,
    count_graph_elements,
    out_degrees,
)
from leadtime.operators.ordering import top_k
from leadtime.operators.paths import shortest_paths
from leadtime.operators.profiling import histogram
from leadtime.operators.reachability import strongly_connected_components
from leadtime.operators.sampling import sample_n
from leadtime.sources.link_files import (
    parse_link_entries,
    find_malformed_lines,
    deduplicate_page_titles,
    read_link_entries,
    parse_title_entries,
)
from leadtime.sources.stored import store
from leadtime.sources.tables import read_line_table, create_small_dataframe
from leadtime.sources.workspace import checkpoint, resolve_output_dir


def link_edges_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the link file and write tables of weighted links, pages and malformed lines."""
    lines = read_line_table(spark, data_dir, "link_lines")
    graph = Graph(parse_link_entries(lines))
    output_path = resolve_output_dir(spark, output_dir)
    store(find_malformed_lines(lines), f"{output_path}/malformed_lines")
    store(graph.pages, f"{output_path}/pages")
    return store(graph.links, f"{output_path}/links")


def title_index_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the title index and deduplicate it to one title per page."""
    return deduplicate_page_titles(
        parse_title_entries(read_line_table(spark, data_dir, "title_lines"))
    )


def link_graph_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of the lines, pages, dangling pages and links in the link file."""
    return count_graph_elements(
        parse_link_entries(
            read_line_table(spark, data_dir, "link_lines"), keep_malformed=True
        )
    )


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate page and link counts in a single low-cost pass, for sizing a ranking job."""
    return estimate_graph_size(read_link_entries(spark, data_dir))


def out_degree_leaders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` pages by out-degree, with the mean out-degree of all pages that have outgoing links."""
    degrees = out_degrees(read_link_entries(spark, data_dir))
    top_pages = top_k(degrees, [desc("out_degree"), "page_id"], k).select(
        "position", "page_id", "out_degree"
    )
    return top_pages.withColumn(
        "mean_out_degree", degrees.agg(avg("out_degree")).scalar()
    )


def out_degree_histogram(
    spark: SparkSession, data_dir: str, bins: int = 50
) -> DataFrame:
    """Compute an equal-width histogram of out-degree for pages with outgoing links."""
    frequencies = checkpoint(
        out_degrees(read_link_entries(spark, data_dir)).groupBy("out_degree").count()
    )
    return histogram(frequencies, ["out_degree"], bins, weight="count").selectExpr(
        "bin",
        "bigint(min_value) AS min_degree",
        "bigint(max_value) AS max_degree",
        "row_count AS page_count",
    )


def out_degree_sample(
    spark: SparkSession, data_dir: str, size: int = 1_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the out-degrees of a fixed-size uniform sample of pages with outgoing links."""
    return sample_n(
        out_degrees(read_link_entries(spark, data_dir)), size, "page_id", seed
    )


def graph_initial_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the adjacency list and uniform initial rank of every page, including dangling pages."""
    return adjacency_list(read_link_entries(spark, data_dir))


def transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the uniform and count-weighted transition probabilities of each link."""
    return Graph(read_link_entries(spark, data_dir)).transitions()


def link_shortest_paths(
    spark: SparkSession, data_dir: str, start: int | None = None
) -> DataFrame:
    """Compute single-source shortest paths, reporting hop counts, predecessors and unreachable pages.

    The source is page ``start``, which defaults to the lowest page ID with an outgoing link.
    """
    graph = Graph(read_link_entries(spark, data_dir))
    start_page = graph.first_linking_page if start is None else start
    return shortest_paths(
        graph, create_small_dataframe(spark, [(start_page,)], "page_id bigint")
    )


def link_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components and flag spider traps, which a walk cannot leave without teleportation."""
    return strongly_connected_components(Graph(read_link_entries(spark, data_dir)))
