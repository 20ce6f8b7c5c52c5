from __future__ import annotations

import random

import pytest

from leadtime.operators.graph import Graph
from leadtime.operators.paths import shortest_paths
from leadtime.plans.links.structure import link_shortest_paths
from leadtime.sources.tables import create_small_dataframe
from tests.builders import make_lines, write_tables


def reference_shortest_paths(
    edges: list[tuple[int, int]], sources: list[int]
) -> list[tuple]:
    visited, frontier, hops = dict.fromkeys(sources, (0, None)), set(sources), 0
    while frontier:
        hops += 1
        discovered = {
            dst: (hops, src)
            for src, dst in sorted(edges, reverse=True)
            if src in frontier and dst not in visited
        }
        visited, frontier = visited | discovered, set(discovered)
    return sorted(
        (node, *visited.get(node, (None, None)))
        for node in {node for edge in edges for node in edge}
    )


@pytest.mark.parametrize("starts", [[0], [115, 7, 7]])
def test_shortest_paths_match_reference_bfs_with_salted_hub_and_long_chain(
    spark, many_partitions, starts
):
    rng = random.Random(3)
    random_edges = [(rng.randrange(90), rng.randrange(90)) for _ in range(120)]
    hub_edges = [(0, 1), *((1, node) for node in range(30))]
    chain_edges = [(29, 100), *((node, node + 1) for node in range(100, 118)), (118, 0)]
    edges = random_edges + hub_edges + chain_edges
    edges_df = create_small_dataframe(
        spark, [(*edge, 1) for edge in edges], "src bigint, dst bigint, weight bigint"
    )
    graph = Graph(edges_df, links_per_salt=8)
    assert graph.hubs.salts
    paths_df = shortest_paths(
        graph, create_small_dataframe(spark, zip(starts), "page_id bigint")
    )
    assert sorted(paths_df.collect()) == reference_shortest_paths(edges, starts)


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([], []),
        (["1\t{}"], [(1, None, None)]),
        (
            ["1\t{}", "2\t{'2': 1}", "3\t{'2': 1}"],
            [(1, None, None), (2, 0, None), (3, None, None)],
        ),
        (
            ["1\t{'10': 9, '9': 1}", "10\t{'4': 9, '1': 1}", "9\t{'4': 1}"],
            [(1, 0, None), (4, 2, 9), (9, 1, 1), (10, 1, 1)],
        ),
    ],
)
def test_shortest_paths_start_at_lowest_page_id_with_outgoing_edges(
    spark, tmp_path, texts, expected
):
    assert (
        sorted(
            link_shortest_paths(
                spark, write_tables(tmp_path, link_lines=make_lines(*texts))
            ).collect()
        )
        == expected
    )
