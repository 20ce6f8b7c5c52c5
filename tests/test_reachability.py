from __future__ import annotations

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from leadtime.operators import reachability
from leadtime.operators.graph import Graph
from leadtime.operators.reachability import strongly_connected_components
from leadtime.operators.skew import HotKeys
from leadtime.plans.links.structure import link_strong_components
from leadtime.sources.tables import create_small_dataframe
from leadtime.sources.workspace import scratch_table
from tests.builders import make_lines, write_tables
from tests.comparison import get_physical_plan


def reference_strong_components(edges: list[tuple[int, int]]) -> list[tuple]:
    adjacency, reachable = defaultdict(set), {}
    for src, dst in edges:
        adjacency[src].add(dst)
    for node in {node for edge in edges for node in edge}:
        reachable[node], frontier = set(), {node}
        while frontier:
            reachable[node] |= frontier
            frontier = {dst for src in frontier for dst in adjacency[src]} - reachable[
                node
            ]
    components = {
        node: {other for other in visited if node in reachable[other]}
        for node, visited in reachable.items()
    }
    return sorted(
        (node, min(members), len(members), members == reachable[node])
        for node, members in components.items()
    )


def make_graph(spark, edges: list[tuple[int, int]]) -> Graph:
    return Graph(
        create_small_dataframe(
            spark,
            [(*edge, 1) for edge in edges],
            "src bigint, dst bigint, weight bigint",
        )
    )


def test_components_match_reference_with_salted_hubs(spark, many_partitions):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(90)]
    edges += [
        *((1, node) for node in range(0, 60, 2)),
        *((node, 1) for node in range(0, 60, 3)),
    ]
    # Add two 2-node cycles connected through a node that is on no cycle, all downstream of the giant component.
    edges += [
        (1, 70),
        (70, 71),
        (71, 70),
        (71, 72),
        (72, 2**40),
        (2**40, -5),
        (-5, 2**40),
        (80, 80),
        (1, 70),
    ]
    components_df = strongly_connected_components(
        make_graph(spark, edges), rows_per_salt=8
    )
    assert sorted(components_df.collect()) == reference_strong_components(edges)


def test_long_cycle_converges_in_few_iterations(spark, monkeypatch):
    scratch_labels = []

    def scratch_table_spy(df, label):
        scratch_labels.append(label)
        return scratch_table(df, label)

    monkeypatch.setattr(reachability, "scratch_table", scratch_table_spy)
    actual = strongly_connected_components(
        make_graph(spark, [*pairwise(range(1000)), (999, 0)])
    ).collect()
    assert sorted(actual) == [(node, 0, 1000, True) for node in range(1000)]
    assert len(scratch_labels) < 50


def test_giant_component_skips_label_propagation(spark, monkeypatch):
    scratch_dfs = []

    def scratch_table_spy(df, label):
        scratch_dfs.append(scratch_table(df, label))
        return scratch_dfs[-1]

    monkeypatch.setattr(reachability, "scratch_table", scratch_table_spy)
    rng = random.Random(7)
    edges = [(rng.randrange(100), rng.randrange(100)) for _ in range(1500)] + [
        (200, 0),
        (1, 201),
        (2, 201),
    ]
    assert sorted(
        strongly_connected_components(make_graph(spark, edges)).collect()
    ) == reference_strong_components(edges)
    assert sum(df.count() for df in scratch_dfs) < 10


def test_traversal_does_not_reshuffle_cached_edges(spark, many_partitions):
    edges_df = spark.range(100).selectExpr("id AS src", "id + 1 AS dst")
    frontier_df = spark.range(1, 3).selectExpr("id AS node", "id = 1 AS onwards")
    with reachability._cached_arcs(edges_df, 20_000_000, HotKeys(["node"], {})) as arcs:
        neighbours_df = arcs.follow(frontier_df)
        assert get_physical_plan(neighbours_df).count("ENSURE_REQUIREMENTS") == 1
        assert sorted(neighbours_df.collect()) == [(1, True, 2), (2, False, 1)]


@pytest.mark.parametrize(
    ("texts", "expected"),
    [
        ([], []),
        (
            ["1\t{}", "2\t{'2': 1}", "3\t{'2': 1}"],
            [(1, 1, 1, True), (2, 2, 1, True), (3, 3, 1, False)],
        ),
    ],
)
def test_graphs_without_cycles(spark, tmp_path, texts, expected):
    assert (
        sorted(
            link_strong_components(
                spark, write_tables(tmp_path, link_lines=make_lines(*texts))
            ).collect()
        )
        == expected
    )
