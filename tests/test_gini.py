from __future__ import annotations

import random
from fractions import Fraction

import pytest

from leadtime.operators.gini import SplitSearch
from leadtime.plans.modelling.gini import (
    CATEGORICAL_COLUMNS,
    NUMERIC_COLUMNS,
    gini_tree_growth,
)
from leadtime.sources.tables import create_small_dataframe
from tests.builders import NAN, make_flight, write_tables
from tests.comparison import assert_same_rows

SPLIT_SEARCH = SplitSearch("label", ["kind"], ["size"])


@pytest.fixture
def eight_rows(spark):
    rows = zip((0, 0, 1, 1, 1, 1, 0, 0), "aabcbcba", (26, 17, 12, 8, 1, 14, 2, 10))
    return create_small_dataframe(spark, rows, "label int, kind string, size int")


def test_computes_impurity_for_every_candidate_split(eight_rows, many_partitions):
    actual = {
        row.last_left or row.threshold: row.impurity
        for row in SPLIT_SEARCH.candidates(eight_rows).collect()
    }
    impurity_by_threshold = {
        1.5: 3 / 7,
        5: 1 / 2,
        9: 7 / 15,
        11: 1 / 2,
        13: 7 / 15,
        15.5: 1 / 3,
        21.5: 3 / 7,
    }
    expected = {"a": 1 / 5, "b": 1 / 3, **impurity_by_threshold}
    assert actual == pytest.approx(expected)


def test_returns_leaves_of_best_split(eight_rows):
    leaves_df = SPLIT_SEARCH.best_leaves(eight_rows).select(
        "side", "last_left", "negatives", "positives", "prediction", "probability"
    )
    assert leaves_df.collect() == [
        ("left", "a", 3, 0, 0, 1),
        ("right", "a", 1, 4, 1, 0.8),
    ]


def test_pure_or_constant_node_is_not_split(eight_rows):
    assert SPLIT_SEARCH.grow_tree(eight_rows.filter("label = 1"), 4).collect() == [
        (1, 0, None, None, None, 0, 4, 1)
    ]
    assert SPLIT_SEARCH.best_leaves(eight_rows.limit(1)).collect() == []


def weighted_gini_impurity(rows: list[dict]) -> Fraction:
    num_delayed = sum(row["dep_del15"] == 1 for row in rows)
    return Fraction(2 * num_delayed * (len(rows) - num_delayed), len(rows))


def brute_force_tree(rows: list[dict], node_id: int = 1, depth: int = 0) -> list[tuple]:
    candidates = []
    for feature in (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS):
        values = sorted({row[feature] for row in rows})
        for value, next_value in zip(values, values[1:]):
            left = [row for row in rows if row[feature] <= value]
            right = [row for row in rows if row[feature] > value]
            split_rule = (
                (feature, value, None)
                if feature in CATEGORICAL_COLUMNS
                else (feature, None, (value + next_value) / 2)
            )
            candidates.append(
                (
                    weighted_gini_impurity(left) + weighted_gini_impurity(right),
                    feature,
                    len(left),
                    split_rule,
                    left,
                    right,
                )
            )
    num_delayed = sum(row["dep_del15"] == 1 for row in rows)
    node_stats = (
        len(rows) - num_delayed,
        num_delayed,
        float(2 * num_delayed > len(rows)),
    )
    if (
        depth == 4
        or not candidates
        or min(candidates)[0] >= weighted_gini_impurity(rows)
    ):
        return [(node_id, depth, None, None, None, *node_stats)]
    *_, split_rule, left, right = min(candidates)
    descendants = brute_force_tree(left, 2 * node_id, depth + 1) + brute_force_tree(
        right, 2 * node_id + 1, depth + 1
    )
    return [(node_id, depth, *split_rule, *node_stats), *descendants]


def test_tree_matches_brute_force(spark, many_partitions, tmp_path):
    rng = random.Random(5)
    flights = []
    for flight_number in range(150):
        origin = rng.choice(["", "AAA", "aaa", "ÅÄÖ", "Z"])
        hour = rng.randrange(5, 23)
        is_delayed = rng.random() < 0.1 + 0.5 * (origin > "Z") + 0.3 * (hour > 15)
        day = f"2018-06-{rng.randrange(1, 8):02d}"
        flights.append(
            make_flight(
                flight_number,
                day,
                hour * 100,
                30.0 * is_delayed,
                origin=origin,
                distance=rng.randrange(9) / 4,
            )
        )
    excluded_flights = [
        flights[0],
        make_flight(200, distance=NAN),
        make_flight(201, crs_elapsed_time=None),
        make_flight(202, delay=None),
    ]

    expected = brute_force_tree(flights)
    assert len(expected) > 15
    assert_same_rows(
        gini_tree_growth(
            spark, write_tables(tmp_path, flights=flights + excluded_flights)
        ).collect(),
        expected,
    )
