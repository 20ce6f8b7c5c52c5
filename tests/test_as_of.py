from __future__ import annotations

import random

import pytest

from leadtime.operators import as_of
from leadtime.sources.tables import create_small_dataframe
from leadtime.sources.workspace import checkpoint

SCHEMA = "id int, craft string, left_at int, asked_at int, delay int"
LOOKUP_COLUMN_MAP = {"last_id": "id", "last_delay": "delay"}


def run_as_of_lookup(spark, rows: list[tuple]) -> list[tuple]:
    result_df = as_of.latest_other_values(
        create_small_dataframe(spark, rows, SCHEMA),
        ["craft"],
        "id",
        "left_at",
        "asked_at",
        LOOKUP_COLUMN_MAP,
    )
    return sorted(result_df.collect())


def reference_as_of_lookup(rows: list[tuple]) -> list[tuple]:
    events = [
        (event_time, row_id, delay, aircraft)
        for row_id, aircraft, event_time, _, delay in rows
    ]
    events = [event for event in events if None not in (event[0], event[3])]

    def get_latest_values(row_id, aircraft, as_of_time):
        other_events = [
            event for event in events if event[3] == aircraft and event[1] != row_id
        ]
        eligible_events = [
            event
            for event in other_events
            if as_of_time is not None and event[0] <= as_of_time
        ]
        return max(eligible_events)[1:3] if eligible_events else (None, None)

    return [(*row, *get_latest_values(row[0], row[1], row[3])) for row in rows]


@pytest.mark.parametrize("share_that_left", [0.0, 0.02, 0.9])
def test_finds_latest_other_row_across_partitions(
    spark, many_partitions, share_that_left
):
    rng = random.Random(5)

    def sample_time(non_null_fraction):
        return rng.randrange(40) if rng.random() < non_null_fraction else None

    aircraft_keys = ["busy"] * 12 + [None, "", *"abcd"]
    rows = [
        (
            row_id,
            rng.choice(aircraft_keys),
            sample_time(share_that_left),
            sample_time(0.95),
            sample_time(0.8),
        )
        for row_id in range(400)
    ]
    assert run_as_of_lookup(spark, rows) == reference_as_of_lookup(rows)


def test_self_match_falls_back_to_previous_event_in_distant_partition(
    spark, many_partitions
):
    lookup_only_rows = [(row_id, "a", None, row_id, None) for row_id in range(2, 200)]
    rows = [(0, "a", 0, 0, 7), (1, "a", 100, 300, 8), *lookup_only_rows]
    actual = run_as_of_lookup(spark, rows)
    assert [row[-2:] for row in actual[:2]] == [(None, None), (0, 7)]
    assert actual == reference_as_of_lookup(rows)


def test_rows_with_same_key_and_time_are_spread_across_partitions(
    spark, many_partitions, monkeypatch
):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(as_of, "checkpoint", checkpoint_spy)
    actual = run_as_of_lookup(
        spark, [(row_id, "a", 5, 5, None) for row_id in range(800)]
    )
    assert [row.last_id for row in actual] == [799] * 799 + [798]
    assert (
        max(
            row_count
            for _, row_count in checkpointed_dfs[0].groupBy("_slice").count().collect()
        )
        < 1600 / 4
    )


def test_empty_input_returns_no_rows(spark):
    assert run_as_of_lookup(spark, []) == []
