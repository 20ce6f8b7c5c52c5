from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from leadtime.aviation.congestion import compute_recent_origin_delays
from leadtime.operators.trailing import add_trailing_totals
from leadtime.sources.tables import create_small_dataframe

SCHEMA = (
    "id int, place string, happened timestamp_ntz, asked timestamp_ntz, amount long"
)


def at(minutes: int | None) -> datetime | None:
    """Return a timestamp offset from a base time just before the session time zone's spring DST gap."""
    return (
        None
        if minutes is None
        else datetime(2019, 3, 10, 1, 30) + timedelta(minutes=minutes)
    )


def totals(df, look_back_minutes):
    sums = {"sum": col("amount")}
    last_times = {"big": col("amount") > 97}
    return add_trailing_totals(
        df,
        ["place"],
        "id",
        "happened",
        "asked",
        look_back_minutes,
        sums,
        last_times,
        rows_per_salt=20,
    )


def test_totals_match_brute_force_with_skewed_keys_and_timestamps(
    spark, many_partitions
):
    rng = random.Random(1)
    places = ["hub"] * 6 + ["a", "b", None]
    minutes = [*range(120), *[60] * 60, None, None]
    rows = [
        (
            row_id,
            rng.choice(places),
            *map(at, rng.choices(minutes, k=2)),
            rng.choice([*range(100), None]),
        )
        for row_id in range(500)
    ]
    expected = []
    for row in rows:
        _, place, _, as_of, _ = row
        history = [
            (t, n or 0)
            for _, p, t, _, n in rows
            if place and as_of and t and p == place and t <= as_of
        ]
        window_sum = sum(
            amount for time, amount in history if time > as_of - timedelta(minutes=15)
        )
        expected.append(
            (
                *row,
                window_sum,
                max((time for time, amount in history if amount > 97), default=None),
            )
        )
    assert (
        sorted(totals(create_small_dataframe(spark, rows, SCHEMA), 15).collect())
        == expected
    )


def test_accepts_empty_input_and_rejects_zero_length_window(spark):
    assert totals(create_small_dataframe(spark, [], SCHEMA), 15).collect() == []
    with pytest.raises(ValueError, match="must be positive"):
        totals(create_small_dataframe(spark, [], SCHEMA), 0)


def test_origin_delays_include_only_other_flights_departed_by_forecast_time(spark):
    scheduled_and_delay = {
        "late": (0, 15),
        "beside it": (1, 14),
        "just too soon": (134, 0),
        "just in time": (135, 0),
        "left before its forecast": (194, -130),
        "an hour on": (195, 0),
        "a year on": (525_735, 0),
    }
    rows = [
        (key, "ZXK", at(scheduled), at(scheduled + delay), float(delay))
        for key, (scheduled, delay) in scheduled_and_delay.items()
    ]
    flights_df = create_small_dataframe(
        spark,
        [*rows, ("elsewhere", "zxk", at(140), at(140), 0.0)],
        "flight_key string, origin string, crs_dep_datetime_utc timestamp_ntz, dep_datetime_utc timestamp_ntz,"
        " dep_delay double",
    )
    assert {
        row.flight_key: row[3:]
        for row in compute_recent_origin_delays(flights_df, look_back_hours=1).collect()
    } == {
        "late": (0, 0, 0, None),
        "beside it": (0, 0, 0, None),
        "just too soon": (0, 0, 0, None),
        "just in time": (2, 1, 15, 0),
        "left before its forecast": (2, 1, 15, 59),
        "an hour on": (1, 0, 0, 60),
        "a year on": (0, 0, 0, 525_600),
        "elsewhere": (0, 0, 0, None),
    }
