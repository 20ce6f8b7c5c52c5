"""Tests that compare reports on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

import math

from leadtime.plans.evaluation.forecasts import forecast_error_cost
from leadtime.plans.exploration.delays import delay_propagation
from leadtime.plans.preparation.airports import airport_station_coverage
from leadtime.plans.preparation.flights import flight_filter_audit
from tests.builders import (
    NAN,
    make_airport,
    make_flight,
    make_forecast,
    station,
    write_tables,
)
from tests.comparison import assert_same_rows

KM_PER_DEGREE = 6371 * math.pi / 180


def test_station_coverage_reports_exact_distance_for_remote_airports(spark, tmp_path):
    airports = [
        make_airport(1, "AAA", 0.01, 0.0),
        make_airport(2, "BBB", 1.0, 0.0),
        make_airport(3, "CCC", 27.0, 0.0),
    ]
    data_dir = write_tables(
        tmp_path,
        airports=airports,
        stations=[station("1", 0.0, 0.0), station("2", -0.5, 0.0)],
    )
    assert_same_rows(
        airport_station_coverage(spark, data_dir).collect(),
        [
            (1, "AAA", 2, 0.01 * KM_PER_DEGREE, True),
            (2, "BBB", 0, KM_PER_DEGREE, False),
            (3, "CCC", 0, 27 * KM_PER_DEGREE, False),
        ],
    )


def test_station_search_terminates_without_valid_stations(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        airports=[make_airport(1, "AAA", 0.0, 0.0)],
        stations=[station("1", None, None)],
    )
    assert airport_station_coverage(spark, data_dir, 6000.0).collect() == [
        (1, "AAA", 0, None, False)
    ]


def test_filter_audit_assigns_first_matching_outcome(spark, tmp_path):
    outcomes = {
        "kept": [
            make_flight(1, air_time=31.0),
            make_flight(2, tail_num="", time=900),
            make_flight(3, tail_num="", time=900),
        ],
        "cancelled": [
            make_flight(4, cancelled=1.0, diverted=1.0),
            make_flight(5, cancelled=None),
        ],
        "copy": [
            make_flight(1, air_time=31.0),
            make_flight(1, air_time=31.0),
            make_flight(5, cancelled=None),
        ],
        "diverted": [make_flight(6, diverted=NAN, arr_time=None)],
        "no_arr_time": [make_flight(7, arr_time=None, tail_num=None)],
        "no_tail_num": [make_flight(8, tail_num=None, air_time=1.0)],
        "short": [
            make_flight(9, air_time=30.0, tail_num="T1", time=2300),
            make_flight(10, air_time=NAN, delay=None),
        ],
        "no_dep_delay": [make_flight(11, dep_delay=NAN, arr_delay=None)],
        "no_arr_delay": [],
        "superseded": [
            make_flight(12, tail_num="", time=859),
            make_flight(13, tail_num="", time=5),
        ],
    }
    audit_df = flight_filter_audit(
        spark, write_tables(tmp_path, flights=sum(outcomes.values(), []))
    )
    assert_same_rows(
        audit_df.collect(),
        [(name, len(rows), len(rows) / 16) for name, rows in outcomes.items()],
    )


def test_delay_propagation_groups_by_previous_leg_delay(spark, tmp_path):
    def make_round_trip(
        flight_number: int,
        outbound_delay: float,
        outbound_minutes: float | None,
        return_delay: float,
    ) -> list[dict]:
        return_fields = {"origin": "BBB", "dest": "AAA", "op_unique_carrier": "YY"}
        return [
            make_flight(
                flight_number,
                time=600,
                delay=outbound_delay,
                crs_elapsed_time=outbound_minutes,
            ),
            make_flight(flight_number, time=2000, delay=return_delay, **return_fields),
        ]

    trips = [
        (15.0, 121.0, 40.0),
        (29.0, 200.0, -10.0),
        (29.0, 120.0, 14.0),
        (-5.0, None, 15.0),
        (400.0, 130.0, 90.0),
    ]
    data_dir = write_tables(
        tmp_path,
        flights=[
            leg
            for flight_number, trip in enumerate(trips)
            for leg in make_round_trip(flight_number, *trip)
        ],
        airports=[
            make_airport(1, "AAA", 40.0, -90.0),
            make_airport(2, "BBB", 30.0, -90.0),
        ],
        stations=[station("A1", 40.0, -90.0), station("B1", 30.0, -90.0)],
    )
    assert_same_rows(
        delay_propagation(spark, data_dir).collect(),
        [
            ("YY", 1, True, 2, 1, 0.5, 15.0),
            ("YY", 1, False, 1, 0, 0.0, 14.0),
            ("YY", 0, False, 1, 1, 1.0, 15.0),
            ("YY", 12, True, 1, 1, 1.0, 90.0),
        ],
    )


def test_error_cost_is_compared_with_no_delay_baseline(spark, tmp_path):
    labels_and_scores = (
        [(1, 0.9)] * 3
        + [(1, 0.1), (0, 0.9)]
        + [(0, 0.1)] * 4
        + [(None, 0.9), (1, None)]
    )
    rows = [
        make_forecast(i, "eager", *pair) for i, pair in enumerate(labels_and_scores)
    ]
    rows += [
        rows[0],
        make_forecast(1, "never", 1, 0.0),
        make_forecast(1, "unscored", None, 0.9),
    ]
    assert_same_rows(
        forecast_error_cost(spark, write_tables(tmp_path, forecasts=rows)).collect(),
        [("eager", 0.2, 0.25, 4, 3, 141, -218), ("never", None, 1.0, 1, 0, 0, 0)],
    )
