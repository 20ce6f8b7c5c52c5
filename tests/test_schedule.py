"""Tests for scheduled flight forecasts, which must use only data available two hours before departure."""

from __future__ import annotations

from datetime import datetime

import pytest

from leadtime import cli
from leadtime.aviation.model import DelayModel
from leadtime.aviation.schedule import SCHEDULE_COLUMNS, forecast_schedule
from leadtime.aviation.stages import FlightStages
from leadtime.operators.evaluation import area_under_roc
from leadtime.plans.modelling.end_to_end import scheduled_flight_forecast
from leadtime.plans.statements import load_statement
from leadtime.sources.stored import RevisionStore, load
from tests.builders import NAN, make_airport, make_flight, report, station, write_tables
from tests.comparison import assert_matches_sql

DAY = "2019-06-04"
NOON_FLIGHT_FILTER = f"flight_key = '{DAY}-XX-3-AAA-1200'"
PREDICTION_COLUMNS = ("probability", "prediction")


@pytest.fixture(scope="module")
def first_run(spark, small_data, tmp_path_factory) -> str:
    """Run the forecast job, training a new model, and return its output directory."""
    output_dir = str(tmp_path_factory.mktemp("forecast"))
    scheduled_flight_forecast(spark, small_data, output_dir)
    return output_dir


def write_single_day_tables(
    data_dir, later_delay: float | None, later_reports=()
) -> str:
    """Write one aircraft's day at UTC-6. Only its first leg departs before 10:00, the noon leg's forecast time."""
    cancelled = float(later_delay is None)
    return write_tables(
        data_dir,
        flights=[
            *[make_flight(1, DAY, 820, 100.0, tail_num="T")] * 2,
            make_flight(
                2, DAY, 1000, later_delay, tail_num="T", origin="BBB", dest="AAA"
            ),
            make_flight(3, DAY, 1200, later_delay, tail_num="T", cancelled=cancelled),
            make_flight(4, DAY, 600, tail_num=None),
            make_flight(5, DAY, 2000, NAN, tail_num=None, dep_del15=NAN),
            make_flight(6, DAY, dest="ZZZ"),
            make_flight(7, "2018-06-04"),
        ],
        airports=[
            make_airport(1, "AAA", 40.0, -90.0),
            make_airport(2, "BBB", 30.0, -90.0),
        ],
        stations=[station("A1", 40.0, -90.0), station("B1", 30.0, -90.0)],
        weather=[
            report(f"{DAY} 15:59", tmp="+0010,1", wnd="210,5,N,1000,5"),
            *later_reports,
        ],
    )


def test_forecasts_cover_all_scheduled_flights_and_meet_minimum_auc(
    spark, small_data, first_run
):
    forecasts_df = load(spark, f"{first_run}/forecasts")
    assert_matches_sql(
        forecasts_df.drop(*PREDICTION_COLUMNS),
        load_statement("scheduled_flight_facts"),
        small_data,
    )
    valid_df = forecasts_df.filter(
        "probability BETWEEN 0 AND 1 AND prediction = double(probability > 0.5)"
    )
    assert valid_df.count() == forecasts_df.count()
    assert (
        area_under_roc(forecasts_df, "dep_del15", "probability", by=[]).first().roc_auc
        >= 0.65
    )


def test_edge_case_flights_match_reference_sql(spark, awkward_data, many_partitions):
    forecasts_df = scheduled_flight_forecast(spark, awkward_data)
    assert_matches_sql(
        forecasts_df.drop(*PREDICTION_COLUMNS),
        load_statement("scheduled_flight_facts"),
        awkward_data,
    )


def test_forecasts_do_not_leak_future_data(spark, first_run, tmp_path):
    future_weather = [report(f"{DAY} 16:00:01", tmp="+0400,1", wnd="210,5,N,0900,5")]
    noon_forecasts = []
    for data_dir in (
        write_single_day_tables(tmp_path / "cancelled", None),
        write_single_day_tables(tmp_path / "flown", 1.0, future_weather),
    ):
        cli.main(
            [
                "forecast",
                "--data",
                data_dir,
                "--model",
                f"{first_run}/model",
                "--output",
                f"{tmp_path}/run",
            ]
        )
        forecasts_df = load(spark, f"{tmp_path}/run/forecasts")
        assert (
            forecasts_df.filter("probability IS NOT NULL").count()
            == forecasts_df.count()
            == 5
        )
        noon_forecasts.append(forecasts_df.filter(NOON_FLIGHT_FILTER).first())

    cancelled, flown = noon_forecasts
    assert (
        cancelled[1:6]
        == flown[1:6]
        == (datetime(2019, 6, 4, 16), f"{DAY}-XX-1-AAA-820", 2.0, 3.0, 1.0)
    )
    assert (cancelled.dep_del15, flown.dep_del15, cancelled.probability) == (
        None,
        0,
        flown.probability,
    )
    assert not RevisionStore(spark, f"{tmp_path}/run/model").started()


def test_forecast_accepts_schedule_only_columns_and_empty_input(
    spark, first_run, tmp_path
):
    stages = FlightStages(spark, write_single_day_tables(tmp_path, None))
    model = DelayModel.load(spark, f"{first_run}/model")
    schedule_df = stages.raw_flights.select(*SCHEDULE_COLUMNS)
    forecasts_df = forecast_schedule(
        model, schedule_df, stages.airports, stages.weather_readings
    )
    assert (
        forecasts_df.filter(
            "previous_flight_key IS NULL AND probability IS NOT NULL"
        ).count()
        == 6
    )
    assert forecast_schedule(
        model,
        schedule_df.filter("year = 1999"),
        stages.airports,
        stages.weather_readings,
    ).isEmpty()
