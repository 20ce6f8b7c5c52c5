from __future__ import annotations

import logging
import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq
import pytest

from leadtime.aviation.flights import LEAKAGE_COLUMNS, with_raw_columns
from leadtime.aviation.stages import FlightStages, RawInputs
from leadtime.aviation.training import TrainingData
from leadtime.plans.preparation.features import flight_weather_join
from leadtime.plans.preparation.flights import departure_utc_by_zone, flight_clean
from leadtime.plans.statements import expand_subqueries
from leadtime.sources.stored import load
from tests.builders import (
    make_arrow_table,
    make_edge_case_tables,
    make_flight,
    report,
    write_tables,
)
from tests.comparison import assert_same_rows, get_fitted_values, fetch_sql_rows


@pytest.fixture(scope="module")
def refresh_case(spark, awkward_data, tmp_path_factory):
    """Return the stale stage directory, inputs with updated weather, and stages from an uninterrupted run on them."""
    base_dir = tmp_path_factory.mktemp("refresh")
    FlightStages(spark, awkward_data, f"{base_dir}/old").features.count()
    tables = make_edge_case_tables() | {
        "weather": [report("2018-06-04 15:30:00", tmp="+1000,1")]
    }
    new_data_dir = write_tables(base_dir / "data", **tables)
    return (
        base_dir / "old",
        new_data_dir,
        FlightStages(spark, new_data_dir, f"{base_dir}/new"),
    )


def test_flight_clean_accepts_uppercase_columns_and_logs_row_counts(
    spark, tmp_path, caplog
):
    table = make_arrow_table(
        "flights", [make_flight(1), make_flight(1), make_flight(2, cancelled=1.0)]
    )
    pq.write_table(
        table.rename_columns([name.upper() for name in table.column_names]),
        tmp_path / "flights.parquet",
    )
    with caplog.at_level(logging.INFO, "leadtime"):
        assert flight_clean(spark, str(tmp_path)).select("flight_key").collect() == [
            ("2018-06-04-XX-1-AAA-1200",)
        ]
    assert "kept 1 of 3" in caplog.text


def test_missing_column_error_includes_column_name(spark, awkward_data, tmp_path):
    pq.write_table(
        make_arrow_table("flights", [make_flight(1)]).drop_columns(["distance"]),
        tmp_path / "flights.parquet",
    )
    inputs = replace(
        RawInputs.under(awkward_data), flights=f"{tmp_path}/flights.parquet"
    )
    with pytest.raises(
        ValueError, match="flights.parquet lacks the needed columns: distance"
    ):
        FlightStages(spark, inputs).features.count()


def test_reuses_completed_stages_and_rebuilds_partial_writes(
    spark, awkward_data, tmp_path, caplog
):
    def run_stages(inputs, refresh=False):
        caplog.clear()
        with caplog.at_level(logging.INFO, "leadtime"):
            features = FlightStages(
                spark, inputs, str(tmp_path), refresh
            ).features.collect()
        return features, [message.split()[-1] for message in sorted(caplog.messages)]

    features, actions = run_stages(awkward_data)
    assert actions == ["built"] * 4
    assert run_stages(f"{tmp_path}/absent") == (features, ["loaded"] * 4)

    (tmp_path / "features_2019" / "v00000002").mkdir()
    rebuilt, actions = run_stages(
        replace(
            RawInputs.under(f"{tmp_path}/absent"),
            flights=f"{awkward_data}/flights.parquet",
        )
    )
    assert actions == ["built", "loaded", "loaded", "loaded"]
    assert_same_rows(rebuilt, features)
    assert run_stages(awkward_data, refresh=True)[1] == ["built"] * 4


@pytest.mark.parametrize(
    "last_refreshed", ["station_match", "weather_readings", "weather_fills"]
)
def test_interrupted_refresh_resumes_without_refresh_flag(
    spark, refresh_case, tmp_path, last_refreshed
):
    old_stages_dir, new_data_dir, refreshed = refresh_case
    stages_dir = str(shutil.copytree(old_stages_dir, tmp_path / "stages"))
    getattr(FlightStages(spark, new_data_dir, stages_dir, refresh=True), last_refreshed)
    resumed = FlightStages(spark, new_data_dir, stages_dir)
    for name in ("features", "weather_readings", "station_match"):
        assert_same_rows(
            getattr(resumed, name).collect(), getattr(refreshed, name).collect()
        )
    assert resumed.weather_fills == refreshed.weather_fills
    assert {row.temperature_mean_log for row in resumed.features.collect()} == {3}


def test_holdout_year_does_not_leak_into_training(spark, awkward_data, tmp_path):
    tables = make_edge_case_tables()
    tables["flights"] += [
        make_flight(100 + n, "2019-05-05", delay=90.0, origin="TWN", distance=9e3)
        for n in range(20)
    ]
    tables["weather"] += [report("2019-05-05 15:40:00", tmp="+0900,1")]
    before = TrainingData.from_raw(spark, awkward_data)
    after = TrainingData.from_raw(spark, write_tables(tmp_path, **tables))

    assert after.test.count() == before.test.count() + 20
    assert after.weather_fills == pytest.approx(before.weather_fills)
    assert get_fitted_values(after.encoder) == get_fitted_values(before.encoder)
    assert_same_rows(after.balanced.collect(), before.balanced.collect())


def test_materialized_join_drops_only_leakage_columns(spark, tiny_data, tmp_path):
    flight_weather_join(spark, tiny_data, str(tmp_path))
    stored_columns = set(load(spark, f"{tmp_path}/joined_flights").columns)
    raw_columns = set(spark.read.parquet(f"{tiny_data}/flights.parquet").columns)
    assert raw_columns - stored_columns == set(LEAKAGE_COLUMNS)
    assert len(LEAKAGE_COLUMNS) == 54
    assert "previous_flight_dep_delay_new" in stored_columns


def test_rejoined_raw_columns_match_passthrough_columns(spark, awkward_data):
    stages = FlightStages(spark, awkward_data)
    passthrough_df = stages.linked_flights(stages.raw_flights.columns)
    rejoined_df = with_raw_columns(stages.linked_flights(), stages.raw_flights)
    assert sorted(rejoined_df.columns) == sorted(passthrough_df.columns)
    assert_same_rows(
        rejoined_df.select(*passthrough_df.columns).collect(), passthrough_df.collect()
    )


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_departure_utc_conversion_matches_zoneinfo(spark, request, data):
    data_dir = request.getfixturevalue(data)
    departures_sql = """
        SELECT flight_key, crs_dep_datetime_local, utc_offset, timezone
        FROM $distinct_flights LEFT JOIN $listed_airports ON origin = iata
        QUALIFY row_number() OVER (PARTITION BY flight_key ORDER BY of_id) = 1
    """

    def make_expected_row(
        key: str, local: datetime, offset: float | None, zone: str | None
    ) -> tuple:
        by_offset = None if offset is None else local - timedelta(hours=offset)
        by_zone = None if zone is None else local - ZoneInfo(zone).utcoffset(local)
        return (
            key,
            by_offset,
            by_zone,
            by_offset and by_zone and (by_offset - by_zone) // timedelta(minutes=1),
        )

    actual = departure_utc_by_zone(spark, data_dir).collect()
    assert_same_rows(
        actual,
        [
            make_expected_row(*row)
            for row in fetch_sql_rows(data_dir, expand_subqueries(departures_sql))
        ],
    )
