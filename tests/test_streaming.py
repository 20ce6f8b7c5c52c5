from __future__ import annotations

import os
import re
import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from leadtime.aviation import flights as flight_steps
from leadtime.aviation.stages import FlightStages
from leadtime.aviation.training import TrainingData
from leadtime.ml.classifiers import decision_tree
from leadtime.operators import skew
from leadtime.plans.statements import expand_subqueries, load_statement
from leadtime.sources.periods import PeriodPartitionedTable
from leadtime.sources.tables import estimate_row_count
from leadtime.streaming import jobs
from leadtime.streaming.flights import (
    CleanFlightTable,
    FlightWeatherTable,
    PreviousLegTable,
)
from leadtime.streaming.forecasts import ForecastQualityTable
from leadtime.streaming.weather import WeatherSummaryTable
from tests.builders import (
    make_arrow_table,
    make_edge_case_tables,
    make_flight,
    make_forecast,
    make_dataframe,
    report,
)
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan

ONE_FILE_PER_BATCH = jobs.TriggerConfig(files_per_batch=1)


@pytest.fixture(scope="module")
def airports(spark, awkward_data):
    return FlightStages(spark, awkward_data).airports


def write_landing_files(root: Path, table_name: str, *batches: list[dict]) -> str:
    """Add one Parquet file per batch to the table's landing directory and return the directory path."""
    landing_dir = root / table_name
    landing_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            make_arrow_table(table_name, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
    return str(landing_dir)


def crash_after_first_write(start_stream):
    """Run a stream that fails after partially writing its first micro-batch, before Spark commits the batch."""
    original_write = PeriodPartitionedTable.write_periods

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        raise OSError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(PeriodPartitionedTable, "write_periods", write_then_fail)
        start_stream().awaitTermination()


def test_failed_weather_stream_resumes_without_double_counting(
    spark, awkward_data, tmp_path
):
    reports = make_edge_case_tables()["weather"]
    landing_dir = write_landing_files(tmp_path, "weather", reports[2::3], reports[1::3])
    table = WeatherSummaryTable(spark, f"{tmp_path}/summary")
    crash_after_first_write(
        lambda: jobs.start_weather_stream(spark, landing_dir, table, ONE_FILE_PER_BATCH)
    )
    write_landing_files(tmp_path, "weather", reports[::3])
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(f"{landing_dir}/2.parquet", (old_mtime, old_mtime))
    jobs.start_weather_stream(
        spark, landing_dir, table, ONE_FILE_PER_BATCH
    ).awaitTermination()
    assert_matches_sql(table.read(), load_statement("station_half_hours"), awkward_data)


def test_backfill_id_does_not_collide_with_stream_batch_id(spark, tmp_path):
    table = WeatherSummaryTable(spark, f"{tmp_path}/summary")
    table.merge(
        make_dataframe(spark, "weather", [report("2018-06-04 10:00", tmp="10,1")]),
        "batch-0",
    )
    backfill_files = table.read().inputFiles()
    landing_dir = write_landing_files(
        tmp_path, "weather", [report("2018-06-04 10:10", tmp="30,1")]
    )
    jobs.start_weather_stream(spark, landing_dir, table).awaitTermination()
    assert table.read().select("readings", "temperature_mean").collect() == [(2, 20)]
    assert set(backfill_files) < set(table.read().inputFiles())


def test_stream_restart_without_checkpoint_is_rejected(spark, tmp_path):
    landing_dir = write_landing_files(tmp_path, "weather", [report("2018-06-04 10:10")])
    jobs.start_weather_stream(
        spark, landing_dir, WeatherSummaryTable(spark, f"{tmp_path}/summary")
    ).awaitTermination()
    shutil.copytree(
        tmp_path / "summary",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("progress"),
    )
    restored_table = WeatherSummaryTable(spark, f"{tmp_path}/restored")
    with pytest.raises(StreamingQueryException, match="fed by another stream"):
        jobs.start_weather_stream(spark, landing_dir, restored_table).awaitTermination()
    assert restored_table.read().select("readings").collect() == [(1,)]


def test_appended_aggregates_are_repartitioned_without_triggering_a_job(
    spark, tmp_path, monkeypatch
):
    table = WeatherSummaryTable(spark, f"{tmp_path}/two words")
    reports = [
        report(f"2018-06-04 {hour:02}:10", station, tmp="10,1")
        for hour in range(10)
        for station in ("A1", None)
    ]
    for batch_id, batch in enumerate(
        [reports, [], [row | {"tmp": None} for row in reports]]
    ):
        table.merge(make_dataframe(spark, "weather", batch), str(batch_id))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 4)
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()
    summary_df = table.read()
    assert get_job_count() == initial_job_count
    assert re.search(
        r"hashpartitioning\(station_id#\d+, bucket_start#\d+, 10\)",
        get_physical_plan(summary_df),
    )
    assert summary_df.select("readings", "temperature_mean").collect() == [(2, 10)] * 20


def test_row_count_is_estimated_from_sampled_parquet_footers(spark, tmp_path):
    spark.range(60, numPartitions=6).write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    assert estimate_row_count(df) == estimate_row_count(df, max_footers=4) == 60
    assert estimate_row_count(spark.range(0)) == 0


def test_incremental_flight_cleaning_matches_batch(spark, awkward_data, tmp_path):
    flights = make_edge_case_tables()["flights"]
    morning_flights = [row for row in flights if row["crs_dep_time"] <= 1200]
    table = CleanFlightTable(spark, str(tmp_path))
    for batch_id, batch in enumerate(
        [morning_flights, flights[::2], flights[1::2], morning_flights, []]
    ):
        table.merge(make_dataframe(spark, "flights", batch), str(batch_id))
    assert_matches_sql(table.read(), load_statement("flight_clean"), awkward_data)


def test_streaming_previous_legs_match_batch(spark, awkward_data, airports, tmp_path):
    flights = make_edge_case_tables()["flights"]
    table = PreviousLegTable(spark, f"{tmp_path}/legs", airports)
    landing_dir = write_landing_files(
        tmp_path, "flights", *(flights[start::3] for start in range(3))
    )
    jobs.start_flight_stream(
        spark, landing_dir, table, ONE_FILE_PER_BATCH
    ).awaitTermination()
    legs_df = table.read()
    assert_matches_sql(
        legs_df,
        expand_subqueries(f"SELECT {', '.join(legs_df.columns)} FROM $linked_flights"),
        awkward_data,
    )


def test_merge_links_late_arriving_legs_and_removes_superseded_legs(
    spark, airports, tmp_path
):
    table = PreviousLegTable(spark, str(tmp_path), airports)

    def merge_and_get_predecessors(delivery_id, *legs):
        table.merge(
            make_dataframe(spark, "flights", [leg | {"tail_num": "T"} for leg in legs]),
            delivery_id,
        )
        flight_numbers_df = table.read().selectExpr(
            "split(flight_key, '-')[4]", "split(previous_flight_key, '-')[4]"
        )
        return dict(flight_numbers_df.collect())

    first = make_flight(1, time=600)
    second = make_flight(2, time=1300, origin="TWN")
    third = make_flight(3, time=2200, origin="BBB")
    unmatched_dest_leg = make_flight(4, time=1400, origin="TWN", dest="ZZZ")
    assert merge_and_get_predecessors("a", third, first) == {"1": None, "3": "1"}
    assert merge_and_get_predecessors("b", second) == {"1": None, "2": "1", "3": "2"}
    assert merge_and_get_predecessors("c", unmatched_dest_leg) == {"1": None, "3": "1"}
    assert merge_and_get_predecessors("d", second) == {"1": None, "3": "1"}


def test_merge_cleans_and_links_legs_with_single_shuffle(
    spark, airports, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        PeriodPartitionedTable,
        "write_periods",
        lambda table, df, _: plans.append(get_physical_plan(df)),
    )
    monkeypatch.setattr(skew, "_PROBES_PER_SALT", skew.ROWS_PER_SALT)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(flight_steps, "LEGS_PER_TASK", 2, raising=False)
    legs_df = make_dataframe(spark, "flights", [make_flight(i) for i in range(40)])
    PreviousLegTable(spark, str(tmp_path), airports).merge(legs_df, "first")
    (shuffle,) = re.findall(r"hashpartitioning\(.*?\)", plans[0])
    assert re.fullmatch(r"hashpartitioning\(tail_num#\d+, fl_date#\d+, 20\)", shuffle)


def test_single_shuffle_linking_preserves_results_with_nulls_and_skew(
    spark, airports, tmp_path, monkeypatch
):
    skewed_legs = [
        make_flight(900 + i % 30, time=600 + i % 15, tail_num="BUSY") for i in range(60)
    ]
    null_columns = (
        "fl_date",
        "crs_dep_time",
        "origin",
        "origin_airport_id",
        "dest",
        "op_carrier_fl_num",
        "dep_delay_new",
    )
    legs_with_nulls = [
        make_flight(950 + i, tail_num="ODD") | {column: None}
        for i, column in enumerate(null_columns)
    ]
    superseded_legs = [
        make_flight(970, time=600, delay=float("inf"), tail_num="LATE"),
        make_flight(971, tail_num="LATE"),
    ]
    flights = [
        *make_edge_case_tables()["flights"],
        *skewed_legs,
        *legs_with_nulls,
        *legs_with_nulls,
        *superseded_legs,
    ]

    def merge_and_collect_legs(table_name, *batches):
        table = PreviousLegTable(spark, f"{tmp_path}/{table_name}", airports)
        for batch_id, batch in enumerate(batches):
            table.merge(make_dataframe(spark, "flights", batch), str(batch_id))
        return table.legs.read().collect()

    expected = merge_and_collect_legs("separate", flights)
    monkeypatch.setattr(skew, "_PROBES_PER_SALT", 20)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(skew.HotKeys.from_sizes.__func__, "__defaults__", (20,))
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    assert_same_rows(
        merge_and_collect_legs("shared", [], flights[::2] + superseded_legs, flights),
        expected,
    )


def test_flights_join_weather_regardless_of_ingestion_order(spark, airports, tmp_path):
    table = FlightWeatherTable(spark, f"{tmp_path}/joined", airports)

    def start_stream():
        return jobs.start_flight_weather_stream(
            spark, f"{tmp_path}/flights", f"{tmp_path}/weather", table
        )

    def collect_joined_weather():
        return sorted(
            table.read()
            .select("bucket_start", "readings", "temperature_mean")
            .collect()
        )

    monday = datetime(2018, 6, 4, 15, 30)
    tuesday = datetime(2018, 6, 5, 23, 30)
    write_landing_files(
        tmp_path,
        "flights",
        [make_flight(1, cancelled=1.0), make_flight(2, origin="ZZZ")],
    )
    early_reports = [
        report("2018-06-05 23:59"),
        report("2018-06-06 00:00"),
        report("2018-06-04 15:45", "B1"),
    ]
    write_landing_files(tmp_path, "weather", early_reports)
    start_stream().awaitTermination()
    assert collect_joined_weather() == [(monday, 0, None)]

    write_landing_files(tmp_path, "flights", [make_flight(3, "2018-06-05", 2010)] * 2)
    write_landing_files(
        tmp_path,
        "weather",
        [
            report("2018-06-04 15:30", tmp=raw_temp)
            for raw_temp in ("10,1", "10,1", "40,1", "9999,1")
        ],
    )
    crash_after_first_write(start_stream)
    start_stream().awaitTermination()
    assert collect_joined_weather() == [(monday, 4, 20), (tuesday, 1, 106)]


def test_forecast_stream_drops_late_arriving_duplicates(spark, tmp_path):
    table = ForecastQualityTable(spark, f"{tmp_path}/quality")
    true_positive = make_forecast(1, "m", 1, 0.9, "2019-03-04")
    sunday_false_negative = make_forecast(2, "m", 1, 0.1, "2019-03-03")
    landing_dir = write_landing_files(
        tmp_path,
        "forecasts",
        [true_positive, sunday_false_negative, make_forecast(3, "unscored", None, 0.9)],
    )
    crash_after_first_write(
        lambda: jobs.start_forecast_stream(spark, landing_dir, table)
    )
    write_landing_files(
        tmp_path,
        "forecasts",
        [true_positive, make_forecast(4, "m", 0, 0.9, "2019-03-10")],
    )
    jobs.start_forecast_stream(spark, landing_dir, table).awaitTermination()
    expected = [
        ("m", date(2019, 2, 25), 0, 0, 0, 1, 0.0),
        ("m", date(2019, 3, 4), 1, 1, 0, 0, 5 / 9),
    ]
    assert_same_rows(table.read().collect(), expected)


def test_streaming_predictions_match_batch(spark, awkward_data, tmp_path):
    data = TrainingData.from_raw(spark, awkward_data)
    model = data.fit("decision_tree", decision_tree())
    model.save(spark, f"{tmp_path}/model")
    for incoming_df in (data.test, data.train):
        incoming_df.repartition(2).write.mode("append").parquet(f"{tmp_path}/landing")
        query = jobs.score_flights(
            spark,
            f"{tmp_path}/landing",
            f"{tmp_path}/model",
            f"{tmp_path}/scored",
            ONE_FILE_PER_BATCH,
        )
        query.awaitTermination()
    streamed_df = jobs.read_predictions(spark, f"{tmp_path}/scored")
    assert_same_rows(
        streamed_df.collect(),
        model.predict(data.rows).select(*streamed_df.columns).collect(),
    )
