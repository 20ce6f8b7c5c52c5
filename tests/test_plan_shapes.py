"""Tests for physical plan properties that affect scalability but would go unnoticed on small datasets."""

from __future__ import annotations

import re

import pytest

from leadtime.aviation import stages as chain
from leadtime.aviation.airports import match_nearest_stations
from leadtime.aviation.flights import LEAKAGE_COLUMNS
from leadtime.aviation.stages import FlightStages
from leadtime.aviation.training import TrainingData
from leadtime.operators import skew
from leadtime.plans.catalog import JOBS
from leadtime.plans.preparation import features
from leadtime.sources.stored import load
from leadtime.sources.tables import read_table
from leadtime.plans.statements import load_statement
from tests.builders import make_edge_case_tables, make_flight, write_tables
from tests.comparison import assert_matches_sql, assert_same_rows, get_physical_plan


def nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_cleaning_pushes_down_filters_prunes_columns_and_reduces_before_shuffles(
    spark, tiny_data
):
    plan = get_physical_plan(FlightStages(spark, tiny_data).clean_flights())
    assert re.search(
        r"PushedFilters:.*EqualTo\(cancelled,0.0\).*GreaterThan\(air_time,30.0\)", plan
    )
    assert "taxi_out" not in plan
    plan_nodes = nodes(plan)
    pre_shuffle_nodes = [
        previous
        for previous, node in zip(plan_nodes, plan_nodes[1:])
        if node == "Exchange"
    ]
    assert pre_shuffle_nodes == ["HashAggregate", "WindowGroupLimit"]


def test_correlations_job_cleans_flights_with_one_shuffle(
    spark, awkward_data, monkeypatch
):
    plans = []
    original_pin = chain.pin_feature_sources
    monkeypatch.setattr(
        chain,
        "pin_feature_sources",
        lambda df: plans.append(get_physical_plan(df)) or original_pin(df),
    )
    monkeypatch.setattr(skew, "_PROBES_PER_SALT", skew.ROWS_PER_SALT)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)
    correlations_df = JOBS["feature_correlations"](spark, awkward_data)
    assert_matches_sql(
        correlations_df, load_statement("feature_correlations"), awkward_data
    )
    shuffle_keys = [
        re.sub(r"#\d+L?|, \d+$", "", keys)
        for keys in re.findall(r"hashpartitioning\((.*?)\)", plans[0])
    ]
    assert [keys for keys in shuffle_keys if "fl_date" in keys] == [
        "tail_num, fl_date, origin_airport_id",
        "tail_num, fl_date",
    ]


def test_clean_by_stop_matches_default_cleaning_with_nulls_and_skewed_keys(
    spark, tmp_path, monkeypatch
):
    skewed_flights = [
        make_flight(900 + i % 30, time=600 + i % 15, tail_num="BUSY") for i in range(60)
    ]
    null_columns = (
        "tail_num",
        "fl_date",
        "crs_dep_time",
        "origin",
        "origin_airport_id",
        "op_carrier_fl_num",
        "dep_del15",
    )
    null_flights = [
        make_flight(950 + i, tail_num="ODD") | {name: None}
        for i, name in enumerate(null_columns)
    ]
    tables = make_edge_case_tables()
    data_dir = write_tables(
        tmp_path,
        **tables
        | {
            "flights": [
                *tables["flights"],
                *skewed_flights,
                *null_flights,
                *null_flights,
            ]
        },
    )
    expected = FlightStages(spark, data_dir).linked_flights().collect()
    for name, value in (
        ("_PROBES_PER_SALT", 20),
        ("ROWS_PER_SALT", 20),
        ("ROWS_PER_TASK", 10),
    ):
        monkeypatch.setattr(skew, name, value)
    monkeypatch.setattr(skew.HotKeys.from_sizes.__func__, "__defaults__", (20,))
    linked_df = FlightStages(spark, data_dir, clean_by_stop=True).linked_flights()
    assert "Union" in nodes(get_physical_plan(linked_df))
    assert_same_rows(linked_df.collect(), expected)


def test_station_matching_uses_broadcast_hash_join(spark, tiny_data):
    matches_df = match_nearest_stations(
        read_table(spark, tiny_data, "airports"),
        read_table(spark, tiny_data, "stations"),
    )
    joins = [
        node
        for node in nodes(get_physical_plan(matches_df))
        if "Join" in node or "Product" in node
    ]
    assert joins == ["BroadcastHashJoin"]


def test_weather_report_prunes_columns_and_shuffles_summary_once(
    spark, tiny_data, many_partitions
):
    plan = get_physical_plan(JOBS["origin_delay_weather"](spark, tiny_data))
    assert "ReadSchema: struct<station:string,date:timestamp_ntz,tmp:string>" in plan
    assert (
        plan.count("hashpartitioning(station_id")
        == plan.count("hashpartitioning(origin_station_id")
        == 1
    )


def test_flight_weather_join_shuffles_wide_columns_once(
    spark, tiny_data, many_partitions, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        features, "store", lambda df, path: plans.append(get_physical_plan(df)) or df
    )
    features.flight_weather_join(spark, tiny_data)
    (plan,) = plans
    assert plan.count("flights.parquet") == 1
    assert (
        nodes(plan).count("Exchange") == plan.count("hashpartitioning(flight_key") == 2
    )


def test_flight_weather_join_adds_flight_columns_last(
    spark, awkward_data, tmp_path, monkeypatch
):
    scratch_columns = set()
    scratch_table = features.scratch_table

    def scratch_table_spy(df, label):
        scratch_columns.update(df.columns)
        return scratch_table(df, label)

    monkeypatch.setattr(features, "scratch_table", scratch_table_spy)
    features.flight_weather_join(spark, awkward_data, str(tmp_path))
    assert not scratch_columns & {
        "tail_num",
        "dest",
        "destination_station_id",
        "arr_datetime_local",
    }

    stages = FlightStages(spark, awkward_data)
    linked_df = stages.linked_flights(stages.raw_flights.drop(*LEAKAGE_COLUMNS).columns)
    assert_same_rows(
        load(spark, f"{tmp_path}/joined_flights").select(*linked_df.columns).collect(),
        linked_df.collect(),
    )


def test_encoding_codegen_stays_within_jit_method_size_limit(spark, small_data, capsys):
    training_data = TrainingData.from_raw(spark, small_data)
    encoded_df = training_data.encode(training_data.balanced)
    # Disable AQE because adaptive plans defer code generation until execution.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        encoded_df.select("flight_key", "dep_del15", "features").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        <= 8000
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("flight_log_features", 0),
        ("approx_graph_size", 1),
        ("link_graph_census", 3),
        ("best_model_selection", 4),
    ],
)
def test_job_scans_input_once_without_python_udfs(spark, tiny_data, name, shuffles):
    plan_nodes = nodes(get_physical_plan(JOBS[name](spark, tiny_data)))
    assert (plan_nodes.count("Scan"), plan_nodes.count("Exchange")) == (1, shuffles)
    assert not [node for node in plan_nodes if "Python" in node or "Pandas" in node]
