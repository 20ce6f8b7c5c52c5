from __future__ import annotations

import pytest

from leadtime.operators.columns import (
    add_log10_features,
    lowercase_columns,
    unpack_fields,
)
from leadtime.operators.profiling import (
    correlation_matrix,
    find_duplicate_keys,
    histogram,
    profile,
    split_report,
)
from leadtime.plans.exploration.profiles import (
    sampled_flight_profile,
    stage_profile_report,
)
from leadtime.plans.statements import expand_subqueries
from leadtime.sources.tables import create_small_dataframe
from tests.builders import NAN
from tests.comparison import assert_same_rows, fetch_sql_rows, is_within_five_sigma


def test_lowercase_columns_rejects_name_collisions(spark):
    with pytest.raises(ValueError, match="collide.*year"):
        lowercase_columns(spark.range(1).selectExpr("id AS YEAR", "id AS Year"))


def test_derived_columns(spark):
    df = create_small_dataframe(
        spark, [(100, "a,,c,d"), (0, "a"), (None, None)], "size int, packed string"
    )
    assert add_log10_features(
        unpack_fields(df, {"packed": ["x", "y", "z"]})
    ).collect() == [
        (100, "a", "", "c", 2.0),
        (0, "a", None, None, None),
        (None, None, None, None, None),
    ]


def test_profile(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, "", 7), (3.0, None, None), (NAN, "x", None)],
        "`a.b` double, text string, one int",
    )
    assert_same_rows(
        profile(df).collect(),
        [
            ("a.b", 3, 3, 2.0, 1.0, 3.0, 2.0, 1.4142, 33.33),
            ("text", 3, 3, None, None, None, None, None, 33.33),
            ("one", 3, 3, 7.0, 7.0, 7.0, None, None, 66.67),
        ],
    )


def test_profile_lists_columns_for_empty_input(spark):
    assert profile(spark.range(0)).collect() == [("id", 0, 0, *[None] * 6)]
    assert profile(spark.range(5), fraction=0).collect() == [("id", 5, 0, *[None] * 6)]
    assert profile(spark.range(5).select()).collect() == []


def test_histogram_edge_cases(spark):
    df = spark.range(46).selectExpr("id", "7 AS constant", "double(NULL) AS absent")
    bins = histogram(df, df.columns, bins=15).orderBy("bin").collect()
    counts = {
        name: [row.row_count for row in bins if row.column_name == name]
        for name in df.columns
    }
    assert counts == {
        "id": [3] * 14 + [4],
        "constant": [0] * 7 + [46] + [0] * 7,
        "absent": [],
    }
    assert histogram(df, []).collect() == []


def test_correlations_use_pairwise_complete_rows(spark):
    df = spark.range(1_000, numPartitions=7).selectExpr(
        "id AS a",
        "if(id < 500, 1e9 - id, double('NaN')) AS b",
        "if(id < 500, 0.1D, id) AS c",
        "double(NULL) AS d",
    )
    correlations = {
        (a, b): (row_count, r)
        for a, b, row_count, r in correlation_matrix(df, df.columns).collect()
    }
    assert len(correlations) == 6
    assert correlations["a", "b"] == (500, pytest.approx(-1))
    assert correlations["b", "c"] == (500, None)
    assert correlations["a", "d"] == (0, None)


def test_duplicate_keys_and_split_sizes(spark):
    df = create_small_dataframe(
        spark, [(1, None), (1, None), (1, ""), (2, "x")], "key int, note string"
    )
    assert find_duplicate_keys(df, ["key"]).collect() == [(1, 3, 2)]
    assert sorted(split_report(df, "key").collect()) == [(1, 3, 0.75), (2, 1, 0.25)]


def test_sampled_profile_approximates_full_table_statistics(spark, small_data):
    profiles = {
        row.column_name: row
        for row in sampled_flight_profile(spark, small_data).collect()
    }
    stats_sql = "SELECT count(*), avg(distance), stddev(distance), min(distance), max(distance) FROM flights"
    ((row_count, mean, stddev, min_distance, max_distance),) = fetch_sql_rows(
        small_data, stats_sql
    )
    distance = profiles["distance"]

    assert len(profiles) == 109
    assert {(row.total_rows, row.sample_rows) for row in profiles.values()} == {
        (row_count, distance.sample_rows)
    }
    assert is_within_five_sigma(distance.sample_rows, row_count, 0.1)
    assert distance.mean_value == pytest.approx(
        mean, abs=6 * stddev / distance.sample_rows**0.5
    )
    assert min_distance <= distance.min_value <= distance.max_value <= max_distance
    assert profiles["origin"].mean_value is None


def test_stage_profile_reports_row_counts_for_every_stage(spark, awkward_data):
    report_df = stage_profile_report(spark, awkward_data, fraction=0.5)
    row_counts = {(row.stage, row.total_rows) for row in report_df.collect()}
    tables = {
        "raw_flights": "flights",
        "station_match": "$airport_station_match",
        "clean_flights": "$flight_clean",
        "weather_summary": "$weather_half_hour_summary",
        "model_input": "$model_input_table",
    }
    assert len(row_counts) == 12
    for stage, table in tables.items():
        assert (
            stage,
            *fetch_sql_rows(
                awkward_data, expand_subqueries(f"SELECT count(*) FROM {table}")
            )[0],
        ) in row_counts
