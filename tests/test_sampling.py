from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col

from leadtime.operators import sampling
from leadtime.plans.exploration.profiles import flight_sample
from leadtime.plans.modelling.splits import approx_fold_boundaries, chronological_split
from leadtime.plans.statements import expand_subqueries
from tests.comparison import fetch_sql_rows, is_within_five_sigma


def ids(df):
    return {row.id for row in df.collect()}


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(20_000)
    repartitioned_df = spark.range(20_000).repartition(5)
    sample_ids, other_seed_ids = (
        ids(sampling.sample_fraction(df, 0.1, "id", seed)) for seed in (1, 2)
    )
    assert is_within_five_sigma(len(sample_ids), 20_000, 0.1)
    assert is_within_five_sigma(len(sample_ids & other_seed_ids), 20_000, 0.01)
    assert ids(sampling.sample_fraction(repartitioned_df, 0.1, "id", 1)) == sample_ids

    fixed_size_ids = ids(sampling.sample_n(df, 100, "id"))
    assert len(fixed_size_ids) == 100
    assert is_within_five_sigma(
        sum(row_id < 10_000 for row_id in fixed_size_ids), 100, 0.5
    )
    assert ids(sampling.sample_n(repartitioned_df, 100, "id")) == fixed_size_ids


@pytest.mark.parametrize(
    ("positives", "kept_share"),
    [(2_000, 2_000 / (0.9 * 8_000)), (6_000, 1), (10_000, 1), (0, 0)],
)
def test_undersampling_drops_only_negatives(spark, positives, kept_share):
    df = spark.range(10_000).withColumn("label", (col("id") < positives).cast("double"))
    label_counts = Counter(
        row.label for row in sampling.undersample(df, "label", "id").collect()
    )
    assert label_counts[1] == positives
    assert is_within_five_sigma(label_counts[0], 10_000 - positives, kept_share)


def test_random_split_sizes_match_weights(spark):
    split_counts = dict(
        spark.range(10_000)
        .groupBy(sampling.random_split({"a": 5, "b": 3, "c": 2}, "id"))
        .count()
        .collect()
    )
    assert sum(split_counts.values()) == 10_000
    assert all(
        is_within_five_sigma(split_counts[name], 10_000, fraction)
        for name, fraction in zip("abc", (0.5, 0.3, 0.2))
    )


def test_boundary_rows_are_assigned_to_next_fold(spark, many_partitions):
    folds = dict(sampling.assign_blocked_folds(spark.range(101), "id").collect())
    assert [folds[row_id] for row_id in (0, 6, 7, 10, 47, 57, 87, 97, 100)] == [
        0,
        0,
        1,
        2,
        9,
        11,
        17,
        19,
        19,
    ]


def test_equal_times_share_a_fold(spark):
    df = spark.range(101).selectExpr("greatest(id, 49) AS time")
    assert dict(
        sampling.assign_blocked_folds(df, "time").filter("time <= 50").collect()
    ) == {49: 0, 50: 10}
    assert sampling.assign_blocked_folds(spark.range(1), "id").collect() == [(0, 0)]


def test_fold_boundaries_with_custom_block_counts():
    assert sampling.fold_cut_percents(blocks=2, train_percent=80) == [40, 50, 90]
    with pytest.raises(ValueError, match="whole percentages"):
        sampling.fold_cut_percents(blocks=3)


def test_flight_sample(spark, small_data):
    flights = set(
        fetch_sql_rows(
            small_data,
            expand_subqueries(
                "SELECT flight_key, year, origin, dest FROM $distinct_flights"
            ),
        )
    )
    sample = [tuple(row[:4]) for row in flight_sample(spark, small_data).collect()]
    assert len(set(sample)) == len(sample)
    assert set(sample) <= flights
    assert is_within_five_sigma(len(sample), len(flights), 0.1)


def test_chronological_split(spark, small_data):
    expected_sql = """
        SELECT flight_key, percent_rank() OVER (ORDER BY dep_datetime_utc) <= 0.7 FROM $timed_flights WHERE year < 2019
    """
    flights = chronological_split(spark, small_data).collect()
    assert sorted((row.flight_key, row.is_train) for row in flights) == sorted(
        fetch_sql_rows(small_data, expand_subqueries(expected_sql))
    )
    split_counts = Counter(row.split for row in flights if not row.is_train)
    assert split_counts.keys() == {"validation", "test"}
    assert is_within_five_sigma(split_counts["validation"], split_counts.total(), 0.5)


def test_approximate_fold_boundaries(spark, small_data):
    times = sorted(
        time
        for (time,) in fetch_sql_rows(
            small_data,
            expand_subqueries("SELECT crs_dep_datetime_utc FROM $folded_flights"),
        )
    )
    boundaries = approx_fold_boundaries(spark, small_data).collect()
    assert [boundary[:2] for boundary in boundaries] == list(
        enumerate(sampling.fold_cut_percents(), start=1)
    )
    for boundary in boundaries:
        assert boundary.total_rows == len(times)
        assert bisect_left(times, boundary.starts_at) <= (
            boundary.cut_percent / 100 + 0.001
        ) * len(times)
        assert bisect_right(times, boundary.starts_at) >= (
            boundary.cut_percent / 100 - 0.001
        ) * len(times)
