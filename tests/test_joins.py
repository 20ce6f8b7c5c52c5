from __future__ import annotations

import math
import random
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from leadtime.functions.clock import time_bucket
from leadtime.operators.joins import (
    join_dimension_roles,
    broadcast_if_small,
    lagged_bucket_join,
    filter_by_keys,
)
from leadtime.operators.skew import HotKeys
from leadtime.operators.spatial import nearest_join, radius_join
from leadtime.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows, get_physical_plan


def great_circle_km(a: tuple, b: tuple) -> float:
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def generate_edge_case_points(seed: int) -> list[tuple]:
    """Generate points clustered around the North Pole, the antimeridian and (0, 0)."""
    uniform = random.Random(seed).uniform
    near_pole = [(uniform(89.8, 90), uniform(-180, 180)) for _ in range(60)]
    near_antimeridian = [
        (uniform(50, 50.2), (uniform(179.8, 180.2) + 180) % 360 - 180)
        for _ in range(60)
    ]
    near_origin = [(uniform(-0.1, 0.1), uniform(-0.1, 0.1)) for _ in range(60)]
    return [
        (point_id, *point)
        for point_id, point in enumerate(near_pole + near_antimeridian + near_origin)
    ]


def test_spatial_joins_match_brute_force(spark):
    sites = generate_edge_case_points(1)
    sensors = generate_edge_case_points(2)
    sites_df = create_small_dataframe(spark, sites, "site int, lat double, lon double")
    sensors_df = create_small_dataframe(
        spark, sensors, "sensor int, lat double, lon double"
    )
    distances = [
        (site[0], sensor[0], great_circle_km(site[1:], sensor[1:]))
        for site in sites
        for sensor in sensors
    ]
    pairs_in_radius = [pair for pair in distances if pair[2] <= 5]
    nearest_by_site = {
        pair[0]: pair for pair in sorted(pairs_in_radius, key=lambda pair: -pair[2])
    }

    assert len(sites) / 2 < len(nearest_by_site) < len(sites)
    assert_same_rows(
        radius_join(sites_df, sensors_df, 5)
        .select("site", "sensor", "distance_km")
        .collect(),
        pairs_in_radius,
    )
    nearest_df = nearest_join(sites_df, sensors_df, "site", "sensor", 5)
    assert_same_rows(
        nearest_df.select("site", "sensor", "distance_km").collect(),
        nearest_by_site.values(),
    )


@pytest.mark.parametrize(
    ("keep_ties", "expected"), [(False, ["east"]), (True, ["east", "west"])]
)
def test_nearest_join_handles_distance_ties(spark, keep_ties, expected):
    sites_df = create_small_dataframe(
        spark, [(1, 40.0, -90.1)], "site int, lat double, lon double"
    )
    sensors = [("west", 40.0, -90.13), ("east", 40.0, -90.07)]
    sensors_df = create_small_dataframe(
        spark, sensors, "sensor string, lat double, lon double"
    )
    assert (
        sorted(
            row.sensor
            for row in nearest_join(
                sites_df, sensors_df, "site", "sensor", 5, keep_ties
            ).collect()
        )
        == expected
    )


def test_broadcasts_dimension_only_within_size_limit(spark, many_partitions):
    for limit, is_broadcast in ((10, True), (9, False)):
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(10), limit), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df), joined_df.count()) == (
            is_broadcast,
            10,
        )


def test_joins_role_playing_dimension(spark):
    trips_df = create_small_dataframe(
        spark, [("a", "b"), ("a", "c")], "start string, end string"
    )
    places_df = create_small_dataframe(
        spark, [("a", 1), ("b", 2)], "code string, size int"
    )
    joined_df = join_dimension_roles(
        trips_df, places_df, "code", {"from": "start", "to": "end"}
    )
    assert joined_df.select("start", "end", "from_size", "to_size").collect() == [
        ("a", "b", 1, 2)
    ]


def test_filter_by_keys_does_not_duplicate_rows(spark):
    assert (
        filter_by_keys(
            spark.range(5), spark.range(6).selectExpr("id % 2 AS id"), "id"
        ).count()
        == 2
    )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, many_partitions):
    skewed_df = spark.range(60_000).selectExpr("id", "if(id % 3 = 0, id, -1) AS key")
    lookup_df = spark.range(-1, 30_000).selectExpr("id AS key", "id * 2 AS value")
    hot_keys = HotKeys.estimate(skewed_df, ["key"], "id", rows_per_salt=500)
    joined_df = hot_keys.join(skewed_df, lookup_df, "id", how="left")

    assert list(hot_keys.salts.values()) == [pytest.approx(80, rel=0.1)]
    assert_same_rows(
        joined_df.collect(), skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 60_000 / 4
    )


@pytest.mark.parametrize("rows_per_salt", [10, 1_000_000])
def test_lagged_bucket_join_matches_only_exact_bucket(
    spark, many_partitions, rows_per_salt
):
    timestamps = [datetime(2020, 1, 1, 12, 10)] * 100 + [
        datetime(2020, 1, 1, 12, 30),
        None,
    ]
    events_df = create_small_dataframe(
        spark, enumerate(timestamps), "id int, time timestamp_ntz"
    ).withColumn("key", lit("a"))
    buckets = [
        ("a", datetime(2020, 1, 1, 10), 1),
        ("b", datetime(2020, 1, 1, 10, 30), 2),
    ]
    summary_df = create_small_dataframe(
        spark, buckets, "key string, bucket_start timestamp_ntz, value int"
    )
    lagged_bucket = time_bucket(col("time"), 30, 120)
    joined_df = lagged_bucket_join(
        events_df, summary_df, "key", lagged_bucket, "id", rows_per_salt=rows_per_salt
    )
    assert [row.value for row in joined_df.orderBy("id").collect()] == [1] * 100 + [
        None,
        None,
    ]
