from __future__ import annotations

from datetime import datetime

import pytest

from leadtime.operators import buckets, skew
from tests.comparison import get_physical_plan, get_shuffle_partition_counts

NOON = datetime(2018, 6, 4, 12)


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 2_000, raising=False)


def make_bucket_totals(spark, num_rows: int, station_expr: str):
    columns = (
        f"{station_expr} AS station",
        f"TIMESTAMP_NTZ '{NOON}' AS time",
        "double(id) AS wind",
    )
    return buckets.bucket_totals(
        spark.range(0, num_rows, 1, 2).selectExpr(*columns),
        ["station"],
        "time",
        ["wind"],
        30,
    )


def test_bucket_totals_scales_shuffle_partitions_with_input_size(spark):
    totals_df = make_bucket_totals(spark, 40_000, "id div 2")
    (small_input_partitions,), (large_input_partitions,) = get_shuffle_partition_counts(
        totals_df
    ), get_shuffle_partition_counts(make_bucket_totals(spark, 400_000, "id div 2"))
    assert 12 < small_input_partitions < 30 and 170 < large_input_partitions < 230
    assert sorted(totals_df.collect()) == [
        (n, NOON, 2, 4 * n + 1, 2, 2 * n, 2 * n + 1) for n in range(20_000)
    ]


def test_skewed_bucket_uses_map_side_aggregation(spark):
    totals_df = make_bucket_totals(spark, 100_000, "if(id < 100, id, NULL)")
    assert "Union" in get_physical_plan(totals_df)
    assert {row.station: row.readings for row in totals_df.collect()} == {
        None: 99_900
    } | dict.fromkeys(range(100), 1)


def test_combine_totals_scales_shuffle_partitions_with_input_size(spark):
    wind_columns = (
        f"double(id) AS wind_{aggregate}" for aggregate in ("sum", "min", "max")
    )
    columns = (
        "id div 2 AS station",
        f"TIMESTAMP_NTZ '{NOON}' AS bucket_start",
        "1L AS readings",
        "1L AS wind_count",
    )
    totals_df = buckets.combine_totals(
        spark.range(0, 40_000, 1, 2).selectExpr(*columns, *wind_columns),
        ["station"],
        ["wind"],
    )
    (num_partitions,) = get_shuffle_partition_counts(totals_df)
    assert 12 < num_partitions < 30
    assert sorted(totals_df.collect()) == [
        (n, NOON, 2, 4 * n + 1, 2, 2 * n, 2 * n + 1) for n in range(20_000)
    ]
