from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lead, percent_rank, rank

from leadtime.operators.cumulative import (
    approximate_percentiles,
    percentile_bucket,
    global_percent_rank,
    add_running_totals,
)
from leadtime.operators.ordering import (
    flag_first_per_group,
    keep_first_per_group,
    add_lag_columns,
    top_k,
)
from leadtime.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture
def legs(spark):
    rows = [("a", 1, 900), ("a", 2, 1500), ("a", 3, 1500), ("b", 4, 100)]
    return create_small_dataframe(spark, rows, "key string, id int, time int")


def ids(df):
    return sorted(row.id for row in df.collect())


def test_keep_and_flag_first_per_group(legs):
    assert ids(keep_first_per_group(legs, ["key"], [desc("time")], keep_ties=True)) == [
        2,
        3,
        4,
    ]
    assert ids(keep_first_per_group(legs, ["key"], [desc("time"), "id"])) == [2, 4]
    flagged_df = flag_first_per_group(
        legs, ["key"], "id", [desc("time"), "id"], "is_last"
    ).orderBy("id")
    assert [row.is_last for row in flagged_df.collect()] == [False, True, False, True]


def test_add_lag_columns(legs):
    lagged_df = add_lag_columns(legs, ["key"], ["id"], {"time_before": "time"}).orderBy(
        "id"
    )
    assert [row.time_before for row in lagged_df.collect()] == [None, 900, 1500, None]


def test_top_k(legs):
    assert top_k(legs, [desc("time"), "id"], 3).select("position", "id").collect() == [
        (1, 2),
        (2, 3),
        (3, 1),
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_functions(spark, many_partitions, keys):
    df = spark.range(3_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 3 = 1 THEN 'hot' ELSE string(id % 50) END AS key",
        "hash(id) AS place",
        "id % 7 AS amount",
        "if(id % 2 = 0, id, NULL) AS note",
    )
    window = Window.partitionBy(*keys)
    expected_df = df.select(
        "*",
        F.sum("amount").over(window.orderBy("place")),
        lead("note").over(window.orderBy("place")),
        F.sum("amount").over(window),
    )
    assert_same_rows(
        add_running_totals(df, keys, ["place"], ["amount"], lead="note").collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("size", [0, 1, 3_000])
def test_global_ranks_match_unpartitioned_window(spark, many_partitions, size):
    df = spark.range(size).selectExpr(
        "id", "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS time"
    )
    global_window = Window.orderBy("time")
    expected_df = df.select(
        "id", rank().over(global_window), percent_rank().over(global_window)
    )
    ranked_df = global_percent_rank(
        df, "time", "id", "rank", "share", rows_per_salt=100
    )
    assert_same_rows(
        ranked_df.select("id", "rank", "share").collect(), expected_df.collect()
    )


def test_percentile_bucket_inclusive_and_exclusive_boundaries(spark):
    df = spark.range(11)
    inclusive_bucket, exclusive_bucket = (
        percentile_bucket(df, "id", [70], inclusive) for inclusive in (True, False)
    )
    assert ids(df.filter(inclusive_bucket == 1)) == [7, 8, 9, 10]
    assert ids(df.filter(exclusive_bucket == 1)) == [8, 9, 10]
    with pytest.raises(ValueError, match="between 0 and 100"):
        percentile_bucket(df, "id", [0])


def test_approximate_percentiles_are_within_tolerance(spark):
    percentiles = approximate_percentiles(spark.range(500_000), "id", [7, 50]).collect()
    assert [tuple(row) for row in percentiles] == [
        (1, 7, 500_000, pytest.approx(35_000, abs=100)),
        (2, 50, 500_000, pytest.approx(250_000, abs=100)),
    ]
    assert approximate_percentiles(spark.range(0), "id", [7]).collect() == []
