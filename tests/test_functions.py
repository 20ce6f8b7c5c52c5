from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit

from leadtime.functions import clock, geo, missing, scores, significance, text
from leadtime.functions.draws import uniform_draw
from leadtime.sources.tables import create_small_dataframe
from tests.builders import NAN


def values(spark, *expressions):
    return list(spark.range(1).select(*expressions).first())


def timestamp_literal(timestamp: str):
    return lit(timestamp).cast("timestamp_ntz")


def double_literals(*constants):
    return [lit(constant).cast("double") for constant in constants]


def test_haversine(spark):
    routes = [
        (0, 0, 1, 0),
        (0, 0, 0, 180),
        (0, 179.5, 0, -179.5),
        (-33.3, 20, 33.3, -160),
    ]
    distances = values(
        spark, *(geo.haversine_km(*double_literals(*route)) for route in routes)
    )
    assert distances == pytest.approx(
        [111.194927, 20015.086796, 111.194927, 20015.086796]
    )
    assert values(spark, geo.haversine_km(*double_literals(None, 0, 1, 0))) == [None]


def test_converts_hhmm_to_timestamp(spark):
    timestamps = [
        clock.hhmm_timestamp(lit("2019-12-31"), lit(hhmm).cast("int"))
        for hhmm in (5, 1359, 2400, None)
    ]
    expected = [
        datetime(2019, 12, 31, 0, 5),
        datetime(2019, 12, 31, 13, 59),
        datetime(2020, 1, 1),
        None,
    ]
    assert values(spark, *timestamps) == expected


def test_fixed_offsets_support_half_hours_and_ignore_session_timezone(spark):
    new_york_dst_gap = timestamp_literal("2018-03-11 02:30")
    utc = clock.local_to_utc(new_york_dst_gap, lit(5.5))
    assert values(spark, utc, clock.utc_to_local(utc, lit(5.5))) == [
        datetime(2018, 3, 10, 21),
        datetime(2018, 3, 11, 2, 30),
    ]
    assert values(
        spark,
        clock.minutes_between(
            timestamp_literal("2018-03-11 04:00"), timestamp_literal("2018-03-11 01:00")
        ),
    ) == [-180]


def test_dst_gap_and_overlap_use_pre_transition_offset(spark):
    gap_time = timestamp_literal("2018-03-11 02:30")
    overlap_time = timestamp_literal("2018-11-04 01:30")
    utc_times = [
        clock.zone_to_utc(local_time, lit("America/Chicago"))
        for local_time in (gap_time, overlap_time)
    ]
    assert values(spark, *utc_times) == [
        datetime(2018, 3, 11, 8, 30),
        datetime(2018, 11, 4, 6, 30),
    ]


def test_accepts_only_standard_timezone_names(spark):
    names = [
        "Etc/GMT+1",
        "america/chicago",
        " America/Chicago",
        "+05:00",
        "PST",
        "Factory",
        "\\N",
        "",
    ]
    assert (
        values(spark, *(clock.standard_zone(lit(name)) for name in names))
        == ["Etc/GMT+1"] + [None] * 7
    )


def test_time_buckets_are_start_inclusive_and_end_exclusive(spark):
    timestamps = [
        "2018-03-11 02:29:59.999999",
        "2018-03-11 02:30",
        "1969-12-31 23:59:59.5",
    ]
    buckets = values(
        spark,
        *(
            clock.time_bucket(timestamp_literal(timestamp), 30)
            for timestamp in timestamps
        ),
    )
    assert buckets == [
        datetime(2018, 3, 11, 2),
        datetime(2018, 3, 11, 2, 30),
        datetime(1969, 12, 31, 23, 30),
    ]
    assert values(
        spark, clock.time_bucket(timestamp_literal("2018-01-01 00:10"), 30, 120)
    ) == [datetime(2017, 12, 31, 22)]


def test_calendar_features(spark):
    timestamp = timestamp_literal("2016-12-31 23:59")
    assert values(spark, *clock.calendar_features(timestamp, "").values()) == [
        366,
        1439,
    ]
    assert (
        values(
            spark,
            clock.week_start(timestamp),
            clock.week_start(timestamp_literal("2016-12-26")),
        )
        == [date(2016, 12, 26)] * 2
    )


def test_delay_is_known_only_beyond_prediction_horizon(spark):
    legs = [(121, 30), (120, 30), (None, 30), (121, None)]
    assert values(
        spark, *(clock.known_at_horizon(*double_literals(*leg), 120) for leg in legs)
    ) == [30, 0, 0, None]


def test_parse_decimal(spark):
    raw_values = [" -3.5 ", "+.5", "7.", "NaN", "Infinity", "5d", "9" * 400, ""]
    assert (
        values(
            spark, *(missing.parse_decimal(lit(raw_value)) for raw_value in raw_values)
        )
        == [-3.5, 0.5, 7] + [None] * 5
    )


def test_positive_log10_returns_null_for_non_positive_or_missing_values(spark):
    assert (
        values(
            spark,
            *map(missing.positive_log10, double_literals(100, 1, 0, -1, NAN, None)),
        )
        == [2, 0] + [None] * 4
    )


@pytest.mark.parametrize(
    ("value", "quality", "expected"),
    [
        ("-0056", "1", [-56, "usable"]),
        ("+9999", "1", [None, "sentinel"]),
        ("9999", "9", [None, "sentinel"]),
        ("+0100", "2", [None, "rejected"]),
        ("1e2", "1", [None, "malformed"]),
        ("+0100", None, [None, "malformed"]),
    ],
)
def test_validates_and_classifies_readings(spark, value, quality, expected):
    reading = (lit(value), lit(quality).cast("string"), 9999)
    assert (
        values(spark, text.quality_value(*reading), text.reading_class(*reading))
        == expected
    )


def test_composite_keys_skip_nulls(spark):
    assert values(spark, text.composite_key(lit("a"), lit(None), lit(5))) == ["a-5"]


def test_f_beta_and_gini(spark):
    score_exprs = [
        scores.f_beta(*double_literals(3, 1, 2)),
        scores.f_beta(*double_literals(0, 0, 0)),
        scores.gini(*double_literals(1, 4)),
    ]
    assert values(spark, *score_exprs) == pytest.approx([5 / 7, 0, 0.32])


def test_draws_are_uniform_and_independent(spark):
    draw_args = [(1, "a"), (2, "a"), (1, "b")]
    draws_df = (
        spark.range(100_000)
        .select(*(uniform_draw("id", *args) for args in draw_args))
        .toDF("u", "v", "w")
    )
    stats = draws_df.selectExpr(
        "min(u)", "max(u)", "avg(u)", "var_pop(u)", "corr(u, v)", "corr(u, w)"
    ).first()
    assert list(stats) == pytest.approx([0, 1, 0.5, 1 / 12, 0, 0], abs=0.015)


def exact_t_tail_probability(t: float, dof: int) -> float:
    """Return the closed-form Student's t upper-tail probability. Degrees of freedom must be 1 or even."""
    if dof == 1:
        return math.atan2(1, t) / math.pi
    with localcontext(prec=400):
        x = dof / (dof + Decimal(t) ** 2)
        term, total = Decimal(1), Decimal(0)
        for step in range(dof // 2):
            total += term
            term *= x * (2 * step + 1) / (2 * step + 2)
        return float((1 - Decimal(t) * (x / dof).sqrt() * total) / 2)


def test_student_t_tail_is_accurate_for_extreme_values(spark):
    t_statistics = (
        -3.0,
        0.0,
        1e-9,
        0.5,
        0.99,
        1.01,
        1.3,
        1.6,
        1.7,
        1.75,
        2.0,
        6.0,
        30.0,
        1e4,
    )
    cases = [(t, float(dof)) for t in t_statistics for dof in (1, 2, 4, 18, 100, 2000)]
    tails_df = create_small_dataframe(
        spark, cases, "t double, degrees double"
    ).withColumn("tail", significance.student_t_tail(col("t"), col("degrees")))
    for t, dof, tail in tails_df.collect():
        assert tail == pytest.approx(
            exact_t_tail_probability(t, int(dof)), rel=1e-10, abs=1e-300
        ), (t, dof)


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ((0.57, 0.02), (0.55, 0.02), [2.236068, 18, 0.019125]),
        ((0.57, 0.03), (0.56, 0.01), [1, 10.975610, 0.169424]),
    ],
)
def test_welch_t_test(spark, first, second, expected):
    (mean, squared_std_error), (other_mean, other_squared_std_error) = (
        double_literals(mean, std_dev**2 / 10) for mean, std_dev in (first, second)
    )
    welch_df = spark.range(1).select(
        significance.welch_t(
            mean, squared_std_error, other_mean, other_squared_std_error
        ).alias("t"),
        significance.welch_degrees_of_freedom(
            squared_std_error, lit(10), other_squared_std_error, lit(10)
        ).alias("degrees"),
    )
    actual = welch_df.withColumn(
        "p", significance.student_t_tail(col("t"), col("degrees"))
    ).first()
    assert list(actual) == pytest.approx(expected, abs=1e-6)
