"""Decode raw weather station reports, aggregate them into 30-minute buckets, and join them to flights."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline, isnotnull

from leadtime.aviation.flights import HORIZON_MINUTES, KEY, SCHEDULED_DEPARTURE
from leadtime.functions.clock import time_bucket
from leadtime.functions.text import READING_CLASSES, quality_value, reading_class
from leadtime.operators.buckets import bucket_summary, bucket_totals, summary_columns
from leadtime.operators.columns import unpack_fields
from leadtime.operators.joins import lagged_bucket_join, filter_by_keys
from leadtime.sources.tables import read_parquet, repartition_for_parallelism

BUCKET_MINUTES = 30

# Ordered field names for each comma-separated column of a surface weather report.
PACKED_LAYOUT = {
    "wnd": (
        "wind_direction",
        "wind_direction_quality",
        "wind_code",
        "wind_speed",
        "wind_speed_quality",
    ),
    "cig": (
        "ceiling_height",
        "ceiling_height_quality",
        "ceiling_height_determination",
        "ceiling_height_cavok",
    ),
    "vis": (
        "visibility_distance",
        "visibility_distance_quality",
        "visibility_code",
        "visibility_code_quality",
    ),
    "tmp": ("temperature", "temperature_quality"),
    "dew": ("temperature_dewpoint", "temperature_dewpoint_quality"),
    "slp": ("air_pressure", "air_pressure_quality"),
}

# Missing-value sentinel for each measure field.
SENTINELS = {
    "wind_direction": 999,
    "wind_speed": 9999,
    "ceiling_height": 99999,
    "visibility_distance": 999999,
    "temperature": 9999,
    "temperature_dewpoint": 9999,
    "air_pressure": 99999,
}

MEASURES = tuple(SENTINELS)
WEATHER_STATISTICS = tuple(summary_columns(MEASURES))
REPORT_COLUMNS = ("station", "date", *PACKED_LAYOUT)
REPORT_SCHEMA = ", ".join(
    [
        "station string",
        "date timestamp_ntz",
        *(f"{name} string" for name in PACKED_LAYOUT),
    ]
)


def read_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read raw weather reports, selecting only the columns needed for decoding."""
    return repartition_for_parallelism(
        read_parquet(spark, path, REPORT_COLUMNS).select(*REPORT_COLUMNS)
    )


def decode_reports(reports: DataFrame, stations: DataFrame | None = None) -> DataFrame:
    """Parse each report into 19 named fields. Measures are unscaled numbers, or null if unusable.

    If ``stations`` is given, only reports with a matching ``station_id`` are decoded.
    """
    return _with_measures(reports, quality_value, stations)


def audit_reading_quality(reports: DataFrame) -> DataFrame:
    """Count reports in each of ``READING_CLASSES`` and compute the usable fraction, per station and measure."""

    def build_counts_expr(measure: str) -> str:
        counts = ", ".join(
            f"count_if({measure} = '{name}') AS {name}" for name in READING_CLASSES
        )
        return f"struct('{measure}' AS measure, {counts})"

    count_exprs = ", ".join(map(build_counts_expr, MEASURES))
    per_station = (
        _with_measures(reports, reading_class)
        .groupBy("station_id")
        .agg(count("*").alias("reports"), expr(f"array({count_exprs}) AS tallies"))
    )
    per_measure = per_station.select("station_id", "reports", inline("tallies"))
    return per_measure.withColumn("usable_share", expr("usable / reports")).drop(
        "reports"
    )


def aggregate_half_hour_totals(
    readings: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute mergeable partial aggregates of decoded readings per station and 30-minute bucket."""
    return bucket_totals(
        readings, ["station_id"], "read_date", measures, BUCKET_MINUTES
    )


def summarize_half_hours(readings: DataFrame) -> DataFrame:
    """Compute the reading count and ``WEATHER_STATISTICS`` per station and 30-minute bucket."""
    return bucket_summary(
        readings, ["station_id"], "read_date", MEASURES, BUCKET_MINUTES
    )


def horizon_bucket(complete_only: bool) -> Column:
    """Return the start of the weather bucket to join to a flight, e.g. 10:00 for a 12:10 departure.

    That bucket includes readings from after the forecast horizon. Set ``complete_only`` to use the
    previous bucket (09:30) instead, which avoids data leakage in training.
    """
    lag_minutes = HORIZON_MINUTES + (BUCKET_MINUTES if complete_only else 0)
    return time_bucket(col(SCHEDULED_DEPARTURE), BUCKET_MINUTES, lag_minutes)


def with_origin_weather(
    flights: DataFrame,
    summary: DataFrame,
    complete_only: bool,
    schedule: DataFrame | None = None,
) -> DataFrame:
    """Join the origin's weather summary at ``horizon_bucket``, adding ``bucket_start`` and ``has_weather``.

    Pass the result of ``get_scheduled_departures`` as ``schedule`` if ``flights`` is expensive to recompute.
    """
    weather = summary.withColumnRenamed("station_id", "origin_station_id")
    joined = lagged_bucket_join(
        flights,
        weather,
        "origin_station_id",
        horizon_bucket(complete_only),
        KEY,
        schedule,
    )
    return joined.withColumn("has_weather", isnotnull("readings"))


def _with_measures(
    reports: DataFrame,
    decode_fn: Callable[[Column, Column, int], Column],
    stations: DataFrame | None = None,
) -> DataFrame:
    packed = reports.selectExpr(
        "station AS station_id", "date AS read_date", *PACKED_LAYOUT
    )
    filtered = (
        packed if stations is None else filter_by_keys(packed, stations, "station_id")
    )
    measures = {
        name: decode_fn(col(name), col(f"{name}_quality"), SENTINELS[name])
        for name in MEASURES
    }
    return unpack_fields(filtered, PACKED_LAYOUT).withColumns(measures)
