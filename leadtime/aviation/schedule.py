"""Forecast delays for scheduled flights using the data available two hours before each departure.

Training data is filtered on outcomes: the flights departed, arrived and were not diverted. Those are unknown at
inference, so every scheduled flight is kept here, and its previous leg is the last to depart by the forecast time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from leadtime.aviation.features import SOURCE_COLUMNS, derive_features
from leadtime.aviation.flights import (
    ACTUAL_DEPARTURE,
    FORECAST_TIME,
    IDENTITY_COLUMNS,
    PREVIOUS_KEY,
    PREVIOUS_LEG_COLUMNS,
    SCHEDULED_DEPARTURE,
    distinct_flights,
    get_scheduled_departures,
    with_last_departed_leg,
    with_stations_and_times,
)
from leadtime.aviation.model import DelayModel
from leadtime.aviation.weather import (
    BUCKET_MINUTES,
    summarize_half_hours,
    horizon_bucket,
    with_origin_weather,
)
from leadtime.functions.clock import add_minutes
from leadtime.ml.scaling import fill_missing
from leadtime.operators.columns import nans_to_nulls, require_columns

SCHEDULE_COLUMNS = (*IDENTITY_COLUMNS, "dest", "crs_elapsed_time", *SOURCE_COLUMNS)
# Populated after a leg departs; until then these columns may be null or absent.
OUTCOME_COLUMNS = ("dep_delay", *PREVIOUS_LEG_COLUMNS)


def forecast_schedule(
    model: DelayModel, flights: DataFrame, airports: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return imputed features and a prediction for each distinct raw flight between airports in the airport lookup.

    ``readings`` are decoded weather reports. The output also includes ``forecast_at`` and ``previous_flight_key``.
    """
    require_columns(flights, SCHEDULE_COLUMNS, source="The schedule")
    departures = get_scheduled_departures(flights, airports)
    weather_summary = summarize_half_hours(
        _filter_readings_to_time_range(readings, departures)
    )
    linked_df = with_last_departed_leg(_build_timed_schedule(flights, airports))
    joined_df = with_origin_weather(
        linked_df, weather_summary, complete_only=True, schedule=departures
    )
    features = derive_features(
        joined_df, model.weather_fills, keep=[FORECAST_TIME, PREVIOUS_KEY]
    )
    return model.predict(fill_missing(features, model.feature_fills))


def _build_timed_schedule(flights: DataFrame, airports: DataFrame) -> DataFrame:
    outcome_exprs = (
        f"double({name if name in flights.columns else 'NULL'}) AS {name}"
        for name in OUTCOME_COLUMNS
    )
    legs = distinct_flights(
        nans_to_nulls(flights.selectExpr(*SCHEDULE_COLUMNS, *outcome_exprs))
    )
    timed_df = with_stations_and_times(
        legs.withColumn("arr_delay", lit(None).cast("double")), airports
    )
    return timed_df.select(
        *legs.columns,
        "origin_station_id",
        "crs_dep_datetime_local",
        SCHEDULED_DEPARTURE,
        ACTUAL_DEPARTURE,
    )


def _filter_readings_to_time_range(
    readings: DataFrame, departures: DataFrame
) -> DataFrame:
    """Filter readings to the range of half-hour buckets the departures need, allowing predicate pushdown."""
    bucket = horizon_bucket(complete_only=True)
    bounds = F.min(bucket), add_minutes(F.max(bucket), BUCKET_MINUTES)
    # Collect the bounds as strings to avoid time zone conversion.
    time_range = departures.agg(*(bound.cast("string") for bound in bounds)).first()
    start, end = (lit(bound).cast("timestamp_ntz") for bound in time_range)
    return readings.filter((col("read_date") >= start) & (col("read_date") < end))
