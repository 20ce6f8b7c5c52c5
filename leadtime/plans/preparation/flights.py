"""Jobs that clean flights and derive their timestamps and features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leadtime.aviation.airports import AIRPORT_COLUMNS, build_timezone_lookup
from leadtime.aviation.flights import (
    CLEAN_FLIGHT_SCHEMA,
    CLEANING_COLUMNS,
    KEY,
    KEY_COLUMNS,
    KNOWN_DELAY,
    LABEL,
    PREVIOUS_LEG_ATTRIBUTES,
    clean_flights,
    audit_cleaning,
    flight_key,
    read_distinct_flights,
    with_zone_departure,
)
from leadtime.aviation.stages import FlightStages
from leadtime.operators.columns import add_log10_features, schema_names
from leadtime.sources.stored import store
from leadtime.sources.tables import read_table
from leadtime.sources.workspace import resolve_output_dir

log = logging.getLogger(__name__)

# Right-skewed duration, delay and distance columns that benefit from a log transform.
SKEWED_COLUMNS = (
    "actual_elapsed_time",
    "air_time",
    "arr_delay",
    "arr_delay_new",
    "carrier_delay",
    "crs_elapsed_time",
    "dep_delay",
    "dep_delay_new",
    "distance",
    "late_aircraft_delay",
    "nas_delay",
    "security_delay",
    "taxi_in",
    "taxi_out",
    "weather_delay",
)


def flight_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid, deduplicated flights, keeping the latest departure per aircraft, origin and day."""
    flights = read_table(spark, data_dir, "flights", [*CLEANING_COLUMNS, "dest", LABEL])
    columns = schema_names(CLEAN_FLIGHT_SCHEMA)
    cleaned = store(
        clean_flights(flights, columns).select(*columns),
        f"{resolve_output_dir(spark, output_dir)}/clean_flights",
    )
    log.info("Cleaning kept %d of %d flight rows", cleaned.count(), flights.count())
    return cleaned


def flight_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit all raw flight rows by cleaning outcome: kept, or excluded by a specific rule."""
    return audit_cleaning(read_table(spark, data_dir, "flights", CLEANING_COLUMNS))


def flight_utc_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean flight's two weather stations and its departure and arrival in local time and UTC."""
    events = ("crs_dep", "dep", "crs_arr", "arr")
    timestamp_columns = [
        f"{event}_datetime_{zone}" for zone in ("local", "utc") for event in events
    ]
    flights = FlightStages(spark, data_dir).timed_flights()
    return flights.select(
        KEY, "origin_station_id", "destination_station_id", *timestamp_columns
    )


def flight_previous_leg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's same-day previous-leg attributes and the delay known two hours before departure."""
    previous_leg_columns = [
        f"previous_flight_{attribute}" for attribute in PREVIOUS_LEG_ATTRIBUTES
    ]
    return (
        FlightStages(spark, data_dir)
        .linked_flights()
        .select(KEY, *previous_leg_columns, KNOWN_DELAY)
    )


def departure_utc_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert scheduled departures to UTC by named time zone and report the error from ignoring daylight saving."""
    flights = read_distinct_flights(spark, data_dir)
    timezone_lookup = build_timezone_lookup(
        read_table(spark, data_dir, "airports", AIRPORT_COLUMNS)
    )
    return with_zone_departure(flights, timezone_lookup).select(
        KEY, "offset_utc", "zone_utc", "gap_minutes"
    )


def flight_log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a log10 transform to the skewed duration, delay and distance columns of every raw flight row."""
    flights = read_table(spark, data_dir, "flights", [*KEY_COLUMNS, *SKEWED_COLUMNS])
    return add_log10_features(flights, SKEWED_COLUMNS).select(
        flight_key(), *(f"{name}_log" for name in SKEWED_COLUMNS)
    )
