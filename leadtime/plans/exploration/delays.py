"""Departure delay reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, floor, least, lit

from leadtime.aviation.flights import HORIZON_MINUTES, LABEL
from leadtime.aviation.stages import FlightStages

DELAY_GROUP_MINUTES = 15
LAST_DELAY_GROUP = 12


def origin_delay_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay rate and the mean temperature two hours before departure for each origin airport."""
    stages = FlightStages(spark, data_dir)
    flights = stages.with_weather(stages.timed_flights([LABEL]), complete_only=False)
    return flights.groupBy("origin").agg(
        *_delay_aggregates(),
        count("temperature_mean").alias("flights_with_temperature"),
        avg("temperature_mean").alias("mean_temperature"),
    )


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delay propagation from an aircraft's previous leg to its next departure, per carrier."""
    previous_delay = col("previous_flight_dep_delay_new")
    delay_group = least(
        floor(previous_delay / DELAY_GROUP_MINUTES), lit(LAST_DELAY_GROUP)
    ).cast("int")
    is_known_ahead = coalesce(
        col("previous_flight_crs_elapsed_time") > HORIZON_MINUTES, lit(False)
    )
    linked_flights = (
        FlightStages(spark, data_dir)
        .linked_flights()
        .filter(previous_delay.isNotNull())
    )
    return linked_flights.groupBy(
        "op_unique_carrier",
        delay_group.alias("previous_delay_group"),
        is_known_ahead.alias("known_ahead"),
    ).agg(*_delay_aggregates(), avg("dep_delay").alias("mean_dep_delay"))


def _delay_aggregates() -> list[Column]:
    flight_count = count("*")
    late_count = count_if(col(LABEL) == 1)
    return [
        flight_count.alias("flight_count"),
        late_count.alias("late_count"),
        (late_count / flight_count).alias("late_share"),
    ]
