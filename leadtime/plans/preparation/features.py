"""Jobs that join flights to weather and build model features."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from leadtime.aviation.congestion import LOOKBACK_HOURS, compute_recent_origin_delays
from leadtime.aviation.features import is_training_year
from leadtime.aviation.flights import LEAKAGE_COLUMNS, KEY, with_raw_columns
from leadtime.aviation.stages import FlightStages
from leadtime.aviation.training import TrainingData
from leadtime.aviation.weather import WEATHER_STATISTICS
from leadtime.ml.scaling import column_means, fill_missing
from leadtime.operators.columns import unique_names
from leadtime.sources.stored import store
from leadtime.sources.workspace import resolve_output_dir, scratch_table

log = logging.getLogger(__name__)


def flight_weather_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each flight to its previous leg and its origin's weather two hours before departure.

    Write a wide table for analysts with all flight columns except those that would cause target leakage.
    Return the flight key and the weather columns.
    """
    stages = FlightStages(spark, data_dir)
    raw = stages.raw_flights.drop(*LEAKAGE_COLUMNS)
    enriched = stages.with_weather(stages.linked_flights(["year"]), complete_only=False)
    # Keep intermediate rows narrow: add columns derived from a single flight row, including timestamps, last.
    deferred_columns = {*raw.columns, *stages.timed_flights().columns} - {KEY, "year"}
    narrow_df = scratch_table(enriched.drop(*deferred_columns), "joined-flights")
    means = column_means(narrow_df.filter(is_training_year()), WEATHER_STATISTICS)
    wide_df = with_raw_columns(narrow_df, raw, stages.airports)
    joined = fill_missing(wide_df, means).select(
        *unique_names(enriched.columns, raw.columns)
    )
    stored = store(joined, f"{resolve_output_dir(spark, output_dir)}/joined_flights")
    return stored.select(
        KEY, "origin_station_id", "bucket_start", "has_weather", *WEATHER_STATISTICS
    )


def flight_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Materialize calendar, previous-leg and weather features, one row per flight, and the intermediate stages."""
    features = FlightStages(
        spark, data_dir, resolve_output_dir(spark, output_dir), refresh
    ).features
    log.info("The feature table holds %d flights", features.count())
    return features


def origin_recent_delays(
    spark: SparkSession, data_dir: str, look_back_hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Compute delay recency, frequency and magnitude at each flight's origin as of two hours before departure."""
    return compute_recent_origin_delays(
        FlightStages(spark, data_dir).timed_flights(), look_back_hours
    )


def model_input_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled flights into training and holdout sets by year, imputing missing values from the training set."""
    return TrainingData.from_raw(spark, data_dir).rows
