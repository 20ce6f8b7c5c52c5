"""Jobs that match airports to weather stations and report station coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count_distinct, lit

from leadtime.aviation.airports import (
    AIRPORT_COLUMNS,
    MAX_STATION_KM,
    STATION_COLUMNS,
    filter_eligible_airports,
    get_station_positions,
    find_stations_within,
)
from leadtime.aviation.stages import FlightStages
from leadtime.operators.columns import nans_to_nulls
from leadtime.operators.spatial import nearest_distances, radius_join
from leadtime.sources.tables import read_table
from leadtime.sources.workspace import checkpoint, resolve_output_dir

NEARBY_RADIUS_KM = 100.0


def airport_station_match(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Materialize the nearest weather station within 5 km of each eligible airport."""
    return FlightStages(
        spark, data_dir, resolve_output_dir(spark, output_dir), refresh
    ).station_match


def airport_stations_nearby(
    spark: SparkSession, data_dir: str, max_km: float = NEARBY_RADIUS_KM
) -> DataFrame:
    """List stations within ``max_km`` of each eligible airport, with distances, as fallbacks for the nearest one."""
    airports = read_table(spark, data_dir, "airports", AIRPORT_COLUMNS)
    return find_stations_within(
        airports, read_table(spark, data_dir, "stations", STATION_COLUMNS), max_km
    )


def airport_station_coverage(
    spark: SparkSession, data_dir: str, max_km: float = NEARBY_RADIUS_KM
) -> DataFrame:
    """Report each eligible airport's distance to its nearest station and whether it meets the 5 km threshold.

    ``stations_nearby`` counts the stations within ``max_km``. The nearest-station search has no distance limit.
    """
    airports = filter_eligible_airports(
        read_table(spark, data_dir, "airports", AIRPORT_COLUMNS)
    )
    stations = checkpoint(
        get_station_positions(read_table(spark, data_dir, "stations", STATION_COLUMNS))
    )
    nearby = radius_join(airports, stations, max_km).groupBy("of_id")
    counts = nearby.agg(count_distinct("station_id").alias("stations_nearby"))
    nearest = nearest_distances(airports, stations, "of_id", max_km)
    return (
        airports.join(nearest, "of_id")
        .join(counts, "of_id", "left")
        .select(
            "of_id",
            "iata",
            coalesce("stations_nearby", lit(0)).alias("stations_nearby"),
            "nearest_km",
            coalesce(col("nearest_km") <= MAX_STATION_KM, lit(False)).alias(
                "is_matched"
            ),
        )
    )


def station_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate station positions to identify stations that have moved or lack coordinates."""
    return get_station_positions(
        nans_to_nulls(read_table(spark, data_dir, "stations", STATION_COLUMNS))
    )
