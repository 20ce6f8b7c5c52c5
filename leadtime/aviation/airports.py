"""Load airport reference data and match airports to weather stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, row_number, when

from leadtime.functions.clock import standard_zone
from leadtime.functions.missing import parse_decimal, marker_to_null
from leadtime.operators.joins import broadcast_if_small
from leadtime.operators.ordering import keep_first_per_group
from leadtime.operators.spatial import nearest_join, radius_join
from leadtime.sources.stored import materialize
from leadtime.sources.tables import read_csv

# Schema of the world airport list, in file column order.
AIRPORT_SCHEMA = (
    "of_id bigint, name string, city string, country string, iata string, icao string, lat double, lon double, "
    "altitude bigint, utc_offset string, dst string, timezone string, type string, source string"
)
AIRPORT_COLUMNS = (
    "of_id",
    "name",
    "country",
    "iata",
    "icao",
    "lat",
    "lon",
    "utc_offset",
    "timezone",
    "type",
)
STATION_COLUMNS = ("station_id", "lat", "lon")

MAX_STATION_KM = 5.0


def load_airport_list(
    spark: SparkSession, csv_path: str, store_path: str, refresh: bool = False
) -> DataFrame:
    """Load all airports from a headerless CSV file, reusing the materialized copy unless ``refresh`` is set."""
    stage = materialize(
        spark,
        store_path,
        lambda: read_csv(spark, csv_path, AIRPORT_SCHEMA, multi_line=True),
        refresh,
    )
    return stage.rows


def filter_eligible_airports(
    airports: DataFrame, country: str = "United States"
) -> DataFrame:
    """Return the country's rows of type "airport" that have a valid ``utc_offset``, parsed as hours."""
    return (
        airports.filter((col("country") == country) & (col("type") == "airport"))
        .withColumns(
            {
                name: marker_to_null(col(name))
                for name in ("name", "iata", "icao", "timezone")
            }
        )
        .withColumn("utc_offset", parse_decimal(col("utc_offset")))
        .filter("utc_offset IS NOT NULL")
        .select("of_id", "name", "iata", "icao", "lat", "lon", "timezone", "utc_offset")
    )


def get_station_positions(stations: DataFrame) -> DataFrame:
    """Return each distinct station and position with its ``row_count``."""
    return stations.groupBy(*STATION_COLUMNS).agg(count("*").alias("row_count"))


def match_nearest_stations(
    airports: DataFrame, stations: DataFrame, max_km: float = MAX_STATION_KM
) -> DataFrame:
    """Match each eligible airport to its nearest station within ``max_km``, breaking ties by lowest station ID."""
    nearest = nearest_join(
        filter_eligible_airports(airports),
        get_station_positions(stations),
        "of_id",
        "station_id",
        max_km,
    )
    return nearest.select(
        "of_id", "iata", "icao", "timezone", "utc_offset", "station_id", "distance_km"
    )


def find_stations_within(
    airports: DataFrame, stations: DataFrame, max_km: float
) -> DataFrame:
    """Pair each eligible airport with every station within ``max_km``, keeping the minimum distance per pair."""
    pairs = radius_join(
        filter_eligible_airports(airports), get_station_positions(stations), max_km
    )
    return pairs.groupBy("of_id", "station_id").agg(
        F.min("distance_km").alias("distance_km")
    )


def build_airport_lookup(matches: DataFrame) -> DataFrame:
    """Build an ``(iata, station_id, utc_offset)`` lookup of matched airports for joins to flights and weather.

    If airports share an IATA code, only the lowest ``of_id`` keeps it. The rest keep their station with a null code.
    """
    is_first_for_code = (
        row_number().over(Window.partitionBy("iata").orderBy("of_id")) == 1
    )
    lookup = matches.select(
        when(is_first_for_code, col("iata")).alias("iata"), "station_id", "utc_offset"
    )
    return broadcast_if_small(lookup)


def build_timezone_lookup(airports: DataFrame) -> DataFrame:
    """Build an ``(iata, utc_offset, zone)`` lookup for all IATA codes, eligible or not. Invalid values become null."""
    deduplicated_df = keep_first_per_group(
        airports.filter("iata IS NOT NULL"), ["iata"], ["of_id"]
    )
    offset = parse_decimal(col("utc_offset"))
    zone = standard_zone(col("timezone"))
    return broadcast_if_small(
        deduplicated_df.select("iata", offset.alias("utc_offset"), zone.alias("zone"))
    )
