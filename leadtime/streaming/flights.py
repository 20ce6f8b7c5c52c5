"""Incrementally updated flight tables that handle late, duplicate and out-of-order legs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from leadtime.aviation.flights import (
    ACTUAL_DEPARTURE,
    AIRCRAFT_DAY_KEYS,
    CLEAN_FLIGHT_SCHEMA,
    KEY,
    SCHEDULED_DEPARTURE,
    distinct_flights,
    get_latest_departures,
    apply_per_aircraft_day,
    get_scheduled_departures,
    filter_valid_flights,
    with_previous_leg,
    with_stations_and_times,
)
from leadtime.aviation.weather import horizon_bucket, with_origin_weather
from leadtime.functions.clock import add_minutes
from leadtime.operators.columns import nans_to_nulls, schema_names
from leadtime.sources.periods import PeriodPartitionedTable, PartitionUpdate
from leadtime.streaming.weather import WeatherSummaryTable

# The raw flight columns that these tables read.
RAW_FLIGHT_SCHEMA = (
    "fl_date string, op_unique_carrier string, op_carrier_fl_num string, origin string, crs_dep_time int, "
    "tail_num string, origin_airport_id bigint, dest string, cancelled double, diverted double, arr_time int, "
    "air_time double, crs_elapsed_time double, dep_delay double, dep_delay_new double, dep_del15 double, "
    "arr_delay double"
)

_CLEAN_SCHEMA = f"{CLEAN_FLIGHT_SCHEMA}, op_carrier_fl_num string"
_LEG_SCHEMA = f"{_CLEAN_SCHEMA}, crs_elapsed_time double, dep_delay_new double"
_PREVIOUS_LEG_SCHEMA = (
    "previous_flight_key string, previous_flight_origin_airport_id bigint, previous_flight_dep_delay_new double, "
    "previous_flight_crs_elapsed_time double, previous_flight_dep_delay_new_2 double"
)
_DEPARTURE_SCHEMA = "flight_key string, origin_station_id string, crs_dep_datetime_utc timestamp_ntz, bucket_start timestamp_ntz"
_JOINED_WEATHER_COLUMNS = (
    "wind_speed",
    "ceiling_height",
    "visibility_distance",
    "temperature",
)


class CleanFlightTable:
    """Valid, deduplicated flights from all deliveries merged so far.

    A record superseded by a later departure can never become the latest again, so a merge only needs
    the stored latest records rather than the full history.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: str | None = None
    ) -> None:
        self.path = path
        self.flights = PeriodPartitionedTable(
            spark, f"{path}/flights", _CLEAN_SCHEMA, "fl_date", period
        )

    def merge(self, raw_flights: DataFrame, delivery_id: str) -> None:
        """Upsert raw flights. Redelivered rows have no effect, regardless of their delivery ID."""
        self.flights.merge(
            _select_valid_legs(raw_flights, _CLEAN_SCHEMA),
            _deduplicate_merged_flights,
            delivery_id,
        )

    def read(self) -> DataFrame:
        """Return the stored clean flights."""
        return self.flights.read().select(*schema_names(CLEAN_FLIGHT_SCHEMA))


class PreviousLegTable:
    """Flights linked to their previous leg. ``airports`` is the output of ``build_airport_lookup``.

    Flights to or from unmatched airports are stored but filtered out on read. They never appear as a
    previous leg, but are still needed to supersede late-arriving records with earlier departures.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        airports: DataFrame,
        period: str | None = None,
    ) -> None:
        self.path = path
        self.airports = airports
        schema = f"{_LEG_SCHEMA}, is_matched boolean, {_PREVIOUS_LEG_SCHEMA}"
        self.legs = PeriodPartitionedTable(
            spark, f"{path}/legs", schema, "fl_date", period
        )

    def merge(self, raw_flights: DataFrame, delivery_id: str) -> None:
        """Upsert raw flights and recompute previous legs for the affected days."""
        self.legs.merge(
            _select_valid_legs(raw_flights, _LEG_SCHEMA), self._relink, delivery_id
        )

    def read(self) -> DataFrame:
        """Return the key and previous-leg columns of each flight between matched airports."""
        return (
            self.legs.read()
            .filter("is_matched")
            .select(KEY, *schema_names(_PREVIOUS_LEG_SCHEMA))
        )

    def _relink(self, update: PartitionUpdate) -> DataFrame:
        def link_previous_legs(legs: DataFrame) -> DataFrame:
            deduplicated = _deduplicate_merged_flights(
                PartitionUpdate(update.periods, legs)
            )
            departures = deduplicated.withColumn(
                ACTUAL_DEPARTURE,
                add_minutes(col(SCHEDULED_DEPARTURE), col("dep_delay")),
            )
            return with_previous_leg(departures, [*AIRCRAFT_DAY_KEYS, "is_matched"])

        # Join airports before the shuffle so the tasks that sort the legs don't also hold the lookup in memory.
        enriched = with_stations_and_times(update.together, self.airports, how="left")
        is_matched = isnotnull("origin_station_id") & isnotnull(
            "destination_station_id"
        )
        flagged = enriched.select(
            *update.together.columns,
            SCHEDULED_DEPARTURE,
            is_matched.alias("is_matched"),
        )
        return apply_per_aircraft_day(flagged, link_previous_legs)


class FlightWeatherTable:
    """Scheduled flights joined to the latest half-hour weather bucket that is complete at their forecast horizon.

    ``airports`` is the output of ``build_airport_lookup``. Either side of the join may arrive arbitrarily late.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        airports: DataFrame,
        period: str | None = None,
    ) -> None:
        self.path = path
        self.airports = airports
        self.weather = WeatherSummaryTable(spark, path, period, _JOINED_WEATHER_COLUMNS)
        means_schema = ", ".join(
            f"{measure}_mean double" for measure in _JOINED_WEATHER_COLUMNS
        )
        schema = f"{_DEPARTURE_SCHEMA}, readings bigint, {means_schema}"
        self.flights = PeriodPartitionedTable(
            spark, f"{path}/flights", schema, "bucket_start", self.weather.totals.period
        )

    def merge(
        self, raw_flights: DataFrame, reports: DataFrame, delivery_id: str
    ) -> None:
        """Merge raw flights and weather reports, and recompute the join for periods where either side changed."""
        self.weather.merge(reports, delivery_id, self.airports)
        updated_periods = self.weather.totals.periods_of(delivery_id)
        departures = get_scheduled_departures(raw_flights, self.airports)
        incoming = departures.withColumn(
            "bucket_start", horizon_bucket(complete_only=True)
        )
        self.flights.merge(incoming, self._rejoin, delivery_id, updated_periods)

    def read(self) -> DataFrame:
        """Return the stored flights with the weather received so far."""
        return self.flights.read().drop(SCHEDULED_DEPARTURE)

    def _rejoin(self, update: PartitionUpdate) -> DataFrame:
        departures = update.together.drop("bucket_start").distinct()
        summary = self.weather.read(update.periods)
        joined = with_origin_weather(
            departures, summary, complete_only=True, schedule=update.together
        )
        return joined.fillna({"readings": 0})


def _select_valid_legs(raw_flights: DataFrame, schema: str) -> DataFrame:
    return nans_to_nulls(
        filter_valid_flights(raw_flights).select(
            *(name for name in schema_names(schema) if name != KEY)
        )
    )


def _deduplicate_merged_flights(update: PartitionUpdate) -> DataFrame:
    return get_latest_departures(distinct_flights(update.together))
