"""Clean flights, derive their timestamps, and link each to its aircraft's previous leg."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from leadtime.functions.clock import (
    add_minutes,
    hhmm_timestamp,
    known_at_horizon,
    local_to_utc,
    minutes_between,
    utc_to_local,
    zone_to_utc,
)
from leadtime.functions.text import composite_key
from leadtime.operators.as_of import latest_other_values
from leadtime.operators.columns import nans_to_nulls, unique_names
from leadtime.operators.joins import join_dimension_roles
from leadtime.operators.ordering import keep_first_per_group, add_lag_columns
from leadtime.operators.skew import reduce_small_groups
from leadtime.sources.tables import read_table

KEY = "flight_key"
LABEL = "dep_del15"
SCHEDULED_DEPARTURE = "crs_dep_datetime_utc"
ACTUAL_DEPARTURE = "dep_datetime_utc"
FORECAST_TIME = "forecast_at"

HORIZON_MINUTES = 120
MIN_AIR_TIME = 30

# Cleaning and linking buffers legs in an aggregation and two sorts, so use fewer rows per task than usual.
LEGS_PER_TASK = 50_000

# Natural key of a leg: rows that match on these columns are duplicates.
KEY_COLUMNS = (
    "fl_date",
    "op_unique_carrier",
    "op_carrier_fl_num",
    "origin",
    "crs_dep_time",
)
AIRCRAFT_DAY_KEYS = ("tail_num", "fl_date")
AIRCRAFT_STOP_KEYS = (*AIRCRAFT_DAY_KEYS, "origin_airport_id")

# The raw columns that each step reads.
IDENTITY_COLUMNS = tuple(unique_names(KEY_COLUMNS, AIRCRAFT_STOP_KEYS))
CLEANING_COLUMNS = (
    *IDENTITY_COLUMNS,
    "cancelled",
    "diverted",
    "arr_time",
    "air_time",
    "dep_delay",
    "arr_delay",
)
TIMING_COLUMNS = ("dest", "dep_delay", "crs_elapsed_time", "arr_delay")
PREVIOUS_LEG_COLUMNS = ("dep_delay_new", LABEL)

# Attributes added to each flight from its previous leg.
PREVIOUS_LEG_ATTRIBUTES = (
    "origin_airport_id",
    "dep_delay_new",
    LABEL,
    "crs_elapsed_time",
    SCHEDULED_DEPARTURE,
    ACTUAL_DEPARTURE,
)
PREVIOUS_KEY = "previous_flight_key"
KNOWN_DELAY = "previous_flight_dep_delay_new_2"
_PREVIOUS_LEG_COLUMN_MAP = {PREVIOUS_KEY: KEY} | {
    f"previous_flight_{name}": name for name in PREVIOUS_LEG_ATTRIBUTES
}

# Published schema of the cleaned flights.
CLEAN_FLIGHT_SCHEMA = (
    "flight_key string, fl_date string, tail_num string, op_unique_carrier string, origin string, "
    "origin_airport_id bigint, dest string, crs_dep_time int, dep_delay double, arr_delay double, "
    "air_time double, dep_del15 double"
)

# Columns populated only after a disruption, which would cause target leakage in a forecast:
# the cancellation code, delay causes, gate returns, diversion totals and five diversion stops.
LEAKAGE_COLUMNS = (
    "cancellation_code",
    "carrier_delay",
    "weather_delay",
    "nas_delay",
    "security_delay",
    "late_aircraft_delay",
    "first_dep_time",
    "total_add_gtime",
    "longest_add_gtime",
    "div_airport_landings",
    "div_reached_dest",
    "div_actual_elapsed_time",
    "div_arr_delay",
    "div_distance",
    "div1_airport",
    "div1_airport_id",
    "div1_airport_seq_id",
    "div1_wheels_on",
    "div1_total_gtime",
    "div1_longest_gtime",
    "div1_wheels_off",
    "div1_tail_num",
    "div2_airport",
    "div2_airport_id",
    "div2_airport_seq_id",
    "div2_wheels_on",
    "div2_total_gtime",
    "div2_longest_gtime",
    "div2_wheels_off",
    "div2_tail_num",
    "div3_airport",
    "div3_airport_id",
    "div3_airport_seq_id",
    "div3_wheels_on",
    "div3_total_gtime",
    "div3_longest_gtime",
    "div3_wheels_off",
    "div3_tail_num",
    "div4_airport",
    "div4_airport_id",
    "div4_airport_seq_id",
    "div4_wheels_on",
    "div4_total_gtime",
    "div4_longest_gtime",
    "div4_wheels_off",
    "div4_tail_num",
    "div5_airport",
    "div5_airport_id",
    "div5_airport_seq_id",
    "div5_wheels_on",
    "div5_total_gtime",
    "div5_longest_gtime",
    "div5_wheels_off",
    "div5_tail_num",
)

# Predicates a valid flight must satisfy, keyed by failure reason. The audit reports the first rule that fails.
VALIDITY_RULES = {
    "cancelled": "cancelled = 0",
    "diverted": "diverted = 0",
    "no_arr_time": "arr_time IS NOT NULL",
    "no_tail_num": "tail_num IS NOT NULL",
    "short": f"air_time > {MIN_AIR_TIME} AND NOT isnan(air_time)",
    "no_dep_delay": "dep_delay IS NOT NULL AND NOT isnan(dep_delay)",
    "no_arr_delay": "arr_delay IS NOT NULL AND NOT isnan(arr_delay)",
}


def flight_key() -> Column:
    """Return a leg's composite key as a string, such as ``2017-03-09-QG2-2886-ZXK-825``."""
    return composite_key(*KEY_COLUMNS).alias(KEY)


def scheduled_local_departure() -> Column:
    """Return the scheduled departure timestamp in the origin's local time."""
    return hhmm_timestamp(col("fl_date"), col("crs_dep_time"))


def distinct_flights(
    flights: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Return deduplicated legs with ``flight_key``, the key columns and the given columns (all by default).

    Columns are pruned first, so only those columns are shuffled, after map-side deduplication.
    """
    column_names = unique_names(
        KEY_COLUMNS, flights.columns if columns is None else columns
    )
    return (
        flights.select(*(name for name in column_names if name != KEY))
        .distinct()
        .select(flight_key(), "*")
    )


def read_distinct_flights(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Read the flights in ``data_dir`` and apply ``distinct_flights``, with no other cleaning."""
    return distinct_flights(
        read_table(spark, data_dir, "flights", [*KEY_COLUMNS, *columns]), columns
    )


def filter_valid_flights(flights: DataFrame) -> DataFrame:
    """Return rows that satisfy all ``VALIDITY_RULES``. A null value fails its rule."""
    return flights.filter(reduce(and_, map(expr, VALIDITY_RULES.values())))


def get_latest_departures(legs: DataFrame) -> DataFrame:
    """Filter deduplicated legs to the latest scheduled departure per aircraft, day and origin, keeping ties."""
    return keep_first_per_group(
        legs, AIRCRAFT_STOP_KEYS, [desc("crs_dep_time")], keep_ties=True
    )


def clean_flights(
    flights: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Return the latest valid, deduplicated departures with identifying columns and ``columns`` (all by default).

    NaN is converted to null so that downstream steps only handle one kind of missing value.
    """
    selected_columns = None if columns is None else [*AIRCRAFT_STOP_KEYS, *columns]
    # Build the composite key afterwards to avoid shuffling it along with its source columns.
    latest_df = get_latest_departures(
        distinct_flights(filter_valid_flights(flights), selected_columns).drop(KEY)
    )
    return nans_to_nulls(latest_df).select(flight_key(), "*")


def with_raw_columns(
    clean_df: DataFrame, flights: DataFrame, airports: DataFrame | None = None
) -> DataFrame:
    """Join the remaining raw columns back onto cleaned flights, converting NaN to null.

    The join reuses the deduplication shuffle, so those columns are shuffled only once, into tasks of bounded size.
    Given ``airports`` from ``build_airport_lookup``, ``with_stations_and_times`` is applied after that shuffle.
    """
    raw_columns_df = filter_valid_flights(flights).select(
        flight_key(), *flights.drop(*clean_df.columns).columns
    )
    # Deduplicate by ranking, which passes rows through unchanged; dropDuplicates would aggregate every column.
    deduplicated_df = reduce_small_groups(
        nans_to_nulls(raw_columns_df),
        [KEY],
        lambda df: keep_first_per_group(df, [KEY], [KEY]),
    )
    return clean_df.join(
        (
            deduplicated_df
            if airports is None
            else with_stations_and_times(deduplicated_df, airports, "left")
        ),
        KEY,
    )


def audit_cleaning(flights: DataFrame) -> DataFrame:
    """Count rows by ``clean_flights`` outcome, returning ``(outcome, row_count, share)`` for all ten outcomes."""
    failure_cases = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in VALIDITY_RULES.items()
    )
    leg_counts = flights.groupBy(
        *IDENTITY_COLUMNS, expr(f"CASE {failure_cases} END AS failure")
    ).count()
    # Counting per scheduled time and then per stop finds the latest departures without a window function.
    count_columns = ["copy", *VALIDITY_RULES, "valid"]
    counts_by_time = leg_counts.groupBy(*AIRCRAFT_STOP_KEYS, "crs_dep_time").agg(
        expr("sum(count - 1) AS copy"),
        *(expr(f"count_if(failure = '{name}') AS {name}") for name in VALIDITY_RULES),
        expr("count_if(failure IS NULL) AS valid"),
    )
    counts_by_stop = counts_by_time.groupBy(*AIRCRAFT_STOP_KEYS).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        expr("max_by(valid, if(valid > 0, crs_dep_time, NULL)) AS kept"),
    )
    totals = counts_by_stop.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in [*count_columns, "kept"])
    )
    outcomes = ["copy", *VALIDITY_RULES, "superseded", "kept"]
    return (
        totals.selectExpr(
            "*",
            "valid - kept AS superseded",
            f"{' + '.join(count_columns)} AS all_rows",
        )
        .unpivot("all_rows", outcomes, "outcome", "row_count")
        .selectExpr("outcome", "row_count", "try_divide(row_count, all_rows) AS share")
    )


def get_scheduled_departures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the key, origin station and scheduled UTC departure of raw flights whose origin is in the airport lookup."""
    departure = local_to_utc(scheduled_local_departure(), col("origin_utc_offset"))
    joined_df = join_dimension_roles(flights, airports, "iata", {"origin": "origin"})
    return joined_df.select(
        flight_key(), "origin_station_id", departure.alias(SCHEDULED_DEPARTURE)
    )


def with_stations_and_times(
    flights: DataFrame, airports: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add origin and destination stations, and scheduled and actual departure and arrival in local time and UTC.

    ``airports`` comes from ``build_airport_lookup``. Flights with an unmatched origin or destination are dropped
    unless ``how`` is "left". Only the scheduled departure is guaranteed to fall on ``fl_date``, so the other times
    are derived from it using delays and durations. UTC offsets are fixed: daylight saving is ignored.
    """
    joined_df = join_dimension_roles(
        flights, airports, "iata", {"origin": "origin", "destination": "dest"}, how
    )
    origin_offset = col("origin_utc_offset")
    destination_offset = col("destination_utc_offset")
    departure = col(SCHEDULED_DEPARTURE)
    arrival = add_minutes(departure, col("crs_elapsed_time"))
    derived_events = {
        "dep": (add_minutes(departure, col("dep_delay")), origin_offset),
        "crs_arr": (arrival, destination_offset),
        "arr": (add_minutes(arrival, col("arr_delay")), destination_offset),
    }
    timestamp_exprs = {}
    for event, (utc, offset) in derived_events.items():
        timestamp_exprs[f"{event}_datetime_utc"] = utc
        timestamp_exprs[f"{event}_datetime_local"] = utc_to_local(utc, offset)
    return (
        joined_df.withColumn("crs_dep_datetime_local", scheduled_local_departure())
        .withColumn(
            SCHEDULED_DEPARTURE,
            local_to_utc(col("crs_dep_datetime_local"), origin_offset),
        )
        .withColumns(timestamp_exprs)
    )


def with_previous_leg(
    timed_df: DataFrame, partition_keys: Iterable[str] = AIRCRAFT_DAY_KEYS
) -> DataFrame:
    """Add ``previous_flight_key``, ``PREVIOUS_LEG_ATTRIBUTES`` as ``previous_flight_<name>``, and ``KNOWN_DELAY``.

    Legs are ordered by actual departure. The previous leg's delay is known at the forecast
    horizon only if that leg's scheduled duration exceeds the horizon; otherwise it is treated as 0.
    """
    return _with_known_delay(
        add_lag_columns(
            timed_df,
            list(partition_keys),
            [ACTUAL_DEPARTURE, KEY],
            _PREVIOUS_LEG_COLUMN_MAP,
        )
    )


def apply_per_aircraft_day(
    flights: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` with a single shuffle, for steps that only compare legs of the same aircraft and day.

    Deduplication, keeping the latest departures and finding previous legs would otherwise each shuffle all legs.
    Skewed groups still use those separate shuffles, which reduce their size before they reach a single task.
    """
    return reduce_small_groups(
        flights, AIRCRAFT_DAY_KEYS, transform, rows_per_task=LEGS_PER_TASK
    )


def with_last_departed_leg(timed_df: DataFrame) -> DataFrame:
    """Add ``forecast_at`` and the ``with_previous_leg`` columns for the last departed leg as of that time.

    The flight's own actual departure is not required, so this also works for cancelled or upcoming flights.
    """
    forecast_df = timed_df.withColumn(
        FORECAST_TIME, add_minutes(col(SCHEDULED_DEPARTURE), -HORIZON_MINUTES)
    )
    linked_df = latest_other_values(
        forecast_df,
        AIRCRAFT_DAY_KEYS,
        KEY,
        ACTUAL_DEPARTURE,
        FORECAST_TIME,
        _PREVIOUS_LEG_COLUMN_MAP,
    )
    return _with_known_delay(linked_df)


def _with_known_delay(linked_df: DataFrame) -> DataFrame:
    duration = col("previous_flight_crs_elapsed_time")
    delay = col("previous_flight_dep_delay_new")
    return linked_df.withColumn(
        KNOWN_DELAY, known_at_horizon(duration, delay, HORIZON_MINUTES)
    )


def with_zone_departure(flights: DataFrame, timezone_lookup: DataFrame) -> DataFrame:
    """Add the scheduled UTC departure by fixed offset and by named time zone, and their difference in minutes."""
    local_departure = scheduled_local_departure()
    converted_df = join_dimension_roles(
        flights, timezone_lookup, "iata", {"origin": "origin"}, "left"
    ).withColumns(
        {
            "offset_utc": local_to_utc(local_departure, col("origin_utc_offset")),
            "zone_utc": zone_to_utc(local_departure, col("origin_zone")),
        }
    )
    return converted_df.withColumn(
        "gap_minutes", minutes_between(col("zone_utc"), col("offset_utc"))
    )
