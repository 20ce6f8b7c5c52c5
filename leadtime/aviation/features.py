"""Feature engineering for the delay model.

Features only use data available two hours before the scheduled departure. The year is not a feature:
it only defines the train/test split, and its test value would never appear in training.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from leadtime.aviation.flights import KEY, KNOWN_DELAY, LABEL, SCHEDULED_DEPARTURE
from leadtime.functions.clock import calendar_features
from leadtime.ml.scaling import fill_missing
from leadtime.operators.columns import add_log10_features

HELD_OUT_YEAR = 2019

# Raw flight columns needed for features, in addition to those provided by upstream steps.
SOURCE_COLUMNS = ("year", "month", "day_of_month", "day_of_week", "distance")

WEATHER_FEATURES = (
    "wind_speed_mean",
    "wind_speed_max",
    "ceiling_height_mean",
    "visibility_distance_mean",
    "visibility_distance_max",
    "temperature_mean",
    "temperature_dewpoint_mean",
    "air_pressure_mean",
)
LOG_TRANSFORM_COLUMNS = (
    "dep_day_of_year",
    "crs_elapsed_time",
    "distance",
    "previous_flight_crs_elapsed_time",
    *WEATHER_FEATURES,
    KNOWN_DELAY,
)
SCHEDULE_CATEGORIES = ("origin", "dest", "op_unique_carrier", "month", "day_of_week")
CATEGORICAL_FEATURES = (*SCHEDULE_CATEGORIES, "previous_flight_origin_airport_id")
CONTINUOUS_FEATURES = (
    "day_of_month",
    "dep_minute_of_day",
    *(f"{name}_log" for name in LOG_TRANSFORM_COLUMNS),
)

# These nulls are meaningful ("no previous leg", "no known delay"), so impute a constant instead of the mean.
CONSTANT_FILL_VALUES = {
    "previous_flight_origin_airport_id": -1,
    f"{KNOWN_DELAY}_log": 0.0,
}


def is_training_year(held_out_year: int = HELD_OUT_YEAR) -> Column:
    """Return a predicate for flights that precede the held-out year and can therefore be used for fitting."""
    return col("year") < held_out_year


def derive_features(
    joined_df: DataFrame, weather_fills: Mapping[str, float], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the key, label, year, scheduled departure and features of flights joined to previous leg and weather.

    ``keep`` lists additional columns to pass through.
    """
    calendar_exprs = calendar_features(col("crs_dep_datetime_local"), prefix="dep_")
    calendar_exprs["day_of_month"] = col("day_of_month").cast("double")
    imputed_df = fill_missing(joined_df, weather_fills).withColumns(calendar_exprs)
    return add_log10_features(imputed_df, LOG_TRANSFORM_COLUMNS).select(
        KEY,
        LABEL,
        "year",
        SCHEDULED_DEPARTURE,
        *CATEGORICAL_FEATURES,
        *CONTINUOUS_FEATURES,
        *keep,
    )
