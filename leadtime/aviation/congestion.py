"""Point-in-time delay statistics for each flight's origin airport, as of the forecast time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from leadtime.aviation.flights import (
    ACTUAL_DEPARTURE,
    FORECAST_TIME,
    HORIZON_MINUTES,
    KEY,
    SCHEDULED_DEPARTURE,
)
from leadtime.functions.clock import add_minutes, elapsed_minutes
from leadtime.operators.trailing import add_trailing_totals
from leadtime.sources.workspace import scratch_table

LATE_MINUTES = 15
LOOKBACK_HOURS = 24


def compute_recent_origin_delays(
    timed_df: DataFrame, look_back_hours: float = LOOKBACK_HOURS
) -> DataFrame:
    """Compute the count, total delay and recency of other flights' late departures from each flight's origin.

    ``recent_departures``, ``recent_late`` and ``recent_late_minutes`` aggregate actual departures in the
    ``look_back_hours`` up to and including ``forecast_at``. ``minutes_since_late`` has an unbounded lookback and is
    null until the airport's first late departure.
    """
    lookback_minutes = 60 * look_back_hours
    departed_at = col(ACTUAL_DEPARTURE)
    forecast_at = col(FORECAST_TIME)
    forecast_time_expr = add_minutes(col(SCHEDULED_DEPARTURE), -HORIZON_MINUTES).alias(
        FORECAST_TIME
    )
    flights = scratch_table(
        timed_df.select(KEY, "origin", forecast_time_expr, departed_at, "dep_delay"),
        "departures",
    )

    is_late = col("dep_delay") >= LATE_MINUTES
    sum_exprs = {
        "departures": lit(1),
        "recent_late": is_late.cast("int"),
        "recent_late_minutes": when(is_late, col("dep_delay")),
    }
    totals = add_trailing_totals(
        flights,
        ["origin"],
        KEY,
        ACTUAL_DEPARTURE,
        FORECAST_TIME,
        lookback_minutes,
        sum_exprs,
        {"late": is_late},
    )
    # A flight that departed by its own forecast time was early, so only the departure count can include it.
    is_in_own_window = (departed_at <= forecast_at) & (
        departed_at > add_minutes(forecast_at, -lookback_minutes)
    )
    return totals.select(
        KEY,
        "origin",
        FORECAST_TIME,
        (col("departures") - when(is_in_own_window, 1).otherwise(0)).alias(
            "recent_departures"
        ),
        "recent_late",
        "recent_late_minutes",
        elapsed_minutes(col("late"), forecast_at).alias("minutes_since_late"),
    )
