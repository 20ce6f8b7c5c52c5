"""Trailing time-window totals that scale to skewed groups and heavily repeated timestamps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when, zeroifnull

from leadtime.functions.clock import add_minutes
from leadtime.operators.cumulative import add_running_totals
from leadtime.operators.skew import ROWS_PER_SALT, HotKeys


def add_trailing_totals(
    df: DataFrame,
    keys: Sequence[str],
    row_id_col: str,
    event_time_col: str,
    as_of_col: str,
    lookback_minutes: float,
    sums: Mapping[str, Column],
    last_times: Mapping[str, Column],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add per-group aggregates over events at or before each row's ``as_of_col``, which may include the row itself.

    ``sums`` maps output columns to amounts, summed over events less than ``lookback_minutes`` before the as-of time;
    an empty window gives 0. ``last_times`` maps output columns to conditions: each holds the latest event time at
    which the condition was met, regardless of the lookback, or null. Null keys and null timestamps never match, and
    null amounts are ignored. ``row_id_col`` identifies each row. ``df`` is scanned several times, so it should be
    materialized.

    Each window sum is the difference of two running totals, which is exact for integers and decimals. This avoids a
    range self-join, and the cost is independent of the lookback. Rows are pre-aggregated by timestamp before sorting.
    """
    if lookback_minutes <= 0:
        raise ValueError(
            f"The look-back must be positive, not {lookback_minutes} minutes."
        )
    # Explode each row into an event and its two window boundaries. At equal timestamps, events sort first.
    entry_type = col("_edge")
    event = 0
    window_start = 1
    window_end = 2
    timestamps = array(
        event_time_col, add_minutes(col(as_of_col), -lookback_minutes), as_of_col
    )
    entries = df.dropna(subset=keys).select(
        "*", posexplode(timestamps).alias("_edge", "_time")
    )
    per_timestamp = (
        entries.filter("_time IS NOT NULL")
        .groupBy(*keys, "_time", "_edge")
        .agg(
            F.max(as_of_col).alias(as_of_col),
            *(
                zeroifnull(F.sum(when(entry_type == event, amount))).alias(name)
                for name, amount in sums.items()
            ),
            *(
                F.max(when((entry_type == event) & condition, col("_time"))).alias(name)
                for name, condition in last_times.items()
            ),
        )
    )
    running_totals = add_running_totals(
        per_timestamp, keys, ["_time", "_edge"], list(sums), peaks=list(last_times)
    )

    sign = when(entry_type == window_start, -1).when(entry_type == window_end, 1)
    window_totals = (
        running_totals.filter(entry_type != event)
        .groupBy(*keys, as_of_col)
        .agg(
            *(F.sum(sign * col(f"{name}_running")).alias(name) for name in sums),
            *(F.max(f"{name}_peak").alias(name) for name in last_times),
        )
    )
    hot_keys = HotKeys.estimate(df, [*keys, as_of_col], row_id_col, rows_per_salt)
    joined = hot_keys.join(df, window_totals, spread_by=row_id_col, how="left")
    return joined.select(
        *df.columns, *(zeroifnull(name).alias(name) for name in sums), *last_times
    )
