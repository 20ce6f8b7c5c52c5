"""Date and time arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    convert_timezone,
    dayofyear,
    expr,
    floor,
    hour,
    lit,
    minute,
    split,
    trunc,
    unix_date,
    when,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def add_minutes(timestamp: Column, minutes: Column | float) -> Column:
    """Shift a timestamp by a number of minutes, which may be negative or fractional."""
    return timestamp + expr("INTERVAL 1 MINUTE") * minutes


def minutes_between(start: Column, end: Column) -> Column:
    """Return the number of whole minutes from ``start`` to ``end``."""
    return (end - start).cast("interval minute").cast("bigint")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("interval second").cast("decimal(19,6)").cast(
        "double"
    ) / 60


def hhmm_timestamp(date: Column, hhmm: Column) -> Column:
    """Build a timestamp from a date and an unpadded HHMM value: 5 is 00:05, and 2400 is 00:00 the next day."""
    return add_minutes(
        date.cast("date").cast("timestamp_ntz"), floor(hhmm / 100) * 60 + hhmm % 100
    )


def local_to_utc(timestamp: Column, offset_hours: Column) -> Column:
    """Convert local time to UTC using a fixed offset in hours ahead of UTC."""
    return add_minutes(timestamp, offset_hours * -60)


def utc_to_local(timestamp: Column, offset_hours: Column) -> Column:
    """Convert UTC to local time; the inverse of ``local_to_utc``."""
    return add_minutes(timestamp, offset_hours * 60)


def standard_zone(name: Column) -> Column:
    """Return ``name`` if it is a valid IANA time zone ID, otherwise null.

    Spark fails on unknown zones and accepts non-IANA IDs such as "PST" or "+5". Names are therefore
    validated against the zone IDs of the JVM, which performs the conversion.
    """
    jvm = SparkSession.active()._jvm
    zone_ids = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    )
    return when(
        array_contains(split(lit(zone_ids), ","), name) & ~name.startswith("SystemV/"),
        name,
    )


def zone_to_utc(timestamp: Column, zone: Column) -> Column:
    """Convert local time in a ``standard_zone`` to UTC, accounting for daylight saving time.

    Nonexistent or ambiguous local times use the offset in effect before the transition.
    """
    return convert_timezone(zone, lit("UTC"), timestamp)


def time_bucket(timestamp: Column, width_minutes: int, lag_minutes: int = 0) -> Column:
    """Return the start of the epoch-aligned bucket containing ``timestamp``, minus ``lag_minutes``."""
    epoch = expr(_EPOCH)
    epoch_minutes = unix_date(timestamp.cast("date")).cast(
        "bigint"
    ) * 1440 + minute_of_day(timestamp)
    return add_minutes(
        epoch, floor(epoch_minutes / width_minutes) * width_minutes - lag_minutes
    )


def minute_of_day(timestamp: Column) -> Column:
    """Return the minutes since midnight, from 0 to 1439."""
    return hour(timestamp) * 60 + minute(timestamp)


def week_start(date: Column) -> Column:
    """Return the Monday on or before ``date``."""
    return trunc(date.cast("date"), "week")


def calendar_features(timestamp: Column, prefix: str) -> dict[str, Column]:
    """Return numeric day-of-year and minute-of-day features as a mapping for ``withColumns``."""
    return {
        f"{prefix}day_of_year": dayofyear(timestamp).cast("double"),
        f"{prefix}minute_of_day": minute_of_day(timestamp).cast("double"),
    }


def known_at_horizon(duration: Column, value: Column, horizon_minutes: int) -> Column:
    """Return a value observed at the start of the preceding activity if its duration exceeds the horizon, else 0."""
    return when(duration > horizon_minutes, value).otherwise(0.0)
