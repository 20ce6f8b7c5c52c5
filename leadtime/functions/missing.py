"""Normalize missing and invalid values to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, nanvl, when

# Missing-value markers used in manually maintained reference data.
MISSING_MARKERS = ("", "\\N")

_DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null, since Spark orders NaN above every other number."""
    return nanvl(value, lit(None))


def marker_to_null(text: Column) -> Column:
    """Replace strings in ``MISSING_MARKERS`` with null."""
    return when(~text.isin(*MISSING_MARKERS), text)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace; return null if invalid.

    A plain cast would also accept ``NaN``, ``Infinity`` and ``5d``.
    """
    number = text.try_cast("double")
    return when(text.rlike(_DECIMAL_NUMBER) & (F.abs(number) < float("inf")), number)


def is_binary(column: str) -> Column:
    """Check whether the column value is exactly 0 or 1."""
    return col(column).isin(0, 1)


def positive_log10(value: Column | str) -> Column:
    """Return the base-10 logarithm, or null if the value is null, NaN, zero or negative."""
    return log10(nan_to_null(value))
