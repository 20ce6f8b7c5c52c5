"""Build composite keys and parse sensor readings from comma-separated fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, nullif, when

# Quality codes for readings that passed all station quality checks.
GOOD_QUALITY_CODES = ("1", "5")

# Validation outcomes for a reading, in order of precedence.
READING_CLASSES = ("malformed", "sentinel", "rejected", "usable")

_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def composite_key(*columns: Column | str, separator: str = "-") -> Column:
    """Concatenate columns into a string key, skipping nulls."""
    return concat_ws(separator, *columns)


def quality_value(
    value: Column,
    quality: Column,
    sentinel: int,
    good: Sequence[str] = GOOD_QUALITY_CODES,
) -> Column:
    """Parse a reading; return null if it is malformed, equals the sentinel, or has a quality code not in ``good``."""
    return nullif(
        when(quality.isin(*good) & value.rlike(_SIGNED_DIGITS), _parse_number(value)),
        lit(sentinel),
    )


def reading_class(
    value: Column,
    quality: Column,
    sentinel: int,
    good: Sequence[str] = GOOD_QUALITY_CODES,
) -> Column:
    """Return the first match in ``READING_CLASSES``; "usable" if and only if ``quality_value`` is non-null."""
    return (
        when(
            value.isNull() | quality.isNull() | ~value.rlike(_SIGNED_DIGITS),
            "malformed",
        )
        .when(_parse_number(value) == sentinel, "sentinel")
        .when(~quality.isin(*good), "rejected")
        .otherwise("usable")
    )


def _parse_number(digits: Column) -> Column:
    """Parse digits to a double via bigint, which is much faster, falling back to a direct cast on overflow."""
    return coalesce(digits.try_cast("bigint").cast("double"), digits.try_cast("double"))
