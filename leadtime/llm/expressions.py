"""Column expressions that keep processing time linear in the length of very long texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, sequence, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: Spark may inline it into a lambda and re-evaluate it for each element.
    """
    return transform(F.array(value), func)[0]


def slice_array(array: Column, first: Column, last: Column) -> Column:
    """Return elements ``first`` to ``last`` (0-based, inclusive, null past the end) in O(slice length) time."""
    return transform(
        sequence(first.cast("int"), last.cast("int")), lambda index: get(array, index)
    )
