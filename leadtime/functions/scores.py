"""Classification metrics and split impurity, computed from counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide

# False positives cost more than false negatives, so weight precision twice as much as recall.
DEFAULT_BETA = 0.5


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def f_beta(tp: Column, fp: Column, fn: Column, beta: float = DEFAULT_BETA) -> Column:
    """Return the F-beta score (weighted harmonic mean of precision and recall), or 0 with no true positives."""
    weighted_tp = tp * (1.0 + beta**2)
    return ratio_or_zero(weighted_tp, weighted_tp + fn * beta**2 + fp)


def gini(negatives: Column, positives: Column) -> Column:
    """Return the Gini impurity for the given class counts, or null for an empty group."""
    total = (negatives + positives).cast("double")
    return try_divide(negatives * 2.0 * positives, total * total)
