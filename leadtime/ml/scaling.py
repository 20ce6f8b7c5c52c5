"""Mean imputation and unit-variance scaling.

MLlib's ``Imputer`` fails on all-null columns, which occur in sparse weather data, and its
``StandardScaler`` would take another pass. Here one aggregation fits both, and applying them is a projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when, zip_with

from leadtime.operators.columns import number_array, posexplode_numbers, quoted

# Further digits depend on summation order and could move a scaled value across a tree's split threshold.
_STDDEV_DIGITS = 13

# Detect constant columns with min = max, since the computed mean and variance are subject to rounding error.
_MEAN_SQL = "if(min(value) = max(value), min(value), avg(value))"
# Mean-imputed values increase the row count but not the sum of squared deviations.
_IMPUTED_STDDEV_SQL = "if(min(value) < max(value), sqrt(var_pop(value) * count(value) / (count(*) - 1)), 0D)"


class Scaling(NamedTuple):
    """Per-column means (omitted if all values are missing) and sample standard deviations after mean imputation."""

    means: dict[str, float]
    deviations: dict[str, float]


def column_means(train_df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, ignoring null and NaN. Columns with only missing values are omitted."""
    return _aggregate_per_column(train_df, columns, _MEAN_SQL)[0]


def fit_scaling(train_df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Fit imputation and scaling in one pass. Constant columns get a standard deviation of exactly 0."""
    means, stddevs = _aggregate_per_column(
        train_df, columns, _MEAN_SQL, _IMPUTED_STDDEV_SQL
    )
    return Scaling(
        means,
        {name: float(f"{stddevs.get(name, 0):.{_STDDEV_DIGITS}g}") for name in columns},
    )


def fill_missing(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN with each column's fill value."""
    return df.fillna(dict(fill_values)) if fill_values else df


def scale(df: DataFrame, stddevs: Mapping[str, float]) -> DataFrame:
    """Add ``<column>_scaled``: the uncentred value divided by its standard deviation, or 0 if the divisor is 0."""
    # A higher-order function keeps this projection out of whole-stage codegen. Plain divisions would be fused with
    # the upstream features and downstream encoding into one method that is too large for the JVM to compile.
    values = number_array([quoted(name) for name in stddevs])
    divisors = number_array([f"{stddev!r}D" for stddev in stddevs.values()])
    quotients = zip_with(
        values,
        divisors,
        lambda value, stddev: when(stddev != 0, value / stddev).otherwise(0.0),
    )
    scaled_exprs = (
        f"_quotients[{index}] AS {quoted(name + '_scaled')}"
        for index, name in enumerate(stddevs)
    )
    return (
        df.withColumn("_quotients", quotients)
        .selectExpr("*", *scaled_exprs)
        .drop("_quotients")
    )


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], *agg_exprs: str
) -> list[dict[str, float]]:
    """Return one ``{column: result}`` dict per aggregate expression, omitting null results."""
    results = (
        df.select(posexplode_numbers(columns))
        .groupBy("place")
        .agg(*map(expr, agg_exprs))
        .collect()
    )
    return [
        {
            columns[col_idx]: values[agg_idx]
            for col_idx, *values in sorted(results)
            if values[agg_idx] is not None
        }
        for agg_idx in range(len(agg_exprs))
    ]
