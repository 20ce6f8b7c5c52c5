"""Aggregate irregular readings into fixed-width time buckets.

Summaries are stored as partial aggregates, or *totals* (sum, count, minimum and maximum per measure),
while more readings may arrive, because totals can be merged exactly and means cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, try_divide

from leadtime.functions.clock import time_bucket
from leadtime.operators.skew import reduce_small_groups

# Maps each partial aggregate to its merge function and stored data type.
_TOTAL_MERGE_SPECS = {
    "sum": ("sum", "double"),
    "count": ("sum", "bigint"),
    "min": ("min", "double"),
    "max": ("max", "double"),
}


def totals_schema(measures: Sequence[str]) -> str:
    """Return the DDL schema of the columns that follow the keys in the output of ``bucket_totals``."""
    fields = [
        f"{measure}_{stat} {dtype}"
        for measure in measures
        for stat, (_, dtype) in _TOTAL_MERGE_SPECS.items()
    ]
    return ", ".join(["bucket_start timestamp_ntz", "readings bigint", *fields])


def summary_columns(measures: Sequence[str]) -> list[str]:
    """Return the names of the statistic columns in a finalized summary."""
    return [
        f"{measure}_{stat}" for measure in measures for stat in ("mean", "min", "max")
    ]


def bucket_totals(
    readings_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    width_minutes: int,
) -> DataFrame:
    """Compute partial aggregates for each key and non-empty bucket, ignoring null values."""
    bucketed_df = readings_df.withColumn(
        "bucket_start", time_bucket(col(time_col), width_minutes)
    )
    agg_exprs = [
        expr(f"{stat}({measure}) AS {measure}_{stat}")
        for measure in measures
        for stat in _TOTAL_MERGE_SPECS
    ]
    return _aggregate_per_bucket(
        bucketed_df, keys, count("*").alias("readings"), *agg_exprs
    )


def combine_totals(
    totals_df: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    even_rows: int | None = None,
) -> DataFrame:
    """Merge partial aggregates into one row per key and bucket.

    If no bucket is skewed, pass the approximate total row count as ``even_rows`` to avoid an extra scan.
    """
    merge_exprs = [
        expr(f"{merge_func}({measure}_{stat}) AS {measure}_{stat}")
        for measure in measures
        for stat, (merge_func, _) in _TOTAL_MERGE_SPECS.items()
    ]
    return _aggregate_per_bucket(
        totals_df,
        keys,
        F.sum("readings").alias("readings"),
        *merge_exprs,
        even_rows=even_rows,
    )


def finalize_summary(
    totals_df: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Convert partial aggregates to the mean, minimum and maximum of each measure."""
    mean_exprs = {
        f"{measure}_mean": try_divide(f"{measure}_sum", f"{measure}_count")
        for measure in measures
    }
    return totals_df.withColumns(mean_exprs).select(
        *keys, "bucket_start", "readings", *summary_columns(measures)
    )


def bucket_summary(
    readings_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    measures: Sequence[str],
    width_minutes: int,
) -> DataFrame:
    """Compute the reading count and each measure's mean, minimum and maximum per key and bucket."""
    return finalize_summary(
        bucket_totals(readings_df, keys, time_col, measures, width_minutes),
        keys,
        measures,
    )


def _aggregate_per_bucket(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, even_rows: int | None = None
) -> DataFrame:
    group_cols = [*keys, "bucket_start"]
    return reduce_small_groups(
        df,
        group_cols,
        lambda subset_df: subset_df.groupBy(*group_cols).agg(*agg_exprs),
        even_rows,
    )
