"""Ordering operators: first row per group, lag columns and top-k."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, lit, row_number

from leadtime.sources.workspace import checkpoint


def keep_first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    keep_ties: bool = False,
) -> DataFrame:
    """Keep the first row of each group in the given order, or all rows tied for first if ``keep_ties`` is set.

    Spark applies the filter within each input partition before the shuffle, so even a very large group
    only shuffles its top-ranked rows from each partition.
    """
    rank = (F.rank() if keep_ties else row_number()).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    return df.withColumn("_place", rank).filter("_place = 1").drop("_place")


def flag_first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    order_by: Sequence[Column | str],
    flag_col: str,
) -> DataFrame:
    """Add a Boolean column that flags the first row of each group in the given order.

    ``id_col`` must be unique within a group. The first rows are joined back on both ``keys`` and
    ``id_col``, so no task has to hold a whole group.
    """
    join_keys = [*keys, id_col]
    checkpointed_df = checkpoint(df)
    first_rows_df = keep_first_per_group(checkpointed_df, keys, order_by).select(
        *join_keys, lit(True).alias(flag_col)
    )
    return checkpointed_df.join(first_rows_df, join_keys, "left").fillna(
        False, subset=[flag_col]
    )


def add_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add columns with values from the previous row of each group, or null for its first row.

    ``lag_cols`` maps each new column to its source column. Each window partition is sorted by one task,
    so ``keys`` should bound its size, for example by including the day.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: lag(source_col).over(window) for name, source_col in lag_cols.items()}
    )


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows in order, with a 1-based ``position``. Each task emits at most ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order_by)))
    )
