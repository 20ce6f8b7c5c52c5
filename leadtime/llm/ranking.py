"""Top-k rows per group for skewed data, where a few groups may contain all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from leadtime.operators.cumulative import add_running_totals


def top_k_per_group(
    df: DataFrame, key: str, order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows per ``key`` with a 1-based ``rank``. ``order_by`` must have no ties within a group.

    Each group is salted into as many buckets as there are shuffle partitions, and each bucket keeps its top ``k``.
    These candidates are ranked in sorted, evenly sized slices, so neither stage collects a whole group in one task.
    """
    sort_cols = {f"_order{i}": column for i, column in enumerate(order_by)}
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = df.withColumns(sort_cols).withColumn(
        "_heat", pmod(xxhash64(*sort_cols), lit(num_salts))
    )
    local_ranks_df = salted_df.withColumn(
        "_place",
        row_number().over(Window.partitionBy(key, "_heat").orderBy(*sort_cols)),
    )
    candidates_df = local_ranks_df.filter(col("_place") <= k).select(
        *df.columns, *sort_cols, lit(1).alias("_rows")
    )
    ranked_df = add_running_totals(candidates_df, [key], list(sort_cols), ["_rows"])
    return ranked_df.select(*df.columns, col("_rows_running").alias("rank")).filter(
        col("rank") <= k
    )
