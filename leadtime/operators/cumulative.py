"""Exact running totals, ranks and percentile boundaries over a whole table, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lit,
    min_by,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    when,
)

from leadtime.operators.joins import broadcast_if_small
from leadtime.operators.skew import ROWS_PER_SALT, HotKeys
from leadtime.sources.workspace import checkpoint


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
    lead: str | None = None,
    peaks: Sequence[str] = (),
) -> DataFrame:
    """Add per-group ``<column>_running`` (including the current row) and ``<column>_total`` for ``sum_cols``.

    Rows must be unique on ``keys`` and ``order_by``, so aggregate ties first. If ``lead`` is set, also add
    ``<lead>_next``, that column's value in the group's next row. For each column in ``peaks``, also add its
    running maximum as ``<column>_peak``.

    Rows are range-partitioned so that partition sizes stay similar even when groups are skewed. Running
    sums are computed within each partition, then offset by the totals of the preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep partition IDs stable across both reads.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    # A segment (_piece) is one group's rows within one partition. Using a struct makes the join key null-safe.
    segmented_df = partitioned_df.withColumn("_piece", struct(*keys, "_slice"))
    cross_segment_window = Window.partitionBy(*keys).orderBy("_slice")
    group_window = cross_segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order_by)

    segment_aggs = []
    cross_segment_exprs = {}
    local_exprs = {}
    output_exprs = {}
    for sum_col in sum_cols:
        segment_aggs.append(F.sum(sum_col).alias(sum_col))
        cross_segment_exprs[f"_{sum_col}_before"] = F.sum(sum_col).over(
            cross_segment_window
        ) - col(sum_col)
        cross_segment_exprs[f"{sum_col}_total"] = F.sum(sum_col).over(group_window)
        local_exprs[f"_{sum_col}_within"] = F.sum(sum_col).over(local_window)
        output_exprs[f"{sum_col}_running"] = col(f"_{sum_col}_within") + col(
            f"_{sum_col}_before"
        )
    for max_col in peaks:
        segment_aggs.append(F.max(max_col).alias(max_col))
        cross_segment_exprs[f"_{max_col}_before"] = F.max(max_col).over(
            cross_segment_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        local_exprs[f"_{max_col}_within"] = F.max(max_col).over(local_window)
        output_exprs[f"{max_col}_peak"] = greatest(
            f"_{max_col}_within", f"_{max_col}_before"
        )
    if lead:
        segment_aggs.append(min_by(lead, struct(*order_by)).alias("_opening"))
        cross_segment_exprs["_next_opening"] = F.lead("_opening").over(
            cross_segment_window
        )
        local_exprs["_following"] = F.lead(struct(lead)).over(local_window)
        next_row = col("_following")
        output_exprs[f"{lead}_next"] = when(
            next_row.isNull(), col("_next_opening")
        ).otherwise(next_row[lead])

    offsets_df = (
        segmented_df.groupBy("_piece", *keys, "_slice")
        .agg(*segment_aggs)
        .withColumns(cross_segment_exprs)
    )
    # Repartition by ID to give each range its own task; hash partitioning would leave a third of the tasks empty.
    local_totals_df = segmented_df.repartitionById(
        max(partitioned_df.rdd.getNumPartitions(), 1), "_slice"
    ).withColumns(local_exprs)
    joined_df = local_totals_df.join(
        broadcast_if_small(offsets_df.select("_piece", *cross_segment_exprs)), "_piece"
    )
    return joined_df.withColumns(output_exprs).select(
        *df.columns, *output_exprs, *(f"{sum_col}_total" for sum_col in sum_cols)
    )


def cumulative_value_counts(df: DataFrame, column: str) -> DataFrame:
    """For each distinct non-null value, count the rows ``equal`` to it, strictly ``earlier``, and in ``total``."""
    counts_df = (
        df.filter(isnotnull(column)).groupBy(column).agg(count("*").alias("equal"))
    )
    return add_running_totals(counts_df, [], [column], ["equal"]).select(
        column,
        "equal",
        expr("equal_running - equal AS earlier"),
        expr("equal_total AS total"),
    )


def global_percent_rank(
    df: DataFrame,
    column: str,
    id_col: str,
    rank: str,
    share: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add the global ``rank()`` and ``percent_rank()`` as the columns named by ``rank`` and ``share``.

    Rows where ``column`` is null are dropped. ``id_col`` distinguishes tied rows so that hot values
    can be salted across tasks. ``df`` is scanned twice.
    """
    counts_df = cumulative_value_counts(df, column)
    ranks_df = counts_df.select(
        column,
        expr("earlier + 1").alias(rank),
        expr("earlier / greatest(total - 1, 1)").alias(share),
    )
    return HotKeys.from_sizes(counts_df, [column], "equal", rows_per_salt).join(
        df, ranks_df, spread_by=id_col
    )


def percentile_bucket(
    df: DataFrame, column: str, percentiles: Sequence[int], inclusive: bool = True
) -> Column:
    """Return an expression that counts how many of ``percentiles`` a row's exact percent rank reaches.

    With ``inclusive=False`` a percentile must be strictly exceeded. Only the boundary values are looked
    up, using integer arithmetic, so the input rows themselves are never sorted or shuffled.
    """

    def min_preceding_rows_sql(percentile: int) -> str:
        """Return SQL for the minimum number of strictly preceding rows needed to pass the percentile."""
        return f"({percentile} * greatest(total - 1, 1) + {99 if inclusive else 100}) div 100"

    if not all(0 < percentile < 100 for percentile in percentiles):
        raise ValueError(
            f"Cuts must lie strictly between 0 and 100 percent: {list(percentiles)}."
        )
    # Each bucket's inclusive upper bound is the value of the last required preceding row.
    boundary_conditions = [
        expr(
            f"{min_preceding_rows_sql(percentile)} BETWEEN earlier + 1 AND earlier + equal"
        )
        for percentile in percentiles
    ]
    boundaries_df = cumulative_value_counts(df, column).filter(
        reduce(or_, boundary_conditions)
    )
    # Collect values as strings to avoid time zone conversion.
    boundaries = boundaries_df.select(
        col(column).cast("string"), array(*boundary_conditions)
    ).collect()
    dtype = df.schema[column].dataType
    increments = (
        when(col(column) > lit(value).cast(dtype), sum(flags)).otherwise(0)
        for value, flags in boundaries
    )
    return sum(increments, lit(0))


def approximate_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles from one mergeable sketch, with a relative rank error of at most ``1 / accuracy``.

    Returns ``(cut_no, cut_percent, total_rows, starts_at)``, or no rows if the input is empty.
    """
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates_df = df.agg(
        count(column).alias("total_rows"),
        percentile_approx(column, quantiles, accuracy).alias("values"),
    )
    return estimates_df.select(
        "total_rows", posexplode("values").alias("place", "starts_at")
    ).select(
        (col("place") + 1).alias("cut_no"),
        lit(list(percentiles))[col("place")].alias("cut_percent"),
        "total_rows",
        "starts_at",
    )
