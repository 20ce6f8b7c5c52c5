"""Point-in-time (as-of) lookups that tolerate data skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from leadtime.sources.workspace import checkpoint


def latest_other_values(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    event_time_col: str,
    as_of_col: str,
    col_map: Mapping[str, str],
) -> DataFrame:
    """Add values from the group's latest other row whose ``event_time_col`` is at or before this row's ``as_of_col``.

    ``col_map`` maps each output column to its source column; outputs are null if there is no match. ``id_col``
    identifies rows within a group, and ties resolve to the highest ID. Null keys and null timestamps never match.

    Each row appears twice in a single timeline, as an event and as a query. The timeline is range-partitioned into
    similarly sized partitions, so no task has to hold a whole group and no self-join is needed.
    """
    event = struct(
        col(id_col).alias("_member"),
        *(col(source).alias(name) for name, source in col_map.items()),
    )
    is_query = col("_asks")
    timeline_df = rows.withColumn("_asks", explode(lit([False, True]))).select(
        *keys,
        id_col,
        "_asks",
        when(is_query, col(as_of_col)).otherwise(col(event_time_col)).alias("_time"),
        when(is_query, struct(*rows.drop(*keys, id_col).columns)).alias("_rest"),
        when(~is_query, event).alias("_event"),
    )
    has_keys_and_time = expr(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "_time"))
    )
    order = ["_time", "_asks", id_col]
    # Range boundaries are sampled, so checkpoint to keep partition IDs stable across both reads.
    partitioned_df = timeline_df.filter(
        is_query | has_keys_and_time
    ).repartitionByRange(*keys, *order)
    df = checkpoint(partitioned_df.withColumn("_slice", spark_partition_id()))
    num_parts = max(df.rdd.getNumPartitions(), 1)
    union_df = df.unionByName(
        _carry_forward_events(df, [*keys, *order], num_parts)
    ).repartitionById(num_parts, "_slice")

    window = Window.partitionBy("_slice", *keys).orderBy(*order)
    latest, previous = (
        expr(f"lag(_event, {offset}) IGNORE NULLS").over(window) for offset in (1, 2)
    )
    matched_df = union_df.withColumn(
        "_found", when(latest["_member"] == col(id_col), previous).otherwise(latest)
    )
    return (
        matched_df.filter(is_query)
        .select(*keys, id_col, "_rest.*", "_found.*")
        .select(*rows.columns, *col_map)
    )


def _carry_forward_events(
    df: DataFrame, order: Sequence[str], num_parts: int
) -> DataFrame:
    """Return copies of the last two events before each partition; the older one is the fallback for self-matches."""
    desc_window = Window.partitionBy("_slice").orderBy(*map(desc, order))
    latest_df = (
        df.filter("NOT _asks")
        .withColumn("_place", row_number().over(desc_window))
        .filter("_place <= 2")
    )
    # This global window is safe: its input has at most two rows per partition.
    spans_df = latest_df.withColumn(
        "_until", lead("_slice", 2, num_parts - 1).over(Window.orderBy(*order))
    )
    carry_df = spans_df.filter("_slice < _until").withColumn(
        "_slice", explode(expr("sequence(_slice + 1, _until)"))
    )
    return carry_df.select(*df.columns)
