"""Join large tables to dimensions and time-bucketed summaries."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, count

from leadtime.operators.skew import ROWS_PER_SALT, HotKeys
from leadtime.sources.workspace import checkpoint_with_metrics

MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint a narrow table and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables are returned without the hint and fall back to a shuffle join.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(df, size=count("*"))
    return (
        broadcast(checkpointed_df) if metrics["size"] <= max_rows else checkpointed_df
    )


def join_dimension_roles(
    fact_df: DataFrame,
    dim_df: DataFrame,
    dim_key: str,
    roles: Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join a role-playing dimension to a fact table once per role.

    ``roles`` maps each role to its foreign key in the fact table. The dimension's non-key columns
    are added as ``<role>_<column>``.
    """
    for role, fact_key in roles.items():
        renamed_cols = [
            fact_key if name == dim_key else f"{role}_{name}" for name in dim_df.columns
        ]
        fact_df = fact_df.join(dim_df.toDF(*renamed_cols), fact_key, how)
    return fact_df


def filter_by_keys(df: DataFrame, keys_df: DataFrame, on: str) -> DataFrame:
    """Keep the rows whose key is in ``keys_df``. Duplicates in ``keys_df`` do not duplicate output rows."""
    return df.join(keys_df.select(on), on, "left_semi")


def lagged_bucket_join(
    events_df: DataFrame,
    summary_df: DataFrame,
    join_key: str,
    target_bucket: Column,
    event_id_col: str,
    proxy_df: DataFrame | None = None,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Left-join events to the summary on ``join_key`` and ``bucket_start`` equal to ``target_bucket``.

    Only the exact bucket matches: if it is missing, the summary's other columns are null. Hot buckets are
    salted. They are estimated from the events or, if given, from ``proxy_df``, a cheaper table with
    roughly the same IDs, keys and timestamps. If there are no hot buckets, the join reuses the
    partitioning from the summary's aggregation and avoids reshuffling it.
    """
    estimation_df = (events_df if proxy_df is None else proxy_df).withColumn(
        "bucket_start", target_bucket
    )
    hot_keys = HotKeys.estimate(
        estimation_df, [join_key, "bucket_start"], event_id_col, rows_per_salt
    )
    return hot_keys.join(
        events_df.withColumn("bucket_start", target_bucket),
        summary_df,
        event_id_col,
        how="left",
    )
