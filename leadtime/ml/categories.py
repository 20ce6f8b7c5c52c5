"""Index and one-hot encode categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, inline, lit, when

from leadtime.operators.columns import numeric_columns, quoted
from leadtime.operators.cumulative import add_running_totals
from leadtime.operators.joins import broadcast_if_small


def unpivot_feature_levels(
    df: DataFrame, features: Sequence[str], *id_cols: Column | str
) -> DataFrame:
    """Unpivot to one row per non-null ``feature`` value, as a string ``level`` and, if numeric, as ``number``."""
    numeric_cols = set(numeric_columns(df))
    struct_exprs = ", ".join(
        f"struct('{name}' AS feature, string({quoted(name)}) AS level, "
        f"double({quoted(name) if name in numeric_cols else 'NULL'}) AS number)"
        for name in features
    )
    level_array = expr(f"array({struct_exprs})").cast(
        "array<struct<feature: string, level: string, number: double>>"
    )
    return df.select(*id_cols, inline(level_array)).filter("level IS NOT NULL")


def index_categories(
    df: DataFrame, features: Sequence[str], is_train: Column
) -> DataFrame:
    """Assign each level a ``level_index`` by descending training frequency, breaking ties lexicographically.

    Levels unseen in training share the index after the last seen level.
    """
    counts_df = (
        unpivot_feature_levels(
            df, features, coalesce(is_train, lit(False)).alias("is_train")
        )
        .groupBy("feature", "level")
        .agg(
            expr("count_if(is_train) AS train_rows"),
            expr("count_if(NOT is_train) AS later_rows"),
        )
        .selectExpr("*", "-train_rows AS rarity", "int(train_rows > 0) AS seen")
    )
    return add_running_totals(
        counts_df, ["feature"], ["rarity", "level"], ["seen"]
    ).selectExpr(
        "feature",
        "level",
        "int(seen_running - seen) AS level_index",
        "train_rows",
        "later_rows",
    )


def assign_indicator_positions(
    train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Assign each level a one-hot ``position``, consecutive across features, dropping each feature's lowest level."""
    levels_df = (
        unpivot_feature_levels(train_df, features)
        .distinct()
        .withColumn("levels", lit(1))
    )
    ranked_df = add_running_totals(
        levels_df, ["feature"], ["number", "level"], ["levels"]
    )
    widths = dict(
        ranked_df.filter("levels_running = 1")
        .selectExpr("feature", "levels_total - 1")
        .collect()
    )
    offsets = accumulate((widths.get(name, 0) for name in features), initial=0)
    offset = coalesce(
        *(when(col("feature") == name, start) for name, start in zip(features, offsets))
    )
    position = (offset + col("levels_running") - 2).cast("int")
    return ranked_df.filter("levels_running > 1").select(
        "feature", "level", position.alias("position")
    )


def one_hot_encode(
    df: DataFrame, key: str, features: Sequence[str], positions_df: DataFrame
) -> DataFrame:
    """Return a sparse one-hot matrix: one ``(key, feature, level, position)`` row per value that has a position."""
    matched_df = unpivot_feature_levels(df, features, key).join(
        broadcast_if_small(positions_df), ["feature", "level"]
    )
    return matched_df.select(key, "feature", "level", "position")
