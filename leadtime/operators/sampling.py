"""Deterministic sampling and train/validation splits.

Random draws are derived from a hash of each row's key, so they do not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from leadtime.functions.draws import DEFAULT_SEED, uniform_draw
from leadtime.operators.cumulative import percentile_bucket

BLOCKS = 10
TRAIN_PERCENT = 70


def sample_fraction(
    df: DataFrame, fraction: float, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each key independently with probability ``fraction``."""
    return df.filter(uniform_draw(key, seed, "sample") < fraction)


def sample_n(df: DataFrame, size: int, key: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer."""
    return df.orderBy(uniform_draw(key, seed, "fixed-size sample"), key).limit(size)


def undersample(
    df: DataFrame,
    label_col: str,
    key: str,
    ratio: float = 0.9,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Keep all positive rows and downsample negative rows so that positives / negatives is about ``ratio``."""
    is_positive = col(label_col) == 1
    is_negative = col(label_col) == 0
    positive_count, negative_count = df.agg(
        count_if(is_positive), count_if(is_negative)
    ).first()
    fraction = (
        min(1.0, positive_count / (ratio * negative_count)) if negative_count else 1.0
    )
    return df.filter(
        is_positive
        | (is_negative & (uniform_draw(key, seed, "undersample") < fraction))
    )


def holdout_split(column: str, holdout_value: int) -> Column:
    """Return each row's split: "train" below ``holdout_value``, "test" at it, and null above it."""
    return when(col(column) < holdout_value, "train").when(
        col(column) == holdout_value, "test"
    )


def random_split(
    weights: Mapping[str | int, float], key: str, seed: int = DEFAULT_SEED
) -> Column:
    """Assign each key to one of the named splits, with probability proportional to the split's weight."""
    draw = uniform_draw(key, seed, "split") * sum(weights.values())
    *bounded_splits, last_split = zip(weights, accumulate(weights.values()))
    return coalesce(
        *(when(draw < upper_bound, split) for split, upper_bound in bounded_splits),
        lit(last_split[0]),
    )


def split_by_time(
    df: DataFrame,
    time_col: str,
    key: str,
    train_percent: int = TRAIN_PERCENT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: "train" for the earliest rows, and "validation" or "test" at random for the rest.

    Rows with equal timestamps fall on the same side of the cutoff. ``df`` is scanned once to compute the cutoff.
    """
    is_train = percentile_bucket(df, time_col, [train_percent], inclusive=False) == 0
    eval_split = random_split({"validation": 1, "test": 1}, key, seed)
    return df.withColumn("split", when(is_train, "train").otherwise(eval_split))


def fold_cut_percents(
    blocks: int = BLOCKS, train_percent: int = TRAIN_PERCENT
) -> list[int]:
    """Return the percent ranks at which folds 1, 2, ... begin: 7, 10, 17, 20, ... for the defaults."""
    block_width, remainder = divmod(100, blocks)
    if remainder or block_width * train_percent % 100:
        raise ValueError(
            f"{blocks} blocks with {train_percent}% training rows do not cut at whole percentages."
        )
    fold_starts = [
        block * block_width + offset
        for block in range(blocks)
        for offset in (0, block_width * train_percent // 100)
    ]
    return fold_starts[1:]


def assign_blocked_folds(
    df: DataFrame,
    time_col: str,
    blocks: int = BLOCKS,
    train_percent: int = TRAIN_PERCENT,
) -> DataFrame:
    """Add ``fold_number``, splitting each time block b into training fold 2b and validation fold 2b + 1.

    Rows with equal timestamps share a fold, so validation rows are strictly later than their block's
    training rows. ``df`` is scanned once to compute the fold boundaries.
    """
    return df.withColumn(
        "fold_number",
        percentile_bucket(df, time_col, fold_cut_percents(blocks, train_percent)),
    )
