"""Model selection by score, statistical significance and runtime, across any number of experiments at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    isnotnull,
    row_number,
    stddev_pop,
    try_divide,
    var_samp,
    when,
)

from leadtime.functions.missing import nan_to_null
from leadtime.functions.significance import (
    student_t_tail,
    welch_degrees_of_freedom,
    welch_t,
)
from leadtime.operators.ordering import keep_first_per_group, add_lag_columns

SIGNIFICANCE_LEVEL = 0.05
MAX_SLOWDOWN = 2


def score_statistics(score: str, decimals: int = 9) -> list[Column]:
    """Return aggregate expressions over a candidate's block scores, ignoring null and NaN.

    The aggregates are ``blocks``, ``mean_score``, ``std_score`` (population standard deviation) and
    ``sample_variance``. The mean and standard deviation are rounded to ``decimals`` places so that
    floating-point summation order cannot break ties between candidates.
    """
    value = nan_to_null(score)
    is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
    return [
        count(value).alias("blocks"),
        F.round(avg(value), decimals).alias("mean_score"),
        F.round(stddev_pop(value), decimals).alias("std_score"),
        when(is_constant, 0.0).otherwise(var_samp(value)).alias("sample_variance"),
    ]


def compare_adjacent_models(
    models: DataFrame,
    experiment_col: str,
    order_by: Sequence[Column | str] = ("score", "model_name"),
) -> DataFrame:
    """Rank the models in each experiment, and test whether each scores higher than the previous one.

    ``models`` has one row per experiment and model, with ``score``, ``sample_variance`` and ``blocks``.
    Adds ``position`` and the one-sided Welch's t-test results: ``t_value``, ``degrees_of_freedom`` and
    ``p_value_to_prev``. The results are null at position 1, if either model has only one block, or if
    both have zero variance.
    """
    ranked_models = models.withColumns(
        {
            "position": row_number().over(
                Window.partitionBy(experiment_col).orderBy(*order_by)
            ),
            "_error": try_divide("sample_variance", "blocks"),
        }
    )
    lag_columns = {
        "_score_before": "score",
        "_error_before": "_error",
        "_blocks_before": "blocks",
    }
    score, variance_of_mean, blocks = map(col, lag_columns.values())
    prev_score, prev_variance_of_mean, prev_blocks = map(col, lag_columns)
    comparisons = add_lag_columns(
        ranked_models, [experiment_col], order_by, lag_columns
    ).withColumns(
        {
            "t_value": welch_t(
                score, variance_of_mean, prev_score, prev_variance_of_mean
            ),
            "degrees_of_freedom": welch_degrees_of_freedom(
                variance_of_mean, blocks, prev_variance_of_mean, prev_blocks
            ),
        }
    )
    p_value = student_t_tail(col("t_value"), col("degrees_of_freedom"))
    return comparisons.withColumn(
        "p_value_to_prev", when(isnotnull("t_value"), p_value)
    ).drop("_error", *lag_columns)


def select_best(
    comparisons: DataFrame,
    experiment_col: str,
    alpha: float = SIGNIFICANCE_LEVEL,
    max_slowdown: float = MAX_SLOWDOWN,
) -> DataFrame:
    """Return each experiment's best model from ``compare_adjacent_models`` output, which must include ``runtime_ms``.

    A model qualifies if it outscores the previous one and is either no slower, or significantly better and less
    than ``max_slowdown`` times as slow. The last qualifying model is selected, falling back to the first model.
    """
    lag_columns = {"_score_before": "score", "_runtime_before": "runtime_ms"}
    runtime = col("runtime_ms")
    prev_runtime = col("_runtime_before")
    is_slowdown_justified = (col("p_value_to_prev") < alpha) & (
        runtime < prev_runtime * max_slowdown
    )
    qualifies = (col("score") > col("_score_before")) & (
        (runtime <= prev_runtime) | is_slowdown_justified
    )
    eligible_models = add_lag_columns(
        comparisons, [experiment_col], ["position"], lag_columns
    ).filter(qualifies | expr("position = 1"))
    return keep_first_per_group(
        eligible_models, [experiment_col], [desc("position")]
    ).drop(*lag_columns)
