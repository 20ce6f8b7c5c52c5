"""Binary classification metrics, derived from confusion matrix counts computed in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    struct,
    try_divide,
)

from leadtime.functions.missing import is_binary, nan_to_null
from leadtime.functions.scores import DEFAULT_BETA, f_beta, ratio_or_zero
from leadtime.operators.cumulative import add_running_totals
from leadtime.operators.joins import broadcast_if_small

# Maps each confusion matrix cell to its (label, prediction) pair.
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}


@dataclass(frozen=True)
class ErrorCosts:
    """Cost of a false negative (``miss``) and a false positive (``false_alarm``), in whole dollars."""

    miss: int = 47
    false_alarm: int = 359


def confusion_counts(
    df: DataFrame,
    label_col: str,
    by: Sequence[str] = (),
    prediction_col: str = "prediction",
) -> DataFrame:
    """Count ``tp``, ``fp``, ``tn``, ``fn`` and ``unscored`` (label or prediction not 0 or 1) rows per group."""
    count_exprs = [
        expr(
            f"count_if({label_col} = {actual} AND {prediction_col} = {predicted}) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    counts_df = df.groupBy(*by).agg(*count_exprs, count("*").alias("unscored"))
    return counts_df.withColumn("unscored", expr("unscored - tp - fp - tn - fn"))


def with_f_beta(counts_df: DataFrame, beta: float = DEFAULT_BETA) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f_beta_score`` for the positive class, using 0 where undefined."""
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return counts_df.withColumns(
        {
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f_beta_score": f_beta(tp, fp, fn, beta),
        }
    )


def with_weighted_metrics(counts_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1 averaged over both classes, weighted by class support."""
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    positives, negatives = tp + fn, tn + fp
    per_class_metrics = {
        "weighted_precision": (ratio_or_zero(tp, tp + fp), ratio_or_zero(tn, tn + fn)),
        "weighted_recall": (ratio_or_zero(tp, positives), ratio_or_zero(tn, negatives)),
        "weighted_f1": (f_beta(tp, fp, fn, beta=1), f_beta(tn, fn, fp, beta=1)),
    }
    return counts_df.withColumns(
        {
            name: ratio_or_zero(
                positive_metric * positives + negative_metric * negatives,
                positives + negatives,
            )
            for name, (positive_metric, negative_metric) in per_class_metrics.items()
        }
    )


def with_error_cost(
    counts_df: DataFrame, costs: ErrorCosts = ErrorCosts()
) -> DataFrame:
    """Add error rates and the savings over an always-negative baseline, gross and net of false positive costs."""
    tp, fp, tn, fn = map(col, CONFUSION_CELLS)
    return counts_df.withColumns(
        {
            "false_positive_rate": try_divide(fp, fp + tn),
            "false_negative_rate": try_divide(fn, fn + tp),
            "baseline_misses": tp + fn,
            "misses_avoided": tp,
            "gross_saving": tp * costs.miss,
            "net_saving": tp * costs.miss - fp * costs.false_alarm,
        }
    )


def threshold_sweep(
    df: DataFrame,
    label_col: str,
    probability_col: str,
    by: Sequence[str],
    costs: ErrorCosts = ErrorCosts(),
) -> DataFrame:
    """Compute error counts, F-beta and cost using each distinct probability as the decision threshold.

    Rows strictly above the threshold are predicted positive. ``is_cheapest`` flags the lowest cost in each
    group, breaking ties by the highest threshold.
    """
    class_counts_df = _count_classes_per_threshold(
        df, label_col, probability_col, by
    ).withColumn("thresholds", lit(1))
    confusion_df = add_running_totals(
        class_counts_df, by, ["threshold"], ["positives", "negatives", "thresholds"]
    ).selectExpr(
        *by,
        "int(thresholds_running) AS threshold_no",
        "threshold",
        "positives_total - positives_running AS tp",
        "negatives_total - negatives_running AS fp",
        "positives_running AS fn",
    )
    tp, fp, fn = col("tp"), col("fp"), col("fn")
    scored_df = confusion_df.withColumns(
        {
            "f_beta_score": f_beta(tp, fp, fn),
            "cost": fn * costs.miss + fp * costs.false_alarm,
        }
    )
    best_threshold_no = min_by("threshold_no", struct("cost", -col("threshold_no")))
    min_cost_df = scored_df.groupBy(*by).agg(
        best_threshold_no.alias("threshold_no"), lit(True).alias("is_cheapest")
    )
    return scored_df.join(
        broadcast_if_small(min_cost_df), [*by, "threshold_no"], "left"
    ).fillna(False, ["is_cheapest"])


def area_under_roc(
    df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``positives``, ``negatives`` and exact ``roc_auc`` per group. AUC is null if a class is missing.

    AUC is the fraction of correctly ranked positive-negative pairs, with ties counting as half. Pairs are never
    materialized: the positive count at each probability is multiplied by the running count of negatives below it.
    """
    cumulative_df = add_running_totals(
        _count_classes_per_threshold(df, label_col, probability_col, by),
        by,
        ["threshold"],
        ["negatives"],
    )
    # Use decimal because the pair count overflows bigint at a few billion rows.
    doubled_u_statistic = expr(
        "sum(CAST(positives AS decimal(19)) * (2 * negatives_running - negatives)) AS half_wins"
    )
    totals_df = cumulative_df.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives")),
        doubled_u_statistic,
    )
    auc = expr("try_divide(double(half_wins), 2D * positives * negatives) AS roc_auc")
    return totals_df.select(*by, "positives", "negatives", auc)


def _count_classes_per_threshold(
    df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    return (
        df.filter(is_binary(label_col) & nan_to_null(probability_col).isNotNull())
        .groupBy(*by, col(probability_col).alias("threshold"))
        .agg(
            count_if(col(label_col) == 1).alias("positives"),
            count_if(col(label_col) == 0).alias("negatives"),
        )
    )
