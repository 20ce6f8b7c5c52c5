"""Jobs that evaluate logged forecasts against actual outcomes. Forecasts are deduplicated before scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.aviation.flights import KEY_COLUMNS, LABEL
from leadtime.functions.missing import is_binary
from leadtime.operators.evaluation import (
    ErrorCosts,
    area_under_roc,
    confusion_counts,
    threshold_sweep,
    with_error_cost,
    with_f_beta,
    with_weighted_metrics,
)
from leadtime.sources.tables import read_table

MODEL = "model_name"


def forecast_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrix counts per model and origin airport."""
    return confusion_counts(
        _read_forecasts(spark, data_dir, "prediction"), LABEL, by=[MODEL, "origin"]
    )


def forecast_f_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F0.5 for each model's delay predictions."""
    return with_f_beta(_confusion_counts_per_model(spark, data_dir)).selectExpr(
        MODEL,
        "tp + fp + tn + fn AS row_count",
        "precision AS late_precision",
        "recall AS late_recall",
        "f_beta_score",
    )


def forecast_weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each model's precision, recall and F1 over late and on-time flights, weighted by class frequency."""
    metrics = with_weighted_metrics(_confusion_counts_per_model(spark, data_dir))
    return metrics.select(MODEL, "weighted_precision", "weighted_recall", "weighted_f1")


def forecast_error_cost(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = ErrorCosts()
) -> DataFrame:
    """Compute the dollar cost of each model's errors, compared with a baseline that never predicts a delay."""
    return with_error_cost(_confusion_counts_per_model(spark, data_dir), costs).drop(
        "tp", "fp", "tn", "fn", "unscored"
    )


def forecast_threshold_sweep(
    spark: SparkSession, data_dir: str, costs: ErrorCosts = ErrorCosts()
) -> DataFrame:
    """Compute each model's score and cost across decision thresholds, and flag the lowest-cost threshold."""
    return threshold_sweep(
        _read_forecasts(spark, data_dir, "probability"),
        LABEL,
        "probability",
        [MODEL],
        costs,
    )


def forecast_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC AUC, a threshold-independent measure of how well it ranks late above on-time flights."""
    auc_df = area_under_roc(
        _read_forecasts(spark, data_dir, "probability"), LABEL, "probability", [MODEL]
    )
    return auc_df.withColumnsRenamed(
        {"positives": "late_rows", "negatives": "on_time_rows"}
    )


def _read_forecasts(spark: SparkSession, data_dir: str, verdict: str) -> DataFrame:
    columns = [MODEL, *KEY_COLUMNS, LABEL, verdict]
    return read_table(spark, data_dir, "forecasts", columns).select(*columns).distinct()


def _confusion_counts_per_model(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_forecasts = _read_forecasts(spark, data_dir, "prediction").filter(
        is_binary(LABEL) & is_binary("prediction")
    )
    return confusion_counts(valid_forecasts, LABEL, by=[MODEL])
