"""Jobs that analyse the tuning experiment log, which has one score per model, candidate and time block."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from leadtime.operators.ordering import flag_first_per_group
from leadtime.operators.selection import (
    score_statistics,
    select_best,
    compare_adjacent_models,
)
from leadtime.sources.tables import read_table

EXPERIMENT = "experiment_id"
MODEL = (EXPERIMENT, "model_name")


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each candidate's block scores, and flag the best candidate per experiment and model."""
    scored_candidates = _summarize_candidates(spark, data_dir).filter("blocks > 0")
    summary = scored_candidates.select(
        *MODEL, "candidate_no", "blocks", "mean_score", "std_score"
    )
    return flag_first_per_group(
        summary, MODEL, "candidate_no", [desc("mean_score"), "candidate_no"], "is_best"
    )


def welch_model_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each model scores significantly higher than the next best model in its experiment."""
    comparisons = compare_adjacent_models(
        _summarize_models(spark, data_dir), EXPERIMENT
    )
    return comparisons.select(
        *MODEL, "position", "score", "t_value", "degrees_of_freedom", "p_value_to_prev"
    )


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best model per experiment, trading off score and significance against runtime."""
    best_models = select_best(
        compare_adjacent_models(_summarize_models(spark, data_dir), EXPERIMENT),
        EXPERIMENT,
    )
    return best_models.select(*MODEL, "position", "score", "runtime_ms")


def _summarize_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per candidate, including those whose fits all failed, since they still count towards runtime."""
    columns = [*MODEL, "candidate_no", "block_no", "f_beta_score", "runtime_ms"]
    fold_scores = (
        read_table(spark, data_dir, "fold_scores", columns).select(*columns).distinct()
    )
    total_runtime = F.sum("runtime_ms").alias("runtime_ms")
    return fold_scores.groupBy(*MODEL, "candidate_no").agg(
        *score_statistics("f_beta_score"), total_runtime
    )


def _summarize_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per scored model, with its best candidate's statistics and the total runtime of all its fits."""
    ranking_sql = "if(blocks > 0, struct(mean_score AS score, -candidate_no AS seniority, sample_variance, blocks), NULL)"
    models = (
        _summarize_candidates(spark, data_dir)
        .groupBy(*MODEL)
        .agg(
            expr(f"max({ranking_sql}) AS best"),
            expr("coalesce(sum(runtime_ms), 0) AS runtime_ms"),
        )
    )
    return (
        models.filter("best IS NOT NULL")
        .select(*MODEL, "best.*", "runtime_ms")
        .drop("seniority")
    )
