"""Jobs that rank flights chronologically and build training and validation splits."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from leadtime.aviation.autotrain import baseline_scores
from leadtime.aviation.features import HELD_OUT_YEAR, is_training_year
from leadtime.aviation.flights import ACTUAL_DEPARTURE, KEY, LABEL, SCHEDULED_DEPARTURE
from leadtime.aviation.stages import FlightStages
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.functions.missing import is_binary
from leadtime.ml.validation import FOLD
from leadtime.operators.cumulative import approximate_percentiles, global_percent_rank
from leadtime.operators.profiling import class_balance, split_report
from leadtime.operators.sampling import (
    BLOCKS,
    assign_blocked_folds,
    fold_cut_percents,
    holdout_split,
    split_by_time,
)
from leadtime.sources.workspace import scratch_table

log = logging.getLogger(__name__)


def departure_percent_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each flight's exact global rank and percent rank by actual departure time."""
    flights = FlightStages(spark, data_dir).timed_flights()
    departures = scratch_table(flights.select(KEY, ACTUAL_DEPARTURE), "departures")
    ranked = global_percent_rank(
        departures, ACTUAL_DEPARTURE, KEY, rank="time_rank", share="time_share"
    )
    return ranked.select(KEY, ACTUAL_DEPARTURE, "time_rank", "time_share")


def holdout_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count and class balance of the training years and the holdout year."""
    flights = (
        FlightStages(spark, data_dir)
        .clean_flights(["year", LABEL])
        .filter(is_binary(LABEL))
    )
    labelled = flights.withColumns(
        {"split": holdout_split("year", HELD_OUT_YEAR), "label": col(LABEL).cast("int")}
    )
    return class_balance(labelled.filter("split IS NOT NULL"), "split", "label")


def chronological_split(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split the training years into train (earliest 70%), validation and test (random halves of the rest)."""
    flights = (
        FlightStages(spark, data_dir).timed_flights(["year"]).filter(is_training_year())
    )
    departures = scratch_table(flights.select(KEY, ACTUAL_DEPARTURE), "departures")
    splits = split_by_time(departures, ACTUAL_DEPARTURE, KEY, seed=seed)
    for row in split_report(splits, "split").collect():
        log.info(
            "Split %s: %d flights, %.1f%%", row.split, row.row_count, 100 * row.share
        )
    return splits.select(
        KEY, ACTUAL_DEPARTURE, expr("split = 'train' AS is_train"), "split"
    )


def blocked_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training years into ten time blocks, each 70% training flights followed by 30% validation flights."""
    return _read_flights_with_folds(spark, data_dir).selectExpr(
        KEY,
        SCHEDULED_DEPARTURE,
        FOLD,
        f"int({FOLD} div 2) AS block_no",
        f"{FOLD} % 2 = 1 AS is_validation",
    )


def fold_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each fold's row count, class balance and time range to detect unusable blocks before tuning."""
    fold_stats = (
        _read_flights_with_folds(spark, data_dir)
        .groupBy(FOLD)
        .agg(
            count("*").alias("row_count"),
            count_if(col(LABEL) == 1).alias("late_count"),
            avg(LABEL).alias("late_share"),
            F.min(SCHEDULED_DEPARTURE).alias("first_departure"),
            F.max(SCHEDULED_DEPARTURE).alias("last_departure"),
        )
    )
    all_folds = spark.range(2 * BLOCKS, numPartitions=1).select(
        col("id").cast("int").alias(FOLD)
    )
    folds = all_folds.join(fold_stats, FOLD, "left").fillna(
        0, subset=["row_count", "late_count"]
    )
    block_window = Window.partitionBy(expr(f"{FOLD} div 2"))
    return folds.withColumn("block_usable", F.min("row_count").over(block_window) > 0)


def approx_fold_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each fold's first scheduled departure in a single pass, without ranking the flights."""
    boundaries = approximate_percentiles(
        _read_training_flights(spark, data_dir),
        SCHEDULED_DEPARTURE,
        fold_cut_percents(),
    )
    return boundaries.withColumnRenamed("cut_no", FOLD)


def never_late_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts every flight as on time, on each block's validation fold."""
    scores = baseline_scores(_read_flights_with_folds(spark, data_dir))
    return scores.selectExpr(
        "block_no", "tn", "fn", "tn / (tn + fn) AS accuracy", "f_beta_score"
    )


def _read_training_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = FlightStages(spark, data_dir).timed_flights(["year", LABEL])
    return flights.filter(is_training_year() & is_binary(LABEL)).select(
        KEY, SCHEDULED_DEPARTURE, LABEL
    )


def _read_flights_with_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_blocked_folds(
        scratch_table(_read_training_flights(spark, data_dir), "departures"),
        SCHEDULED_DEPARTURE,
    )
