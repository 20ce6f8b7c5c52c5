"""Retrain on an expanding window of flight history and predict one week ahead."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from leadtime.aviation.autotrain import auto_train
from leadtime.aviation.features import SOURCE_COLUMNS, WEATHER_FEATURES, derive_features
from leadtime.aviation.flights import (
    AIRCRAFT_DAY_KEYS,
    KEY,
    LABEL,
    PREVIOUS_LEG_COLUMNS,
    PREVIOUS_LEG_ATTRIBUTES,
    SCHEDULED_DEPARTURE,
    with_previous_leg,
)
from leadtime.aviation.model import DelayModel
from leadtime.aviation.stages import FEATURE_SOURCES, FlightStages, pin_feature_sources
from leadtime.aviation.training import TrainingData, report_predictions
from leadtime.functions.clock import week_start
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.ml.classifiers import boosted_trees
from leadtime.ml.scaling import column_means
from leadtime.ml.tuning import Stopwatch
from leadtime.operators.evaluation import CONFUSION_CELLS
from leadtime.operators.selection import MAX_SLOWDOWN
from leadtime.sources.stored import store
from leadtime.sources.workspace import scratch_table

WEEK = timedelta(days=7)

# Column holding the latest scheduled departure per aircraft and day.
_DAY_END = "aircraft_day_end"


class ModelSelectionResult(NamedTuple):
    """The saved predictions and the model selection and evaluation report for one week."""

    predictions: DataFrame
    report: DataFrame


class WeeklyTrainer:
    """Prepares flight data once and reuses it across weekly runs, writing each week to its own directory."""

    def __init__(
        self, stages: FlightStages, output_dir: str, seed: int = DEFAULT_SEED
    ) -> None:
        self.spark = stages.spark
        self.output_dir = output_dir
        self.seed = seed
        flights = stages.timed_flights([*PREVIOUS_LEG_COLUMNS, *SOURCE_COLUMNS]).filter(
            isnotnull(SCHEDULED_DEPARTURE)
        )
        day_end = F.max(SCHEDULED_DEPARTURE).over(
            Window.partitionBy(*AIRCRAFT_DAY_KEYS)
        )
        joined = stages.with_weather(
            with_previous_leg(flights).withColumn(_DAY_END, day_end)
        )
        required = {
            *FEATURE_SOURCES,
            *AIRCRAFT_DAY_KEYS,
            *PREVIOUS_LEG_ATTRIBUTES,
            _DAY_END,
        }
        self.flights = scratch_table(
            joined.select(*(name for name in joined.columns if name in required)),
            "flights",
        )

    def latest_weeks(self, count: int) -> list[date]:
        """Return the last ``count`` Mondays on or before the latest scheduled departure, in ascending order."""
        latest_monday = self.flights.agg(
            week_start(F.max(SCHEDULED_DEPARTURE))
        ).first()[0]
        if latest_monday is None:
            raise ValueError("There are no flights to predict.")
        return [latest_monday - WEEK * offset for offset in reversed(range(count))]

    def retrain(self, monday: date) -> DataFrame:
        """Train the production model and save it with the week's predictions, overwriting that week's output."""
        data = self._history(monday)
        return self._publish(
            monday, data, data.fit("boosted_trees", boosted_trees(seed=self.seed))
        )

    def reselect(
        self, monday: date, max_slowdown: float = MAX_SLOWDOWN
    ) -> ModelSelectionResult:
        """Like ``retrain``, but rerun model selection and tuning, and also save the model comparison and a report."""
        data = self._history(monday)
        trained = auto_train(data, max_slowdown=max_slowdown)
        store(trained.comparison.report(), f"{self._folder(monday)}/comparison")
        stopwatch = Stopwatch()
        predictions = self._publish(
            monday, data, trained.model, f"'{trained.model.name}' AS model_name"
        )
        test_metrics = report_predictions(predictions)
        stage_report = trained.report(test_metrics.f_beta_score, stopwatch.elapsed_ms())
        report = stage_report.selectExpr(
            f"DATE '{monday}' AS week_start",
            "position",
            "stage",
            f"{data.train_rows}L AS history_rows",
            f"{sum(test_metrics[cell] for cell in CONFUSION_CELLS)}L AS week_rows",
            f"{test_metrics.tp + test_metrics.fn}L AS week_late",
            *stage_report.drop("position", "stage").columns,
            *(
                f"if(stage = 'test', {test_metrics[cell]}L, NULL) AS {cell}"
                for cell in CONFUSION_CELLS
            ),
        )
        return ModelSelectionResult(
            predictions, store(report, f"{self._folder(monday)}/report")
        )

    def _folder(self, monday: date) -> str:
        return f"{self.output_dir}/weeks/{monday}"

    def _publish(
        self, monday: date, data: TrainingData, model: DelayModel, *extra_exprs: str
    ) -> DataFrame:
        model.save(self.spark, f"{self._folder(monday)}/model")
        week_flights = self.flights.filter(_scheduled_in(monday, monday + WEEK))
        predictions = model.predict_joined(week_flights).selectExpr(
            KEY,
            f"DATE '{monday}' AS week_start",
            f"{data.train_rows}L AS history_rows",
            *extra_exprs,
            LABEL,
            "probability",
            "prediction",
        )
        return store(predictions, f"{self._folder(monday)}/predictions")

    def _history(self, monday: date) -> TrainingData:
        if monday.weekday() != 0:
            raise ValueError(f"A week starts on a Monday, and {monday} is none.")
        # To avoid leakage from the prediction week, recompute previous legs after filtering aircraft days that span
        # the cutoff. Earlier aircraft days keep their previous legs, which every weekly run reads from the same table.
        is_complete = col(_DAY_END) < _midnight(monday)
        relinked = pin_feature_sources(
            with_previous_leg(
                self.flights.filter(_scheduled_before(monday) & ~is_complete)
            )
        )
        history = (
            self.flights.filter(is_complete)
            .select(*relinked.columns)
            .unionByName(relinked)
        )
        weather_means = column_means(history, WEATHER_FEATURES)
        return TrainingData(
            derive_features(history, weather_means),
            lit("train"),
            weather_means,
            self.seed,
        )


def _midnight(day: date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")


def _scheduled_before(day: date) -> Column:
    return col(SCHEDULED_DEPARTURE) < _midnight(day)


def _scheduled_in(start_date: date, end_date: date) -> Column:
    return _scheduled_before(end_date) & ~_scheduled_before(start_date)
