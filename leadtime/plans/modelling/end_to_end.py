"""Automated end-to-end jobs, from raw files to saved predictions."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadtime.aviation.autotrain import auto_train
from leadtime.aviation.features import HELD_OUT_YEAR
from leadtime.aviation.flights import (
    FORECAST_TIME,
    KEY,
    KNOWN_DELAY,
    LABEL,
    PREVIOUS_KEY,
    SCHEDULED_DEPARTURE,
)
from leadtime.aviation.model import DelayModel
from leadtime.aviation.schedule import forecast_schedule
from leadtime.aviation.stages import FlightStages, RawInputs
from leadtime.aviation.training import TrainingData, report_predictions
from leadtime.aviation.weekly import WeeklyTrainer
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.ml.classifiers import boosted_trees
from leadtime.ml.tuning import Stopwatch
from leadtime.ml.validation import run_concurrently
from leadtime.operators.selection import MAX_SLOWDOWN
from leadtime.sources.stored import store
from leadtime.sources.workspace import resolve_output_dir
from leadtime.streaming.weather import WeatherSummaryTable

# Input features written with each forecast to help explain the prediction.
_OUTPUT_FEATURES = (f"{KNOWN_DELAY}_log", "wind_speed_mean_log", "temperature_mean_log")


def raw_files_to_predictions(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str | None = None,
    refresh: bool = False,
    seed: int = DEFAULT_SEED,
    held_out_year: int = HELD_OUT_YEAR,
    max_slowdown: float = MAX_SLOWDOWN,
) -> DataFrame:
    """Build the pipeline stages, select and tune a model, and save it with its predictions for the holdout year.

    ``inputs`` is a data directory or the four separate input paths. Rerunning with the same ``output_dir``
    reuses completed stages and builds the rest; ``refresh`` forces a full rebuild.
    """
    output_path = resolve_output_dir(spark, output_dir)
    data = TrainingData.from_stages(
        FlightStages(spark, inputs, output_path, refresh, held_out_year), seed
    )
    predictions = _publish(
        spark, auto_train(data, max_slowdown=max_slowdown).model, data.test, output_path
    )
    report_predictions(predictions)
    return predictions.drop("probability")


def delay_model_auto_train(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Select, tune and evaluate a model, and report the model comparison, the tuned model and its test score."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    result = auto_train(data)
    stopwatch = Stopwatch()
    test_metrics = report_predictions(
        _publish(spark, result.model, data.test, resolve_output_dir(spark, output_dir))
    )
    return result.report(test_metrics.f_beta_score, stopwatch.elapsed_ms())


def scheduled_flight_forecast(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str | None = None,
    model_path: str | None = None,
    year: int = HELD_OUT_YEAR,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Write a forecast for every flight scheduled in ``year``, using data available two hours before departure.

    Flights that did not operate are included. The model is loaded from ``model_path``. If no path is provided,
    the production model is first fitted on the earlier years and saved alongside the forecasts.
    """
    output_path = resolve_output_dir(spark, output_dir)
    stages = FlightStages(spark, inputs, stage_dir, held_out_year=year)
    if model_path is None:
        model_path = f"{output_path}/model"
        TrainingData.from_stages(stages, seed).fit(
            "boosted_trees", boosted_trees(seed=seed)
        ).save(spark, model_path)
    schedule = stages.raw_flights.filter(col("year") == year)
    model = DelayModel.load(spark, model_path)
    forecasts = forecast_schedule(
        model, schedule, stages.airports, stages.weather_readings
    )
    output_df = forecasts.select(
        KEY,
        FORECAST_TIME,
        PREVIOUS_KEY,
        *_OUTPUT_FEATURES,
        LABEL,
        "probability",
        "prediction",
    )
    return store(output_df, f"{output_path}/forecasts")


def weekly_retrain(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str | None = None,
    week: date | None = None,
    seed: int = DEFAULT_SEED,
    weather_summary: str | None = None,
) -> DataFrame:
    """Train on all flights before ``week`` (a Monday), and save the model with its predictions for that week.

    If ``week`` is omitted, the job processes the week of the latest flight and the preceding (last complete) week.
    ``weather_summary`` is the path to a ``WeatherSummaryTable`` to use instead of the raw weather data.
    """
    trainer = _build_weekly_trainer(spark, inputs, output_dir, seed, weather_summary)
    weeks = [week] if week else trainer.latest_weeks(2)
    return reduce(
        DataFrame.unionByName, run_concurrently(spark, trainer.retrain, weeks)
    )


def weekly_reselect(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str | None = None,
    week: date | None = None,
    seed: int = DEFAULT_SEED,
    weather_summary: str | None = None,
    max_slowdown: float = MAX_SLOWDOWN,
) -> DataFrame:
    """Rerun model selection and tuning on all flights before ``week`` (a Monday).

    Saves the comparison, the model and that week's predictions. ``week`` defaults to the last complete week.
    """
    trainer = _build_weekly_trainer(spark, inputs, output_dir, seed, weather_summary)
    return trainer.reselect(
        week or trainer.latest_weeks(2)[0], max_slowdown
    ).predictions


def weekly_model_reselection(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str | None = None,
    week: date | None = None,
    seed: int = DEFAULT_SEED,
    weather_summary: str | None = None,
    max_slowdown: float = MAX_SLOWDOWN,
) -> DataFrame:
    """Select, tune and save a model for each week, and report the comparison, the selected model and its performance.

    If ``week`` is omitted, the job processes the week of the latest flight and the preceding week. Weeks run
    sequentially because run time is a model selection criterion.
    """
    trainer = _build_weekly_trainer(spark, inputs, output_dir, seed, weather_summary)
    weeks = [week] if week else trainer.latest_weeks(2)
    return reduce(
        DataFrame.unionByName,
        (trainer.reselect(week_start, max_slowdown).report for week_start in weeks),
    )


def _build_weekly_trainer(
    spark: SparkSession,
    inputs: RawInputs | str,
    output_dir: str | None,
    seed: int,
    weather_summary: str | None,
) -> WeeklyTrainer:
    stages = FlightStages(spark, inputs)
    if weather_summary:
        summary_table = WeatherSummaryTable(spark, weather_summary)
        if summary_table.totals.read().isEmpty():
            raise FileNotFoundError(
                f"No weather summary is stored at {weather_summary}."
            )
        stages.use_weather_summary(summary_table.read())
    return WeeklyTrainer(stages, resolve_output_dir(spark, output_dir), seed)


def _publish(
    spark: SparkSession, model: DelayModel, flights: DataFrame, folder: str
) -> DataFrame:
    """Save a model and its predictions, and return the predictions read back from storage."""
    model.save(spark, f"{folder}/model")
    predictions = model.predict(flights).select(
        KEY,
        SCHEDULED_DEPARTURE,
        LABEL,
        lit(model.name).alias("model_name"),
        "probability",
        "prediction",
    )
    return store(predictions, f"{folder}/predictions")
