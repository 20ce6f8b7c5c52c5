"""Run flight-delay and link-graph jobs on Spark."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadtime.aviation.airports import load_airport_list
from leadtime.aviation.features import HELD_OUT_YEAR
from leadtime.aviation.stages import FlightStages, RawInputs
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.operators.selection import MAX_SLOWDOWN
from leadtime.plans.catalog import JOBS
from leadtime.plans.modelling.end_to_end import (
    raw_files_to_predictions,
    scheduled_flight_forecast,
    weekly_reselect,
    weekly_retrain,
)
from leadtime.session import build_session
from leadtime.sources.periods import PERIOD_NAME_LENGTH
from leadtime.sources.stored import RevisionStore, store
from leadtime.sources.tables import read_parquet
from leadtime.streaming import jobs as streams
from leadtime.streaming.flights import (
    CleanFlightTable,
    FlightWeatherTable,
    PreviousLegTable,
)
from leadtime.streaming.forecasts import ForecastQualityTable
from leadtime.streaming.weather import WeatherSummaryTable

_RAW_TABLES = [field.name for field in fields(RawInputs)]
_MERGED_TABLES = {
    "flights": CleanFlightTable,
    "weather": WeatherSummaryTable,
    "forecasts": ForecastQualityTable,
}

# Additional options required by each stream type.
_STREAM_OPTIONS = {
    "flights": (),
    "weather": (),
    "forecasts": (),
    "previous-legs": ("data",),
    "flight-weather": ("data", "reports"),
    "predictions": ("model",),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("leadtime").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list_jobs(_: Namespace) -> None:
    """Show the ready-made jobs."""
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(options: Namespace) -> None:
    """Run one ready-made job on a data folder, and show or store its result."""
    job = JOBS[options.job]
    overrides = {
        "output_dir": options.output,
        "stage_dir": options.stages,
        "refresh": options.refresh or None,
        "seed": options.seed,
    }
    job_kwargs = {name: value for name, value in overrides.items() if value is not None}
    unsupported_args = job_kwargs.keys() - inspect.signature(job).parameters.keys()
    if unsupported_args:
        raise SystemExit(
            f"{options.job} has no setting {', '.join(sorted(unsupported_args))}."
        )
    result = job(build_session(options.job), options.data, **job_kwargs)
    (store(result, options.save) if options.save else result).show(
        options.rows, truncate=False
    )


def _predict(options: Namespace) -> None:
    """Go from the raw tables to a tuned model and its stored predictions for the held-out year."""
    inputs = _resolve_raw_inputs(options)
    job_kwargs = {
        name: getattr(options, name)
        for name in ("refresh", "seed", "held_out_year", "max_slowdown")
    }
    raw_files_to_predictions(
        build_session("predict"), inputs, options.output, **job_kwargs
    )


def _retrain(options: Namespace) -> None:
    """Train on all flights before a Monday, and store the predictions for the week from then."""
    inputs = _resolve_raw_inputs(options)
    job = weekly_reselect if options.reselect else weekly_retrain
    job(
        build_session("retrain"),
        inputs,
        options.output,
        options.week,
        options.seed,
        options.weather_summary,
    )


def _forecast(options: Namespace) -> None:
    """Apply a stored model to every scheduled flight of a year, as of two hours before its departure."""
    inputs = _resolve_raw_inputs(options)
    job_kwargs = {
        "model_path": options.model,
        "year": options.year,
        "seed": options.seed,
    }
    scheduled_flight_forecast(
        build_session("forecast"), inputs, options.output, **job_kwargs
    )


def _load_airports(options: Namespace) -> None:
    """Store the airport CSV file as Parquet, and print where it is."""
    spark = build_session("load-airports")
    load_airport_list(spark, options.csv, options.output, options.refresh)
    print(RevisionStore(spark, options.output).latest())


def _merge_batch(options: Namespace) -> None:
    """Merge one delivery of raw rows into a stored table."""
    spark = build_session("merge")
    table = _MERGED_TABLES[options.kind](spark, options.output, options.period)
    table.merge(read_parquet(spark, options.delivery), options.id)


def _run_stream(options: Namespace) -> None:
    """Keep a stored table current as files arrive in a folder."""
    missing = [
        f"--{name}"
        for name in _STREAM_OPTIONS[options.kind]
        if not getattr(options, name)
    ]
    if missing:
        raise SystemExit(f"Following {options.kind} needs {' and '.join(missing)}.")
    _start_stream(build_session(f"follow-{options.kind}"), options).awaitTermination()


def _start_stream(spark: SparkSession, options: Namespace) -> StreamingQuery:
    source = options.folder
    output = options.output
    period = options.period
    trigger = streams.TriggerConfig(options.files_per_batch, options.every)
    if options.kind == "predictions":
        return streams.score_flights(spark, source, options.model, output, trigger)
    if options.kind == "weather":
        return streams.start_weather_stream(
            spark, source, WeatherSummaryTable(spark, output, period), trigger
        )
    if options.kind == "forecasts":
        return streams.start_forecast_stream(
            spark, source, ForecastQualityTable(spark, output, period), trigger
        )
    if options.kind == "flights":
        return streams.start_flight_stream(
            spark, source, CleanFlightTable(spark, output, period), trigger
        )
    airports = FlightStages(spark, options.data).airports
    if options.kind == "previous-legs":
        return streams.start_flight_stream(
            spark, source, PreviousLegTable(spark, output, airports, period), trigger
        )
    table = FlightWeatherTable(spark, output, airports, period)
    return streams.start_flight_weather_stream(
        spark, source, options.reports, table, trigger
    )


def _resolve_raw_inputs(options: Namespace) -> RawInputs:
    table_paths = {
        name: getattr(options, name) for name in _RAW_TABLES if getattr(options, name)
    }
    if options.data:
        return replace(RawInputs.under(options.data), **table_paths)
    if len(table_paths) < len(_RAW_TABLES):
        raise SystemExit(f"Give --data, or all of --{', --'.join(_RAW_TABLES)}.")
    return RawInputs(**table_paths)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="leadtime", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_jobs)

    run = add_command("run", _run_job)
    run.add_argument(
        "job", choices=JOBS, metavar="job", help="a name from the list command"
    )
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--output", help="folder for what the job itself stores")
    run.add_argument(
        "--stages", help="folder of stored stages that a model or search starts from"
    )
    run.add_argument("--save", help="location at which to store the result")
    run.add_argument("--rows", type=int, default=20, help="number of rows to show")
    run.add_argument("--seed", type=int)

    predict = add_command("predict", _predict)
    retrain = add_command("retrain", _retrain)
    predict.add_argument("--held-out-year", type=int, default=HELD_OUT_YEAR)
    predict.add_argument(
        "--max-slowdown",
        type=float,
        default=MAX_SLOWDOWN,
        help="run-time factor a gain may cost",
    )
    retrain.add_argument(
        "--week",
        type=date.fromisoformat,
        help="a Monday; by default the two latest weeks",
    )
    retrain.add_argument(
        "--reselect",
        action="store_true",
        help="choose and tune the model anew, for one week",
    )
    retrain.add_argument(
        "--weather-summary",
        help="a merged weather table to use instead of the raw weather",
    )
    forecast = add_command("forecast", _forecast)
    forecast.add_argument(
        "--model",
        help="location of a stored model; by default one is fitted on the earlier years",
    )
    forecast.add_argument("--year", type=int, default=HELD_OUT_YEAR)
    for command in (predict, retrain, forecast):
        command.add_argument("--data", help="folder of <table>.parquet inputs")
        for table in _RAW_TABLES:
            command.add_argument(
                f"--{table}", help=f"location of the {table}, if not in the data folder"
            )
        command.add_argument("--seed", type=int, default=DEFAULT_SEED)

    load_airports = add_command("load-airports", _load_airports)
    load_airports.add_argument("csv", help="the header-less airport list")

    merge = add_command("merge", _merge_batch)
    merge.add_argument("kind", choices=_MERGED_TABLES)
    merge.add_argument("delivery", help="Parquet file or folder")
    merge.add_argument(
        "--id",
        required=True,
        help="name of the delivery; one that was merged before is skipped",
    )

    follow = add_command("follow", _run_stream)
    follow.add_argument("kind", choices=_STREAM_OPTIONS)
    follow.add_argument("folder", help="where the Parquet files arrive")
    follow.add_argument(
        "--reports", help="where weather files arrive, for flight-weather"
    )
    follow.add_argument(
        "--data",
        help="folder with airports and stations, for previous-legs and flight-weather",
    )
    follow.add_argument("--model", help="location of a stored model, for predictions")
    follow.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    follow.add_argument(
        "--files-per-batch", type=int, default=streams.TriggerConfig().files_per_batch
    )

    for command in (predict, retrain, forecast, load_airports, merge, follow):
        command.add_argument("--output", required=True, help="folder to store into")
    for command in (run, predict, load_airports):
        command.add_argument(
            "--refresh", action="store_true", help="build stored stages anew"
        )
    for command in (merge, follow):
        command.add_argument(
            "--period",
            choices=PERIOD_NAME_LENGTH,
            help="partitioning of a new table (month)",
        )
    return parser
