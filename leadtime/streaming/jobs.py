"""Structured Streaming jobs that ingest directories of Parquet files.

Each job stores its checkpoint alongside its output. On restart it replays at most one micro-batch, which
the table identifies by stream ID and batch ID, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leadtime.aviation.flights import KEY, KEY_COLUMNS, LABEL, SCHEDULED_DEPARTURE
from leadtime.aviation.model import DelayModel
from leadtime.aviation.training import MODEL_INPUT_SCHEMA
from leadtime.aviation.weather import REPORT_SCHEMA
from leadtime.sources.files import exists, read_json, write_json
from leadtime.sources.tables import repartition_for_parallelism
from leadtime.streaming.flights import (
    RAW_FLIGHT_SCHEMA,
    CleanFlightTable,
    FlightWeatherTable,
    PreviousLegTable,
)
from leadtime.streaming.forecasts import RAW_FORECAST_SCHEMA, ForecastQualityTable
from leadtime.streaming.weather import WeatherSummaryTable

PREDICTION_SCHEMA = "flight_key string, crs_dep_datetime_utc timestamp_ntz, dep_del15 double, probability double, prediction double"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming job.

    With an ``interval`` such as "5 minutes", the job runs until stopped. Without one, it processes the
    available files and exits, which suits scheduled runs.
    """

    files_per_batch: int = 1_000
    interval: str | None = None

    def read(self, spark: SparkSession, input_dir: str, schema: str) -> DataFrame:
        """Read the Parquet files under ``input_dir`` as a stream."""
        # By default, Spark ignores new files whose modification time is over a week older than the newest file's.
        options = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxFileAge": "36500d",
            "recursiveFileLookup": True,
        }
        return spark.readStream.schema(schema).options(**options).parquet(input_dir)

    def writer(self, stream: DataFrame, output_dir: str) -> DataStreamWriter:
        """Return a stream writer that checkpoints under ``output_dir``."""
        writer = stream.writeStream.option(
            "checkpointLocation", f"{output_dir}/progress"
        )
        return (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )


def start_weather_stream(
    spark: SparkSession,
    input_dir: str,
    table: WeatherSummaryTable,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that merges raw weather reports into the half-hour summary."""

    def merge_batch(batch_df: DataFrame, delivery_id: str) -> None:
        table.merge(repartition_for_parallelism(batch_df), delivery_id)

    return _start_merge_stream(
        trigger.read(spark, input_dir, REPORT_SCHEMA), merge_batch, table.path, trigger
    )


def start_flight_stream(
    spark: SparkSession,
    input_dir: str,
    table: CleanFlightTable | PreviousLegTable,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that merges raw flights into a clean flight or previous-leg table."""
    return _start_merge_stream(
        trigger.read(spark, input_dir, RAW_FLIGHT_SCHEMA),
        table.merge,
        table.path,
        trigger,
    )


def start_forecast_stream(
    spark: SparkSession,
    input_dir: str,
    table: ForecastQualityTable,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that updates each model's weekly metrics from forecasts and their outcomes."""
    return _start_merge_stream(
        trigger.read(spark, input_dir, RAW_FORECAST_SCHEMA),
        table.merge,
        table.path,
        trigger,
    )


def start_flight_weather_stream(
    spark: SparkSession,
    flight_dir: str,
    weather_dir: str,
    table: FlightWeatherTable,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Start a stream that joins flights to weather. One query reads both sources, so the table has a single writer."""
    flights = trigger.read(spark, flight_dir, RAW_FLIGHT_SCHEMA).select(
        struct(*KEY_COLUMNS).alias("flight")
    )
    reports = trigger.read(spark, weather_dir, REPORT_SCHEMA).select(
        struct("*").alias("report")
    )

    def merge_batch(batch_df: DataFrame, delivery_id: str) -> None:
        batch_df.persist()
        try:
            source_dfs = (
                batch_df.filter(isnotnull(source)).select(f"{source}.*")
                for source in ("flight", "report")
            )
            table.merge(*source_dfs, delivery_id)
        finally:
            batch_df.unpersist()

    return _start_merge_stream(
        flights.unionByName(reports, allowMissingColumns=True),
        merge_batch,
        table.path,
        trigger,
    )


def score_flights(
    spark: SparkSession,
    input_dir: str,
    model_path: str,
    output_dir: str,
    trigger: TriggerConfig = TriggerConfig(),
) -> StreamingQuery:
    """Score a stream of model input with a saved model. Read the appended results with ``read_predictions``."""
    predictions = DelayModel.load(spark, model_path).predict(
        trigger.read(spark, input_dir, MODEL_INPUT_SCHEMA)
    )
    output_df = predictions.select(
        KEY, SCHEDULED_DEPARTURE, LABEL, "probability", "prediction"
    )
    return trigger.writer(output_df, output_dir).start(
        f"{output_dir}/predictions", format="parquet"
    )


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions that ``score_flights`` has committed so far."""
    return spark.read.schema(PREDICTION_SCHEMA).parquet(f"{output_dir}/predictions")


def _start_merge_stream(
    stream: DataFrame,
    merge_fn: Callable[[DataFrame, str], None],
    output_dir: str,
    trigger: TriggerConfig,
) -> StreamingQuery:
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        merge_fn(
            batch_df, f"stream-{_claim_table_ownership(spark, output_dir)}-{batch_id}"
        )

    return trigger.writer(stream, output_dir).foreachBatch(process_batch).start()


def _claim_table_ownership(spark: SparkSession, output_dir: str) -> str:
    """Claim the table and return this stream's ID, which is stable across restarts. Raise if another stream owns it."""
    stream_id = read_json(spark, f"{output_dir}/progress/metadata")["id"]
    owner_path = f"{output_dir}/stream.json"
    if not exists(spark, owner_path):
        write_json(spark, owner_path, {"id": stream_id})
    if read_json(spark, owner_path)["id"] != stream_id:
        raise RuntimeError(
            f"{output_dir} was fed by another stream, whose files this one would count again. "
            "Restore its progress folder, or follow into a new table."
        )
    return stream_id
