"""Jobs that decode, summarise and audit weather reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from leadtime.aviation.stages import FlightStages
from leadtime.aviation.weather import audit_reading_quality, read_reports
from leadtime.functions.text import composite_key
from leadtime.operators.profiling import find_duplicate_keys
from leadtime.sources.tables import read_table, get_table_path
from leadtime.sources.workspace import resolve_output_dir


def weather_decode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Materialize airport station reports as typed, quality-checked readings."""
    return FlightStages(
        spark, data_dir, resolve_output_dir(spark, output_dir), refresh
    ).weather_readings


def weather_half_hour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, minimum and maximum of the seven measures per airport station and 30-minute bucket."""
    return FlightStages(spark, data_dir).weather_summary


def weather_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count usable, malformed, sentinel and quality-rejected readings per station and measure."""
    return audit_reading_quality(
        read_reports(spark, get_table_path(data_dir, "weather"))
    )


def weather_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (station, timestamp) keys, distinguishing exact duplicates from conflicting versions."""
    duplicates = find_duplicate_keys(
        read_table(spark, data_dir, "weather", ["station", "date"]), ["station", "date"]
    )
    # Cast to string, since date formatting would apply the session time zone.
    truncated_timestamp = substring_index(col("date").cast("string"), ".", 1)
    return duplicates.select(
        col("station").alias("station_id"),
        col("date").alias("read_date"),
        composite_key("station", truncated_timestamp).alias("reading_id"),
        "row_count",
        "versions",
    )
