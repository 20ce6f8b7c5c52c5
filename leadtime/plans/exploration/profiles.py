"""Column profiling jobs for the raw flights and downstream pipeline stages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from leadtime.aviation.airports import filter_eligible_airports
from leadtime.aviation.features import CONTINUOUS_FEATURES
from leadtime.aviation.flights import KEY, LABEL, read_distinct_flights
from leadtime.aviation.stages import FlightStages
from leadtime.aviation.training import TrainingData
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.operators.columns import numeric_columns
from leadtime.operators.profiling import (
    PROFILE_STATISTICS,
    correlation_matrix,
    histogram,
    profile,
)
from leadtime.operators.sampling import sample_fraction
from leadtime.sources.tables import read_table
from leadtime.sources.workspace import resolve_output_dir

SAMPLE_FRACTION = 0.1


def flight_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw flight columns that have a ``kind`` in the data dictionary, with statistics for "numerical" ones."""
    flights = read_table(spark, data_dir, "flights")
    entries = _read_data_dictionary(spark, data_dir).filter("kind IS NOT NULL")
    profile_df = profile(
        flights.select(*_filter_dictionary_columns(entries, flights.columns))
    )
    statistics = [
        when(col("kind") == "numerical", col(name)).alias(name)
        for name in PROFILE_STATISTICS
    ]
    joined_df = profile_df.join(entries, "column_name")
    return joined_df.select(
        "column_name", "description", "kind", *statistics, "null_percent"
    )


def sampled_flight_profile(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile all raw flight columns, sampling the rows for speed."""
    profile_df = profile(
        read_table(spark, data_dir, "flights"), digits=2, fraction=fraction, seed=seed
    )
    return _add_descriptions(profile_df, _read_data_dictionary(spark, data_dir))


def stage_profile_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Profile a sample of every table from the raw inputs to the model input, to show where rows or values are lost.

    Pass the ``output_dir`` of a previous run to profile the stages it materialized.
    """
    stages = FlightStages(spark, data_dir, resolve_output_dir(spark, output_dir))
    raw_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("airports", "stations", "flights", "weather")
    }
    tables = {
        "raw_airports": raw_tables["airports"],
        "eligible_airports": filter_eligible_airports(raw_tables["airports"]),
        "raw_stations": raw_tables["stations"],
        "station_match": stages.station_match,
        "raw_flights": raw_tables["flights"],
        "clean_flights": stages.clean_flights(
            ["dest", "dep_delay", "arr_delay", "air_time", LABEL]
        ),
        "raw_weather": raw_tables["weather"],
        "weather_readings": stages.weather_readings,
        "weather_summary": stages.weather_summary,
        "joined_flights": stages.feature_sources,
        "features": stages.features,
        "model_input": TrainingData.from_stages(stages).rows,
    }
    profiles = [
        profile(df, digits=2, fraction=fraction, seed=seed + stage_no).withColumns(
            {"stage_no": lit(stage_no), "stage": lit(name)}
        )
        for stage_no, (name, df) in enumerate(tables.items(), start=1)
    ]
    return _add_descriptions(
        reduce(DataFrame.unionByName, profiles),
        _read_data_dictionary(spark, data_dir),
        "stage_no",
        "stage",
    )


def flight_histograms(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Compute equal-width histograms for raw flight columns marked as numerical features in the data dictionary."""
    flights = read_table(spark, data_dir, "flights")
    entries = _read_data_dictionary(spark, data_dir).filter(
        "kind = 'numerical' AND is_feature"
    )
    return histogram(
        flights, _filter_dictionary_columns(entries, numeric_columns(flights)), bins
    )


def feature_histograms(spark: SparkSession, data_dir: str, bins: int = 15) -> DataFrame:
    """Compute equal-width histograms for the continuous features, to check whether log transforms reduced skew."""
    return histogram(FlightStages(spark, data_dir).features, CONTINUOUS_FEATURES, bins)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations across the label and the continuous features."""
    features = FlightStages(spark, data_dir, clean_by_stop=True).features
    return correlation_matrix(features, [LABEL, *CONTINUOUS_FEATURES])


def flight_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = SAMPLE_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the deduplicated flights."""
    columns = ["year", "origin", "dest", "dep_delay", LABEL]
    flights = read_distinct_flights(spark, data_dir, columns)
    return sample_fraction(flights, fraction, KEY, seed).select(KEY, *columns)


def _read_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark,
        data_dir,
        "flight_dictionary",
        ["column_name", "description", "kind", "is_feature"],
    )


def _filter_dictionary_columns(entries: DataFrame, columns: list[str]) -> list[str]:
    """Return the sorted subset of ``columns`` found in the data dictionary ``entries``."""
    matched_df = (
        entries.filter(col("column_name").isin(columns))
        .select("column_name")
        .distinct()
    )
    return sorted(row.column_name for row in matched_df.collect())


def _add_descriptions(
    profile_df: DataFrame, dictionary_df: DataFrame, *leading_columns: str
) -> DataFrame:
    return profile_df.join(dictionary_df, "column_name", "left").select(
        *leading_columns,
        "column_name",
        "description",
        "total_rows",
        "sample_rows",
        *PROFILE_STATISTICS,
        "null_percent",
    )
