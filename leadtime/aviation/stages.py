"""Pipeline stages that build the feature table from the four raw inputs."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from leadtime.aviation.airports import (
    AIRPORT_COLUMNS,
    STATION_COLUMNS,
    build_airport_lookup,
    match_nearest_stations,
)
from leadtime.aviation.features import (
    CATEGORICAL_FEATURES,
    HELD_OUT_YEAR,
    LOG_TRANSFORM_COLUMNS,
    SOURCE_COLUMNS,
    WEATHER_FEATURES,
    derive_features,
    is_training_year,
)
from leadtime.aviation.flights import (
    AIRCRAFT_STOP_KEYS,
    CLEANING_COLUMNS,
    KEY,
    LABEL,
    LEGS_PER_TASK,
    PREVIOUS_LEG_COLUMNS,
    SCHEDULED_DEPARTURE,
    TIMING_COLUMNS,
    clean_flights,
    get_scheduled_departures,
    with_previous_leg,
    with_stations_and_times,
)
from leadtime.aviation.weather import (
    decode_reports,
    summarize_half_hours,
    read_reports,
    with_origin_weather,
)
from leadtime.ml.scaling import column_means
from leadtime.operators.columns import require_columns
from leadtime.operators.joins import filter_by_keys
from leadtime.operators.skew import reduce_small_groups
from leadtime.sources.stored import Stage, materialize
from leadtime.sources.tables import read_parquet, create_small_dataframe, get_table_path
from leadtime.sources.workspace import scratch_table

# Columns of the joined flights that are needed to derive features.
FEATURE_SOURCES = frozenset(
    {
        KEY,
        LABEL,
        SCHEDULED_DEPARTURE,
        "crs_dep_datetime_local",
        *SOURCE_COLUMNS,
        *CATEGORICAL_FEATURES,
        *LOG_TRANSFORM_COLUMNS,
    }
)


@dataclass(frozen=True)
class RawInputs:
    """Paths to the raw tables; each is a Parquet file, directory or glob."""

    flights: str
    weather: str
    airports: str
    stations: str

    @classmethod
    def under(cls, data_dir: str) -> RawInputs:
        """Resolve the paths of the four raw tables under ``data_dir``."""
        return cls(*(get_table_path(data_dir, field.name) for field in fields(cls)))


class FlightStages:
    """Builds each pipeline stage lazily, reading only the inputs it needs.

    If ``output_dir`` is set, the station match, decoded weather, feature table and imputation values are
    persisted there, and later runs load them unless ``refresh`` is set. A stage is also rebuilt when an
    upstream stage is newer, so the next run completes an interrupted refresh.

    With ``clean_by_stop``, deduplication and selection of the latest departures share one shuffle, at the cost of
    scanning three columns to detect skewed stop keys. The output rows are the same, but their order may differ.
    """

    def __init__(
        self,
        spark: SparkSession,
        inputs: RawInputs | str,
        output_dir: str | None = None,
        refresh: bool = False,
        held_out_year: int = HELD_OUT_YEAR,
        clean_by_stop: bool = False,
    ) -> None:
        self.spark = spark
        self.inputs = (
            inputs if isinstance(inputs, RawInputs) else RawInputs.under(inputs)
        )
        self.output_dir = output_dir
        self.refresh = refresh
        self.held_out_year = held_out_year
        self.clean_by_stop = clean_by_stop
        self._stored: dict[str, Stage] = {}

    @cached_property
    def station_match(self) -> DataFrame:
        """Eligible airports matched to their nearest weather stations."""

        def build() -> DataFrame:
            airports = read_parquet(self.spark, self.inputs.airports, AIRPORT_COLUMNS)
            return match_nearest_stations(
                airports,
                read_parquet(self.spark, self.inputs.stations, STATION_COLUMNS),
            )

        return self._stage("station_match", build)

    @cached_property
    def airports(self) -> DataFrame:
        """Lookup table of station matches, keyed by airport code."""
        return build_airport_lookup(self.station_match)

    @cached_property
    def weather_readings(self) -> DataFrame:
        """Decoded weather reports for the matched stations."""

        def build() -> DataFrame:
            return decode_reports(
                read_reports(self.spark, self.inputs.weather), self.airports
            )

        return self._stage("weather_readings", build, sources=["station_match"])

    @cached_property
    def weather_summary(self) -> DataFrame:
        """Weather readings aggregated into half-hour windows."""
        return summarize_half_hours(self.weather_readings)

    @cached_property
    def raw_flights(self) -> DataFrame:
        """Raw flight records with lowercase column names."""
        return read_parquet(self.spark, self.inputs.flights)

    def clean_flights(self, columns: Iterable[str] = ()) -> DataFrame:
        """Return the cleaned flights, including the given raw columns."""
        columns = list(columns)
        require_columns(
            self.raw_flights, [*CLEANING_COLUMNS, *columns], source=self.inputs.flights
        )
        if not self.clean_by_stop:
            return clean_flights(self.raw_flights, columns)
        return reduce_small_groups(
            self.raw_flights,
            AIRCRAFT_STOP_KEYS,
            lambda df: clean_flights(df, columns),
            rows_per_task=LEGS_PER_TASK,
        )

    def timed_flights(self, columns: Iterable[str] = ()) -> DataFrame:
        """Return the cleaned flights between matched airports, with station and time columns added."""
        return with_stations_and_times(
            self.clean_flights([*TIMING_COLUMNS, *columns]), self.airports
        )

    def linked_flights(self, columns: Iterable[str] = ()) -> DataFrame:
        """Return ``timed_flights`` enriched with each flight's previous leg."""
        return with_previous_leg(self.timed_flights([*PREVIOUS_LEG_COLUMNS, *columns]))

    def with_weather(self, flights: DataFrame, complete_only: bool = True) -> DataFrame:
        """Join origin weather to timed or linked flights, without imputing missing values."""
        schedule = get_scheduled_departures(self.raw_flights, self.airports)
        return with_origin_weather(
            flights, self.weather_summary, complete_only, schedule
        )

    def use_weather_summary(self, summary: DataFrame) -> None:
        """Use a separately maintained half-hour summary table instead of decoding the raw reports."""
        self.weather_summary = filter_by_keys(summary, self.airports, "station_id")

    @cached_property
    def feature_sources(self) -> DataFrame:
        """The joined flights, pruned to the columns needed to derive features."""
        return pin_feature_sources(
            self.with_weather(self.linked_flights(SOURCE_COLUMNS))
        )

    @cached_property
    def weather_fills(self) -> dict[str, float]:
        """Imputation values: the mean of each weather feature over flights in the training years."""

        def build() -> DataFrame:
            means = column_means(
                self.feature_sources.filter(is_training_year(self.held_out_year)),
                WEATHER_FEATURES,
            )
            return create_small_dataframe(
                self.spark, means.items(), "column_name string, fill_value double"
            )

        return dict(
            self._stage(
                "weather_fills", build, sources=["weather_readings"], per_year=True
            ).collect()
        )

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, with one row per timed flight."""

        def build() -> DataFrame:
            return derive_features(self.feature_sources, self.weather_fills)

        return self._stage("features", build, sources=["weather_fills"], per_year=True)

    def _stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        sources: Iterable[str] = (),
        per_year: bool = False,
    ) -> DataFrame:
        """Build or load the named stage after resolving its upstream stages."""
        if self.output_dir is None:
            return build()
        for source in sources:
            getattr(self, source)
        path = f"{self.output_dir}/{name}" + (
            f"_{self.held_out_year}" if per_year else ""
        )
        upstream = [self._stored[source] for source in sources]
        self._stored[name] = materialize(
            self.spark, path, build, self.refresh, upstream
        )
        return self._stored[name].rows


def pin_feature_sources(joined: DataFrame) -> DataFrame:
    """Materialize the feature source columns so the joins are not recomputed for each fitted statistic."""
    return scratch_table(
        joined.select(*(name for name in joined.columns if name in FEATURE_SOURCES)),
        "feature-sources",
    )
