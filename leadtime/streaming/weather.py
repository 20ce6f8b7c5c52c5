"""Incrementally updated half-hour weather summary that handles late-arriving reports."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadtime.aviation.weather import (
    MEASURES,
    decode_reports,
    aggregate_half_hour_totals,
)
from leadtime.operators.buckets import combine_totals, finalize_summary, totals_schema
from leadtime.sources.periods import PeriodPartitionedTable
from leadtime.sources.tables import estimate_row_count

_KEY_COLUMNS = ["station_id"]


class WeatherSummaryTable:
    """Stores sums and counts so that means stay correct when a half-hour bucket spans several deliveries.

    Partial aggregates are appended per delivery and merged on read, so a late report does not rewrite its partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period: str | None = None,
        measures: Sequence[str] = MEASURES,
    ) -> None:
        self.path = path
        self.measures = measures
        self.totals = PeriodPartitionedTable(
            spark,
            f"{path}/totals",
            f"station_id string, {totals_schema(measures)}",
            "bucket_start",
            period,
        )

    def merge(
        self, reports: DataFrame, delivery_id: str, stations: DataFrame | None = None
    ) -> None:
        """Merge raw reports, optionally filtered to ``stations``.

        Reports are not deduplicated, so idempotency depends on ``delivery_id`` alone.
        """
        totals = aggregate_half_hour_totals(
            decode_reports(reports, stations), self.measures
        )
        self.totals.append(totals, self._combine, delivery_id)

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Return the summary of the reports merged so far, optionally limited to ``periods``."""
        return finalize_summary(
            self.totals.read(periods, self._combine_stored), _KEY_COLUMNS, self.measures
        )

    def _combine(self, totals: DataFrame) -> DataFrame:
        return combine_totals(totals, _KEY_COLUMNS, self.measures)

    def _combine_stored(self, stored_totals: DataFrame) -> DataFrame:
        """Combine stored totals. There is no key skew: a bucket has at most one row per append, and a period has few appends."""
        return combine_totals(
            stored_totals,
            _KEY_COLUMNS,
            self.measures,
            even_rows=estimate_row_count(stored_totals),
        )
