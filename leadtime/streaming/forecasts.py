"""Incrementally updated table of weekly forecast quality metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadtime.aviation.flights import LABEL
from leadtime.functions.clock import week_start
from leadtime.functions.missing import is_binary
from leadtime.operators.columns import schema_names
from leadtime.operators.evaluation import confusion_counts, with_f_beta
from leadtime.sources.periods import PeriodPartitionedTable

# The forecast log columns that the table reads.
RAW_FORECAST_SCHEMA = (
    "model_name string, fl_date string, op_unique_carrier string, op_carrier_fl_num string, origin string, "
    "crs_dep_time int, dep_del15 double, prediction double"
)

_SCORED_FORECAST_SCHEMA = f"{RAW_FORECAST_SCHEMA}, week_start date"
_WEEKLY_METRICS_SCHEMA = "model_name string, week_start date, tp bigint, fp bigint, tn bigint, fn bigint, f_beta_score double"


class ForecastQualityTable:
    """Confusion counts and F0.5 score per model and week.

    Scored forecasts are stored alongside the counts so that duplicates are detected however late they arrive.
    """

    def __init__(
        self, spark: SparkSession, path: str, period: str | None = None
    ) -> None:
        self.path = path
        self.seen = PeriodPartitionedTable(
            spark, f"{path}/seen", _SCORED_FORECAST_SCHEMA, "week_start", period
        )
        self.weekly = PeriodPartitionedTable(
            spark,
            f"{path}/weekly",
            _WEEKLY_METRICS_SCHEMA,
            "week_start",
            self.seen.period,
        )

    def merge(self, forecasts: DataFrame, delivery_id: str) -> None:
        """Merge forecasts and recompute the metrics for the affected weeks."""
        scored = forecasts.filter(is_binary(LABEL) & is_binary("prediction")).select(
            *schema_names(RAW_FORECAST_SCHEMA),
            week_start(col("fl_date")).alias("week_start"),
        )
        self.seen.merge(scored, lambda update: update.together.distinct(), delivery_id)
        if not self.weekly.has_delivery(delivery_id):
            affected_forecasts = self.seen.read(self.seen.periods_of(delivery_id))
            counts = confusion_counts(
                affected_forecasts, LABEL, by=["model_name", "week_start"]
            )
            self.weekly.write_periods(with_f_beta(counts), delivery_id)

    def read(self) -> DataFrame:
        """Return the stored weekly counts and scores."""
        return self.weekly.read()
