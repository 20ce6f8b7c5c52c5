"""A table partitioned by calendar period and updated incrementally by deliveries (input batches)."""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Iterable
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat_ws, lit, substring
from pyspark.sql.types import StructType

from leadtime.sources.files import exists, list_matching, read_json, write_json
from leadtime.sources.stored import REVISION_GLOB, RevisionStore
from leadtime.sources.tables import create_small_dataframe
from leadtime.sources.workspace import checkpoint_with_metrics

log = logging.getLogger(__name__)

# Length of the yyyy-MM-dd prefix used as the partition value at each granularity.
PERIOD_NAME_LENGTH = {"day": 10, "month": 7, "year": 4}
DEFAULT_PERIOD = "month"
MAX_APPENDS = 16


class PartitionUpdate(NamedTuple):
    """The partitions a merge overwrites. ``together`` unions existing and incoming rows on the incoming columns."""

    periods: set[str]
    together: DataFrame


class _Manifest(NamedTuple):
    """Commit metadata: the granularity, the output directory (``wrote``) and each partition's active directories."""

    period: str
    wrote: str
    folders: dict[str, list[str]]


class PeriodPartitionedTable:
    """A Parquet table partitioned by the day, month or year of one date column.

    An update writes the affected partitions to a directory named after its delivery, then commits atomically
    by writing a versioned manifest of all active directories. Earlier deliveries are never listed, so update
    cost scales with the size of the delivery rather than the table's history.

    If ``period`` is omitted, an existing table keeps its granularity and a new one uses ``DEFAULT_PERIOD``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        date_column: str,
        period: str | None = None,
    ) -> None:
        if period and period not in PERIOD_NAME_LENGTH:
            raise ValueError(
                f"period must be one of {', '.join(PERIOD_NAME_LENGTH)}, not {period!r}."
            )
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = schema
        self.date_column = date_column
        self._updates = 0
        first_manifest = self._manifest(1)
        if first_manifest and period not in (None, first_manifest.period):
            raise ValueError(
                f"{self.path} is partitioned by period_{first_manifest.period}, not by {period}."
            )
        self.period = (
            first_manifest.period if first_manifest else period or DEFAULT_PERIOD
        )
        self._partition_column = f"period_{self.period}"

    def read(
        self,
        periods: Collection[str] | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the given partitions (all by default), applying ``fold`` to those with uncompacted appends."""
        partition_dirs = [
            dirs
            for name, dirs in self._current().items()
            if periods is None or name in periods
        ]
        compacted_df = self._scan(dirs[0] for dirs in partition_dirs if len(dirs) == 1)
        uncompacted_dirs = [
            directory for dirs in partition_dirs if len(dirs) > 1 for directory in dirs
        ]
        if not uncompacted_dirs:
            return compacted_df
        return compacted_df.unionByName(
            fold(self._scan(uncompacted_dirs)) if fold else self._scan(uncompacted_dirs)
        )

    def merge(
        self,
        incoming_df: DataFrame,
        merge_fn: Callable[[PartitionUpdate], DataFrame],
        delivery_id: str,
        extra_periods: Collection[str] = (),
    ) -> None:
        """Overwrite the affected partitions with the result of ``merge_fn`` on their existing and incoming rows.

        ``extra_periods`` are also passed to ``merge_fn``. Already committed deliveries are skipped.
        """
        if self._skips(delivery_id):
            return
        checkpointed_df, periods = self._pin(incoming_df)
        periods.update(extra_periods)
        combined_df = (
            self.read(periods)
            .select(*checkpointed_df.columns)
            .unionByName(checkpointed_df)
        )
        self.write_periods(merge_fn(PartitionUpdate(periods, combined_df)), delivery_id)

    def append(
        self,
        incoming_df: DataFrame,
        fold: Callable[[DataFrame], DataFrame],
        delivery_id: str,
        max_appends: int = MAX_APPENDS,
    ) -> None:
        """Append mergeable rows without modifying existing data. Already committed deliveries are skipped.

        An affected partition is compacted with ``fold`` only once it has accumulated ``max_appends`` appends.
        """
        if self._skips(delivery_id):
            return
        partition_dirs = self._current()
        periods_to_compact = {
            name for name, dirs in partition_dirs.items() if len(dirs) > max_appends
        }
        if periods_to_compact:
            checkpointed_df, periods = self._pin(incoming_df)
            incoming_df = fold(
                self.read(periods_to_compact & periods).unionByName(checkpointed_df)
            )
        self.write_periods(
            incoming_df,
            delivery_id,
            extending=partition_dirs.keys() - periods_to_compact,
        )

    def write_periods(
        self, rows: DataFrame, delivery_id: str, extending: Collection[str] = ()
    ) -> None:
        """Overwrite each partition present in ``rows``, or append to it if it is listed in ``extending``."""
        partition_dirs = self._current()
        version = self._updates + 1
        conformed_df = rows.to(StructType.fromDDL(self.schema)).withColumn(
            self._partition_column, self._period_name()
        )
        output_dir = self._attempts(delivery_id).add_rows(
            conformed_df, self._partition_column, label=str(version)
        )
        relative_dir = output_dir.removeprefix(f"{self.path}/")
        for partition in list_matching(
            self.spark, output_dir, f"{self._partition_column}=*"
        ):
            name = partition.split("=")[1]
            partition_dirs[name] = [
                *(partition_dirs[name] if name in extending else ()),
                f"{relative_dir}/{partition}",
            ]
        write_json(
            self.spark,
            self._manifest_file(version),
            _Manifest(self.period, relative_dir, partition_dirs)._asdict(),
        )

    def has_delivery(self, delivery_id: str) -> bool:
        """Return whether the delivery has been committed."""
        return self._manifest_of(delivery_id) is not None

    def periods_of(self, delivery_id: str) -> set[str]:
        """Return the periods changed by a committed delivery."""
        manifest = self._manifest_of(delivery_id)
        if manifest is None:
            return set()
        return {
            name
            for name, dirs in manifest.folders.items()
            if dirs[-1].startswith(f"{manifest.wrote}/")
        }

    def superseded_folders(self) -> list[str]:
        """List superseded or orphaned partition directories for a retention job to delete."""
        active_dirs = {
            directory for dirs in self._current().values() for directory in dirs
        }
        all_dirs = list_matching(
            self.spark, self.path, f"deliveries/*/{REVISION_GLOB}/period_*=*"
        )
        candidates = (
            directory
            for directory in all_dirs
            if _parse_update_number(directory.split("/")[2]) <= self._updates
        )
        return [
            f"{self.path}/{directory}"
            for directory in candidates
            if directory not in active_dirs
        ]

    def _skips(self, delivery_id: str) -> bool:
        is_committed = self.has_delivery(delivery_id)
        if is_committed:
            log.info("%s already holds delivery %s", self.path, delivery_id)
        return is_committed

    def _pin(self, incoming_df: DataFrame) -> tuple[DataFrame, set[str]]:
        checkpointed_df, metrics = checkpoint_with_metrics(
            incoming_df, periods=concat_ws(" ", collect_set(self._period_name()))
        )
        return checkpointed_df, set(metrics["periods"].split())

    def _period_name(self) -> Column:
        date_str = col(self.date_column).cast("date").cast("string")
        return coalesce(
            substring(date_str, 1, PERIOD_NAME_LENGTH[self.period]), lit("undated")
        )

    def _scan(self, dirs: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{directory}" for directory in dirs]
        if not paths:
            return create_small_dataframe(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _current(self) -> dict[str, list[str]]:
        """Return the latest manifest's directories, using exponential search from the last known version."""

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._manifest_file(version))

        step = 1
        while not is_missing(self._updates + step):
            self._updates, step = self._updates + step, 2 * step
        self._updates += bisect_left(
            range(self._updates + 1, self._updates + step), True, key=is_missing
        )
        return self._manifest(self._updates).folders if self._updates else {}

    def _attempts(self, delivery_id: str) -> RevisionStore:
        """Return the store of a delivery's write attempts, each labelled with its target manifest version."""
        return RevisionStore(
            self.spark,
            f"{self.path}/deliveries/id-{quote(delivery_id, safe='').replace('%', '+')}",
        )

    def _manifest_of(self, delivery_id: str) -> _Manifest | None:
        attempts = self._attempts(delivery_id)
        for name in attempts.started():
            manifest = self._manifest(_parse_update_number(name))
            if (
                manifest
                and f"{self.path}/{manifest.wrote}" == f"{attempts.path}/{name}"
            ):
                return manifest
        return None

    def _manifest(self, number: int) -> _Manifest | None:
        manifest_path = self._manifest_file(number)
        return (
            _Manifest(**read_json(self.spark, manifest_path))
            if exists(self.spark, manifest_path)
            else None
        )

    def _manifest_file(self, number: int) -> str:
        return f"{self.path}/manifests/{number:08d}.json"


def _parse_update_number(revision_name: str) -> int:
    return int(revision_name.partition("-")[2])
