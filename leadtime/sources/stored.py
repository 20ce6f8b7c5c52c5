"""Versioned result storage with safe overwrites.

Every write goes to a new numbered subdirectory, a *revision*, which is committed only once it contains
Spark's ``_SUCCESS`` marker. Partial writes therefore cannot corrupt data, readers of earlier revisions
are unaffected, and nothing is ever deleted. Concurrent writers to the same path are not supported.
"""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from leadtime.sources.files import list_matching, write_json

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_SUCCESS"

_REVISION_DIGITS = 8
REVISION_GLOB = "v" + "[0-9]" * _REVISION_DIGITS + "*"


class RevisionStore:
    """Manage the numbered revision directories under a base path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def started(self) -> list[str]:
        """Return the names of all revisions, committed or not, oldest first."""
        return list_matching(self.spark, self.path, REVISION_GLOB)

    def finished(self) -> list[str]:
        """Return the names of committed revisions, oldest first."""
        markers = list_matching(
            self.spark, self.path, f"{REVISION_GLOB}/{SUCCESS_MARKER}"
        )
        return [marker.split("/")[0] for marker in markers]

    def is_current(self) -> bool:
        """Return whether a revision exists and the latest write attempt was committed."""
        committed = self.finished()
        return bool(committed) and committed[-1] == self.started()[-1]

    def latest(self) -> str:
        """Return the directory of the latest committed revision."""
        committed = self.finished()
        if not committed:
            raise FileNotFoundError(f"Nothing complete is stored at {self.path}.")
        return f"{self.path}/{committed[-1]}"

    def superseded_folders(self) -> list[str]:
        """List directories older than the latest committed revision for a retention job to delete."""
        latest_committed = max(self.finished(), default="")
        return [
            f"{self.path}/{name}" for name in self.started() if name < latest_committed
        ]

    def next_folder(self, label: str = "") -> str:
        """Return the directory for the next revision, suffixed with ``label`` if given."""
        revisions = self.started()
        next_number = (
            int(revisions[-1][1 : 1 + _REVISION_DIGITS]) + 1 if revisions else 1
        )
        return f"{self.path}/v{next_number:0{_REVISION_DIGITS}d}" + (
            f"-{label}" if label else ""
        )

    def add(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with the next revision directory, then write the success marker."""
        revision_dir = self.next_folder()
        write_fn(revision_dir)
        write_json(self.spark, f"{revision_dir}/{SUCCESS_MARKER}", {})

    def add_rows(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        label: str = "",
        **options: str,
    ) -> str:
        """Write ``rows`` as the next revision with the given Parquet writer options and return its directory."""
        revision_dir = self.next_folder(label)
        # Rebalance to limit files per partition while still splitting very large partitions across tasks.
        output_df = rows.hint("rebalance", partition_by) if partition_by else rows
        writer = output_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**options).parquet(revision_dir, partitionBy=partition_by)
        return revision_dir


class Stage(NamedTuple):
    """A materialized DataFrame, the action taken (``"built"`` or ``"loaded"``) and its unique revision name."""

    rows: DataFrame
    action: str
    revision: str


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a new revision and return a DataFrame backed by the written files."""
    spark = rows.sparkSession
    return spark.read.schema(rows.schema).parquet(
        RevisionStore(spark, path).add_rows(rows)
    )


def load(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed revision at ``path``."""
    return spark.read.parquet(RevisionStore(spark, path).latest())


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool = False,
    sources: Sequence[Stage | str] = (),
    options: Mapping[str, str] | None = None,
) -> Stage:
    """Load a materialized stage, or build it if it is missing, incomplete or stale, or ``refresh`` is set.

    A revision's name ends in a hash of its ``sources``, so it becomes stale when any of them is rebuilt.
    Each source is an upstream stage or a version string for another input.
    ``build`` is not called when the stage is loaded, so its inputs need not exist. ``options`` are passed to the
    Parquet writer.
    """
    revisions = RevisionStore(spark, path)
    source_versions = (
        source if isinstance(source, str) else source.revision for source in sources
    )
    lineage_hash = hashlib.sha256(" ".join(source_versions).encode()).hexdigest()[:12]
    if (
        not refresh
        and revisions.is_current()
        and (not sources or revisions.latest().endswith(lineage_hash))
    ):
        action = "loaded"
        revision_dir = revisions.latest()
    else:
        label = f"{uuid.uuid4().hex[:8]}-{lineage_hash}"
        action = "built"
        revision_dir = revisions.add_rows(build(), label=label, **(options or {}))
    log.info("Stage %s: %s", path, action)
    return Stage(
        spark.read.parquet(revision_dir), action, revision_dir.rpartition("/")[2]
    )
