"""Input normalization and staging of intermediate results, shared by all corpus operators."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    sha2,
    struct,
    to_json,
    unhex,
)

from leadtime.operators.joins import broadcast_if_small
from leadtime.sources.stored import Stage, materialize
from leadtime.sources.workspace import new_scratch_path

MAX_BROADCAST_ITEMS = 200_000

# Values can be megabytes long and readers buffer a whole row group, so check the row group size after every row.
SMALL_ROW_GROUPS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_STAGE_WRITE_OPTIONS = SMALL_ROW_GROUPS | {"compression": "zstd"}

# Applied while a stage is materialized: clean up shuffle files on completion rather than at a later garbage
# collection, and limit the size of the Arrow batches held by both the executor and its Python worker.
_STAGE_SPARK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "12m",
}
_stages_lock = threading.Lock()
_running_stages: Counter[SparkSession] = Counter()
_saved_conf: dict[SparkSession, dict[str, str]] = {}


def select_texts(docs: DataFrame, **extra_cols: Column) -> DataFrame:
    """Select ``(doc_id, text)`` and any extra columns. Null texts become empty, and invalid UTF-8 is replaced."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    aliased_cols = (value.alias(name) for name, value in extra_cols.items())
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *aliased_cols
    )


def resolve_column_name(docs: DataFrame, name: str) -> str | None:
    """Resolve a lowercase ``name`` case-insensitively, as Spark does. Return the actual column name or None."""
    return (
        name
        if name in docs.columns
        else next((column for column in docs.columns if column.lower() == name), None)
    )


def optional_text(docs: DataFrame, name: str) -> Column:
    """Return the column as a valid UTF-8 string, or null if the column is missing."""
    return make_valid_utf8(
        (col(name) if resolve_column_name(docs, name) else lit(None)).cast("string")
    )


def normalize_column_names(docs: DataFrame) -> DataFrame:
    """Lowercase the ``doc_id`` and ``text`` names and rename all other columns by position. Undo with ``toDF``.

    This lets the other columns pass through even if their names contain dots or collide with an operator's columns.
    """
    canonical_names = {
        resolve_column_name(docs, name): name for name in ("doc_id", "text")
    }
    return docs.toDF(
        *(
            canonical_names.get(name, f"_{index}")
            for index, name in enumerate(docs.columns)
        )
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate by id, keeping the row with the greatest text.

    Only the ids are shuffled to check for duplicates.
    """
    normalized = normalize_column_names(docs).filter(isnotnull("doc_id"))
    duplicate_ids = broadcast_if_small(
        normalized.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if not duplicate_ids.isEmpty():
        row = struct(*normalized.columns)
        duplicate_groups = normalized.join(
            duplicate_ids, "doc_id", "left_semi"
        ).groupBy("doc_id")
        deduplicated = duplicate_groups.agg(
            max_by(row, struct("text", to_json(row))).alias("row")
        ).select("row.*")
        normalized = deduplicated.unionByName(
            normalized.join(duplicate_ids, "doc_id", "left_anti")
        )
    return normalized.toDF(*docs.columns)


def select_texts_with_unique_ids(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, text)`` with one row per id, for operators that join their results back on ``doc_id``."""
    return deduplicate_by_id(select_texts(docs))


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, original)`` for each duplicate, where ``original`` is the smallest id with the same text."""
    digests = staged(
        texts.select("doc_id", unhex(sha2("text", 256)).alias("digest")), "digests"
    )
    digest_groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("size")
    )
    duplicates = digests.join(
        lookup(digest_groups.filter("size > 1"), "shared-digests"), "digest"
    ).filter("doc_id > original")
    return staged(duplicates.select("doc_id", "original"), "copies")


def staged(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet in shared scratch storage, so they survive executor loss."""
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, label)
    with _override_stage_conf(spark):
        rows.write.options(**_STAGE_WRITE_OPTIONS).parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def checkpoint_stage(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    refresh: bool,
    sources: Sequence[Stage | str],
) -> Stage:
    """Like ``staged``, but write to ``path`` so that later runs can reuse the result; see ``materialize``."""
    with _override_stage_conf(spark):
        return materialize(spark, path, build, refresh, sources, _STAGE_WRITE_OPTIONS)


def beside_texts(staged_df: DataFrame, item_count: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small, to avoid shuffling the texts.

    Size is the row count or, for rows that contain arrays, the sum of ``item_count``.
    """
    size = (
        staged_df.agg(count("*") if item_count is None else F.sum(item_count)).first()[
            0
        ]
        or 0
    )
    return broadcast(staged_df) if size <= MAX_BROADCAST_ITEMS else staged_df


def lookup(rows: DataFrame, label: str, item_count: Column | None = None) -> DataFrame:
    """Materialize a lookup table for a large join, and add a broadcast hint if it is small.

    Spark can split a skewed key across tasks when joining a materialized table, but not an unmaterialized aggregate.
    """
    return beside_texts(staged(rows, label), item_count)


@contextmanager
def _override_stage_conf(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the stage configuration to the session.

    Stages may run concurrently on threads sharing a session: the first applies the settings, the last restores them.
    """

    def apply_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    with _stages_lock:
        if not _running_stages[spark]:
            _saved_conf[spark] = {
                name: spark.conf.get(name) for name in _STAGE_SPARK_CONF
            }
            apply_conf(_STAGE_SPARK_CONF)
        _running_stages[spark] += 1
    try:
        yield
    finally:
        with _stages_lock:
            _running_stages[spark] -= 1
            if not _running_stages[spark]:
                del _running_stages[spark]
                apply_conf(_saved_conf.pop(spark))
