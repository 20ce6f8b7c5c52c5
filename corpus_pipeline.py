"""Five-stage pipeline from raw documents to packed training sequences, with each stage persisted as Parquet.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, including any extra
columns and their nulls. Every stage drops rows with a null ``doc_id``, deduplicates by ``doc_id`` keeping the
maximum text value, processes texts without truncation, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from leadtime.llm.credentials import find_secrets, redact, filter_spans_to_redact
from leadtime.llm.decontamination import find_leaks
from leadtime.llm.documents import (
    resolve_column_name,
    lookup,
    deduplicate_by_id,
    checkpoint_stage,
)
from leadtime.llm.fertility import evaluate_quality
from leadtime.llm.packing import pack_documents
from leadtime.llm.queries import (
    FERTILITY_VOCABULARIES,
    PACKING_END_ID,
    PACKING_VOCABULARY,
    benchmark_items,
)
from leadtime.llm.similarity import jaccard_join
from leadtime.llm.vocabularies import get_vocabulary_path
from leadtime.sources.files import get_path_fingerprint
from leadtime.sources.tables import read_table, get_table_path
from leadtime.sources.workspace import resolve_output_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    docs = deduplicate_by_id(docs)
    quality_df = evaluate_quality(
        docs, [get_vocabulary_path(name) for name in FERTILITY_VOCABULARIES]
    )
    return _exclude_rejected(docs, quality_df.filter("NOT kept"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each cluster of exact and near duplicates. Null and empty texts form one cluster."""
    return _exclude_rejected(deduplicate_by_id(docs), jaccard_join(docs).duplicates())


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    docs = deduplicate_by_id(docs)
    return _exclude_rejected(docs, find_leaks(docs, benchmark_items(spark, sf_dir)))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. All documents are kept and null text stays null.

    Long numbers, digests labelled as such, and URLs that only appear near a hash are not redacted.
    """
    redacted_df = redact(docs, filter_spans_to_redact(find_secrets(docs)))
    if n_chars_col := resolve_column_name(docs, "n_chars"):
        return redacted_df.withColumn(
            n_chars_col, length("text").cast(docs.schema[n_chars_col].dataType)
        )
    return redacted_df


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token IDs and position in its sequence. Null or empty text yields only the end token."""
    return pack_documents(
        deduplicate_by_id(docs), get_vocabulary_path(PACKING_VOCABULARY), PACKING_END_ID
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_redaction", redact_secrets),
    ("packing", pack_sequences),
]

# Maps a stage to the source table it reads. A change to that table invalidates the stage's checkpoint.
_INPUT_TABLES = {"quality_rules": "documents", "decontamination": "benchmark"}


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, each reading the previous stage's checkpoint.

    Each stage is checkpointed under its name in ``output_dir``, which defaults to a new scratch directory. A rerun
    with the same directory resumes from the completed stages. A stage is rebuilt if it was only partially written,
    if its upstream stage or source table has changed, or if ``refresh`` is set.
    """
    base_dir = resolve_output_dir(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    sources = []
    for name, stage in STAGES:
        if name in _INPUT_TABLES:
            sources.append(
                get_path_fingerprint(spark, get_table_path(sf_dir, _INPUT_TABLES[name]))
            )
        checkpoint = checkpoint_stage(
            spark,
            f"{base_dir}/{name}",
            partial(stage, spark, docs, sf_dir),
            refresh,
            sources,
        )
        docs, sources = checkpoint.rows, [checkpoint]
    return docs


def _exclude_rejected(docs: DataFrame, rejected_df: DataFrame) -> DataFrame:
    rejected_ids = lookup(rejected_df.select("doc_id"), "rejected")
    return docs.join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )
