"""Predefined jobs that apply each corpus operator to the tables in a data directory and report per-document results."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    expr,
    get,
    isnotnull,
    lit,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
)

from leadtime.llm.byte_pairs import encode_documents
from leadtime.llm.collocations import get_top_collocations, find_collocations
from leadtime.llm.credentials import CREDENTIAL_PATTERNS, STRONG_PATTERNS, find_secrets
from leadtime.llm.cross_entropy import cross_entropy_difference
from leadtime.llm.decontamination import find_leaks
from leadtime.llm.documents import lookup
from leadtime.llm.fertility import evaluate_quality
from leadtime.llm.language import (
    REFERENCE_BYTES,
    identify_languages,
    build_language_references,
)
from leadtime.llm.license_templates import CORE_NAMES
from leadtime.llm.licenses import scan_licenses
from leadtime.llm.packing import pack_documents
from leadtime.llm.repeats import find_repeats
from leadtime.llm.similarity import jaccard_join
from leadtime.llm.token_store import read_token_store, write_token_store
from leadtime.llm.vocabularies import get_vocabulary_path
from leadtime.sources.tables import read_table
from leadtime.sources.workspace import resolve_output_dir

STORE_VOCABULARY = "byte_bpe_50k.json"
STORE_END_ID = 2
PACKING_VOCABULARY = "word_bpe_49k.json"
PACKING_END_ID = 1
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
BYTE_PAIR_RANKS = "byte_bpe_multi_50k.tiktoken"

# DuckDB SQL equivalent of ``phrase_collocations``.
PHRASE_COLLOCATIONS_SQL = (
    Path(__file__).with_name("phrase_collocations.sql").read_text(encoding="utf-8")
)

_ANSWER_MARKER_PATTERN = r"(?i)\s(?:answer|solution):|\nA:"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", ["doc_id", "text"])


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark as ``(item_id, question, answer)``. Text with no marker like "Answer:" is question-only."""
    fields = split("text", _ANSWER_MARKER_PATTERN, 2)
    items_df = read_table(spark, data_dir, "benchmark", ["item_id", "text"])
    return items_df.select(
        "item_id", get(fields, 0).alias("question"), get(fields, 1).alias("answer")
    )


def token_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as entropy-coded token ids, read it back, and return each document's offset and checksum."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    vocabulary = get_vocabulary_path(STORE_VOCABULARY, tokenizer_dir)
    write_token_store(_read_documents(spark, data_dir), path, vocabulary, STORE_END_ID)
    return read_token_store(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Flag documents that pass the length and repetition rules and are not tokenization outliers for their language."""
    vocabularies = [
        get_vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    quality_df = evaluate_quality(_read_documents(spark, data_dir), vocabularies)
    count_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    fertility_cols = [
        "script",
        "band",
        "chars_per_token",
        "fallback_share",
        "token_entropy",
    ]
    return quality_df.select(
        *count_cols,
        "base_failed",
        "kept",
        *fertility_cols,
        array_join("outliers", ",").alias("outliers"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secrets in each document, including weak credential matches linked to another match."""
    docs = _read_documents(spark, data_dir)
    rank = array_position(
        lit([pattern.kind for pattern in CREDENTIAL_PATTERNS]), col("kind")
    )
    span = struct(
        "start",
        rank.alias("rank"),
        concat_ws(":", "kind", "start", "end").alias("text"),
    )

    def format_spans(condition: Column) -> Column:
        return array_join(sort_array(collect_list(when(condition, span)))["text"], ",")

    doc_ids_df = docs.select(col("doc_id").cast("long")).filter(isnotnull("doc_id"))
    findings_df = find_secrets(docs).unionByName(doc_ids_df, allowMissingColumns=True)
    return findings_df.groupBy("doc_id").agg(
        *(
            count_if(col("kind") == pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in STRONG_PATTERNS
        ),
        sha2(format_spans(col("strong")), 256).alias("base_sha256"),
        format_spans(isnotnull("kind")).alias("spans"),
    )


def language_id(
    spark: SparkSession, data_dir: str, reference_bytes: int = REFERENCE_BYTES
) -> DataFrame:
    """Predict every document's language, training on up to ``reference_bytes`` per language from a 75% split."""
    docs = _read_documents(spark, data_dir)
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    predictions_df = identify_languages(
        docs, build_language_references(docs.filter(~is_held_out), reference_bytes)
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document that contains a benchmark item, with the item and the extent of the overlap."""
    return find_leaks(
        _read_documents(spark, data_dir), benchmark_items(spark, data_dir)
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, with those labelled high-quality and non-toxic as the target."""
    labels_df = read_table(spark, data_dir, "labels", ["doc_id", "quality", "toxic"])
    target_df = (
        labels_df.filter("quality = 1 AND toxic = 0")
        .select("doc_id", lit(True).alias("good"))
        .distinct()
    )
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return cross_entropy_difference(
        docs.join(lookup(target_df, "target"), "doc_id", "left"), col("good")
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into sequences of 2048 tokens, and return the position and checksum of every chunk."""
    vocabulary = get_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks_df = pack_documents(
        _read_documents(spark, data_dir), vocabulary, PACKING_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 50-byte substring that also occurs in an earlier document, and return a digest of the remainder."""
    deduplicated_df = find_repeats(_read_documents(spark, data_dir)).remove()
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        expr("n_bytes - length(kept) AS n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses that it names or quotes; ``base`` columns cover the four core names."""

    def format_labels(spans_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{spans_col}.label")), ",")

    scanned_df = scan_licenses(_read_documents(spark, data_dir))
    return scanned_df.withColumn(
        "core", F.filter("spans", lambda span: span["template"] < len(CORE_NAMES))
    ).select(
        "doc_id",
        "n_words",
        size("core").cast("long").alias("n_base"),
        array_min("core.start").alias("first_word"),
        array_max("core.start").alias("last_word"),
        format_labels("core").alias("base_labels"),
        format_labels("spans").alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(_read_documents(spark, data_dir)).classes()


def phrase_collocations(
    spark: SparkSession, data_dir: str, per_language: int = 2000
) -> DataFrame:
    """Rank each language's word bigrams and trigrams; ``a``, ``l`` and ``r`` count a phrase and its two parts."""
    top_df = get_top_collocations(
        find_collocations(_read_documents(spark, data_dir)), per_language
    )
    count_exprs = [
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "total_words AS n",
    ]
    return top_df.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def byte_pair_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip every text through byte-pair encoding, and return digests of the token ids and decoded bytes."""
    ranks_path = get_vocabulary_path(BYTE_PAIR_RANKS, tokenizer_dir)
    return encode_documents(
        _read_documents(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
