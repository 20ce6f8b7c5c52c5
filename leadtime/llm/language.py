"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

A text is greedily split into the longest substrings that occur in a language's reference text. Encoding one such
phrase takes about log2(reference length) bits, so the phrase count times that cost, divided by the text's byte length,
estimates the cross-entropy. The language with the lowest estimate is predicted.

References are stored in a table with one row per language. They are processed in groups of bounded size, so
any number of languages is supported.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    isnotnull,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
    xxhash64,
)

from leadtime.llm.arrays import lengths_to_bounds, split_by_size, segment_sums
from leadtime.llm.automaton import SuffixAutomaton
from leadtime.llm.batches import (
    Batches,
    flatten_bytes,
    map_batches,
    map_texts,
    rebatch_by_key,
)
from leadtime.llm.documents import lookup, optional_text, staged, select_texts
from leadtime.llm.ranking import top_k_per_group

REFERENCE_BYTES = 128 << 10
# One labelled text is sampled per this many bytes of a reference's budget.
BYTES_PER_TEXT = 512
GROUP_BYTES = 160 << 20
UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Map every ASCII non-letter to a space. The text separator byte never occurs in valid UTF-8.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else ord(" ") for code in range(256)
)
_TEXT_SEPARATOR = 0xFF
_SLICE_BYTES = 4 << 20


def build_language_references(
    labelled_docs: DataFrame, reference_bytes: int = REFERENCE_BYTES
) -> DataFrame:
    """Build and materialize references ``(lang, size, table_bytes, automaton)`` using only ``text`` and ``lang``.

    ``reference_bytes`` is the per-language budget of labelled text and the only size limit. It is split across distinct
    texts sampled by hash, one per ``BYTES_PER_TEXT``. Texts shorter than their quota are used in full, and their unused
    bytes are redistributed to the others. Rows with a null ``lang`` or no letters are ignored.
    """
    if reference_bytes < 1:
        raise ValueError(
            f"A reference needs a budget of at least one byte, not {reference_bytes}."
        )

    def build_automata(batches: Batches) -> Batches:
        for group in rebatch_by_key(batches, "key"):
            data, _ = _normalize_texts(group["text"])
            reference = data[data != _TEXT_SEPARATOR][:reference_bytes].tobytes()
            automaton = SuffixAutomaton.build(reference)
            sizes = {"size": [len(reference)], "table_bytes": [automaton.table_bytes]}
            yield pa.record_batch(
                {
                    "lang": group["lang"][:1],
                    **sizes,
                    "automaton": [automaton.to_bytes()],
                }
            )

    passages = _sample_passages(labelled_docs, reference_bytes).withColumn(
        "key", xxhash64("lang")
    )
    partitioned = passages.repartition("key").sortWithinPartitions("key", "draw")
    schema = "lang string, size long, table_bytes long, automaton binary"
    return staged(
        map_batches(partitioned, build_automata, schema), "language-references"
    )


def identify_languages(
    docs: DataFrame, references: DataFrame, group_bytes: int = GROUP_BYTES
) -> DataFrame:
    """Return ``(doc_id, lang_pred, score, bits_per_byte)`` per row, based only on its full text. No text is shuffled.

    The materialized ``references`` are broadcast one group at a time, each using about ``group_bytes`` of worker
    memory. Each group requires one pass over the texts; the grouping does not affect predictions.

    ``score`` is the predicted language's share of the total weight, where each language has weight
    ``2 ** -(normalized phrase count)``. Ties are broken by language sort order. The result is ``und`` with score 0
    if the text is null or has no letters, or if there are no references. Duplicate rows and rows with null ids
    each get a result; empty input returns no rows.
    """
    metadata = (
        references.select("lang", "size", "table_bytes").toArrow().sort_by("lang")
    )
    max_phrase_bits = _bits_per_phrase(metadata["size"].to_numpy().max(initial=0))
    spans = list(split_by_size(metadata["table_bytes"].to_numpy(), group_bytes)) or [
        (0, 0)
    ]
    row_key = struct("doc_id", xxhash64("text").alias("digest")).alias("row")
    texts = select_texts(docs).select(
        row_key, "text", col("text").rlike(_LETTER).alias("has_letter")
    )
    groups = (
        references.filter(col("lang").isin(metadata["lang"][start:end].to_pylist()))
        for start, end in spans
    )
    predictions = _merge_group_results(
        [_cross_parse(texts, group, max_phrase_bits) for group in groups],
        max_phrase_bits,
    )

    has_prediction = isnotnull("lang")
    return predictions.select(
        "row.doc_id",
        coalesce("lang", lit(UNDETERMINED)).alias("lang_pred"),
        when(has_prediction, 1 / col("weight")).otherwise(0.0).alias("score"),
        when(has_prediction, try_divide("bits", "n_bytes")).alias("bits_per_byte"),
    )


def _sample_passages(labelled_docs: DataFrame, budget: int) -> DataFrame:
    """Return ``(lang, draw, text)`` with a quota-sized passage of each sampled text, at a hash-derived offset."""
    texts = labelled_docs.select(
        *(optional_text(labelled_docs, name).alias(name) for name in ("lang", "text"))
    )
    hashed = texts.filter(isnotnull("lang") & col("text").rlike(_LETTER)).withColumn(
        "draw", xxhash64("text")
    )
    sizes = hashed.groupBy("lang", "draw").agg(
        F.max(octet_length("text")).alias("size")
    )
    sampled = top_k_per_group(
        sizes, "lang", [col("draw")], math.ceil(budget / BYTES_PER_TEXT)
    )

    # Max-min fair allocation: for each text, assume the preceding (smaller) ones are used in full and the rest
    # split the remaining budget equally. The largest of these candidates is the quota.
    by_size = Window.partitionBy("lang").orderBy("size", "draw")
    n_remaining = (
        count("*").over(Window.partitionBy("lang")) - row_number().over(by_size) + 1
    )
    candidates = sampled.withColumn(
        "offer",
        floor((budget - F.sum("size").over(by_size) + col("size")) / n_remaining),
    )
    quotas = candidates.select(
        "lang", "draw", F.max("offer").over(Window.partitionBy("lang")).alias("share")
    )

    length = F.length("text")
    passage_length = least(ceil(col("share") * length / octet_length("text")), length)
    passage = substr(
        "text", pmod("draw", length - passage_length + 1) + 1, passage_length
    ).alias("text")
    return (
        hashed.join(lookup(quotas, "language-sample"), ["lang", "draw"])
        .select("lang", "draw", passage)
        .distinct()
    )


def _bits_per_phrase(size: int) -> float:
    """Return the bits to encode a reference offset or one of 256 literal bytes, which avoids favouring tiny references."""
    return math.log2(size + 256)


def _cross_parse(
    texts: DataFrame, group: DataFrame, max_phrase_bits: float
) -> DataFrame:
    """Return each row's best ``lang`` in the group (if any), its ``bits``, and the group's ``weight`` relative to it."""
    reference_rows = sorted(group.select("lang", "size", "automaton").collect())
    broadcast_references = texts.sparkSession.sparkContext.broadcast(
        [
            (lang, _bits_per_phrase(size), SuffixAutomaton.from_bytes(automaton))
            for lang, size, automaton in reference_rows
        ]
    )

    def cross_parse(batch: pa.RecordBatch) -> dict:
        references = broadcast_references.value
        data, bounds = _normalize_texts(batch["text"])
        bits = np.zeros((max(len(references), 1), len(batch)))
        for lang_bits, (_, bits_per_phrase, automaton) in zip(bits, references):
            lang_bits[:] = (
                segment_sums(automaton.phrase_starts(data), bounds) - 1
            ) * bits_per_phrase
        best_indices = np.where(
            batch["has_letter"].to_numpy(zero_copy_only=False),
            bits.argmin(axis=0),
            len(references),
        )
        return {
            "row": batch["row"],
            "lang": pa.array(
                [*(lang for lang, _, _ in references), None], pa.string()
            ).take(best_indices),
            "bits": bits.min(axis=0),
            "weight": np.exp2((bits.min(axis=0) - bits) / max_phrase_bits).sum(axis=0),
            "n_bytes": np.diff(bounds) - 1,
        }

    schema = "row struct<doc_id: long, digest: long>, lang string, bits double, weight double, n_bytes long"
    try:
        return staged(
            map_texts(texts, cross_parse, schema, _SLICE_BYTES), "cross-parses"
        )
    finally:
        broadcast_references.destroy()


def _merge_group_results(
    group_results: Sequence[DataFrame], max_phrase_bits: float
) -> DataFrame:
    """Merge per-group predictions into the result that a single group of all languages would produce."""
    if len(group_results) == 1:
        return group_results[0]
    candidates = (
        reduce(lambda acc, df: acc.unionByName(df), group_results)
        .dropDuplicates(["row", "lang"])
        .groupBy("row")
    )
    ranked = candidates.agg(
        sort_array(collect_list(struct("bits", "lang", "weight"))).alias("rivals")
    )
    relative_weight = (
        f"rival.weight * pow(2, (rivals[0].bits - rival.bits) / {max_phrase_bits!r}D)"
    )
    total_weight = (
        f"aggregate(rivals, 0D, (total, rival) -> total + {relative_weight}) AS weight"
    )
    merged = ranked.selectExpr(
        "row", "rivals[0].lang AS lang", "rivals[0].bits AS bits", total_weight
    )
    return (
        group_results[0]
        .select("row", "n_bytes")
        .join(lookup(merged, "language-winners"), "row")
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase each text, separate its words with single spaces, and prefix it with a separator and a space."""
    data, bounds = flatten_bytes(pc.utf8_lower(texts))
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    data = np.insert(
        normalized,
        np.repeat(bounds[:-1], 2),
        np.tile([_TEXT_SEPARATOR, ord(" ")], len(texts)),
    )
    keep_mask = np.append(True, (data[1:] != ord(" ")) | (data[:-1] != ord(" ")))
    return data[keep_mask], lengths_to_bounds(
        segment_sums(keep_mask, bounds + 2 * np.arange(len(bounds)))
    )
