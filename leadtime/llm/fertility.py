"""Quality filters based on tokenizer fertility: text that public vocabularies encode unusually is rarely prose.

Three metrics are computed, each pooled across vocabularies. Symbol noise and all-caps text lower the characters
per token, broken encodings raise the share of byte-fallback tokens, and repetition lowers the token entropy.
Typical values vary by language, so the acceptance bands are fitted on the corpus itself. The same rule applies at any
sample size: the fewer documents a language has, the wider its band and the more it shrinks towards its script's band.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    expr,
    greatest,
    grouping,
    isnotnull,
    least,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    when,
)

from leadtime.llm.arrays import (
    lengths_to_bounds,
    owners,
    concat_ranges,
    run_bounds,
    splitmix64,
    segment_sums,
)
from leadtime.llm.batches import flatten_bytes, map_texts
from leadtime.llm.documents import (
    beside_texts,
    lookup,
    optional_text,
    staged,
    select_texts,
)
from leadtime.llm.vocabularies import load_vocabulary
from leadtime.llm.words import Words, hash_ngrams, is_in_byte_set

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

ENTROPY_WINDOW = 128
# Document count at which a language's statistics and its script's statistics have equal weight.
PRIOR_DOCS = 8
MARGIN_MULTIPLIER = 5.0

# Supported Unicode scripts. Text in any other script is labelled "Other".
SCRIPTS = (
    "Latin",
    "Greek",
    "Cyrillic",
    "Armenian",
    "Hebrew",
    "Arabic",
    "Devanagari",
    "Bengali",
    "Tamil",
    "Thai",
    "Georgian",
    "Hangul",
    "Ethiopic",
    "Hiragana",
    "Katakana",
    "Han",
)


class MetricSpec(NamedTuple):
    """Outlier thresholds for one metric.

    ``low`` and ``high`` are hard limits that hold for prose in any script. Within them, a fitted band extends at
    least ``min_margin`` to each side of its centre; ``floor_only`` enforces just its lower bound. Short texts are
    noisy, so the band is widened for them: its variance doubles at a length of ``noisy_tokens``.
    """

    name: str
    low: float
    high: float
    min_margin: float
    noisy_tokens: int
    floor_only: bool = False


METRIC_SPECS = (
    MetricSpec("chars_per_token", 0.15, 10.0, min_margin=0.3, noisy_tokens=800),
    MetricSpec("fallback_share", 0.0, 1.0, min_margin=0.05, noisy_tokens=200),
    MetricSpec(
        "token_entropy", 0.3, 1.0, min_margin=0.05, noisy_tokens=100, floor_only=True
    ),
)


def evaluate_quality(
    docs: DataFrame,
    vocabularies: Sequence[str],
    num_stddevs: float = MARGIN_MULTIPLIER,
    prior_docs: float = PRIOR_DOCS,
) -> DataFrame:
    """Compute metrics for every row, then fit and apply the bands. See ``apply_bands`` for the output columns.

    Null or empty texts fail the base rules, and a null or missing ``lang`` falls back to the script's band. Texts are
    not truncated. Duplicate rows and rows with null ids each get a result; empty input returns no rows.
    """
    metrics_df = staged(compute_text_metrics(docs, vocabularies), "fertility")
    return apply_bands(metrics_df, fit_bands(metrics_df, num_stddevs, prior_docs))


def apply_bands(metrics_df: DataFrame, bands: DataFrame) -> DataFrame:
    """Add ``band`` (the type of band applied), ``outliers`` and ``kept`` to the output of ``compute_text_metrics``.

    Each row is checked against the bands for its language and script, falling back to those for its script alone.
    The hard limits in ``METRIC_SPECS`` always apply. A row is kept if it passes the base rules and every metric
    is within its band, bounds included.
    """
    band_lookup = lookup(bands, "fertility-bands")
    by_language = band_lookup.filter("lang IS NOT NULL").selectExpr(
        "lang", "script", "limits AS language_limits"
    )
    by_script = band_lookup.filter("lang IS NULL").selectExpr(
        "script", "limits AS script_limits"
    )
    joined = metrics_df.join(by_language, ["lang", "script"], "left").join(
        by_script, "script", "left"
    )

    def is_outlier(metric: MetricSpec) -> Column:
        value = col(metric.name)
        band = coalesce("language_limits", "script_limits")[metric.name]
        margin = band["margin"] * sqrt(
            1 + metric.noisy_tokens / greatest("n_tokens", lit(1))
        )
        distance = (
            band["centre"] - value
            if metric.floor_only
            else F.abs(value - band["centre"])
        )
        return (distance > margin) | ~value.between(metric.low, metric.high)

    outliers = array_compact(
        array(*(when(is_outlier(metric), metric.name) for metric in METRIC_SPECS))
    )
    band_type = when(isnotnull("language_limits"), "language").when(
        isnotnull("script_limits"), "script"
    )
    flagged = joined.select(
        *metrics_df.columns,
        band_type.otherwise("default").alias("band"),
        outliers.alias("outliers"),
    )
    return flagged.withColumn("kept", expr("NOT base_failed AND size(outliers) = 0"))


def fit_bands(
    metrics_df: DataFrame,
    num_stddevs: float = MARGIN_MULTIPLIER,
    prior_docs: float = PRIOR_DOCS,
) -> DataFrame:
    """Return ``(script, lang, n_docs, limits)`` per language and script, plus a row with null ``lang`` per script.

    ``limits`` holds each metric's ``centre`` and ``margin``, fitted on the ``n_docs`` rows that pass the base rules:
    initially the median and ``num_stddevs`` standard deviations, estimated from quartiles for robustness to outliers.

    Both are then shrunk towards the script-level values, weighted ``prior_docs ** 2`` against ``n_docs ** 2``. The
    margin is a scale parameter, so it uses a geometric mean. It is then multiplied by ``sqrt(1 + prior_docs / n_docs)``
    and widened by the shift in the centre. This keeps the typical texts of a rare language, however much they differ
    from other texts in the same script.
    """

    def estimate_band(metric: MetricSpec) -> Column:
        # Rounding reduces cardinality, so exact quartiles can be computed from small, mergeable histograms.
        quartiles = percentile(F.round(metric.name, 3), [0.25, 0.5, 0.75])
        stddev = (
            least(quartiles[1] - quartiles[0], quartiles[2] - quartiles[1]) / 0.6745
        )
        margin = greatest(num_stddevs * stddev, lit(metric.min_margin))
        return struct(quartiles[1].alias("centre"), margin.alias("margin")).alias(
            metric.name
        )

    def apply_shrinkage(metric: MetricSpec) -> Column:
        observed = col("own")[metric.name]
        prior = col("pooled")[metric.name]
        n_docs = col("n_docs")
        prior_weight = prior_docs**2 / (prior_docs**2 + n_docs**2)
        shift = prior_weight * (prior["centre"] - observed["centre"])
        margin = (
            observed["margin"]
            * (prior["margin"] / observed["margin"]) ** prior_weight
            * sqrt(1 + prior_docs / n_docs)
        )
        band = struct(
            (observed["centre"] + shift).alias("centre"),
            (margin + F.abs(shift)).alias("margin"),
        )
        return band.alias(metric.name)

    groups = metrics_df.filter("NOT base_failed").groupingSets(
        [["script", "lang"], ["script"]], "script", "lang"
    )
    stats = groups.agg(
        struct(*map(estimate_band, METRIC_SPECS)).alias("own"),
        count("*").alias("n_docs"),
        grouping("lang").alias("level"),
    )
    stats = staged(stats.filter("lang IS NOT NULL OR level = 1"), "fertility-quartiles")
    script_stats = beside_texts(
        stats.filter("lang IS NULL").selectExpr("script", "own AS pooled")
    )
    limits = struct(*map(apply_shrinkage, METRIC_SPECS)).alias("limits")
    return stats.join(script_stats, "script").select("script", "lang", "n_docs", limits)


def compute_text_metrics(docs: DataFrame, vocabularies: Sequence[str]) -> DataFrame:
    """Compute the base-rule counts, dominant ``script`` and fertility metrics for every row in a single pass.

    Words are split on ASCII whitespace and tokenized individually. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_repeat_words`` counts words covered by a repeated 5-gram. ``base_failed``
    flags texts with fewer than ten words, or with more than 20% of their words in repeated 5-grams.
    ``token_entropy`` is computed over windows and normalized to [0, 1], so it does not grow with text length.
    The fertility metrics are null for texts with no words.
    """
    if not vocabularies:
        raise ValueError("Fertility needs at least one vocabulary.")

    def measure_fertility(batch: pa.RecordBatch) -> dict:
        texts = batch["text"]
        words, (data, bounds) = Words.split(texts), flatten_bytes(texts)
        token_metrics = [
            _compute_token_metrics(words, path, 1 / len(vocabularies))
            for path in vocabularies
        ]
        token_counts, fallback_counts, entropy = np.mean(token_metrics, axis=0)
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "word_chars": words.totals(pc.utf8_length(words.distinct).to_numpy()),
            "n_symbols": segment_sums(is_in_byte_set(data, SYMBOLS), bounds),
            "n_dup_lines": _count_duplicate_lines(texts),
            "n_repeat_words": _count_repeated_words(words),
            "lang": batch["lang"],
            "script": _detect_main_scripts(texts),
            "n_tokens": token_counts,
            "fallbacks": fallback_counts,
            "entropy": entropy,
        }

    counts_df = map_texts(
        select_texts(docs, lang=optional_text(docs, "lang")),
        measure_fertility,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " lang string, script string, n_tokens double, fallbacks double, entropy double",
    )
    derived_columns = {
        "base_failed": expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
        "chars_per_token": try_divide("word_chars", "n_tokens"),
        "fallback_share": try_divide("fallbacks", "n_tokens"),
        "token_entropy": when(col("n_tokens") > 0, col("entropy")),
    }
    return counts_df.withColumns(derived_columns).drop("fallbacks", "entropy")


def _compute_token_metrics(
    words: Words, path: str, cache_fraction: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's token count, fallback token count and mean normalized window entropy for one vocabulary."""
    vocabulary = load_vocabulary(path)
    ids, bounds = vocabulary.encode_words(words, cache_fraction)
    token_counts = np.diff(bounds)
    window_counts = -(-token_counts // ENTROPY_WINDOW)
    rows = owners(lengths_to_bounds(window_counts))
    sizes = np.minimum(token_counts[rows], ENTROPY_WINDOW)
    # Shift each text's last window back so that it is full.
    starts = np.minimum(
        bounds[rows] + concat_ranges(0, window_counts) * ENTROPY_WINDOW,
        bounds[rows + 1] - sizes,
    )
    keys = np.sort(
        np.repeat(np.arange(len(sizes)) << 32, sizes)
        | ids[concat_ranges(starts, sizes)]
    )
    runs = run_bounds(keys)
    frequencies = np.diff(runs)
    redundancy = (
        np.bincount(
            keys[runs[:-1]] >> 32, frequencies * np.log2(frequencies), len(sizes)
        )
        / sizes
    )
    window_entropy = 1 - redundancy / np.log2(np.maximum(sizes, 2))
    entropy = segment_sums(
        window_entropy, lengths_to_bounds(window_counts)
    ) / np.maximum(window_counts, 1)
    return token_counts, segment_sums(vocabulary.fallbacks[ids], bounds), entropy


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = Words.split(texts, b"\n")
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)
    keys = np.sort((owners(lines.bounds) << 32 | lines.codes)[has_word[lines.codes]])
    return np.bincount(keys[1:][keys[1:] == keys[:-1]] >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    # Hash each word together with its row index, so n-grams only match within the same text.
    ngram_hashes = hash_ngrams(
        splitmix64(owners(words.bounds) << 32 | words.codes), REPEAT_WINDOW
    )[starts]
    order = np.argsort(ngram_hashes)
    frequencies = np.diff(run_bounds(ngram_hashes[order]))
    repeat_starts = starts[order[np.repeat(frequencies > 1, frequencies)]]
    covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return segment_sums(covered, words.bounds)


def _detect_main_scripts(texts: pa.Array) -> pa.Array:
    """Return the script with the most letters in each text, breaking ties by order in ``SCRIPTS``."""
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    script_ids = _script_table()[code_points]
    bounds = lengths_to_bounds(pc.utf8_length(texts).to_numpy())
    names = (*SCRIPTS, "Other")
    main_script_ids = np.full(len(texts), len(SCRIPTS))
    max_counts = np.zeros(len(texts), np.int64)
    for script_id in range(len(names)):
        if (in_script := script_ids == script_id).any():
            letter_counts = segment_sums(in_script, bounds)
            main_script_ids[letter_counts > max_counts] = script_id
            max_counts = np.maximum(max_counts, letter_counts)
    return pa.array(names).take(main_script_ids)


@cache
def _script_table() -> np.ndarray:
    """Map each code point to its index in ``SCRIPTS``, to ``len(SCRIPTS)`` for other letters, or -1 for non-letters."""
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.full(len(characters), len(SCRIPTS), np.int8)
    for script_id, pattern in (
        *enumerate(rf"\p{{Script={name}}}+" for name in SCRIPTS),
        (-1, r"\P{L}+"),
    ):
        for match in regex.finditer(pattern, characters):
            table[match.start() : match.end()] = script_id
    return table
