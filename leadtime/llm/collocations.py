"""Collocation extraction: find phrases whose parts rarely occur apart, such as names and fixed expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    col,
    expr,
    inline,
    lit,
    reverse,
    size,
    struct,
    transform,
)

from leadtime.llm.count_streams import join_prefixes
from leadtime.llm.phrase_counts import SLICE_BYTES, count_phrases
from leadtime.llm.ranking import top_k_per_group

MAX_WORDS = 3
MIN_COUNT = 10
ABSORBED_PERCENT = 50
FULL_SCORE = 1_000_000


def find_collocations(
    docs: DataFrame,
    max_words: int = MAX_WORDS,
    min_count: int = MIN_COUNT,
    absorbed_percent: int = ABSORBED_PERCENT,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a language; see ``score_phrases``.

    Phrases do not span clause-ending punctuation or line breaks. A null or missing ``lang`` defaults to ``und``,
    null text is treated as empty, and texts are not truncated. All rows are counted, including duplicates and
    rows without an id. Empty input returns no rows.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError(
            "A collocation needs room for two words, and at least one occurrence."
        )
    return score_phrases(
        count_phrases(docs, max_words, min_count, slice_bytes),
        max_words,
        absorbed_percent,
    )


def score_phrases(
    counts: DataFrame, max_words: int, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """Score ``count_phrases`` output as ``(lang, phrase, count, total_words, score, cut, left_count, right_count)``.

    A split after the first ``cut`` words scores ``count ** 2 / (left_count * right_count)`` in parts per million,
    rounded down and exact for counts below 10 ** 16. The lowest-scoring split is used, with ties going to the first.
    A phrase is dropped if a single longer phrase accounts for at least ``absorbed_percent`` of its occurrences.
    """
    with_prefixes = join_prefixes(
        counts.withColumn("extension", lit(0).cast("long")), max_words, "lefts"
    )
    with_suffixes = join_prefixes(
        with_prefixes.withColumn("words", reverse("words")), max_words, "rights"
    )

    def score_split(cut: Column) -> Column:
        left = col("lefts")[cut]
        right = col("rights")[size("words") - cut]
        numerator = col("count").cast("decimal(38,0)") * col("count") * FULL_SCORE
        score = call_function("div", numerator, left.cast("decimal(38,0)") * right)
        return struct(
            score.alias("score"),
            cut.alias("cut"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    # Checking one-word extensions is enough: no containing phrase occurs more often than the most frequent of them.
    filtered = with_suffixes.filter(
        f"size(words) > 1 AND (extension = 0 OR 100 * extension < {absorbed_percent:d} * count)"
    )
    weakest_split = array_min(
        transform(expr("sequence(1, size(words) - 1)"), score_split)
    )
    phrase = array_join(reverse("words"), " ").alias("phrase")
    return filtered.select(
        "lang",
        phrase,
        "count",
        expr("lefts[0] AS total_words"),
        inline(array(weakest_split)),
    )


def get_top_collocations(scored: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top phrases with their ``rank``, by descending score and count, then phrase bytes."""
    return top_k_per_group(
        scored, "lang", [-col("score"), -col("count"), col("phrase")], per_language
    )
