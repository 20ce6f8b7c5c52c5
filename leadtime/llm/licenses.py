"""Detect license names and notices in texts using diagonal voting. All document processing runs in Spark SQL.

Where a text matches a template, a word's position in the text minus its position in the template
(the *diagonal*) is constant. Inserting or deleting a word shifts the rest of the match to an adjacent diagonal.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    length,
    levenshtein,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from leadtime.llm.documents import (
    MAX_BROADCAST_ITEMS,
    select_texts_with_unique_ids,
    lookup,
    staged,
)
from leadtime.llm.expressions import evaluate_once, slice_array
from leadtime.llm.license_templates import TEMPLATES, Template
from leadtime.sources.tables import create_small_dataframe

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
NAME_NGRAM_SIZE = 2
NOTICE_NGRAM_SIZE = 4
MAX_DRIFT = 8
MIN_VOTE_SHARE = 0.2
MIN_SIMILARITY = 0.7

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Each distinct template word is encoded as one character, starting at this code point. Other words become a space.
_FIRST_LETTER = 0x100


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``(doc_id, n_words, spans)`` per document, where a span is ``(start, end, template, label, similarity)``.

    Spans use 0-based word offsets with an exclusive ``end``, and ``template`` is an index into ``templates``. Only
    ASCII letters are lowercased. ``similarity`` is ``1 - distance / longer length``, using the word-level edit
    distance between the span and the full template. Every occurrence of an exact template is reported, even if
    it overlaps another. Among overlapping notices, only the most similar are reported, including ties.

    Null or empty texts have no words or spans, and empty input returns no rows. Texts are scanned in full, in
    time linear in the number of words and notices. Rows with a null id are dropped, and rows with the same id
    are deduplicated by keeping the greatest text.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError(
            f"The least similarity must be above 0 and at most 1, not {min_similarity}."
        )
    texts = select_texts_with_unique_ids(docs)
    templates_df, ngrams = _build_template_tables(
        docs.sparkSession, templates, max_drift
    )
    bands = staged(
        _merge_diagonals(_count_diagonal_votes(texts, ngrams)), "license-bands"
    )
    enough_votes = col("votes") >= col("grams") * when(col("exact"), 1).otherwise(
        MIN_VOTE_SHARE
    )
    # Each word beyond the template's length costs one edit, which bounds the length of a matching span.
    short_enough = floor(expr("end - start") * min_similarity) <= length("spelling")
    scored = _score_candidates(
        texts,
        bands.join(templates_df, "template").filter(enough_votes & short_enough),
        templates_df,
    )
    matches = scored.filter(
        col("similarity") >= when(col("exact"), 1).otherwise(min_similarity)
    )
    max_template_words = max(
        (len(_tokenize_template(template.text)) for template in templates), default=0
    )

    span = struct("start", "end", "template", "label", "similarity").alias("span")
    spans = _suppress_overlapping_spans(
        matches, math.ceil(max_template_words / min_similarity)
    ).select("doc_id", span)
    by_doc = spans.unionByName(
        bands.select("doc_id", "n_words"), allowMissingColumns=True
    ).groupBy("doc_id")
    return by_doc.agg(
        F.max("n_words").alias("n_words"),
        sort_array(collect_list("span")).alias("spans"),
    )


def _words(text: str) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )


def _tokenize_template(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_ASCII_LOWER))


def _ngram_hash(place: str, size: int) -> Column:
    return xxhash64(
        *(get("words", col(place) + offset) for offset in range(size)), lit(size)
    )


def _build_template_tables(
    spark: SparkSession, templates: Sequence[Template], max_drift: int
) -> tuple[DataFrame, DataFrame]:
    """Build a table of templates and a table of their n-grams, with broadcast hints if they are small enough."""
    records = []
    for template_id, (label, text, exact) in enumerate(templates):
        words = _tokenize_template(text)
        size = NAME_NGRAM_SIZE if exact else NOTICE_NGRAM_SIZE
        if len(words) < size:
            raise ValueError(f"The template {text!r} must have at least {size} words.")
        word_to_char = {
            word: chr(_FIRST_LETTER + index)
            for index, word in enumerate(dict.fromkeys(words))
        }
        drift = 0 if exact else min(max_drift, len(words) // 4)
        encoded = "".join(map(word_to_char.get, words))
        records.append(
            (
                template_id,
                label,
                exact,
                word_to_char,
                encoded,
                len(words) - size + 1,
                words,
                size,
                drift,
            )
        )
    records_df = create_small_dataframe(
        spark,
        records,
        "template int, label string, exact boolean, letters map<string,string>, spelling string,"
        " grams int, words array<string>, size int, drift int",
    )
    ngram = when(col("exact"), _ngram_hash("offset", NAME_NGRAM_SIZE)).otherwise(
        _ngram_hash("offset", NOTICE_NGRAM_SIZE)
    )
    offsets = records_df.withColumn("offset", explode(expr("sequence(0, grams - 1)")))
    templates_df = records_df.drop("words", "size", "drift")
    ngrams = offsets.select(ngram.alias("gram"), "template", "offset", "size", "drift")
    if sum(len(template.text.split()) for template in templates) > MAX_BROADCAST_ITEMS:
        return templates_df, ngrams
    return broadcast(templates_df), broadcast(ngrams)


def _count_diagonal_votes(texts: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Join each text's n-grams to the template n-grams and count the matches on each diagonal.

    Position 0 of each text is kept even if unmatched, so the same pass yields ``n_words`` for every document.
    """
    positions = texts.select("doc_id", _words("text").alias("words")).withColumn(
        "place", explode(expr("sequence(0, greatest(size(words) - 1, 0))"))
    )
    hashes = explode(
        array(
            _ngram_hash("place", NAME_NGRAM_SIZE),
            _ngram_hash("place", NOTICE_NGRAM_SIZE),
        )
    ).alias("gram")
    text_ngrams = positions.select(
        "doc_id", F.size("words").cast("long").alias("n_words"), "place", hashes
    )
    matches = text_ngrams.join(ngrams, "gram", "left").filter(
        "template IS NOT NULL OR place = 0"
    )
    return matches.groupBy(
        "doc_id", "n_words", "template", "drift", expr("place - offset AS diagonal")
    ).agg(
        count("*").alias("votes"),
        F.min("place").alias("start"),
        F.max(expr("place + size")).alias("end"),
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge consecutive diagonals at most the template's ``drift`` apart into one candidate span, summing votes."""
    by_diagonal = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(by_diagonal) > col("drift")
    bands = diagonals.withColumn("apart", starts_new_band).withColumn(
        "band", count_if("apart").over(by_diagonal)
    )
    return bands.groupBy("doc_id", "n_words", "template", "band").agg(
        F.sum("votes").alias("votes"),
        expr("bigint(min(start)) AS start"),
        expr("bigint(max(end)) AS end"),
    )


def _score_candidates(
    texts: DataFrame, candidates: DataFrame, templates_df: DataFrame
) -> DataFrame:
    """Score candidates against their templates, encoding words as characters so Levenshtein counts word edits."""

    def extract_span_words(words: Column) -> Column:
        return transform(
            "spans",
            lambda span: span.withField(
                "quoted", slice_array(words, span["start"], span["end"] - 1)
            ),
        )

    spans_by_doc = candidates.groupBy("doc_id").agg(
        collect_list(struct("start", "end", "template")).alias("spans")
    )
    candidate_docs = texts.join(
        lookup(spans_by_doc, "license-candidates", F.size("spans")), "doc_id"
    )
    spans = candidate_docs.select(
        "doc_id", inline(evaluate_once(_words("text"), extract_span_words))
    ).join(templates_df, "template")
    encoded_span = array_join(
        transform("quoted", lambda word: try_element_at("letters", word)), "", " "
    )
    max_length = greatest(expr("end - start"), length("spelling"))
    similarity = (1 - levenshtein(encoded_span, "spelling") / max_length).alias(
        "similarity"
    )
    return spans.select(
        "doc_id", "start", "end", "template", "label", "exact", similarity
    )


def _suppress_overlapping_spans(spans: DataFrame, max_length: int) -> DataFrame:
    """Drop notices that overlap a higher-scoring one, comparing only spans that start within ``max_length`` words."""

    def is_better_overlap(other: Column) -> Column:
        overlaps = (other["start"] < col("end")) & (col("start") < other["end"])
        return overlaps & (other["similarity"] > col("similarity"))

    # Exact matches take no part in suppression, so they are partitioned separately by start offset.
    window = Window.partitionBy("doc_id", when(col("exact"), col("start"))).orderBy(
        "start"
    )
    nearby = collect_list(struct("start", "end", "similarity")).over(
        window.rangeBetween(-max_length, max_length)
    )
    return spans.withColumn("rivals", nearby).filter(
        ~exists("rivals", is_better_overlap)
    )
