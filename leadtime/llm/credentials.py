"""Detect secrets in text and link the parts of multi-part credentials. Implemented entirely in Spark SQL.

A credential has up to three *roles*: identifier, secret and endpoint. A *strong* pattern is reported
wherever it matches. A *weak* pattern, such as any URL or short password, has too many false positives, so
it is reported only when a complementary part is nearby in the same scope, or nested inside it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    exists,
    expr,
    floor,
    inline,
    isnull,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from leadtime.llm.documents import (
    select_texts_with_unique_ids,
    lookup,
    deduplicate_by_id,
    normalize_column_names,
    staged,
)
from leadtime.llm.expressions import evaluate_once, slice_array

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_LINK_DISTANCE = 256
PLACEHOLDER = "[REDACTED]"

_CHUNK_CHARS = 256


class CredentialPattern(NamedTuple):
    """A detection rule for one kind of credential part.

    ``pattern`` is a Java regex, matched left to right without overlaps, and must not match the empty string.
    A match is dropped if capture group ``value_group`` is shorter than ``min_length``. If ``lead_group`` is set, that
    prefix group is excluded from the span. A ``bare`` secret is detected by its format alone, without a key name.
    ``cues`` is an optional prefilter: the regex is skipped for texts that contain none of these substrings, so every
    match must contain at least one.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    value_group: int = 0
    min_length: int = 0
    lead_group: int = 0
    bare: bool = False
    cues: tuple[str, ...] = ()


def _build_assignment_pattern(
    kind: str, role: str, name: str, value: str, **options: int
) -> CredentialPattern:
    """Build a case-insensitive pattern for ``name: value`` or ``name=value``, with optional quotes."""
    return CredentialPattern(
        kind,
        role,
        rf"""(?i)(?:{name})["']?\x20*[:=]\x20*["']?({value})""",
        cues=(":", "="),
        **options,
    )


_STRONG_NAMES = "password|passwd|secret|token|api_?key"
_BASE64 = "[A-Za-z0-9+/]"
_URL = ("://",)
# Characters that terminate the authority component of a URL.
_HOST_END = r"""\s/?#"'<>"""

STRONG_PATTERNS = (
    _build_assignment_pattern(
        "assign",
        SECRET,
        _STRONG_NAMES,
        "[A-Za-z0-9+/_.=-]+",
        strong=True,
        value_group=1,
        min_length=12,
    ),
    CredentialPattern(
        "access", IDENTIFIER, r"AKIA[A-Z0-9]{14,}", strong=True, cues=("AKIA",)
    ),
    CredentialPattern("hex", SECRET, r"[0-9a-f]{16,}", strong=True, bare=True),
)
WEAK_PATTERNS = (
    _build_assignment_pattern(
        "account",
        IDENTIFIER,
        "user(?:_?name)?|login|(?:client|account|app|key)_?s?id",
        r"[\w.@-]+",
    ),
    _build_assignment_pattern(
        "passphrase",
        SECRET,
        "pass(?:word|wd|phrase)?|pwd|secret(?:_?key)?",
        r"""[^\s"',;]{4,}+""",
    ),
    CredentialPattern(
        "opaque",
        SECRET,
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})[A-Za-z+/]*+[0-9]{_BASE64}*+={{0,2}}",
        bare=True,
    ),
    CredentialPattern(
        "url", ENDPOINT, r"""(?<![a-z])[a-z]{2,12}+://[^\s"'<>]+""", cues=_URL
    ),
    _build_assignment_pattern(
        "host",
        ENDPOINT,
        "host(?:name)?|server|endpoint",
        r"[A-Za-z0-9][\w.-]+(?::[0-9]+)?",
    ),
    CredentialPattern(
        "url_user",
        IDENTIFIER,
        rf"(://)[^:{_HOST_END}]+(?=(?::[^{_HOST_END}]*)?@)",
        lead_group=1,
        cues=_URL,
    ),
    CredentialPattern(
        "url_password",
        SECRET,
        rf"(://[^:{_HOST_END}]*+:)[^{_HOST_END}]+(?=@)",
        lead_group=1,
        cues=_URL,
    ),
)
CREDENTIAL_PATTERNS = STRONG_PATTERNS + WEAK_PATTERNS

# A scope ends at a blank line, a "[section]" header or a "---" separator.
_SCOPE_BREAK = CredentialPattern(
    "scope", "break", r"\n[\x20\t\r]*+(?:\[[^\]\n]{1,80}\]|---)?[\x20\t\r]*+(?=\n)"
)

# False positives that look like bare secrets: long numbers and explicitly labeled digests.
_LOOKALIKE = "lookalike"
_DIGEST_NAMES = r"commits?|revision|checksum|digest|md5(?:sum)?|sha-?[0-9]{0,3}(?:sum)?"
LOOKALIKE_PATTERNS = (
    CredentialPattern("decimal", _LOOKALIKE, r"[0-9]{16,}+(?:e[+-]?[0-9]{1,3})?"),
    CredentialPattern(
        "digest",
        _LOOKALIKE,
        rf"(?i)(?<![a-z])(?:{_DIGEST_NAMES})\W{{1,4}}[0-9a-f]{{16,}}",
    ),
)


def find_secrets(
    docs: DataFrame,
    parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS,
    reach: int = MAX_LINK_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, kind, role, start, end, strong, harmless, partners)`` for strong and linked weak matches.

    Offsets are zero-based code points, and ``end`` is exclusive. Two matches in the same scope are linked if exactly
    one is a secret and they are at most ``reach`` characters apart. Overlapping matches are linked only if the secret
    starts inside an endpoint and is not bare, like the password in ``scheme://user:password@host``.
    ``partners`` lists the kinds that a match is linked to. A bare secret is ``harmless``, and never linked, if it is
    contained in a ``LOOKALIKE_PATTERNS`` match, or if it is weak and only part of an endpoint's path.

    Null texts, empty texts and empty input produce no rows. Texts are scanned in full. Rows with
    a null id are dropped, and duplicate ids are resolved by keeping the greatest text.
    """
    matches = staged(
        _locate_matches(select_texts_with_unique_ids(docs), parts), "credential-parts"
    )
    linked = matches.join(
        _join_nearby_matches(matches.filter("NOT harmless"), reach),
        ["doc_id", "kind", "start"],
        "left",
    )
    partners = coalesce("partners", array().cast("array<string>")).alias("partners")
    reported = linked.filter("strong OR partners IS NOT NULL")
    return reported.select(
        "doc_id", "kind", "role", "start", "end", "strong", "harmless", partners
    )


def filter_spans_to_redact(
    spans: DataFrame, parts: Sequence[CredentialPattern] = CREDENTIAL_PATTERNS
) -> DataFrame:
    """Filter ``find_secrets`` output, dropping harmless spans and endpoints linked only to bare secrets."""
    bare_kinds = [part.kind for part in parts if part.bare]
    has_named_secret = exists("partners", lambda kind: ~kind.isin(bare_kinds))
    return spans.filter(
        ~col("harmless") & ((col("role") != ENDPOINT) | has_named_secret)
    )


def redact(
    docs: DataFrame, spans: DataFrame, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Deduplicate by id and replace each group of overlapping or adjacent spans in ``text`` with ``placeholder``.

    Texts without spans, including nulls, and all other columns, regardless of name, are unchanged. Text length and
    span count are unbounded, and runtime is linear in both. Empty input produces empty output.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_coverage = spans.select(
        "doc_id", "start", "end", F.max("end").over(preceding_window).alias("covered")
    )
    gap = expr(
        "CASE WHEN covered IS NULL OR start > covered THEN struct(nvl(covered, 0) AS begin, start AS end) END"
    )
    unredacted_ranges = with_coverage.groupBy("doc_id").agg(
        sort_array(collect_list(gap)).alias("gaps"), F.max("end").alias("tail")
    )

    def build_redacted_text(chunks: Column) -> Column:
        def slice_text(begin: Column, end: Column) -> Column:
            enclosing_text = array_join(
                slice_array(
                    chunks, floor(begin / _CHUNK_CHARS), floor(end / _CHUNK_CHARS)
                ),
                "",
            )
            return substr(enclosing_text, begin % _CHUNK_CHARS + 1, end - begin)

        segments = transform("gaps", lambda gap: slice_text(gap["begin"], gap["end"]))
        return array_join(
            array_append(
                segments, slice_text(col("tail"), size(chunks) * _CHUNK_CHARS)
            ),
            placeholder,
        )

    # Indexing by code point scans from the start of the string, so slice the gaps from short chunks of the text.
    chunks = regexp_extract_all(
        make_valid_utf8("text"), lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0
    )
    redacted_text = when(isnull("gaps") | isnull("text"), col("text")).otherwise(
        evaluate_once(chunks, build_redacted_text)
    )
    unique_docs = deduplicate_by_id(normalize_column_names(docs))
    joined = unique_docs.join(
        lookup(unredacted_ranges, "redactions", size("gaps")), "doc_id", "left"
    )
    return (
        joined.withColumn("text", redacted_text)
        .select(*unique_docs.columns)
        .toDF(*docs.columns)
    )


def _locate_matches(texts: DataFrame, parts: Sequence[CredentialPattern]) -> DataFrame:
    """Return every match with its offsets and scope. Offsets are cumulative sums of gap and match lengths."""

    def match_patterns(patterns: Sequence[CredentialPattern]) -> Column:
        return array_compact(array(*map(_match_pattern, patterns)))

    # Most texts have no matches. These skip the scan for scope breaks and lookalikes, and emit no rows.
    hits_with_context = when(
        size("hits") > 0,
        concat("hits", match_patterns([_SCOPE_BREAK, *LOOKALIKE_PATTERNS])),
    )
    pattern_hits = texts.withColumn("hits", match_patterns(parts)).select(
        "doc_id", inline(hits_with_context)
    )
    metadata_cols = ["doc_id", "kind", "role", "strong", "bare"]
    exploded_lengths = posexplode(
        arrays_zip("gaps", "lengths", "value_lengths", "leads")
    ).alias("number", "step")
    matches = pattern_hits.select(
        *metadata_cols, "min_length", exploded_lengths
    ).filter("step.lengths IS NOT NULL")

    pattern_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    with_offsets = (
        matches.repartition("doc_id")
        .withColumn("end", F.sum(expr("step.gaps + step.lengths")).over(pattern_window))
        .withColumn("start", expr("end - step.lengths + nvl(step.leads, 0)"))
        .filter("nvl(step.value_lengths, step.lengths) >= min_length")
    )
    role = col("role")
    doc_window = Window.partitionBy("doc_id").orderBy("start")

    def is_contained_in(outer_role: str) -> Column:
        return F.max(when(role == outer_role, col("end")).otherwise(0)).over(
            doc_window
        ) >= col("end")

    scope = count_if(role == _SCOPE_BREAK.role).over(doc_window)
    is_harmless = col("bare") & (
        is_contained_in(_LOOKALIKE) | (~col("strong") & is_contained_in(ENDPOINT))
    )
    scoped = with_offsets.select(
        *metadata_cols,
        "start",
        "end",
        scope.alias("scope"),
        is_harmless.alias("harmless"),
    )
    return scoped.filter(~role.isin(_SCOPE_BREAK.role, _LOOKALIKE))


def _match_pattern(part: CredentialPattern) -> Column:
    """Return a pattern's match and preceding gap lengths in ``text``, or null after one scan if nothing matches."""

    def string_lengths(strings: Column) -> Column:
        return transform(strings, lambda string: length(string))

    def group_lengths(group: int) -> Column:
        return string_lengths(regexp_extract_all("text", lit(part.pattern), group))

    def optional_group_lengths(group: int) -> Column:
        return group_lengths(group) if group else array().cast("array<int>")

    fields = {
        "kind": lit(part.kind),
        "role": lit(part.role),
        "strong": lit(part.strong),
        "bare": lit(part.bare),
        "min_length": lit(part.min_length),
        "gaps": string_lengths(split("text", part.pattern)),
        "lengths": group_lengths(0),
        "value_lengths": optional_group_lengths(part.value_group),
        "leads": optional_group_lengths(part.lead_group),
    }
    text = col("text")
    passes_prefilter = reduce(or_, map(text.contains, part.cues), lit(not part.cues))
    return when(
        passes_prefilter & text.rlike(part.pattern),
        struct(*(value.alias(name) for name, value in fields.items())),
    )


def _join_nearby_matches(matches: DataFrame, reach: int) -> DataFrame:
    """Range-join complementary matches, implemented as an equi-join on offset bins sized by ``reach``.

    Matches of the same kind never overlap, so the number of matches per bin is bounded regardless of text length.
    """

    def explode_bins(margin: int) -> Column:
        bin_size = reach + 1
        return expr(
            f"explode(sequence(greatest(start - {margin}, 0) div {bin_size}, (end + {margin}) div {bin_size}))"
        )

    def is_nested(inner: str, outer: str) -> Column:
        starts_inside = f"{inner}.start BETWEEN {outer}.start AND {outer}.end"
        return expr(
            f"{outer}.role = '{ENDPOINT}' AND NOT {inner}.bare AND {starts_inside}"
        )

    left = matches.withColumn("stretch", explode_bins(reach)).alias("own")
    right = matches.withColumn("stretch", explode_bins(0)).alias("other")
    is_nearby = expr("greatest(own.start - other.end, other.start - own.end)").between(
        0, reach
    )
    pairs = left.join(right, ["doc_id", "scope", "stretch"]).filter(
        ((col("own.role") == SECRET) != (col("other.role") == SECRET))
        & (is_nearby | is_nested("own", "other") | is_nested("other", "own"))
    )
    partners = sort_array(collect_set("other.kind")).alias("partners")
    return pairs.groupBy("doc_id", "own.kind", "own.start").agg(partners)
