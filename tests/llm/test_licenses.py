from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from leadtime.llm import queries
from leadtime.llm.license_templates import NOTICES, TEMPLATES, Template
from leadtime.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    write_corpus,
)

LICENSE_LABELS_BY_NAME = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
NOTICE_TEXT_BY_LABEL = {
    template.label: " ".join(template.text.split()) for template in NOTICES
}


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def summarize_license_mentions(text: str | None) -> tuple:
    words = tokenize_words(text)
    phrases = (
        (pos, " ".join(words[pos : pos + size]))
        for size in (2, 4)
        for pos in range(len(words) - size + 1)
    )
    matches = [
        (pos, LICENSE_LABELS_BY_NAME[phrase])
        for pos, phrase in phrases
        if phrase in LICENSE_LABELS_BY_NAME
    ]
    positions = [pos for pos, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def word_edit_distance(source: list[str], target: list[str]) -> int:
    costs = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_word in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_word != target_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def plain_spans(text: str) -> list[tuple]:
    """Find license spans by brute-force n-gram voting.

    Merge nearby diagonals, score by edit distance, and drop notices that overlap a higher-scoring notice.
    """
    words = tokenize_words(text)
    name_spans = []
    notice_spans = []
    for template_id, (label, template_text, exact) in enumerate(TEMPLATES):
        template, ngram_size, votes, bands = (
            tokenize_words(template_text),
            2 if exact else 4,
            defaultdict(list),
            [],
        )
        ngram_count = len(template) - ngram_size + 1
        for pos in range(len(words)):
            for offset in range(ngram_count):
                if (
                    words[pos : pos + ngram_size]
                    == template[offset : offset + ngram_size]
                ):
                    votes[pos - offset].append(pos)
        for diagonal in sorted(votes):
            if exact or not votes.keys() & range(
                diagonal - min(8, len(template) // 4), diagonal
            ):
                bands.append([])
            bands[-1] += votes[diagonal]
        for band in (
            band for band in bands if len(band) >= ngram_count * (1 if exact else 0.2)
        ):
            start, end = min(band), max(band) + ngram_size
            similarity = 1 - word_edit_distance(words[start:end], template) / max(
                end - start, len(template)
            )
            if similarity >= (1 if exact else 0.7):
                (name_spans if exact else notice_spans).append(
                    (start, end, template_id, label, similarity)
                )
    suppressed = {
        a
        for a in notice_spans
        for b in notice_spans
        if a[0] < b[1] and b[0] < a[1] and b[4] > a[4]
    }
    return sorted(span for span in name_spans + notice_spans if span not in suppressed)


def test_spans_match_reference_on_corrupted_notices(spark, many_partitions):
    rng = random.Random(1)

    def corrupt_template(template: Template) -> str:
        words = template.text.split()
        edit_rate = rng.choice([0, 0.03, 0.1, 0.25])
        return " ".join(
            rng.choice(["", "x", f"{word} y z"]) if rng.random() < edit_rate else word
            for word in words
        )

    texts = [
        " ".join(map(corrupt_template, rng.choices(TEMPLATES + NOTICES, k=6)))
        for _ in range(40)
    ]
    actual = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.spans for row in actual] == list(map(plain_spans, texts))
    assert sum(span.similarity < 1 for row in actual for span in row.spans) > 30


def test_overlapping_notices_that_tie_are_all_reported(spark):
    # This fictitious license name differs by one word from each of three real ones.
    text = NOTICE_TEXT_BY_LABEL["lgpl"].replace("Lesser", "Greater")
    (row,) = scan_licenses(documents(spark, [(1, text)]), NOTICES).collect()
    assert [span.label for span in row.spans] == ["gpl", "lgpl", "agpl"]
    assert len({span.similarity for span in row.spans}) == 1


def test_finds_5000_notices_in_one_document(spark):
    labels = ["mit", "lgpl"] * 2500
    (row,) = scan_licenses(
        documents(spark, [(1, " é ".join(map(NOTICE_TEXT_BY_LABEL.get, labels)))]),
        NOTICES,
    ).collect()
    assert [(span.label, span.similarity) for span in row.spans] == [
        (label, 1) for label in labels
    ]


def test_license_scan_job_finds_all_core_license_mentions(spark, tiny_data, tmp_path):
    fragments = [
        "GNU general ",
        "public_",
        "License ",
        "apache-",
        "CC ",
        "by\n",
        "MIT ",
        "MİT ",
        "é",
        "x ",
    ]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=300)) for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "cc by cc by",
        f"{generate_text(1, 50_000)} MIT License",
        *random_texts,
    ]
    texts += dict(read_sample_texts(tiny_data)).values()
    data_dir = write_corpus(
        tmp_path, [*enumerate(texts), (10, texts[10]), (11, ""), (None, "cc by")]
    )

    actual = queries.license_scan(spark, data_dir).orderBy("doc_id").collect()
    assert [row[1:6] for row in actual] == [
        summarize_license_mentions(text) for text in texts
    ]
    assert all(
        set(row.base_labels.split(",")) <= set(row.labels.split(","))
        for row in actual
        if row.n_base
    )
    assert all(row.score == bool(row.labels) for row in actual)


def test_matches_edited_notices_but_not_truncated_or_reordered_ones(spark):
    edited = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any natural or legal person")
        .replace("merge, publish, ", "")
    )
    mit_words = tokenize_words(NOTICE_TEXT_BY_LABEL["mit"])
    texts = [
        f"{generate_text(1, 50)} {edited} {generate_text(2, 50)}",
        NOTICE_TEXT_BY_LABEL["lgpl"],
        f"{NOTICE_TEXT_BY_LABEL['isc']} {NOTICE_TEXT_BY_LABEL['isc']}",
        " ".join(mit_words[:25]),
        " ".join(mit_words[44:] + mit_words[22:44] + mit_words[:22]),
    ]
    result_df = scan_licenses(documents(spark, enumerate(texts)), NOTICES)
    actual = [row.spans for row in result_df.orderBy("doc_id").collect()]
    edited_length = len(tokenize_words(edited))
    isc_length = len(tokenize_words(NOTICE_TEXT_BY_LABEL["isc"]))
    assert [
        [(span.label, span.start, span.end) for span in spans] for spans in actual
    ] == [
        [("mit", 50, 50 + edited_length)],
        [("lgpl", 0, len(tokenize_words(NOTICE_TEXT_BY_LABEL["lgpl"])))],
        [("isc", 0, isc_length), ("isc", isc_length, 2 * isc_length)],
        [],
        [],
    ]
    assert actual[0][0].similarity == pytest.approx(1 - 5 / edited_length)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.license_scan(spark, write_corpus(tmp_path, [])).collect() == []


def test_rejects_template_shorter_than_one_ngram(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(documents(spark, []), [Template("gpl", "GPL", exact=True)])
