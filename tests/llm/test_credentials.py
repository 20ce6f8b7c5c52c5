"""Tests for secret detection and redaction. All keys, passwords and hosts are fake."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import groupby

from leadtime.llm import queries
from leadtime.llm.credentials import (
    LOOKALIKE_PATTERNS,
    CREDENTIAL_PATTERNS,
    MAX_LINK_DISTANCE,
    find_secrets,
    redact,
    filter_spans_to_redact,
)
from leadtime.sources.tables import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_sample_texts,
    write_corpus,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_SECRET = "Zz9+" * 10


def find_high_confidence_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ia)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_findings(text: str, max_distance: int) -> list[tuple]:
    """Return ``(kind, start, end, harmless, partners)`` tuples by comparing all pairs of matches."""

    def iter_matches(rules):
        for rule in rules:
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if len(match[rule.value_group]) >= rule.min_length:
                    yield rule, (
                        match.end(rule.lead_group) if rule.lead_group else match.start()
                    ), match.end()

    def get_scope_id(offset: int) -> int:
        lines = text[:offset].split("\n")[1:-1]
        return sum(
            bool(re.fullmatch(r"(\[[^\]]{1,80}\]|---)?", line.strip(" \t\r")))
            for line in lines
        )

    def is_harmless(rule, start, end) -> bool:
        allowed_spans = [
            *iter_matches(LOOKALIKE_PATTERNS),
            *(hit for hit in hits if hit[0].role == "endpoint" and not rule.strong),
        ]
        return rule.bare and any(
            span_start <= start and end <= span_end
            for _, span_start, span_end in allowed_spans
        )

    def are_linked(left, right) -> bool:
        (partner, partner_start, partner_end), (secret, start, end) = sorted(
            (left, right), key=lambda hit: hit[0].role == "secret"
        )
        is_near = (
            0 <= start - partner_end <= max_distance
            or 0 <= partner_start - end <= max_distance
        )
        is_nested = (
            partner.role == "endpoint"
            and not secret.bare
            and partner_start <= start < partner_end
        )
        return (
            partner.role != "secret" == secret.role
            and get_scope_id(partner_start) == get_scope_id(start)
            and (is_near or is_nested)
        )

    hits = list(iter_matches(CREDENTIAL_PATTERNS))
    findings = []
    candidates = [hit for hit in hits if not is_harmless(*hit)]
    for hit in hits:
        partners = sorted(
            {
                other[0].kind
                for other in candidates
                if hit in candidates and are_linked(hit, other)
            }
        )
        if hit[0].strong or partners:
            findings.append((hit[0].kind, *hit[1:], hit not in candidates, partners))
    return findings


def test_query_reports_high_confidence_matches(spark, tiny_data, tmp_path):
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n\n",
        "\U0001f600",
        "AKIA",
        "0123ABC",
    ]
    fragments += ["abcdef012345", "9", "x"]
    random_texts = [
        "".join(random.Random(seed).choices(fragments, k=400)) for seed in range(40)
    ]
    long_text = f"{generate_text(1, 50_000)} é secret='{'k' * 12}' {FAKE_ACCESS_KEY}"
    texts = [
        *EDGE_CASE_TEXTS,
        "token=password:abcdefghijklmnop",
        long_text,
        *random_texts,
    ]
    texts += dict(read_sample_texts(tiny_data)).values()
    data_dir = write_corpus(
        tmp_path,
        [*enumerate(texts), (10, texts[10]), (11, ""), (None, FAKE_ACCESS_KEY)],
    )

    actual = queries.secret_scan(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(actual, texts, strict=True):
        spans = find_high_confidence_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(",".join(serialized_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
    assert all(sum(row[i] for row in actual) > 5 for i in (1, 2, 3))


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    cases = {
        f"just {FAKE_SECRET} alone": [],
        "pwd=abcd and pass: efgh": [],
        "user=ann at https://db.invalid": [],
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET}": [FAKE_ACCESS_KEY, FAKE_SECRET],
        "é user: ann\npwd=hunter\nhost=db.invalid:5432": [
            "user: ann",
            "pwd=hunter",
            "host=db.invalid:5432",
        ],
        "user: ann\n\npwd=hunter": [],
        "[one]\r\nuser: ann\r\n[two]\r\npwd=hunter": [],
        f"pwd=hunter{' ' * MAX_LINK_DISTANCE}https://db.invalid": [
            "pwd=hunter",
            "https://db.invalid",
        ],
        f"pwd=hunter {' ' * MAX_LINK_DISTANCE}https://db.invalid": [],
    }
    texts = list(cases)
    spans = find_secrets(documents(spark, enumerate(texts))).orderBy("start").collect()
    actual = {
        text: [text[row.start : row.end] for row in spans if row.doc_id == n]
        for n, text in enumerate(texts)
    }
    assert actual == cases
    assert [row.partners for row in spans if row.doc_id == 4] == [
        ["passphrase"],
        ["account", "host"],
        ["passphrase"],
    ]


def test_linked_findings_match_brute_force_reference(spark, many_partitions):
    fragments = [
        "user=ann",
        "pwd=hunter",
        "host: db.invalid",
        "x",
        "é\U0001f600",
        "@",
        ":",
        "/",
        FAKE_ACCESS_KEY,
        FAKE_SECRET,
    ]
    fragments += [
        "db://",
        "db://ann:",
        "ftp://ann:hunter@",
        "commit ",
        "0123abcd" * 2,
        "12345678" * 2,
        "?token=",
    ]
    fragments += [*[" "] * 8, "\n", "\n", "\n---\n", "\n [db]\r\n"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=80)) for seed in range(60)
    ]
    actual = (
        find_secrets(documents(spark, enumerate(texts)), reach=20)
        .drop("role", "strong")
        .collect()
    )
    assert sorted(actual) == sorted(
        (n, *row)
        for n, text in enumerate(texts)
        for row in reference_findings(text, 20)
    )
    assert (
        min(
            Counter(row.kind for row in actual if row.partners)[rule.kind]
            for rule in CREDENTIAL_PATTERNS
        )
        > 3
    )


def test_redacts_passwords_in_urls_but_not_lookalikes(spark):
    digest = "0123abcd" * 5
    cases = {
        "use postgres://admin:hunter2pass@db.invalid:5432/app now": "use # now",
        "redis://:hunter@cache.invalid": "#",
        "S3://ann@mail.invalid:p@ss@bucket/key": "S3://#:#@bucket/key",
        "https://api.invalid/?token=abcdefghijklm": "#",
        f"user=ann {digest} at https://docs.invalid": "# # at https://docs.invalid",
        "token=1234567890123456": "#",
    }
    clean_texts = [
        f"Fixed in commit {digest}, see https://docs.invalid/fix for more. pi is 3.14159265358979323846264338327950288",
        "ssh://git@code.invalid:22/repo and http://docs.invalid:8080?mail=ann@mail.invalid",
        f"https://a.invalid https://b.invalid/news/2019/some/very/long/path/to/it https://c.invalid/commit/{digest}",
    ]
    texts = [*cases, *clean_texts]
    docs_df = documents(spark, enumerate(texts))
    spans_df = find_secrets(docs_df)
    redacted = (
        redact(docs_df, filter_spans_to_redact(spans_df), "#")
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted] == [*cases.values(), *clean_texts]
    (password,) = spans_df.filter("doc_id = 0 AND role = 'secret'").collect()
    assert (texts[0][password.start : password.end], password.partners) == (
        "hunter2pass",
        ["url", "url_user"],
    )


def test_redaction_matches_per_code_point_masking(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("a\né中\U0001f600", k=size))
        for size in (1, 255, 256, 257, 512, 3000)
    ]
    starts = (
        (n, rng.randrange(len(text))) for n, text in enumerate(texts) for _ in range(12)
    )
    spans = [
        (n, start, min(start + rng.choice([1, 2, 40, 300]), len(texts[n])))
        for n, start in starts
    ]
    spans_df = create_small_dataframe(spark, spans, "doc_id int, start int, end int")
    for doc_id, text, *_ in redact(
        documents(spark, enumerate(texts)), spans_df, "#"
    ).collect():
        masked_offsets = {
            offset
            for n, start, end in spans
            if n == doc_id
            for offset in range(start, end)
        }
        runs = groupby(
            enumerate(texts[doc_id]),
            lambda indexed_char: indexed_char[0] in masked_offsets,
        )
        assert text == "".join(
            "#" if is_masked else "".join(dict(run).values()) for is_masked, run in runs
        )


def test_redacts_100k_spans_in_one_document(spark):
    docs_df = documents(
        spark,
        [(1, "".join(f"{number:031x}a é{number}\n" for number in range(100_000)))],
    )
    (row,) = redact(docs_df, find_secrets(docs_df), "#").collect()
    assert row.text.splitlines() == [f"# é{number}" for number in range(100_000)]


def test_finds_all_credentials_in_dense_list(spark):
    text = "".join(f"user=u{number} pwd=p{number:04}\n" for number in range(1500))
    assert find_secrets(documents(spark, [(1, text)])).count() == 3000


def test_redaction_replaces_only_merged_spans(spark):
    rows = [
        (1, f'é token = "{"0a" * 10}" and {FAKE_ACCESS_KEY}'),
        (2, "clean"),
        (2, "clean"),
        (3, None),
        (4, ""),
        (None, "x"),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact(docs_df, find_secrets(docs_df), "#")
    assert redacted_df.columns == docs_df.columns
    assert sorted(row[:2] for row in redacted_df.collect()) == [
        (1, 'é #" and #'),
        (2, "clean"),
        (3, None),
        (4, ""),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert queries.secret_scan(spark, write_corpus(tmp_path, [])).collect() == []
