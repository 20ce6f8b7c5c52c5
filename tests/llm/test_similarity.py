from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from leadtime.llm import forest, queries, similarity
from leadtime.llm.components import find_connected_components
from leadtime.llm.documents import lookup, select_texts
from leadtime.llm.prefixes import find_rare_shingle_nodes
from leadtime.llm.similarity import jaccard_join
from leadtime.sources.tables import create_small_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_texts,
)


def reference_similar_pairs(rows, threshold=0.8):
    def extract_shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    sets = sorted((doc_id, extract_shingles(text)) for doc_id, text in rows)
    counts = (
        (a, b, len(left & right), len(left) + len(right))
        for (a, left), (b, right) in combinations(sets, 2)
    )
    return [
        (a, b, shared / (total - shared))
        for a, b, shared, total in counts
        if shared / (total - shared) >= threshold
    ]


def reference_clusters(rows):
    edges, clusters = reference_similar_pairs(rows), {
        doc_id: doc_id for doc_id, _ in rows
    }
    for left_id, right_id, _ in edges:
        min_label, max_label = sorted((clusters[left_id], clusters[right_id]))
        clusters = {
            doc_id: min_label if label == max_label else label
            for doc_id, label in clusters.items()
        }
    degrees = Counter(doc_id for edge in edges for doc_id in edge[:2])
    return [(doc_id, label, degrees[doc_id]) for doc_id, label in clusters.items()]


@pytest.mark.parametrize("block_texts", [512, 7])
def test_jaccard_join_matches_all_pairs_reference(spark, many_partitions, block_texts):
    base = generate_text(1, 200)
    long_text = generate_text(2, 30_000)
    words = generate_text(3, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "X",
        long_text,
        replace_random_words(long_text, 1, 50),
        *[base] * 3,
        base.upper(),
    ]
    texts += [replace_random_words(base, seed, seed % 6) for seed in range(50)]
    texts += [" ".join(words[shift : shift + 100]) for shift in range(0, 160, 8)]
    texts += [" ".join(words[300:][:size]) for size in (43, 44, 54)]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, 40)}" for seed in range(10, 40)
    ]
    rows = list(zip(random.Random(1).sample(range(-(2**40), 2**40), len(texts)), texts))
    join = jaccard_join(
        documents(spark, [*rows, rows[20], (rows[21][0], ""), (None, base)]),
        block_texts=block_texts,
    )

    expected_clusters = reference_clusters(rows)
    assert_same_rows(join.classes().collect(), expected_clusters)
    assert_same_rows(
        join.duplicates().collect(),
        [row[:2] for row in expected_clusters if row[0] != row[1]],
    )
    exact_duplicate_ids = {row.doc_id for row in join.copies.collect()}
    pairs = join.pairs().collect()
    assert_same_rows(
        pairs,
        reference_similar_pairs(
            [row for row in rows if row[0] not in exact_duplicate_ids]
        ),
    )
    assert min(row.similarity for row in pairs) == 0.8


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record how many times shingle sets are sent to comparison cells in each verification pass."""
    counts = []

    def lookup_spy(df, label):
        materialized_df = lookup(df, label)
        if label == "visits":
            counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(similarity, "lookup", lookup_spy)
    return counts


def test_large_near_duplicate_cluster_has_low_verification_cost(spark, visits):
    docs = documents(
        spark,
        [
            (seed, replace_random_words(generate_text(1, 200), seed, 1))
            for seed in range(600)
        ],
    )
    duplicates = jaccard_join(docs, block_texts=10).duplicates().collect()
    assert sorted(duplicates) == [(doc_id, 0) for doc_id in range(1, 600)]
    assert sum(visits) < 6 * 600


def test_pages_sharing_only_a_template_are_rarely_compared(spark, visits):
    template = generate_text(1, 150)
    pages = [
        (n, " ".join([template, *(f"p{n}w{pos}" for pos in range(35))]))
        for n in range(3000)
    ]
    assert jaccard_join(documents(spark, pages)).duplicates().collect() == []
    assert sum(visits) < 20


def test_verification_cost_scales_linearly_with_templated_pages(spark, visits):
    """No two pages are similar, but every tenth has a near-duplicate, and the template alone is similar to them all."""
    template = generate_text(1, 150)
    for size in (3000, 6000):
        pages = {
            n: " ".join([template, *(f"p{n}w{pos}" for pos in range(35))])
            for n in range(1, size + 1)
        }
        rows = [
            (0, template),
            *pages.items(),
            *((-n, f"{page} again") for n, page in pages.items() if n % 10 == 0),
        ]
        clusters = jaccard_join(documents(spark, rows)).classes().collect()
        degrees = {row.doc_id: row.n_links for row in clusters}
        assert degrees.pop(0) >= 0.98 * len(degrees)
        assert all(
            degree in ((1, 2) if doc_id % 10 == 0 else (0, 1))
            for doc_id, degree in degrees.items()
        )
    assert visits[1] < 2.2 * visits[0] < 2.2 * 2 * 3000


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_prefix_filter_prunes_candidates_without_missing_similar_pairs(
    spark, threshold
):
    rng = random.Random(1)
    sets = [
        {int(rng.paretovariate(0.8)) for _ in range(rng.randint(1, 30))}
        for _ in range(300)
    ]
    shingles_df = create_small_dataframe(
        spark, enumerate(map(list, sets)), "doc_id long, shingles array<long>"
    )
    members = find_rare_shingle_nodes(shingles_df, threshold).collect()
    candidates = {
        frozenset((a.doc_id, b.doc_id))
        for a in members
        if a.hosts
        for b in members
        if a.node == b.node
    }
    pairs = list(combinations(range(len(sets)), 2))
    similar = {
        frozenset((a, b))
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    }
    assert similar
    assert similar <= candidates
    assert len(candidates) < len(pairs) / 3


def test_depth_for_recall_returns_longest_prefix_meeting_target():
    assert [
        forest.depth_for_recall(0.8, recall, 32) for recall in (0.9, 0.99, 0.9999)
    ] == [11, 9, 6]
    with pytest.raises(ValueError, match="cannot reach"):
        forest.depth_for_recall(0.1, 0.99, 2)


def test_shorter_prefixes_for_sparse_nodes_improve_recall(spark, monkeypatch):
    word_lists = [generate_text(seed, 54).split() for seed in range(300)]
    texts = [" ".join(words[:size]) for words in word_lists for size in (44, 54)]

    def measure_recall() -> float:
        nodes_df = forest.find_candidate_nodes(
            select_texts(documents(spark, enumerate(texts))), 5, 0.8, 0.7, trees=8
        )
        return (
            nodes_df.filter("doc_id % 2 = 1 AND leader = doc_id - 1")
            .select("doc_id")
            .distinct()
            .count()
            / 300
        )

    adaptive_recall = measure_recall()
    monkeypatch.setattr(forest, "SPARSE_NODE", 0)
    assert 0.7 <= measure_recall() < 0.9 < adaptive_recall


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *(sorted(pair, reverse=True) for pair in pairwise(chain)),
        *((900, leaf) for leaf in range(500, 520)),
    ]
    components = find_connected_components(
        create_small_dataframe(spark, edges, "doc_id long, smaller long")
    ).collect()
    assert sorted(components) == [
        *((n, 0) for n in range(1, 200)),
        *((n, 500) for n in (*range(501, 520), 900)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(documents(spark, [])).classes().collect() == []


def test_near_duplicates_job_matches_reference_clusters(spark, tiny_data):
    assert_same_rows(
        queries.near_duplicates(spark, tiny_data).collect(),
        reference_clusters(read_sample_texts(tiny_data)),
    )
