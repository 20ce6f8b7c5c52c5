"""Self-join a corpus on the Jaccard similarity of word shingles.

Exact duplicates are removed first. The LSH forest in ``leadtime.llm.forest`` then generates candidate nodes of possibly
similar texts, whose shingles are hashed once and stored. Texts that only share a template create hot nodes, so those
are pruned by the exact prefix filter in ``leadtime.llm.prefixes``, which has no false negatives.

Nodes are never exploded into pairs. Instead, each text is assigned to one size-bounded *block* of texts with
the same leader, and two blocks that share a node form a block pair, or *cell*. One task computes the exact
similarities within a cell. Each pair of texts maps to a single cell, so no match is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    pmod,
    struct,
    xxhash64,
)

from leadtime.llm.arrays import owners, run_bounds
from leadtime.llm.batches import Batches, flatten_lists, map_batches, rebatch_by_key
from leadtime.llm.components import find_connected_components
from leadtime.llm.documents import (
    beside_texts,
    select_texts_with_unique_ids,
    find_exact_duplicates,
    lookup,
    staged,
)
from leadtime.llm.forest import TARGET_RECALL, TREES, find_candidate_nodes
from leadtime.llm.prefixes import find_rare_shingle_nodes, build_shingle_sets

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BLOCK_TEXTS = 512
BLOCK_SHINGLES = 500_000

# Shingles up to this document frequency are counted pair by pair; more frequent ones use a matrix product.
_MAX_RARE_DOC_FREQ = 4
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityJoin:
    """Candidates produced by ``jaccard_join``. ``copies`` maps each later exact duplicate to its ``original``.

    ``proposed`` holds the forest's candidate nodes, and ``members`` the nodes that remain after prefix filtering.
    """

    threshold: float
    block_texts: int
    texts: DataFrame
    copies: DataFrame
    sets: DataFrame
    proposed: DataFrame
    members: DataFrame
    followers: DataFrame

    def pairs(self) -> DataFrame:
        """Return ``(doc_id, other_id, similarity)`` for each matching pair of distinct texts, smaller id first."""
        assignments = self._candidate_visits(_blocks(self.followers, self.block_texts))
        return self._verify(
            assignments, _list_pairs, "doc_id long, other_id long, similarity double"
        )

    def classes(self) -> DataFrame:
        """Return ``(doc_id, class_id, n_links)`` per document. Cells emit counts and spanning edges, not all pairs.

        ``class_id`` is the smallest id in the document's connected component, and ``n_links`` is the number of other
        documents, including exact duplicates, whose similarity to it meets the threshold.
        """
        summaries = self._sum_up(
            self._candidate_visits(_blocks(self.followers, self.block_texts))
        )
        duplicate_links = self.copies.select(
            col("original").alias("doc_id"), lit(1).alias("n_links")
        )
        partials = (
            summaries.drop("smaller")
            .unionByName(duplicate_links)
            .unionByName(_find_component_roots(summaries), allowMissingColumns=True)
        )
        clusters = partials.groupBy("doc_id").agg(
            F.min("smaller").alias("root"), F.sum("n_links").alias("n_links")
        )
        clusters = staged(
            clusters.selectExpr("doc_id", "nvl(root, doc_id) AS class_id", "n_links"),
            "similarity-classes",
        )
        exact_duplicates = self.copies.join(
            clusters.withColumnRenamed("doc_id", "original"), "original"
        ).drop("original")
        all_docs = self.texts.select("doc_id").join(
            clusters.unionByName(exact_duplicates), "doc_id", "left"
        )
        return all_docs.selectExpr(
            "doc_id", "nvl(class_id, doc_id) AS class_id", "nvl(n_links, 0) AS n_links"
        )

    def duplicates(self) -> DataFrame:
        """Return ``(doc_id, class_id)`` as in ``classes``, excluding the smallest id of each cluster.

        This avoids the quadratic cost of counting matches within a group of near-duplicates. The blocks of a large
        leader group are first compared only with its first block. Any large cluster found that way is marked
        ``settled``: it is still compared with all other texts in its nodes, but no longer with itself.
        """
        leader_groups = self.followers
        blocks = _blocks(self.followers, self.block_texts)
        hot_blocks = blocks.filter("parts > 2")
        known_edges = []
        if not hot_blocks.isEmpty():
            replicated = hot_blocks.withColumn(
                "met",
                explode(expr("if(salt = 0, sequence(0L, parts - 1), array(salt))")),
            )
            star_nodes = replicated.selectExpr(
                "doc_id", "xxhash64(head, met) AS node", "true AS hosts"
            )
            known_edges.append(
                _find_component_roots(
                    self._sum_up(_assign_block_pairs(star_nodes, hot_blocks))
                )
            )
            large_clusters = (
                known_edges[0]
                .groupBy("smaller")
                .count()
                .filter(col("count") > self.block_texts)
            )
            settled = known_edges[0].join(
                lookup(large_clusters, "large-classes"), "smaller", "left_semi"
            )
            updates = {
                "head": coalesce("smaller", "head"),
                "settled": isnotnull("smaller"),
            }
            blocks = _blocks(
                leader_groups.join(settled, "doc_id", "left").withColumns(updates),
                self.block_texts,
            )
        roots = _find_component_roots(
            self._sum_up(self._candidate_visits(blocks)), *known_edges
        ).toDF("doc_id", "class_id")
        exact_duplicates = self.copies.join(
            roots.withColumnRenamed("doc_id", "original"), "original", "left"
        )
        return roots.unionByName(
            exact_duplicates.selectExpr("doc_id", "nvl(class_id, original) AS class_id")
        )

    def _candidate_visits(self, blocks: DataFrame) -> DataFrame:
        """Return the block pair assignments that the forest also proposes, so prefix filtering never adds any."""
        candidate_nodes = self.proposed.select("doc_id", "node")
        node_blocks = (
            candidate_nodes.join(beside_texts(blocks), "doc_id")
            .selectExpr("node", "block AS other")
            .distinct()
        )
        assignments = (
            _assign_block_pairs(self.members, blocks)
            .join(candidate_nodes, "doc_id")
            .join(node_blocks, ["node", "other"])
        )
        return assignments.select("doc_id", "block", "other").distinct()

    def _sum_up(self, assignments: DataFrame) -> DataFrame:
        return staged(
            self._verify(
                assignments, _summarize_cell, "doc_id long, smaller long, n_links long"
            ),
            "cell-links",
        )

    def _verify(
        self, assignments: DataFrame, build_rows: Callable[..., dict], schema: str
    ) -> DataFrame:
        """Shuffle the shingle sets by cell and convert each cell's matching pairs to rows with ``build_rows``.

        ``side`` is 0 when a block is compared with itself, and -1 or 1 in a cell of two different blocks.
        """
        threshold = self.threshold

        def verify_cells(batches: Batches) -> Batches:
            for cell in rebatch_by_key(batches, "cell"):
                yield pa.record_batch(
                    build_rows(cell, *_find_similar_pairs(cell, threshold))
                )

        duplicate_counts = self.copies.groupBy(col("original").alias("doc_id")).count()
        cell_members = assignments.join(duplicate_counts, "doc_id", "left").selectExpr(
            "doc_id",
            "xxhash64(least(block, other), greatest(block, other)) AS cell",
            "int(block > other) - int(block < other) AS side",
            "nvl(count, 0) AS n_copies",
        )
        cell_shingles = self.sets.join(lookup(cell_members, "visits"), "doc_id")
        return map_batches(
            cell_shingles.repartition("cell").sortWithinPartitions("cell", "doc_id"),
            verify_cells,
            schema,
        )


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    target_recall: float = TARGET_RECALL,
    trees: int = TREES,
    block_texts: int = BLOCK_TEXTS,
) -> SimilarityJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are lowercased and split on ASCII whitespace. Every match is verified on the full texts, and each
    true match is found with probability at least ``target_recall``. A text shorter than a shingle counts as
    one shingle, so null and empty texts match only each other. Rows with a null id are dropped,
    the greatest text is used for duplicate ids, and empty input gives empty results.
    """
    texts = select_texts_with_unique_ids(docs)
    exact_duplicates = find_exact_duplicates(texts)
    unique_texts = texts.join(beside_texts(exact_duplicates), "doc_id", "left_anti")
    candidate_nodes = find_candidate_nodes(
        unique_texts, shingle_words, threshold, target_recall, trees
    )
    candidates = lookup(
        candidate_nodes.groupBy("doc_id").agg(bool_or("crowded").alias("crowded")),
        "candidates",
    )
    shingle_sets = staged(
        build_shingle_sets(
            texts.join(candidates, "doc_id", "left_semi"), shingle_words
        ),
        "shingle-sets",
    )
    # The prefix filter covers all pairs of hot-node texts, so sparse nodes only compare those with the other texts.
    host_flags = candidates.selectExpr("doc_id", "NOT crowded AS hosts")
    members = (
        candidate_nodes.filter("NOT crowded").drop("crowded").join(host_flags, "doc_id")
    )
    if not (hot_node_docs := candidates.filter("crowded")).isEmpty():
        members = members.unionByName(
            find_rare_shingle_nodes(
                shingle_sets.join(hot_node_docs, "doc_id", "left_semi"), threshold
            )
        )
    doc_leaders = members.groupBy("doc_id").agg(
        F.min("leader").alias("leader"), F.max("n_shingles").alias("n_shingles")
    )
    doc_leaders = staged(doc_leaders, "leaders")
    # One step of pointer jumping: group each text by its leader's leader (``head``).
    heads = beside_texts(doc_leaders.select("doc_id", "leader").toDF("leader", "head"))
    leader_groups = doc_leaders.join(heads, "leader").select(
        "doc_id", "n_shingles", "head", lit(False).alias("settled")
    )
    return SimilarityJoin(
        threshold,
        block_texts,
        texts,
        exact_duplicates,
        shingle_sets,
        candidate_nodes,
        members,
        leader_groups,
    )


def _blocks(leader_groups: DataFrame, block_texts: int) -> DataFrame:
    """Assign each text a ``block`` by salting its leader group into enough ``parts`` for its texts and shingles."""
    group_keys = ["head", "settled"]
    n_parts = ceil(
        greatest(F.count("*") / block_texts, F.sum("n_shingles") / BLOCK_SHINGLES)
    )
    with_parts = leader_groups.join(
        lookup(
            leader_groups.groupBy(group_keys).agg(n_parts.alias("parts")), "followings"
        ),
        group_keys,
    )
    salted = with_parts.select(
        "doc_id", *group_keys, "parts", pmod(xxhash64("doc_id"), "parts").alias("salt")
    )
    return staged(salted.withColumn("block", xxhash64(*group_keys, "salt")), "blocks")


def _assign_block_pairs(members: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return ``(doc_id, block, other)`` for each block that shares a node with a text, including its own block.

    A text with ``hosts`` false is only paired with blocks containing a text with ``hosts`` true for that node, and
    blocks of the same settled cluster are not paired. Pairs are computed per node and ``party`` (``hosts`` flag and
    settled cluster), then expanded to blocks and finally to texts, so no step materializes unneeded pairs.
    """
    role = struct("hosts", expr("if(settled, head, NULL) AS class_id")).alias("party")
    member_blocks = members.join(beside_texts(blocks), "doc_id").select(
        "doc_id", "node", role, "block"
    )
    node_blocks = staged(member_blocks.drop("doc_id").distinct(), "node-blocks")
    role_pairs = (
        node_blocks.drop("block")
        .distinct()
        .join(node_blocks.toDF("node", "rival", "other"), "node")
    )
    eligible_pairs = role_pairs.filter(
        "(party.hosts OR rival.hosts) AND (party.class_id = rival.class_id) IS NOT TRUE"
    )
    block_pairs = node_blocks.join(
        eligible_pairs.drop("rival").distinct(), ["node", "party"]
    )
    return (
        member_blocks.join(block_pairs, ["node", "party", "block"])
        .select("doc_id", "block", "other")
        .distinct()
    )


def _find_component_roots(summaries: DataFrame, *known_edges: DataFrame) -> DataFrame:
    spanning_edges = summaries.filter("smaller < doc_id").drop("n_links")
    return find_connected_components(
        reduce(lambda acc, edges: acc.unionByName(edges), known_edges, spanning_edges)
    )


def _list_pairs(
    cell: pa.RecordBatch, one: np.ndarray, other: np.ndarray, similarity: np.ndarray
) -> dict:
    smaller_ids, larger_ids = cell["doc_id"].to_numpy()[[one, other]]
    return {"doc_id": smaller_ids, "other_id": larger_ids, "similarity": similarity}


def _summarize_cell(
    cell: pa.RecordBatch, one: np.ndarray, other: np.ndarray, _: np.ndarray
) -> dict:
    """Return each matched text's degree, counting exact duplicates, and the smallest id in its cell-local component."""
    doc_ids = cell["doc_id"].to_numpy()
    weights = cell["n_copies"].to_numpy() + 1
    src = np.append(one, other)
    dst = np.append(other, one)
    degrees = np.bincount(src, weights[dst], len(cell)).astype(np.int64)
    roots = doc_ids[_label_local_components(len(cell), src, dst)]
    return {
        "doc_id": doc_ids[degrees > 0],
        "smaller": roots[degrees > 0],
        "n_links": degrees[degrees > 0],
    }


def _find_similar_pairs(
    cell: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices and exact similarity of each match within a block, or between a cell's two blocks."""
    shingles, bounds = flatten_lists(cell["shingles"])
    order = np.argsort(shingles, kind="stable")
    sizes = np.diff(bounds)
    intersections = _count_shared_columns(
        len(cell), owners(bounds)[order], owners(run_bounds(shingles[order]))
    )

    similarity = intersections / (sizes[:, None] + sizes - intersections)
    sides = cell["side"].to_numpy()
    left, right = np.nonzero(
        np.triu((similarity >= threshold) & (sides[:, None] == -sides), 1)
    )
    return left, right, similarity[left, right]


def _count_shared_columns(
    count: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each pair of rows. Only values above the diagonal are valid.

    The input entries must be distinct and sorted by column, then row.
    """
    doc_freq = np.bincount(columns)[columns]
    intersections = np.zeros((count, count))
    is_rare = (doc_freq > 1) & (doc_freq <= _MAX_RARE_DOC_FREQ)
    rare_rows = rows[is_rare]
    rare_columns = columns[is_rare]
    for lag in range(1, min(_MAX_RARE_DOC_FREQ, count)):
        same_column = rare_columns[lag:] == rare_columns[:-lag]
        np.add.at(
            intersections.ravel(),
            rare_rows[:-lag][same_column] * count + rare_rows[lag:][same_column],
            1.0,
        )

    rows = rows[doc_freq > _MAX_RARE_DOC_FREQ]
    column_bounds = run_bounds(columns[doc_freq > _MAX_RARE_DOC_FREQ])
    for start in range(0, len(column_bounds) - 1, _COLUMNS_PER_BATCH):
        batch_bounds = column_bounds[start : start + _COLUMNS_PER_BATCH + 1]
        incidence = np.zeros((count, len(batch_bounds) - 1), np.float32)
        incidence[rows[batch_bounds[0] : batch_bounds[-1]], owners(batch_bounds)] = 1
        intersections += incidence @ incidence.T
    return intersections


def _label_local_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each row of a cell with the smallest row index in its component. Edges must be given in both directions."""
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    return roots
