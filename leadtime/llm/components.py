"""Connected components of a document graph stored as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from leadtime.llm.documents import lookup, staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Given ``(doc_id, smaller)`` edges, map each document to its component's minimum id, returned as ``smaller``.

    The document with the minimum id has no output row. Each iteration links a document and its smaller neighbours
    to the minimum among them, then to that node's parent (pointer jumping), which halves path lengths. Every
    iteration is materialized, so losing an executor recomputes only one.
    """
    while True:
        parents = lookup(
            edges.groupBy("doc_id").agg(F.min("smaller").alias("parent")), "parents"
        )
        relinked = edges.join(parents, "doc_id").select(
            expr("if(smaller = parent, doc_id, smaller) AS doc_id"),
            "parent",
            expr("smaller != parent AS moved"),
        )
        with_grandparents = relinked.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        grouped = with_grandparents.groupBy(
            "doc_id", coalesce("grandparent", "parent").alias("smaller")
        )
        next_edges = staged(
            grouped.agg(expr("bool_or(moved OR grandparent IS NOT NULL) AS moved")),
            "components",
        )
        edges = next_edges.drop("moved")
        if next_edges.filter("moved").isEmpty():
            return edges
