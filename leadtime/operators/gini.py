"""Exact Gini split search and decision tree training for a binary label.

MLlib bins numeric features before searching for a split. This module scores every possible split: rows are
aggregated to class counts per feature value in one pass, and running totals give the counts on each side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from leadtime.functions.scores import gini
from leadtime.operators.cumulative import add_running_totals
from leadtime.operators.ordering import keep_first_per_group
from leadtime.sources.tables import create_small_dataframe
from leadtime.sources.workspace import checkpoint_with_metrics

ROOT = 1

# Impurities are rounded to this many decimal places before comparison.
_DECIMALS = 12

_NODE_SCHEMA = (
    "node_id int, depth int, feature string, last_left string, threshold double, "
    "negatives bigint, positives bigint, prediction double"
)


@dataclass(frozen=True)
class SplitSearch:
    """Split search over categorical and numeric features. The label must be 0 or 1 in every row.

    A categorical split sends values up to and including ``last_left``, in lexicographic order, to the left.
    A numeric split sends values below ``threshold``, the midpoint of two adjacent values, to the left.
    """

    label: str
    categorical: Sequence[str] = ()
    numeric: Sequence[str] = ()

    def candidates(self, df: DataFrame, node_id: Column | None = None) -> DataFrame:
        """Return all candidate splits per node, with the class counts and impurity of each side.

        A row with a null or NaN value is excluded for that feature only.
        """
        counts_df = self._value_counts(df, lit(ROOT) if node_id is None else node_id)
        sum_cols = ["negatives", "positives", "levels"]
        cumulative_df = add_running_totals(
            counts_df,
            ["node_id", "feature"],
            ["number", "text"],
            sum_cols,
            lead="number",
        )
        splits_df = cumulative_df.filter("levels_running < levels_total").selectExpr(
            "node_id",
            "feature",
            "int(levels_running) AS split_no",
            "text AS last_left",
            "(number + number_next) / 2 AS threshold",
            "negatives_running AS left_negatives",
            "positives_running AS left_positives",
            "negatives_total - negatives_running AS right_negatives",
            "positives_total - positives_running AS right_positives",
        )
        gini_exprs = {
            f"{side}_gini": gini(col(f"{side}_negatives"), col(f"{side}_positives"))
            for side in ("left", "right")
        }
        left_count = expr("left_negatives + left_positives")
        right_count = expr("right_negatives + right_positives")
        impurity = (left_count * col("left_gini") + right_count * col("right_gini")) / (
            left_count + right_count
        )
        return splits_df.withColumns(gini_exprs).withColumn("impurity", impurity)

    def best_splits(self, df: DataFrame, node_id: Column | None = None) -> DataFrame:
        """Return the lowest-impurity split per node, breaking ties by feature name, then by smallest left side."""
        order_by = [F.round("impurity", _DECIMALS), "feature", "split_no"]
        return keep_first_per_group(self.candidates(df, node_id), ["node_id"], order_by)

    def best_leaves(self, df: DataFrame) -> DataFrame:
        """Return both leaves of the best root split, each with its majority class and that class's probability."""
        leaf_structs = ", ".join(
            f"struct('{side}' AS side, {side}_negatives AS negatives, {side}_positives AS positives)"
            for side in ("left", "right")
        )
        leaves_df = self.best_splits(df).selectExpr(
            "feature",
            "last_left",
            "threshold",
            "impurity",
            f"inline(array({leaf_structs}))",
        )
        return leaves_df.selectExpr(
            "*",
            "double(positives > negatives) AS prediction",
            "greatest(negatives, positives) / (negatives + positives) AS probability",
        )

    def grow_tree(self, df: DataFrame, max_depth: int) -> DataFrame:
        """Train a decision tree on the rows with no missing features and return one row per node.

        Node k has children 2k and 2k + 1, and is a leaf if no split reduces its impurity. All
        nodes at the same depth are evaluated in a single pass.
        """
        complete_df = df.select(self.label, *self.categorical, *self.numeric).dropna()
        label = col(self.label)
        count_exprs = {
            "negatives": count_if(label == 0),
            "positives": count_if(label == 1),
        }
        train_df, root_counts = checkpoint_with_metrics(complete_df, **count_exprs)
        class_counts = {ROOT: (root_counts["negatives"], root_counts["positives"])}
        splits: dict[int, Row] = {}
        parent_impurity = gini(
            expr("left_negatives + right_negatives"),
            expr("left_positives + right_positives"),
        )
        reduces_impurity = F.round("impurity", _DECIMALS) < F.round(
            parent_impurity, _DECIMALS
        )

        for depth in range(max_depth):
            active_df = train_df.withColumn(
                "_node", _route_to_node(splits, ROOT)
            ).filter(col("_node") >= 2**depth)
            new_splits = (
                self.best_splits(active_df, col("_node"))
                .filter(reduces_impurity)
                .collect()
            )
            if not new_splits:
                break
            for split in new_splits:
                splits[split.node_id] = split
                class_counts[2 * split.node_id] = (
                    split.left_negatives,
                    split.left_positives,
                )
                class_counts[2 * split.node_id + 1] = (
                    split.right_negatives,
                    split.right_positives,
                )

        nodes = [
            _node_record(node_id, splits.get(node_id), *counts)
            for node_id, counts in sorted(class_counts.items())
        ]
        return create_small_dataframe(df.sparkSession, nodes, _NODE_SCHEMA)

    def _value_counts(self, df: DataFrame, node_id: Column) -> DataFrame:
        struct_template = "struct('{name}' AS feature, double({number}) AS number, string({text}) AS text)"
        feature_structs = [
            *(
                struct_template.format(name=name, number="NULL", text=name)
                for name in self.categorical
            ),
            *(
                struct_template.format(name=name, number=name, text="NULL")
                for name in self.numeric
            ),
        ]
        unpivoted_df = df.select(
            node_id.alias("node_id"),
            self.label,
            expr(f"inline(array({', '.join(feature_structs)}))"),
        )
        label = col(self.label)
        return (
            unpivoted_df.dropna(how="all", subset=["number", "text"])
            .groupBy("node_id", "feature", "number", "text")
            .agg(
                count_if(label == 0).alias("negatives"),
                count_if(label == 1).alias("positives"),
            )
            .withColumn("levels", lit(1))
        )


def _route_to_node(splits: dict[int, Row], node_id: int) -> Column:
    """Return an expression for the ID of the leaf that a row reaches from ``node_id``."""
    split = splits.get(node_id)
    if split is None:
        return lit(node_id)
    value = col(split.feature)
    goes_left = (
        value.cast("string") <= split.last_left
        if split.threshold is None
        else value < split.threshold
    )
    return when(goes_left, _route_to_node(splits, 2 * node_id)).otherwise(
        _route_to_node(splits, 2 * node_id + 1)
    )


def _node_record(
    node_id: int, split: Row | None, negatives: int, positives: int
) -> tuple:
    rule = (
        (split.feature, split.last_left, split.threshold)
        if split
        else (None, None, None)
    )
    return (
        node_id,
        node_id.bit_length() - 1,
        *rule,
        negatives,
        positives,
        float(positives > negatives),
    )
