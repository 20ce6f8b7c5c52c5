"""Compute MLlib's split candidates and build MLlib models from fitted trees. PySpark has no public API for either."""

from __future__ import annotations

import pickle
from array import array
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from py4j.java_gateway import JavaObject, JVMView
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession

from leadtime.ml.binned import Bins, Branch


class Tree(NamedTuple):
    """A fitted tree: splits in top-down order, their ``gains``, and per-node target count, sum and sum of squares."""

    branches: tuple[Branch, ...]
    gains: dict[int, float]
    sums: dict[int, list[float]]


def find_candidate_bins(train_df: DataFrame, max_bins: int, seed: int) -> Bins:
    """Return MLlib's candidate split thresholds for ``(label, features)`` rows. MLlib also validates the values."""
    jvm = train_df.sparkSession._jvm

    def get_object(name: str) -> JavaObject:
        return getattr(getattr(jvm, f"org.apache.spark.ml.{name}$"), "MODULE$")

    # The JVM object lives only as long as its Python wrapper.
    wrapper = DecisionTreeClassifier(maxBins=max_bins)
    learner = wrapper._to_java()
    categories = get_object("util.MetadataUtils").getCategoricalFeatures(
        train_df._jdf.schema().apply("features")
    )
    instances = get_object("util.DatasetUtils").extractInstances(
        learner, train_df._jdf, jvm.scala.Option.apply(2)
    )
    meta = get_object("tree.impl.DecisionTreeMetadata").buildMetadata(
        instances, learner.getOldStrategy(categories, 2)
    )
    splits = get_object("tree.impl.RandomForest").findSplits(instances, meta, seed)
    attributes = (
        train_df.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    )
    binary_indices = {attribute["idx"] for attribute in attributes.get("binary", ())}

    def get_thresholds(index: int) -> np.ndarray:
        return np.array(
            [0.5]
            if index in binary_indices
            else [split.threshold() for split in splits[index]]
        )

    return Bins([get_thresholds(index) for index in range(meta.numFeatures())])


def build_tree_model(
    spark: SparkSession, estimator: Estimator, tree: Tree, bins: Bins
) -> Model:
    """Build a ``DecisionTreeClassificationModel`` from a tree fitted directly on the labels."""
    model_cls = (
        spark._jvm.org.apache.spark.ml.classification.DecisionTreeClassificationModel
    )
    (root,) = _build_root_nodes(spark._jvm, [tree], bins, classifies=True)
    return estimator._copyValues(
        estimator._create_model(model_cls(estimator.uid, root, len(bins.thresholds), 2))
    )


def build_gbt_model(
    spark: SparkSession,
    estimator: Estimator,
    trees: Sequence[Tree],
    weights: Sequence[float],
    bins: Bins,
) -> Model:
    """Build a ``GBTClassificationModel`` from regression trees and their weights."""
    ml = spark._jvm.org.apache.spark.ml
    num_features = len(bins.thresholds)
    tree_cls = ml.regression.DecisionTreeRegressionModel
    roots = _build_root_nodes(spark._jvm, trees, bins, classifies=False)
    jvm_trees = [
        tree_cls(f"{estimator.uid}_{index}", root, num_features)
        for index, root in enumerate(roots)
    ]
    arrays = estimator._new_java_array(jvm_trees, tree_cls), estimator._new_java_array(
        list(weights), spark._jvm.double
    )
    model = ml.classification.GBTClassificationModel(
        estimator.uid, *arrays, num_features, 2
    )
    return estimator._copyValues(estimator._create_model(model))


def _build_root_nodes(
    jvm: JVMView, trees: Sequence[Tree], bins: Bins, classifies: bool
) -> list[JavaObject]:
    spark = jvm.org.apache.spark
    leaf_cls = spark.ml.tree.LeafNode
    inner_cls = spark.ml.tree.InternalNode
    split_cls = spark.ml.tree.ContinuousSplit
    calculator_cls = getattr(
        spark.mllib.tree.impurity,
        "GiniCalculator" if classifies else "VarianceCalculator",
    )
    unpickle = spark.ml.python.MLSerDe.loads

    def build_node(tree: Tree, node: int) -> tuple[JavaObject, float | None]:
        """Return the JVM node and, for a leaf, its prediction. Like MLlib, merge sibling leaves that agree."""
        count, total, sum_squares = tree.sums[node]
        mean = total / count
        variance = (sum_squares - total * total / count) / count
        prediction, impurity = (
            (float(mean > 0.5), 2 * variance) if classifies else (mean, variance)
        )
        raw_stats = array(
            "d", (count - total, total) if classifies else (count, total, sum_squares)
        )
        impurity_stats = calculator_cls(unpickle(pickle.dumps(raw_stats)), int(count))
        if node in tree.gains:
            (left, left_pred), (right, right_pred) = build_node(
                tree, 2 * node
            ), build_node(tree, 2 * node + 1)
            if left_pred is None or left_pred != right_pred:
                _, feature_idx, last_bin = next(
                    branch for branch in tree.branches if branch.node == node
                )
                split = split_cls(
                    feature_idx, float(bins.thresholds[feature_idx][last_bin])
                )
                return (
                    inner_cls(
                        prediction,
                        impurity,
                        tree.gains[node],
                        left,
                        right,
                        split,
                        impurity_stats,
                    ),
                    None,
                )
        return leaf_cls(prediction, impurity, impurity_stats), prediction

    return [build_node(tree, 1)[0] for tree in trees]
