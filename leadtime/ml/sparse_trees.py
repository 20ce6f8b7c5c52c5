"""Train Gini decision trees and gradient-boosted trees on large sparse datasets.

MLlib stores each row as a dense array and scans all of it at every tree level, although a flight populates only about
20 of 700 features. Here each level is one Spark aggregation over the stored entries, shared by all candidates in a
hyperparameter search. Thresholds, gains, stopping criteria and model classes match MLlib's.
"""

from __future__ import annotations

from collections.abc import Generator, Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from leadtime.ml.binned import (
    Bins,
    Branch,
    LevelRequest,
    BoostingStage,
    binned_examples,
)
from leadtime.ml.mllib_trees import (
    Tree,
    build_gbt_model,
    find_candidate_bins,
    build_tree_model,
)

_SUPPORTED_PARAMS = {"minInfoGain", "maxDepth", "maxIter", "stepSize", "seed"}
_MAX_DEPTH = 7
# Gains within this relative tolerance are tied, so summation order does not affect which split is chosen.
_TIE_TOLERANCE = 1e-10
# A gain below this fraction of a node's mean squared target is floating-point noise.
_NOISE_FLOOR = 1e-18


def can_fit(estimator: Estimator, train_df: DataFrame) -> bool:
    """Return whether this is a shallow decision tree or GBT with only supported params set and no nominal features."""
    if type(estimator) not in (DecisionTreeClassifier, GBTClassifier):
        return False
    overrides = {
        param.name: estimator.getOrDefault(param)
        for param in estimator.params
        if estimator.isSet(param)
    }
    attributes = (
        train_df.schema["features"].metadata.get("ml_attr", {}).get("attrs", {})
    )
    in_range = estimator.getMaxDepth() <= _MAX_DEPTH and overrides.get("maxIter", 1) > 0
    return (
        overrides.keys() <= _SUPPORTED_PARAMS
        and in_range
        and "nominal" not in attributes
    )


def fit_trees(
    estimators: Sequence[Estimator], train_df: DataFrame, num_rows: int
) -> list[Model]:
    """Fit estimators in shared passes over cached training data. All must satisfy ``can_fit`` and use the same seed."""
    for estimator in estimators:
        # The JVM rejects parameters that are out of range.
        estimator._to_java()
    ((max_bins, seed),) = {
        (estimator.getMaxBins(), estimator.getSeed()) for estimator in estimators
    }
    bins = find_candidate_bins(train_df, max_bins, seed)
    trainers = [
        _fit(train_df.sparkSession, estimator, bins) for estimator in estimators
    ]
    pending = {trainer: next(trainer) for trainer in trainers}
    models = {}
    with binned_examples(train_df, bins, num_rows) as binned:
        while pending:
            requests = list(dict.fromkeys(pending.values()))
            histograms = dict(zip(requests, binned.sums(requests)))
            for trainer in list(pending):
                try:
                    pending[trainer] = trainer.send(histograms[pending.pop(trainer)])
                except StopIteration as stop:
                    models[trainer] = stop.value
    return [models[trainer] for trainer in trainers]


def _fit(
    spark: SparkSession, estimator: Estimator, bins: Bins
) -> Generator[LevelRequest, np.ndarray, Model]:
    """Fit one estimator as a coroutine: yield a request per level, receive its histograms, and return the model."""
    tree_args = bins.starts, estimator.getMaxDepth(), estimator.getMinInfoGain()
    if isinstance(estimator, DecisionTreeClassifier):
        return build_tree_model(
            spark, estimator, (yield from _grow_tree(None, *tree_args)), bins
        )
    trees = []
    stages = ()
    weights = [1.0, *[estimator.getStepSize()] * (estimator.getMaxIter() - 1)]
    for weight in weights:
        tree = yield from _grow_tree(stages, *tree_args)
        means = {node: total / count for node, (count, total, _) in tree.sums.items()}
        stages += (
            BoostingStage(
                tree.branches,
                tuple(weight * means.get(node, 0.0) for node in range(max(means) + 1)),
            ),
        )
        trees.append(tree)
    return build_gbt_model(spark, estimator, trees, weights, bins)


def _grow_tree(
    prior_stages: tuple[BoostingStage, ...] | None,
    bin_offsets: np.ndarray,
    max_depth: int,
    min_gain: float,
) -> Generator[LevelRequest, np.ndarray, Tree]:
    """Grow a tree level-wise, aggregating only the smaller child and deriving its sibling by histogram subtraction."""
    branches, gains, node_sums, pending_nodes, histograms = [], {}, {}, [1], {}
    # For binary labels, Gini impurity is twice the variance.
    gain_scale = 2 if prior_stages is None else 1
    while pending_nodes:
        request = LevelRequest(prior_stages, tuple(branches), tuple(pending_nodes))
        pending_nodes = []
        aggregated = dict(zip(request.nodes, (yield request).swapaxes(0, 1)))
        siblings = {
            node ^ 1: histograms[node // 2] - histogram
            for node, histogram in aggregated.items()
            if node > 1
        }
        histograms = aggregated | siblings
        nodes = sorted(histograms)
        left, right = _left_right_sums(
            np.stack([histograms[node] for node in nodes], axis=1), bin_offsets
        )
        for i, (node, split_gains) in enumerate(
            zip(nodes, gain_scale * _variance_gains(left, right))
        ):
            count, _, sum_squares = node_sums.setdefault(
                node, (left[:, i, 0] + right[:, i, 0]).tolist()
            )
            best_bin = int(
                np.argmax(split_gains >= split_gains.max() * (1 - _TIE_TOLERANCE))
            )
            gain = float(split_gains[best_bin])
            if (
                max_depth
                and gain >= min_gain
                and gain > _NOISE_FLOOR * sum_squares / count
            ):
                feature_idx = int(bin_offsets.searchsorted(best_bin, "right")) - 1
                branches.append(
                    Branch(node, feature_idx, best_bin - int(bin_offsets[feature_idx]))
                )
                gains[node] = gain
                children = {
                    2 * node: left[:, i, best_bin].tolist(),
                    2 * node + 1: right[:, i, best_bin].tolist(),
                }
                node_sums |= children
                if node.bit_length() < max_depth:
                    pending_nodes.append(
                        min(children, key=lambda child: node_sums[child][0])
                    )
    return Tree(tuple(branches), gains, node_sums)


def _left_right_sums(
    histograms: np.ndarray, bin_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right child sums for a split after each bin of each feature."""
    left = np.empty_like(histograms)
    right = np.empty_like(histograms)
    bins_per_feature = np.diff(bin_offsets)
    for num_bins in np.unique(bins_per_feature):
        bin_indices = bin_offsets[:-1][bins_per_feature == num_bins, None] + np.arange(
            num_bins
        )
        cumulative = histograms[:, :, bin_indices].cumsum(axis=-1)
        left[:, :, bin_indices], right[:, :, bin_indices] = (
            cumulative,
            cumulative[..., -1:] - cumulative,
        )
    return left, right


def _variance_gains(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the variance reduction of each split, or 0 if either side is empty."""
    mean_diff = left[1] / np.maximum(left[0], 1) - right[1] / np.maximum(right[0], 1)
    return left[0] * right[0] * (mean_diff / (left[0] + right[0])) ** 2
