"""Binary classifiers with this library's settings, and how to fit and apply them."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadtime.functions.draws import DEFAULT_SEED
from leadtime.ml.encoder import FEATURES
from leadtime.ml.sparse_trees import can_fit, fit_trees
from leadtime.sources.workspace import get_checkpoint_dir

# A fit makes up to a hundred passes, so a task must be worth starting; and tree learners hold
# each row as a dense array, so it must not be too large either.
_MIN_ROWS_PER_TASK = 5_000
_MAX_ROWS_PER_TASK = 100_000
_MAX_CELLS_PER_TASK = 50_000_000
# Tasks stay at their smallest until there are this many.
_SMALL_FIT_TASKS = 8
# Up to so many rows times positions, dense arrays cost less than starting Python workers.
_MOST_DENSE_CELLS = 2_000_000
# Up to so many rows, splits often tie, and only MLlib itself breaks those ties as it always has.
_MAX_DENSE_ROWS = 10_000

# Declaring the classes spares MLlib a pass, and keeps both even where the rows hold only one.
_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
# The entry of the label's metadata that tells the number of examples.
_ROW_COUNT_KEY = "examples"


class TreeParams(NamedTuple):
    """The parameters that are tuned for every tree-based model."""

    min_info_gain: float = 0.0
    max_depth: int = 4


def decision_tree(
    params: TreeParams = TreeParams(), seed: int = DEFAULT_SEED
) -> Estimator:
    """One Gini tree."""
    return DecisionTreeClassifier(
        minInfoGain=params.min_info_gain, maxDepth=params.max_depth, seed=seed
    )


def random_forest(
    params: TreeParams = TreeParams(), seed: int = DEFAULT_SEED, trees: int = 20
) -> Estimator:
    """Bagged Gini trees."""
    return RandomForestClassifier(
        minInfoGain=params.min_info_gain,
        maxDepth=params.max_depth,
        numTrees=trees,
        seed=seed,
    )


def boosted_trees(
    params: TreeParams = TreeParams(), seed: int = DEFAULT_SEED, trees: int = 20
) -> Estimator:
    """Trees boosted on log loss."""
    return GBTClassifier(
        minInfoGain=params.min_info_gain,
        maxDepth=params.max_depth,
        maxIter=trees,
        seed=seed,
    )


def logistic_regression(iterations: int = 5, regularisation: float = 0.0) -> Estimator:
    """Logistic regression with an intercept."""
    return LogisticRegression(
        maxIter=iterations, regParam=regularisation, family="binomial"
    )


def linear_svm(iterations: int = 10, regularisation: float = 0.1) -> Estimator:
    """A linear support-vector classifier."""
    return LinearSVC(maxIter=iterations, regParam=regularisation)


TREE_MODELS: dict[str, Callable[[TreeParams, int], Estimator]] = {
    "decision_tree": decision_tree,
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
}


@contextmanager
def training_examples(
    rows: DataFrame,
    label: str,
    key: str,
    vector: str = FEATURES,
    size: int | None = None,
) -> Iterator[DataFrame]:
    """Hold ``(label, features)`` in the cache for one or more fits. Pass ``size`` if the row count is known.

    The learners sample partition by partition. So the number of partitions follows from the data alone, and
    examples are placed and ordered by their key: one seed gives one model on a cluster of any size, also
    when a lost partition is computed again.
    """
    get_checkpoint_dir(rows.sparkSession)
    size = rows.count() if size is None else size
    if not size:
        raise ValueError("There are no rows to train on.")
    most_rows = min(
        _MAX_ROWS_PER_TASK,
        math.ceil(_MAX_CELLS_PER_TASK / _get_vector_size(rows, vector)),
    )
    tasks = max(
        min(_SMALL_FIT_TASKS, math.ceil(size / _MIN_ROWS_PER_TASK)),
        math.ceil(size / most_rows),
    )
    arranged = (
        rows.select(key, label, vector)
        .repartition(tasks, key)
        .sortWithinPartitions(key)
    )
    declared = col(label).alias(
        "label", metadata={**_BINARY_LABEL_METADATA, _ROW_COUNT_KEY: size}
    )
    examples = arranged.select(declared, col(vector).alias(FEATURES))
    try:
        yield examples.persist()
    finally:
        examples.unpersist()


def fit_examples(estimator: Estimator, examples: DataFrame) -> Model:
    """Fit on ``training_examples``, and detach the training summary.

    The summary holds on to the session, which would be sent to every task that applies the model and
    is not always serialisable.
    """
    if models := fit_large_trees([estimator], examples):
        return models[0]
    if isinstance(estimator, LogisticRegression):
        # It counts the classes itself; told of two while seeing only zeros, it would always predict 1.
        examples = examples.withMetadata("label", {})
    model = estimator.fit(examples)
    if getattr(model, "hasSummary", False):
        model._java_obj.setSummary(examples.sparkSession._jvm.scala.Option.empty())
    return model


def fit_large_trees(
    estimators: Sequence[Estimator], examples: DataFrame
) -> list[Model] | None:
    """Fit trees or boosted trees of one seed on many ``training_examples``, without making the rows dense.

    For other estimators, and for few examples, nothing is fitted and the result is None.
    """
    size = examples.schema["label"].metadata.get(_ROW_COUNT_KEY, 0)
    is_large = (
        size > _MAX_DENSE_ROWS
        and size * _get_vector_size(examples, FEATURES) > _MOST_DENSE_CELLS
    )
    if is_large and all(can_fit(estimator, examples) for estimator in estimators):
        return fit_trees(estimators, examples, size)
    return None


def _get_vector_size(rows: DataFrame, vector: str) -> int:
    return rows.schema[vector].metadata.get("ml_attr", {}).get("num_attrs") or 1


def fit_classifier(
    estimator: Estimator,
    rows: DataFrame,
    label: str,
    key: str,
    vector: str = FEATURES,
    size: int | None = None,
) -> Model:
    """Fit one classifier to a vector column. Pass ``size`` if the row count is known."""
    with training_examples(rows, label, key, vector, size) as examples:
        return fit_examples(estimator, examples)


def predict(model: Model, rows: DataFrame, vector: str = FEATURES) -> DataFrame:
    """Add ``prediction`` and the ``probability`` of class 1, or the ``margin`` if the model gives no probability."""
    scored = model.transform(rows.withColumn(FEATURES, col(vector)))
    if "probability" in scored.columns:
        name = "probability"
        score = vector_to_array(col("probability"))[1]
        cut = 0.5
    else:
        name = "margin"
        score = vector_to_array(col("rawPrediction"))[1]
        cut = 0.0
    return scored.select(*rows.columns, score.alias(name)).withColumn(
        "prediction", (col(name) > cut).cast("double")
    )


def predict_constant(rows: DataFrame, value: float = 0.0) -> DataFrame:
    """The baseline that learns nothing: the same ``probability`` and ``prediction`` for every row."""
    return rows.withColumns({"probability": lit(value), "prediction": lit(value)})
