"""Cross-validation over numbered folds.

MLlib's ``CrossValidator`` trains on all folds but one, which leaks future data into training, and keeps
only a mean score. Here each *split* specifies its training folds, and its confusion counts are retained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, posexplode, when

from leadtime.functions.scores import f_beta
from leadtime.ml.classifiers import fit_examples, training_examples
from leadtime.ml.encoder import FEATURES
from leadtime.operators.evaluation import CONFUSION_CELLS, confusion_counts
from leadtime.sources.workspace import scratch_table

FOLD = "fold_number"
DEFAULT_PARALLELISM = 10

Item = TypeVar("Item")
Result = TypeVar("Result")


class Split(NamedTuple):
    """The training folds and validation fold for one model fit."""

    train_folds: tuple[int, ...]
    validation_fold: int


class Trial(NamedTuple):
    """Validation metrics for one candidate on one split. ``model`` is set only with ``keep_models``."""

    candidate_no: int
    split_no: int
    train_rows: int
    tp: int
    fp: int
    tn: int
    fn: int
    score: float
    model: Model | None


def time_block_splits(num_blocks: int) -> list[Split]:
    """Return blocked time series splits: block b trains on fold 2b only and validates on fold 2b + 1."""
    return [Split((2 * block,), 2 * block + 1) for block in range(num_blocks)]


def k_fold_splits(k: int) -> list[Split]:
    """Return k-fold splits, each validating on one fold and training on the rest."""
    return [
        Split(tuple(other for other in range(k) if other != fold), fold)
        for fold in range(k)
    ]


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, since a single small fit cannot saturate the cluster."""
    with ThreadPoolExecutor(parallelism) as pool:
        # Each task gets its own copy of the caller's job group and other local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


class Folds:
    """Encoded rows, stored partitioned by ``fold_number`` so that each fit reads only the folds it needs.

    Raises ``ValueError`` if a fold referenced by the splits is empty, or a row belongs to none of those folds.
    """

    def __init__(
        self, rows: DataFrame, splits: Sequence[Split], label: str, key: str
    ) -> None:
        self.splits = list(splits)
        self.label = label
        self.key = key
        fold_ids = sorted(
            {
                fold
                for split in splits
                for fold in (*split.train_folds, split.validation_fold)
            }
        )
        known_fold = when(col(FOLD).isin(fold_ids), col(FOLD))
        self.rows = scratch_table(
            rows.withColumn(FOLD, known_fold), "folds", partition_by=FOLD
        )
        self.sizes: dict[int, int] = dict(self.rows.groupBy(FOLD).count().collect())
        if None in self.sizes:
            raise ValueError(
                f"{self.sizes[None]} rows have a fold number outside {fold_ids[0]} to {fold_ids[-1]}."
            )
        empty_folds = [str(fold) for fold in fold_ids if fold not in self.sizes]
        if empty_folds:
            raise ValueError(
                f"Cannot validate with empty folds: {', '.join(empty_folds)}."
            )

    def cross_validate(
        self,
        fit_candidates: Callable[[DataFrame], Sequence[Model]],
        vector: str = FEATURES,
        score: Column | None = None,
        keep_models: bool = False,
        parallelism: int = DEFAULT_PARALLELISM,
    ) -> list[Trial]:
        """Fit and score every candidate on every split.

        ``fit_candidates`` receives a split's cached training data and returns one model per
        candidate. All models are then scored in a single pass over the validation fold. ``score``
        is an expression over ``tp``, ``fp``, ``tn`` and ``fn``, and defaults to F0.5.
        """
        score = f_beta(col("tp"), col("fp"), col("fn")) if score is None else score

        def evaluate_split(split_no: int) -> list[Trial]:
            train_folds, validation_fold = self.splits[split_no]
            train_df = self.rows.filter(col(FOLD).isin(*train_folds))
            num_rows = sum(self.sizes[fold] for fold in train_folds)
            with training_examples(
                train_df, self.label, self.key, vector, num_rows
            ) as examples_df:
                models = fit_candidates(examples_df)
            counts_df = self._confusion_counts(models, validation_fold, vector)
            return [
                Trial(
                    candidate_no,
                    split_no,
                    num_rows,
                    *metrics,
                    models[candidate_no] if keep_models else None,
                )
                for candidate_no, *metrics in counts_df.select(
                    "candidate_no", *CONFUSION_CELLS, score
                ).collect()
            ]

        split_trials = run_concurrently(
            self.rows.sparkSession, evaluate_split, range(len(self.splits)), parallelism
        )
        return sorted(
            (trial for trials in split_trials for trial in trials),
            key=lambda trial: trial[:2],
        )

    def refit(self, estimator: Estimator, vector: str = FEATURES) -> Model:
        """Fit the estimator on all folds."""
        with training_examples(
            self.rows, self.label, self.key, vector, sum(self.sizes.values())
        ) as examples_df:
            return fit_examples(estimator, examples_df)

    def _confusion_counts(
        self, models: Sequence[Model], fold: int, vector: str
    ) -> DataFrame:
        scored_df = self.rows.filter(col(FOLD) == fold).select(
            self.label, col(vector).alias(FEATURES)
        )
        # Candidates may share a model, so deduplicate to run each model only once.
        pred_cols: dict[Model, str] = {}
        for model in dict.fromkeys(models):
            keep_cols = [self.label, FEATURES, *pred_cols.values()]
            pred_cols[model] = f"prediction_{len(pred_cols)}"
            # Disable these output columns so the model predicts directly, without an intermediate score vector.
            params = {
                param: ""
                for param in model.params
                if param.name in ("rawPredictionCol", "probabilityCol")
            }
            scored_df = model.transform(scored_df, params).selectExpr(
                *keep_cols, f"prediction AS {pred_cols[model]}"
            )
        predictions = array(*(pred_cols[model] for model in models))
        exploded_df = scored_df.select(
            self.label, posexplode(predictions).alias("candidate_no", "prediction")
        )
        return confusion_counts(exploded_df, self.label, by=["candidate_no"])
