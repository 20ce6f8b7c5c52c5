"""Hyperparameter tuning for any classifier, using grid or random search."""

from __future__ import annotations

import random
import statistics
import time
from collections import namedtuple
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product

from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame, SparkSession

from leadtime.functions.draws import DEFAULT_SEED
from leadtime.ml.classifiers import (
    TREE_MODELS,
    TreeParams,
    fit_examples,
    fit_large_trees,
)
from leadtime.ml.encoder import FEATURES
from leadtime.ml.validation import DEFAULT_PARALLELISM, Folds, Trial
from leadtime.sources.tables import create_small_dataframe

# Values that the random search samples from.
SEARCH_GAINS = (0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6)
SEARCH_DEPTHS = (0, 1, 2, 3, 4)

# Maps each parameter name to its candidate values.
SearchSpace = Mapping[str, Sequence]

_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}
_TRIAL_SCHEMA = "split_no int, train_rows bigint, tp bigint, fp bigint, tn bigint, fn bigint, score double"


class Stopwatch:
    """Measures wall-clock time since creation; runtime is one of the model selection criteria."""

    def __init__(self) -> None:
        self._started = time.perf_counter()

    def elapsed_ms(self) -> int:
        """Return the elapsed time in whole milliseconds."""
        return int((time.perf_counter() - self._started) * 1000)


def expand_search_space(space: SearchSpace) -> list[tuple]:
    """Return every parameter combination in the search space as a named tuple."""
    candidate_cls = namedtuple("Candidate", space)
    return [candidate_cls(*values) for values in product(*space.values())]


def random_subspace(
    space: SearchSpace, seed: int = DEFAULT_SEED, per_parameter: int = 3
) -> SearchSpace:
    """Sample up to ``per_parameter`` values for each parameter, without replacement."""
    rng = random.Random(seed)
    return {
        name: sorted(rng.sample(values, min(per_parameter, len(values))))
        for name, values in space.items()
    }


def parameter_grid(
    gains: Sequence[float] = (0.0, 0.2), depths: Sequence[int] = (2, 4)
) -> list[TreeParams]:
    """Return every combination of minimum information gain and maximum depth."""
    return [TreeParams(float(gain), depth) for gain, depth in product(gains, depths)]


def random_grid(seed: int = DEFAULT_SEED, per_parameter: int = 3) -> list[TreeParams]:
    """Build a parameter grid from randomly sampled gains and depths."""
    return parameter_grid(
        **random_subspace(
            {"gains": SEARCH_GAINS, "depths": SEARCH_DEPTHS}, seed, per_parameter
        )
    )


@dataclass(frozen=True)
class TuningResult:
    """Hyperparameter search results. ``model`` is the best candidate refitted on all folds, or None without a refit.

    A candidate is a named tuple of parameters, from which ``build`` creates an estimator.
    """

    model_name: str
    vector: str
    build: Callable[[tuple], Estimator]
    candidates: Sequence[tuple]
    trials: Sequence[Trial]
    runtime_ms: int
    model: Model | None = None
    lower_is_better: bool = False

    @property
    def best_no(self) -> int:
        """The index of the candidate with the best mean score; ties resolve to the lowest index."""
        best = min if self.lower_is_better else max
        return best(
            range(len(self.candidates)),
            key=lambda index: statistics.fmean(self.scores(index)),
        )

    @property
    def best_params(self) -> tuple:
        """The parameters of the best candidate."""
        return self.candidates[self.best_no]

    @property
    def best_score(self) -> float:
        """The mean score of the best candidate."""
        return statistics.fmean(self.scores(self.best_no))

    @property
    def best_deviation(self) -> float:
        """The sample standard deviation of the best candidate's scores."""
        return statistics.stdev(self.scores(self.best_no))

    def scores(self, candidate_no: int) -> list[float]:
        """Return the given candidate's score on each split."""
        return [
            trial.score for trial in self.trials if trial.candidate_no == candidate_no
        ]

    def candidate_records(self) -> list[dict]:
        """Return each candidate's parameters, score mean and population standard deviation, and ``is_best`` flag."""
        best_no = self.best_no
        return [
            {
                "candidate_no": index,
                **params._asdict(),
                "blocks": len(self.scores(index)),
                "mean_score": statistics.fmean(self.scores(index)),
                "std_score": statistics.pstdev(self.scores(index)),
                "is_best": index == best_no,
            }
            for index, params in enumerate(self.candidates)
        ]

    def candidate_table(self, spark: SparkSession) -> DataFrame:
        """Return ``candidate_records`` as a DataFrame."""
        return create_small_dataframe(
            spark,
            [tuple(record.values()) for record in self.candidate_records()],
            self._schema,
        )

    def trial_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate and split, with the candidate's record and the split's counts and score."""
        records = self.candidate_records()
        rows = [
            (
                *records[candidate_no].values(),
                split_no,
                train_rows,
                tp,
                fp,
                tn,
                fn,
                score,
            )
            for candidate_no, split_no, train_rows, tp, fp, tn, fn, score, _ in self.trials
        ]
        return create_small_dataframe(spark, rows, f"{self._schema}, {_TRIAL_SCHEMA}")

    @property
    def _schema(self) -> str:
        def infer_sql_type(values: tuple) -> str:
            return _SQL_TYPES[float if float in map(type, values) else type(values[0])]

        columns = zip(
            self.candidates[0]._fields, map(infer_sql_type, zip(*self.candidates))
        )
        params_ddl = ", ".join(f"{name} {data_type}" for name, data_type in columns)
        return f"candidate_no int, {params_ddl}, blocks int, mean_score double, std_score double, is_best boolean"


def tune_estimator(
    folds: Folds,
    model_name: str,
    build: Callable[..., Estimator],
    space: SearchSpace,
    vector: str = FEATURES,
    score: Column | None = None,
    keep_models: bool = False,
    parallelism: int = DEFAULT_PARALLELISM,
    lower_is_better: bool = False,
    draws: int | None = None,
    seed: int = DEFAULT_SEED,
) -> TuningResult:
    """Cross-validate a classifier over every combination in ``space`` and refit the best candidate on all folds.

    ``build`` takes the parameters as keyword arguments and can be an MLlib estimator class. ``score`` is any
    expression over the confusion matrix counts (F0.5 by default); set ``lower_is_better`` for a cost or error rate.
    If ``draws`` is set, at most that many values are randomly sampled per parameter, using ``seed``.
    """
    candidates = expand_search_space(
        space if draws is None else random_subspace(space, seed, draws)
    )
    if not candidates:
        raise ValueError("Every parameter needs at least one value to try.")
    stopwatch = Stopwatch()

    def build_estimator(params: tuple) -> Estimator:
        return build(**params._asdict())

    def fit_all(train_df: DataFrame) -> list[Model]:
        return [
            fit_examples(build_estimator(params), train_df) for params in candidates
        ]

    trials = folds.cross_validate(fit_all, vector, score, keep_models, parallelism)
    result = TuningResult(
        model_name, vector, build_estimator, candidates, trials, stopwatch.elapsed_ms()
    )
    return refit_best(replace(result, lower_is_better=lower_is_better), folds)


def tune(
    folds: Folds,
    model_name: str,
    candidates: Sequence[TreeParams],
    vector: str = FEATURES,
    seed: int = DEFAULT_SEED,
    score: Column | None = None,
    refit: bool = True,
    keep_models: bool = False,
    parallelism: int = DEFAULT_PARALLELISM,
) -> TuningResult:
    """Tune one of ``TREE_MODELS`` like ``tune_estimator``, reusing fits for candidates that yield identical models."""
    build = partial(TREE_MODELS[model_name], seed=seed)
    stopwatch = Stopwatch()
    trials = folds.cross_validate(
        lambda train_df: _fit_candidates(train_df, build, candidates),
        vector,
        score,
        keep_models,
        parallelism,
    )
    result = TuningResult(
        model_name, vector, build, candidates, trials, stopwatch.elapsed_ms()
    )
    return refit_best(result, folds) if refit else result


def refit_best(result: TuningResult, folds: Folds) -> TuningResult:
    """Return a copy of ``result`` with its best candidate refitted on all folds."""
    return replace(
        result, model=folds.refit(result.build(result.best_params), result.vector)
    )


def _fit_candidates(
    train_df: DataFrame,
    build: Callable[[TreeParams], Estimator],
    candidates: Sequence[TreeParams],
) -> list[Model]:
    """Fit all candidates in shared passes when that is cheaper, otherwise from least to most restrictive.

    If a candidate produces no splits, its model is reused for stricter candidates, which would give the same result.
    """
    if batch_models := fit_large_trees(
        [build(params) for params in candidates], train_df
    ):
        return batch_models
    models: dict[TreeParams, Model] = {}
    for params in sorted(
        set(candidates), key=lambda params: (params.min_info_gain, -params.max_depth)
    ):
        if params in models:
            continue
        model = models[params] = fit_examples(build(params), train_df)
        if _has_no_split(model):
            for other in candidates:
                if (
                    other.min_info_gain >= params.min_info_gain
                    and other.max_depth <= params.max_depth
                ):
                    models.setdefault(other, model)
    return [models[params] for params in candidates]


def _has_no_split(model: Model) -> bool:
    return (
        model.numNodes == 1
        if hasattr(model, "numNodes")
        else model.totalNumNodes == model.getNumTrees
    )
