"""Jobs that validate, tune and compare models.

Each search refits its best candidate on all folds, and saves that model if ``output_dir`` is provided.
If ``stage_dir`` is provided, it reads the feature table saved there instead of the raw tables.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from leadtime.aviation.autotrain import choose_feature_set, compare_models, sample_folds
from leadtime.aviation.flights import KEY, LABEL
from leadtime.aviation.model import DelayModel
from leadtime.aviation.training import TrainingData
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.ml.classifiers import (
    TreeParams,
    linear_svm,
    logistic_regression,
    random_forest,
)
from leadtime.ml.components import DEFAULT_COMPONENTS
from leadtime.ml.tuning import (
    TuningResult,
    parameter_grid,
    random_grid,
    refit_best,
    tune,
    tune_estimator,
)
from leadtime.ml.validation import FOLD, Folds, Split, run_concurrently, k_fold_splits
from leadtime.operators.evaluation import CONFUSION_CELLS
from leadtime.operators.sampling import random_split
from leadtime.sources.tables import create_small_dataframe
from leadtime.sources.workspace import resolve_output_dir

LOGISTIC_SEARCH_SPACE = {"iterations": (5, 15), "regularisation": (0.0, 0.1)}
CLASSIFIER_SEARCH_SPACES = {
    "logistic": {"regularisation": (1.0, 2.0), "iterations": (1, 5)},
    "linear_svm": {"regularisation": (0.1, 1.0), "iterations": (10,)},
    "random_forest": {"trees": (10, 20)},
}

_PARAMETER_COLUMNS = {
    "regularisation": "reg_param",
    "iterations": "max_iter",
    "trees": "num_trees",
}
_TREE_PARAM_NAMES = TreeParams._fields
_METRIC_COLUMNS = (*CONFUSION_CELLS, "f_beta_score")


def blocked_cross_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    keep_models: bool = False,
    stage_dir: str | None = None,
) -> DataFrame:
    """Validate a decision tree per time block, training on earlier flights and scoring later ones to avoid leakage."""
    data = TrainingData.from_raw(spark, data_dir, stage_dir=stage_dir)
    tuning = _tune_tree(
        data, data.time_folds(data.train), [TreeParams()], output_dir, keep_models
    )
    return _build_trial_table(spark, tuning).selectExpr(
        "split_no AS block_no",
        "train_rows",
        "tp + fp + tn + fn AS validation_rows",
        "tp + fn AS validation_late",
        *_METRIC_COLUMNS,
    )


def grid_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Tune a decision tree's minimum information gain and depth by grid search on balanced, time-based folds."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    tuning = _tune_tree(
        data, data.time_folds(data.balanced), parameter_grid(), output_dir
    )
    return _build_trial_table(spark, tuning).selectExpr(
        "candidate_no",
        "split_no AS block_no",
        *_TREE_PARAM_NAMES,
        *_METRIC_COLUMNS,
        "mean_score",
        "std_score",
        "is_best",
    )


def random_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Tune a decision tree's minimum information gain and depth by random search on balanced, time-based folds."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    return _tune_tree(
        data, data.time_folds(data.balanced), random_grid(seed), output_dir
    ).candidate_table(spark)


def logistic_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Tune a logistic regression's iteration count and regularisation on balanced, time-based folds."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    tuning = tune_estimator(
        data.time_folds(data.balanced),
        "logistic",
        logistic_regression,
        LOGISTIC_SEARCH_SPACE,
    )
    if output_dir:
        data.tuned_model(tuning).save(spark, f"{output_dir}/model")
    return tuning.candidate_table(spark)


def classifier_parameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
    draws: int | None = None,
) -> DataFrame:
    """Tune a logistic regression, a linear SVM and a random forest's tree count on the same time-based folds.

    ``draws`` limits the search to that many random values per parameter. Each best model is saved to ``models/<name>``.
    """
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    folds = data.time_folds(data.balanced)
    build_forest = partial(random_forest, seed=seed)
    builders = {
        "logistic": logistic_regression,
        "linear_svm": linear_svm,
        "random_forest": build_forest,
    }

    def tune_classifier(name: str) -> DataFrame:
        tuning = tune_estimator(
            folds,
            name,
            builders[name],
            CLASSIFIER_SEARCH_SPACES[name],
            draws=draws,
            seed=seed,
        )
        if output_dir:
            data.tuned_model(tuning).save(spark, f"{output_dir}/models/{name}")
        return _build_trial_table(spark, tuning).withColumn("model_name", lit(name))

    trials = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        run_concurrently(spark, tune_classifier, builders),
    )
    param_exprs = (f"{name} AS {column}" for name, column in _PARAMETER_COLUMNS.items())
    return trials.selectExpr(
        "model_name",
        "candidate_no",
        "split_no AS block_no",
        *param_exprs,
        *_METRIC_COLUMNS,
        "mean_score",
        "std_score",
        "is_best",
    )


def random_kfold_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    k: int = 2,
    stage_dir: str | None = None,
) -> DataFrame:
    """Tune a decision tree by random k-fold cross-validation, which ignores time order and tends to inflate scores."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    train_with_folds = data.train.withColumn(
        FOLD, random_split(dict.fromkeys(range(k), 1), KEY, seed)
    )
    folds = data.folds(train_with_folds, k_fold_splits(k))
    tuning = _tune_tree(data, folds, parameter_grid(), output_dir)
    total_late = sum(
        trial.tp + trial.fn for trial in tuning.trials if trial.candidate_no == 0
    )
    count_columns = [
        _count(sum(folds.sizes.values()), "total_rows"),
        _count(total_late, "total_late"),
    ]
    return _build_trial_table(spark, tuning).select(
        "candidate_no",
        col("split_no").alias("fold_no"),
        *_TREE_PARAM_NAMES,
        *count_columns,
        *_METRIC_COLUMNS,
        "is_best",
    )


def train_validation_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    ratio: float = 0.75,
    stage_dir: str | None = None,
) -> DataFrame:
    """Tune a decision tree on a single random train/validation split, which is cheaper than cross-validation."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    train_with_folds = data.train.withColumn(
        FOLD, random_split({0: ratio, 1: 1 - ratio}, KEY, seed)
    )
    folds = data.folds(train_with_folds, [Split(train_folds=(0,), validation_fold=1)])
    tuning = _tune_tree(data, folds, parameter_grid(), output_dir)
    count_columns = [
        _count(sum(folds.sizes.values()), "total_rows"),
        col("train_rows").alias("fit_rows"),
    ]
    return _build_trial_table(spark, tuning).select(
        "candidate_no", *_TREE_PARAM_NAMES, *count_columns, *_METRIC_COLUMNS, "is_best"
    )


def model_save_reload(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    keep_models: bool = False,
    stage_dir: str | None = None,
) -> DataFrame:
    """Tune, save and reload a decision tree, then score the holdout year with both copies to verify the round trip."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    tuning = _tune_tree(
        data, data.time_folds(data.balanced), parameter_grid(), keep_models=keep_models
    )
    model = data.tuned_model(tuning)
    path = f"{resolve_output_dir(spark, output_dir)}/model"
    model.save(spark, path)
    reloaded_model = DelayModel.load(spark, path)
    if (reloaded_model.params, reloaded_model.tuning_metrics) != (
        model.params,
        model.tuning_metrics,
    ):
        raise RuntimeError(
            f"The parameters or tuning metrics loaded from {path} differ from those stored."
        )
    column_mapping = {
        "probability": "reloaded_probability",
        "prediction": "reloaded_prediction",
    }
    predictions = model.predict(
        reloaded_model.predict(data.test).withColumnsRenamed(column_mapping)
    )
    return predictions.select(KEY, LABEL, *column_mapping, *column_mapping.values())


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Compare baseline, decision tree, random forest and GBT models on a sample by score, significance and run time."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    folds = sample_folds(data)
    output_path = resolve_output_dir(spark, output_dir)
    comparison = compare_models(folds, seed)

    def refit_and_save(tuning: TuningResult) -> None:
        model = data.tuned_model(refit_best(tuning, folds))
        model.save(spark, f"{output_path}/compared_models/{model.name}")

    run_concurrently(spark, refit_and_save, comparison.tunings.values())
    return comparison.report()


def feature_set_choice(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Select five principal components as the feature set, unless the full feature vector is significantly better."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    selection = choose_feature_set(sample_folds(data, with_components=True), seed)
    widths = {"full": data.encoder.width, "pca": DEFAULT_COMPONENTS}
    return create_small_dataframe(
        spark,
        [
            (
                name,
                widths[name],
                tuning.best_score,
                tuning.best_deviation,
                selection.p_value,
                name == selection.chosen,
            )
            for name, tuning in selection.tunings.items()
        ],
        "feature_set string, width int, f_beta_score double, f_beta_std_dev double, p_value double, chosen boolean",
    )


def _tune_tree(
    data: TrainingData,
    folds: Folds,
    candidates: list[TreeParams],
    output_dir: str | None = None,
    keep_models: bool = False,
) -> TuningResult:
    tuning = tune(
        folds, "decision_tree", candidates, seed=data.seed, keep_models=keep_models
    )
    if output_dir:
        data.tuned_model(tuning).save(folds.rows.sparkSession, f"{output_dir}/model")
    return tuning


def _build_trial_table(spark: SparkSession, tuning: TuningResult) -> DataFrame:
    return tuning.trial_table(spark).withColumnRenamed("score", "f_beta_score")


def _count(value: int, name: str) -> Column:
    return lit(value).cast("bigint").alias(name)
