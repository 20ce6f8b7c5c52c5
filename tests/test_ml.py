from __future__ import annotations

import statistics
from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr

from leadtime.aviation.model import DelayModel
from leadtime.ml import classifiers, components
from leadtime.ml.classifiers import TREE_MODELS, TreeParams
from leadtime.ml.encoder import FeatureEncoder, explode_vector_entries
from leadtime.ml.scaling import fill_missing, fit_scaling, scale
from leadtime.ml.tuning import (
    SEARCH_DEPTHS,
    SEARCH_GAINS,
    parameter_grid,
    random_grid,
    random_subspace,
    tune,
    tune_estimator,
)
from leadtime.ml.validation import Folds, k_fold_splits, time_block_splits
from leadtime.sources.tables import create_small_dataframe
from tests.builders import NAN
from tests.comparison import get_fitted_values


def test_scaling_includes_imputed_values_and_zeroes_constant_columns(spark):
    df = create_small_dataframe(
        spark,
        [(1.0, 0.1, None), (5.0, 0.1, None), (NAN, 0.1, NAN), (None, None, None)],
        "a double, b double, c double",
    )
    means, stddevs = fit_scaling(df, df.columns)
    assert means == {"a": 3, "b": 0.1}
    assert stddevs == {
        "a": pytest.approx(statistics.stdev([1, 5, 3, 3])),
        "b": 0,
        "c": 0,
    }
    assert scale(fill_missing(df, means), stddevs).tail(1)[0][3:] == (
        3 / stddevs["a"],
        0,
        0,
    )
    assert fit_scaling(df.limit(0), ["a"]) == ({}, {"a": 0})


class TestEncoder:
    SCHEMA = "id int, kind string, month int, size double"
    TRAIN = [(1, "b", 2, 2.0), (2, "b", 10, 4.0), (3, "", 1, 6.0), (4, "a", 1, 0.0)]

    @pytest.fixture
    def encoder(self, spark):
        return FeatureEncoder.fit(
            create_small_dataframe(spark, self.TRAIN, self.SCHEMA),
            ["kind", "month"],
            {"size": 2.0},
        )

    def test_orders_levels_by_frequency_then_lexicographically(self, encoder):
        levels = encoder.levels.orderBy("feature", "level_index").collect()
        assert [row.level for row in levels] == ["b", "", "a", "1", "10", "2"]
        assert encoder.widths == {"kind": 3, "month": 3, "size": 1}

    def test_encodes_unseen_levels_as_zeros(self, spark, encoder):
        df = create_small_dataframe(
            spark, [(1, "", 2, 0.0), (2, "new", 7, 5.0), (3, None, 1, 2.0)], self.SCHEMA
        )
        encoded_df = encoder.transform(df)
        assert encoded_df.columns == [*df.columns, "features"]
        assert explode_vector_entries(encoded_df, "id").collect() == [
            (1, 1, 1),
            (1, 5, 1),
            (2, 6, 2.5),
            (3, 3, 1),
            (3, 6, 1),
        ]

    def test_encodes_numeric_only_features(self, spark):
        df = create_small_dataframe(spark, self.TRAIN[3:], self.SCHEMA)
        encoded_df = FeatureEncoder.fit(df, [], {"id": 1.0, "size": 2.0}).transform(df)
        assert explode_vector_entries(encoded_df, "id").collect() == [(4, 0, 4)]

    def test_save_load_round_trip(self, spark, encoder, tmp_path):
        encoder.save(spark, str(tmp_path))
        assert get_fitted_values(
            FeatureEncoder.load(spark, str(tmp_path))
        ) == get_fitted_values(encoder)

    def test_encodes_high_cardinality_column(self, spark):
        df = spark.range(60_000).selectExpr("id", "lpad(id, 5, '0') AS code")
        entries_df = explode_vector_entries(
            FeatureEncoder.fit(df, ["code"], {}).transform(df), "id"
        )
        assert entries_df.groupBy(
            expr("position = id AND value = 1")
        ).count().collect() == [(True, 60_000)]


def test_pca_matches_numpy_eigenvectors_with_large_feature_mean(spark):
    df = spark.range(400).selectExpr(
        "id",
        "int(sqrt(id)) AS kind",
        "1e7 + sin(id) AS a",
        "sin(id) + cos(id * 3) AS b",
        "double(id % 7) AS c",
    )
    encoder = FeatureEncoder.fit(
        df, ["kind"], fit_scaling(df, ["a", "b", "c"]).deviations
    )
    projected = components.project(
        components.fit_projection(df, encoder, 3), encoder.transform(df)
    ).collect()
    vectors = np.array([row.features.toArray() for row in projected])
    variances, axes = (array[..., ::-1] for array in np.linalg.eigh(np.cov(vectors.T)))
    axes = axes[:, :3] * np.sign(axes[np.abs(axes).argmax(axis=0)[:3], range(3)])

    np.testing.assert_allclose(
        [row.components.toArray() for row in projected], vectors @ axes, rtol=1e-6
    )
    variance_ratios = variances[:5] / variances.sum()
    actual = components.explained_variance(df, encoder, 5).collect()
    np.testing.assert_allclose(
        actual,
        np.column_stack([range(1, 6), variance_ratios, variance_ratios.cumsum()]),
        rtol=1e-7,
    )


@pytest.mark.parametrize("size", [1, 7])
def test_pca_returns_no_components_for_zero_variance(spark, size):
    df = spark.range(size).selectExpr("'a' AS kind", "0.1D AS size")
    encoder = FeatureEncoder.fit(df, ["kind"], fit_scaling(df, ["size"]).deviations)
    assert components.explained_variance(df, encoder, 20).collect() == []


def make_training_df(spark, label_expr: str, fold_expr: str = "int(id div 100)"):
    """Build 400 labelled rows, in four folds by default, with a single feature ``x`` ranging from 0 to 9."""
    df = spark.range(400).selectExpr(
        "id", "id % 10 AS x", f"{fold_expr} AS fold_number"
    )
    labelled_df = df.selectExpr("*", f"double({label_expr}) AS late")
    return VectorAssembler(inputCols=["x"], outputCol="features").transform(labelled_df)


def test_each_time_block_trains_only_on_its_own_training_fold(spark):
    drifting_label_expr = "if(fold_number < 2, x >= 7, x < 2)"
    folds = Folds(
        make_training_df(spark, drifting_label_expr), time_block_splits(2), "late", "id"
    )
    tuning = tune(
        folds,
        "decision_tree",
        parameter_grid(gains=[0.0], depths=[0, 4, 2]),
        keep_models=True,
    )

    assert [trial[:7] for trial in tuning.trials[2:4]] == [
        (1, 0, 100, 30, 0, 70, 0),
        (1, 1, 100, 20, 0, 80, 0),
    ]
    assert [tuning.scores(candidate_no) for candidate_no in range(3)] == [
        [0, 0],
        [1, 1],
        [1, 1],
    ]
    assert (tuning.best_no, tuning.best_score, tuning.best_deviation) == (1, 1, 0)
    assert tuning.model.getMaxDepth() == 4
    assert all(trial.model is not None for trial in tuning.trials)


def test_custom_metric_changes_best_candidate(spark):
    folds = Folds(make_training_df(spark, "x >= 7"), time_block_splits(2), "late", "id")
    fewest_positives_score = expr("-double(tp + fp)")
    assert (
        tune(
            folds,
            "decision_tree",
            parameter_grid([0.0], [4, 0]),
            score=fewest_positives_score,
            refit=False,
        ).best_no
        == 1
    )


def test_logistic_tuning_selects_best_max_iter_and_persists_it(spark, tmp_path):
    points = [(0.0, 0.0), (0.4, 1.0), (0.5, 0.0), (0.6, 1.0), (1.0, 1.0)] * 10
    rows = [(i, i % 2, *point) for i, point in enumerate(points)]
    df = create_small_dataframe(
        spark, rows, "id int, fold_number int, x double, late double"
    )
    encoder = FeatureEncoder.fit(df, [], {"x": 1.0})
    folds = Folds(encoder.transform(df), k_fold_splits(2), "late", "id")
    tuning = tune_estimator(folds, "logistic", LogisticRegression, {"maxIter": (0, 1)})
    assert tuning.candidate_table(spark).select("maxIter", "is_best").collect() == [
        (0, False),
        (1, True),
    ]

    model = DelayModel(
        "logistic",
        {},
        {},
        encoder,
        tuning.model,
        tuning_metrics=tuning.candidate_records(),
    )
    model.save(spark, str(tmp_path))
    reloaded = DelayModel.load(spark, str(tmp_path))
    assert (reloaded.classifier.getMaxIter(), reloaded.tuning_metrics) == (
        1,
        model.tuning_metrics,
    )
    assert reloaded.predict(df).collect() == model.predict(df).collect()


def test_random_search_supports_arbitrary_parameters(spark):
    search_space = random_subspace(
        {"trees": range(1, 9), "seed": [5]}, seed=3, per_parameter=2
    )
    folds = Folds(
        make_training_df(spark, "x >= 7", "int(id div 200)"),
        time_block_splits(1),
        "late",
        "id",
    )
    tuning = tune_estimator(
        folds,
        "random_forest",
        classifiers.random_forest,
        search_space,
        keep_models=True,
    )
    assert (
        [trial.model.getNumTrees for trial in tuning.trials]
        == search_space["trees"]
        == sorted(set(search_space["trees"]))
    )
    assert (tuning.best_score, tuning.model.getNumTrees) == (
        1,
        search_space["trees"][0],
    )


def test_tuning_minimises_cost_and_supports_random_search(spark):
    folds = Folds(
        make_training_df(spark, "x >= 7", "int(id div 200)"),
        time_block_splits(1),
        "late",
        "id",
    )
    search_space = {"maxDepth": (0, 1, 2, 3)}
    error_count = expr("double(fp + fn)")
    search = partial(
        tune_estimator,
        folds,
        "tree",
        DecisionTreeClassifier,
        score=error_count,
        lower_is_better=True,
    )
    grid_result = search(search_space)
    assert (
        grid_result.best_no,
        grid_result.best_score,
        grid_result.model.getMaxDepth(),
    ) == (1, 0, 1)
    assert grid_result.scores(0)[0] > 0
    random_result = search(search_space, draws=2, seed=3)
    assert [params.maxDepth for params in random_result.candidates] == random_subspace(
        search_space, 3, 2
    )["maxDepth"]
    with pytest.raises(ValueError, match="at least one value"):
        search({"maxDepth": ()})


def test_validation_fold_is_excluded_from_training(spark):
    folds = Folds(
        make_training_df(spark, "fold_number = 3"), k_fold_splits(4), "late", "id"
    )
    last_trial = tune(folds, "decision_tree", [TreeParams()], refit=False).trials[-1]
    assert (last_trial.train_rows, last_trial.tp, last_trial.fn, last_trial.model) == (
        300,
        0,
        100,
        None,
    )


@pytest.mark.parametrize("model_name", TREE_MODELS)
def test_reusing_fits_across_candidates_matches_independent_fits(spark, model_name):
    folds = Folds(
        make_training_df(spark, "x >= 4 OR id % 3 = 0", "int(id div 200)"),
        time_block_splits(1),
        "late",
        "id",
    )
    grid = parameter_grid(gains=(0.0, 9.0), depths=(0, 1))
    expected_trials = folds.cross_validate(
        lambda df: [TREE_MODELS[model_name](params, 1).fit(df) for params in grid]
    )
    assert tune(folds, model_name, grid, seed=1, refit=False).trials == expected_trials


@pytest.mark.parametrize(
    ("fold", "message"),
    [
        ("int(id % 2 * 2)", "empty folds: 1, 3"),
        ("int(id % 5)", "80 rows have a fold number outside 0 to 3"),
        ("nullif(int(id % 5), 4)", "80 rows have a fold number outside"),
    ],
)
def test_invalid_folds_are_rejected(spark, fold, message):
    with pytest.raises(ValueError, match=message):
        Folds(
            make_training_df(spark, "x > 5", fold), time_block_splits(2), "late", "id"
        )


def test_random_grid_is_deterministic_and_covers_search_space():
    grids = [random_grid(seed) for seed in range(30)]
    assert grids[7] == random_grid(7)
    assert all(len(set(grid)) == 9 for grid in grids)
    assert {params.min_info_gain for grid in grids for params in grid} == set(
        SEARCH_GAINS
    )
    assert {params.max_depth for grid in grids for params in grid} == set(SEARCH_DEPTHS)


def test_fit_is_independent_of_partitioning(spark):
    df = make_training_df(spark, "hash(id) % 9 + x > 6")
    train_dfs = (df, df.repartition(3))
    forests = [
        classifiers.fit_classifier(classifiers.random_forest(), train_df, "late", "id")
        for train_df in train_dfs
    ]
    first, second = (
        classifiers.predict(forest, df).select("probability").collect()
        for forest in forests
    )
    assert first == second
    assert not forests[0].hasSummary


def test_fit_is_independent_of_default_parallelism(spark, monkeypatch):
    labelled_df = spark.range(25_000).selectExpr(
        "id", "sin(id) AS x", "double(sin(id) + cos(id * 7) > 0) AS late"
    )
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(labelled_df)

    def fit_and_describe_trees(parallelism: int) -> list[str]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        forest = classifiers.fit_classifier(
            classifiers.random_forest(trees=3), df, "late", "id"
        )
        return forest.toDebugString.splitlines()[1:]

    assert fit_and_describe_trees(2) == fit_and_describe_trees(64)


@pytest.mark.parametrize(
    "build",
    [
        classifiers.decision_tree,
        classifiers.logistic_regression,
        classifiers.linear_svm,
    ],
)
def test_fit_accepts_single_class_input(spark, build):
    df = make_training_df(spark, "false")
    predictions_df = classifiers.predict(
        classifiers.fit_classifier(build(), df, "late", "id"), df
    )
    assert predictions_df.select("prediction").distinct().collect() == [(0,)]


def test_fit_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="no rows to train on"):
        classifiers.fit_classifier(
            classifiers.decision_tree(),
            make_training_df(spark, "false").limit(0),
            "late",
            "id",
        )
