from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from leadtime.ml import binned, classifiers, sparse_trees, tuning, validation
from leadtime.ml.classifiers import (
    TreeParams,
    boosted_trees,
    decision_tree,
    fit_examples,
    training_examples,
)
from leadtime.ml.encoder import FeatureEncoder
from leadtime.sources.workspace import scratch_table

NUM_ROWS = 24_000


@pytest.fixture(scope="module")
def encoded(spark):
    """Sparse rows with 4 of 305 features set; the label depends on rare categories and zero-centered numeric features."""
    df = spark.range(NUM_ROWS).selectExpr(
        "id",
        "pmod(hash(id), 300) AS airport",
        "id % 3 AS carrier",
        "sin(id) AS x",
        "if(id % 5 = 0, cos(id * 3), 0D) AS y",
        "double(x + 2 * y + if(airport < 3, 3, 0) + carrier / 2 + pmod(hash(id, 1), 100) / 25 > 3) AS late",
    )
    encoder = FeatureEncoder.fit(df, ["airport", "carrier"], {"x": 1.0, "y": 1.0})
    return scratch_table(
        encoder.transform(df).select("id", "late", "features"), "encoded"
    )


def predict_probabilities(model, df) -> list[float]:
    return [
        row.probability
        for row in sorted(
            classifiers.predict(model, df).select("id", "probability").collect()
        )
    ]


def forbid_dense_fits(monkeypatch) -> None:
    for estimator_cls in (DecisionTreeClassifier, GBTClassifier):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda *_: pytest.fail("The rows were made dense.")
        )


@pytest.mark.parametrize(
    "build", [decision_tree, lambda: boosted_trees(trees=4)], ids=["tree", "boosted"]
)
def test_large_fit_stays_sparse_and_matches_mllib(
    spark, encoded, monkeypatch, tmp_path, build
):
    with training_examples(encoded, "late", "id") as examples:
        mllib_model = build().fit(examples)
        forbid_dense_fits(monkeypatch)
        model = fit_examples(build(), examples)
    PipelineModel([model]).save(f"{tmp_path}/model")
    (loaded_model,) = PipelineModel.load(f"{tmp_path}/model").stages
    assert predict_probabilities(loaded_model, encoded) == predict_probabilities(
        model, encoded
    )
    actual = predict_probabilities(model, encoded)
    expected = predict_probabilities(mllib_model, encoded)
    np.testing.assert_allclose(sorted(actual), sorted(expected), atol=1e-10)
    # Two airports with one row each tie on gain in a node of the third boosted tree; rounding breaks the tie in MLlib.
    assert np.sum(~np.isclose(actual, expected)) in (0, 2)
    importances = (
        np.add.reduceat(m.featureImportances.toArray(), [0, 300, 303, 304])
        for m in (model, mllib_model)
    )
    np.testing.assert_allclose(*importances, atol=1e-10)


@pytest.mark.parametrize("rule", ["false", "x > 0", "x + cos(id * 7) > 0"])
def test_dense_vectors_pure_nodes_and_stumps_match_mllib(spark, rule):
    labelled_df = spark.range(500).selectExpr(
        "id", "round(sin(id), 1) AS x", "1D AS constant", f"double({rule}) AS late"
    )
    df = VectorAssembler(inputCols=["x", "constant"], outputCol="features").transform(
        labelled_df
    )
    estimators = [
        decision_tree(),
        decision_tree(TreeParams(0.0, 0)),
        boosted_trees(TreeParams(0.2, 2), trees=3),
    ]
    with training_examples(df, "late", "id") as examples:
        for estimator, model in zip(
            estimators, sparse_trees.fit_trees(estimators, examples, 500)
        ):
            assert predict_probabilities(model, df) == pytest.approx(
                predict_probabilities(estimator.fit(examples), df)
            )


def test_can_fit_rejects_unsupported_estimators(encoded):
    unsupported = (
        DecisionTreeClassifier(impurity="entropy"),
        decision_tree(TreeParams(0.0, 8)),
        classifiers.random_forest(),
    )
    assert not any(
        sparse_trees.can_fit(estimator, encoded) for estimator in unsupported
    )


def test_binned_rows_are_compact_and_aggregate_across_tasks(encoded, monkeypatch):
    monkeypatch.setattr(binned, "_MIN_ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(binned, "_MOST_BYTES_TO_ADD", 1)
    bins = binned.Bins([np.array([0.5])] * 305)
    with binned.binned_examples(
        encoded.withColumnRenamed("late", "label"), bins, NUM_ROWS
    ) as examples:
        ((counts, label_sums, _),) = examples.sums(
            [binned.LevelRequest(None, (), (1,))]
        )
        assert len(pickle.dumps(examples.blocks.collect())) < 20 * NUM_ROWS
    assert set(counts.reshape(305, 2).sum(axis=1)) == {NUM_ROWS}
    assert set(label_sums.reshape(305, 2).sum(axis=1)) == {
        encoded.agg(F.sum("late")).first()[0]
    }


def test_passes_below_root_aggregate_at_most_half_of_rows(encoded, monkeypatch):
    row_counts = []
    original_sums = binned.BinnedExamples.sums

    def spy_sums(examples, levels):
        (histogram,) = original_sums(examples, levels)
        row_counts.append(histogram[0].sum() / 305)
        return [histogram]

    monkeypatch.setattr(binned.BinnedExamples, "sums", spy_sums)
    assert classifiers.fit_classifier(decision_tree(), encoded, "late", "id").depth == 4
    assert row_counts[0] == NUM_ROWS and max(row_counts[1:]) <= NUM_ROWS / 2


def test_margin_caching_skips_earlier_trees_without_changing_models(
    spark, encoded, monkeypatch
):
    uncached_tree_counts = []
    original_sums = binned.BinnedExamples.sums

    def spy_sums(examples, levels):
        histograms = original_sums(examples, levels)
        uncached_tree_counts.extend(
            len(level.earlier) - len(examples.absorbed) for level in levels
        )
        return histograms

    # The two ensembles have only their first tree in common.
    estimators = [
        boosted_trees(TreeParams(0.0, 2), trees=num_trees) for num_trees in (9, 3)
    ]
    estimators[1].setStepSize(0.5)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with training_examples(encoded, "late", "id") as examples:
        with monkeypatch.context() as no_cache_patch:
            no_cache_patch.setattr(binned, "_TREES_PER_CACHING", float("inf"))
            expected = sparse_trees.fit_trees(estimators, examples, NUM_ROWS)
        monkeypatch.setattr(binned.BinnedExamples, "sums", spy_sums)
        models = sparse_trees.fit_trees(estimators, examples, NUM_ROWS)
    assert [model.toDebugString for model in models] == [
        model.toDebugString for model in expected
    ]
    assert max(uncached_tree_counts) == 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids


def make_two_folds(df) -> validation.Folds:
    folds_df = df.withColumn(validation.FOLD, expr("int(id % 2)"))
    return validation.Folds(folds_df, validation.k_fold_splits(2), "late", "id")


def test_grid_search_candidates_share_data_passes(encoded, monkeypatch):
    folds = make_two_folds(encoded)
    with monkeypatch.context() as dense_patch:
        dense_patch.setattr(classifiers, "_MOST_DENSE_CELLS", float("inf"))
        expected = tuning.tune(
            folds, "decision_tree", tuning.parameter_grid(), refit=False
        ).trials

    passes = []
    original_sums = binned.BinnedExamples.sums
    monkeypatch.setattr(
        binned.BinnedExamples,
        "sums",
        lambda *args: passes.append(args) or original_sums(*args),
    )
    forbid_dense_fits(monkeypatch)
    assert (
        tuning.tune(folds, "decision_tree", tuning.parameter_grid(), refit=False).trials
        == expected
    )
    assert len(passes) == 2 * 4


def test_concurrent_boosted_fits_are_independent_and_unpersist_rdds(
    spark, encoded, monkeypatch
):
    def fit(num_rows: int):
        return classifiers.fit_classifier(
            boosted_trees(trees=2), encoded.filter(f"id < {num_rows}"), "late", "id"
        )

    forbid_dense_fits(monkeypatch)
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    subset_model, full_model = validation.run_concurrently(
        spark, fit, [NUM_ROWS // 2, NUM_ROWS]
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    assert (
        predict_probabilities(subset_model, encoded)
        == predict_probabilities(fit(NUM_ROWS // 2), encoded)
        != predict_probabilities(full_model, encoded)
    )


def test_refit_on_all_folds_stays_sparse(encoded, monkeypatch):
    with training_examples(encoded, "late", "id") as examples:
        mllib_model = decision_tree().fit(examples)
    forbid_dense_fits(monkeypatch)
    assert predict_probabilities(
        make_two_folds(encoded).refit(decision_tree()), encoded
    ) == predict_probabilities(mllib_model, encoded)


def test_production_model_retains_all_trees_and_features(encoded, monkeypatch):
    forbid_dense_fits(monkeypatch)
    model = classifiers.fit_classifier(boosted_trees(), encoded, "late", "id")
    assert (model.numFeatures, model.treeWeights) == (305, [1.0] + [0.1] * 19)
    assert {tree.depth for tree in model.trees} == {4}


def test_random_search_pass_count_is_bounded_by_max_depth(encoded, monkeypatch):
    passes = []
    original_sums = binned.BinnedExamples.sums
    monkeypatch.setattr(
        binned.BinnedExamples,
        "sums",
        lambda *args: passes.append(args) or original_sums(*args),
    )
    grid = tuning.random_grid()
    assert (
        len(
            tuning.tune(
                make_two_folds(encoded), "decision_tree", grid, refit=False
            ).trials
        )
        == 2 * 9
    )
    assert 2 <= len(passes) <= 2 * max(params.max_depth for params in grid)
