from __future__ import annotations

from pyspark.ml.feature import VectorAssembler

from leadtime.ml.classifiers import (
    boosted_trees,
    decision_tree,
    fit_classifier,
    linear_svm,
    predict,
)
from leadtime.ml.validation import Folds, k_fold_splits
from leadtime.operators.evaluation import CONFUSION_CELLS, confusion_counts
from tests.comparison import get_physical_plan


def test_fold_confusion_counts_match_full_prediction_with_one_udf_per_model(spark):
    labelled_df = spark.range(400).selectExpr(
        "id",
        "int(id % 2) AS fold_number",
        "sin(id) AS x",
        "double(x + cos(id * 7) > 0) AS late",
    )
    df = VectorAssembler(inputCols=["x"], outputCol="features").transform(labelled_df)
    folds = Folds(df, k_fold_splits(2), "late", "id")
    train_df, validation_df = (
        folds.rows.filter(f"fold_number = {fold}") for fold in (0, 1)
    )
    estimators = decision_tree(), boosted_trees(trees=2), linear_svm(2)
    models = [
        fit_classifier(estimator, train_df, "late", "id") for estimator in estimators
    ]

    counts_df = folds._confusion_counts(models, 1, "features")
    expected_dfs = [
        confusion_counts(predict(model, validation_df), "late") for model in models
    ]
    actual = counts_df.orderBy("candidate_no").select(*CONFUSION_CELLS).collect()
    assert actual == [
        expected_df.select(*CONFUSION_CELLS).first() for expected_df in expected_dfs
    ]
    assert get_physical_plan(counts_df).count("UDF(") == len(models)
