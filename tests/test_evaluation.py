from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from leadtime.operators import evaluation
from leadtime.operators.selection import select_best, compare_adjacent_models
from leadtime.sources.tables import create_small_dataframe
from tests.builders import NAN


def test_metrics_match_mllib(spark):
    df = spark.range(500).selectExpr(
        "double(id % 5 = 0) AS label", "double(id % 10 = 0 OR id % 7 = 0) AS prediction"
    )
    actual = evaluation.with_weighted_metrics(
        evaluation.with_f_beta(evaluation.confusion_counts(df, "label"))
    ).first()
    mllib_names = {
        "precision": "precisionByLabel",
        "recall": "recallByLabel",
        "f_beta_score": "fMeasureByLabel",
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
        "weighted_f1": "f1",
    }
    for name, metric in mllib_names.items():
        expected = MulticlassClassificationEvaluator(
            metricName=metric, metricLabel=1, beta=0.5
        ).evaluate(df)
        assert actual[name] == pytest.approx(expected), name


def test_threshold_sweep_breaks_cost_ties_by_highest_threshold(spark):
    df = create_small_dataframe(
        spark,
        [("m", 0, 0.1), ("m", 1, 0.5), ("m", 0, 0.9)],
        "model string, label int, chance double",
    )
    sweep_df = evaluation.threshold_sweep(
        df, "label", "chance", ["model"], evaluation.ErrorCosts(1, 1)
    )
    actual = sweep_df.orderBy("threshold").select("cost", "is_cheapest").collect()
    assert actual == [(1, False), (2, False), (1, True)]


def test_roc_auc_gives_ties_half_credit(spark, many_partitions):
    predictions_by_model = {
        "mixed": [
            (1, 0.9),
            (1, 0.5),
            (0, 0.5),
            (0, 0.7),
            (0, 0.1),
            (None, 0.3),
            (2, 0.3),
            (1, None),
            (0, NAN),
        ],
        "constant": [(1, 0.0), (0, -0.0), (0, 0.0)],
        "barely backwards": [(1, 0.3), (0, 0.1 + 0.2)],
        "one class": [(1, 0.2), (1, 0.4)],
        "failed": [(1, None)],
    }
    rows = [
        (model, *pair)
        for model, pairs in predictions_by_model.items()
        for pair in pairs
    ]
    df = create_small_dataframe(spark, rows, "model string, label int, chance double")
    assert sorted(
        evaluation.area_under_roc(df, "label", "chance", ["model"]).collect()
    ) == [
        ("barely backwards", 1, 1, 0.0),
        ("constant", 1, 2, 0.5),
        ("mixed", 2, 3, 4.5 / 6),
        ("one class", 2, 0, None),
    ]
    assert evaluation.area_under_roc(
        df.limit(0), "label", "chance", ["model"]
    ).isEmpty()


def test_model_selection_trades_off_score_and_runtime(spark):
    experiments = {
        "significant and under twice as slow": [(0.55, 567), (0.57, 694, "wins")],
        "significant but twice as slow": [(0.55, 567, "wins"), (0.57, 1134)],
        "not significant but no slower": [(0.55, 567), (0.551, 567, "wins")],
        "not significant and slower": [(0.55, 567, "wins"), (0.551, 568)],
        "equal and faster": [(0.55, 567, "wins"), (0.55, 1)],
        "judged against its neighbour only": [
            (0.0, 1),
            (0.55, 900),
            (0.551, 800, "wins"),
        ],
    }
    rows = [
        (name, f"model {i}", score, 0.02**2, 10, runtime_ms, bool(best_marker))
        for name, models in experiments.items()
        for i, (score, runtime_ms, *best_marker) in enumerate(models)
    ]
    schema = "name string, model_name string, score double, sample_variance double, blocks int, runtime_ms int, wins boolean"
    best_models_df = select_best(
        compare_adjacent_models(create_small_dataframe(spark, rows, schema), "name"),
        "name",
    )
    assert dict(best_models_df.select("name", "wins").collect()) == dict.fromkeys(
        experiments, True
    )
