"""Jobs that fit classifiers with fixed hyperparameters, using the feature table in ``stage_dir`` if provided."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leadtime.aviation.features import is_training_year
from leadtime.aviation.flights import ACTUAL_DEPARTURE, KEY, LABEL
from leadtime.aviation.stages import FlightStages
from leadtime.aviation.training import TrainingData, report_predictions
from leadtime.aviation.weather import MEASURES
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.functions.missing import is_binary
from leadtime.ml.classifiers import (
    TreeParams,
    boosted_trees,
    decision_tree,
    fit_examples,
    linear_svm,
    logistic_regression,
    predict,
    random_forest,
    training_examples,
)
from leadtime.ml.encoder import FEATURES
from leadtime.ml.scaling import column_means, fill_missing
from leadtime.ml.validation import run_concurrently
from leadtime.operators.evaluation import (
    CONFUSION_CELLS,
    confusion_counts,
    with_weighted_metrics,
)
from leadtime.operators.sampling import split_by_time
from leadtime.sources.stored import store
from leadtime.sources.tables import create_small_dataframe
from leadtime.sources.workspace import resolve_output_dir, scratch_table

# Columns that the baseline trial uses as raw numeric features, without encoding.
TRIAL_SCHEDULE_COLUMNS = (
    "year",
    "quarter",
    "month",
    "day_of_month",
    "day_of_week",
    "op_carrier_airline_id",
    "origin_airport_id",
    "dest_airport_id",
    "crs_dep_time",
    "crs_elapsed_time",
    "distance",
)
TRIAL_WEATHER_COLUMNS = tuple(
    f"{measure}_mean" for measure in MEASURES if measure != "ceiling_height"
)
TRIAL_FEATURES = (
    *TRIAL_SCHEDULE_COLUMNS,
    "previous_flight_dep_delay_new",
    "previous_flight_origin_airport_id",
    *TRIAL_WEATHER_COLUMNS,
)


def logistic_delay_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Score the holdout year with a logistic regression model."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    return _predict_holdout(data, "logistic", logistic_regression())


def linear_svm_delay_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Score the holdout year with a linear SVM."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    return _predict_holdout(data, "linear_svm", linear_svm(), score="margin")


def decision_tree_delay_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Score the holdout year with a decision tree (max depth 4)."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    return _predict_holdout(data, "decision_tree", decision_tree(seed=seed))


def random_forest_delay_model(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Score the holdout year with a random forest (20 trees, max depth 4)."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    return _predict_holdout(data, "random_forest", random_forest(seed=seed))


def holdout_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Score the holdout year with the production model (20 boosted trees, max depth 4) and write the predictions."""
    data = TrainingData.from_raw(spark, data_dir, seed, stage_dir)
    predictions = _predict_holdout(data, "boosted_trees", boosted_trees(seed=seed))
    saved_predictions = store(
        predictions, f"{resolve_output_dir(spark, output_dir)}/predictions"
    )
    report_predictions(saved_predictions)
    return saved_predictions


def delay_feature_importance(
    spark: SparkSession,
    data_dir: str,
    seed: int = DEFAULT_SEED,
    stage_dir: str | None = None,
) -> DataFrame:
    """Return the production model's feature importances, summed over each categorical feature's one-hot positions."""
    model = TrainingData.from_raw(spark, data_dir, seed, stage_dir).fit(
        "boosted_trees", boosted_trees(seed=seed)
    )
    importances = model.classifier.featureImportances.toArray()
    widths = model.encoder.widths
    feature_spans = zip(widths.items(), accumulate(widths.values()))
    records = [
        (feature, width, importances[end - width : end].sum())
        for (feature, width), end in feature_spans
        if width
    ]
    return create_small_dataframe(
        spark, records, "feature string, positions bigint, importance double"
    )


def baseline_classifier_trial(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compare four untuned baseline classifiers on raw numeric features by weighted precision."""
    vectors = _build_trial_vectors(FlightStages(spark, data_dir), seed)
    train_df = vectors.filter("split = 'train'")
    validation_df = vectors.filter("split = 'validation'")

    estimators = {
        "logistic": logistic_regression(),
        "decision_tree": decision_tree(TreeParams(max_depth=5), seed),
        "random_forest": random_forest(TreeParams(max_depth=5), seed, trees=10),
        "linear_svm": linear_svm(),
    }
    train_count = train_df.count()
    with training_examples(train_df, LABEL, KEY, size=train_count) as examples:
        models = run_concurrently(
            spark,
            lambda estimator: fit_examples(estimator, examples),
            estimators.values(),
        )

    confusion_dfs = [
        confusion_counts(predict(model, validation_df), LABEL).withColumn(
            "model_name", lit(name)
        )
        for name, model in zip(estimators, models)
    ]
    return with_weighted_metrics(reduce(DataFrame.unionByName, confusion_dfs)).select(
        "model_name",
        lit(train_count).cast("bigint").alias("train_rows"),
        *CONFUSION_CELLS,
        "weighted_precision",
    )


def _build_trial_vectors(stages: FlightStages, seed: int) -> DataFrame:
    """Assemble vectors for training-year flights with a label and all ``TRIAL_FEATURES``, split chronologically."""
    joined_df = stages.with_weather(
        stages.linked_flights(TRIAL_SCHEDULE_COLUMNS), complete_only=False
    )
    selected_df = joined_df.filter(is_training_year()).select(
        KEY, LABEL, ACTUAL_DEPARTURE, *TRIAL_FEATURES
    )
    flights = scratch_table(selected_df, "trial-flights")
    imputed_df = fill_missing(flights, column_means(flights, TRIAL_WEATHER_COLUMNS))
    complete_df = (
        split_by_time(imputed_df, ACTUAL_DEPARTURE, KEY, seed=seed)
        .filter(is_binary(LABEL))
        .dropna()
    )
    return VectorAssembler(
        inputCols=list(TRIAL_FEATURES), outputCol=FEATURES
    ).transform(complete_df)


def _predict_holdout(
    data: TrainingData, name: str, estimator: Estimator, score: str = "probability"
) -> DataFrame:
    return (
        data.fit(name, estimator)
        .predict(data.test)
        .select(KEY, LABEL, score, "prediction")
    )
