"""Balance and encode the feature table, assign cross-validation folds, and fit delay models."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import cached_property

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.sql import Column, DataFrame, Row, SparkSession

from leadtime.aviation.features import (
    CATEGORICAL_FEATURES,
    CONTINUOUS_FEATURES,
    CONSTANT_FILL_VALUES,
)
from leadtime.aviation.flights import KEY, LABEL, SCHEDULED_DEPARTURE
from leadtime.aviation.model import DelayModel
from leadtime.aviation.stages import FlightStages, RawInputs
from leadtime.functions.draws import DEFAULT_SEED
from leadtime.functions.missing import is_binary
from leadtime.ml.classifiers import fit_classifier
from leadtime.ml.components import COMPONENTS, fit_projection, project
from leadtime.ml.encoder import FEATURES, FeatureEncoder
from leadtime.ml.scaling import fill_missing, fit_scaling
from leadtime.ml.tuning import TuningResult
from leadtime.ml.validation import FOLD, Folds, Split, time_block_splits
from leadtime.operators.evaluation import confusion_counts, with_f_beta
from leadtime.operators.sampling import (
    BLOCKS,
    assign_blocked_folds,
    holdout_split,
    undersample,
)

log = logging.getLogger(__name__)

MODEL_INPUT_SCHEMA = ", ".join(
    [
        "flight_key string, split string, dep_del15 double, crs_dep_datetime_utc timestamp_ntz",
        "origin string, dest string, op_unique_carrier string, month int, day_of_week int",
        "previous_flight_origin_airport_id bigint",
        *(f"{name} double" for name in CONTINUOUS_FEATURES),
    ]
)


class TrainingData:
    """Labelled flights from a feature table, split into "train" and "test" sets with missing values imputed.

    Fill values, encoder and projection are fitted on the training set only, each at most once.
    """

    def __init__(
        self,
        features: DataFrame,
        split: Column,
        weather_fills: dict[str, float],
        seed: int = DEFAULT_SEED,
    ) -> None:
        labelled_df = features.filter(is_binary(LABEL) & split.isNotNull()).select(
            KEY,
            split.alias("split"),
            LABEL,
            SCHEDULED_DEPARTURE,
            *CATEGORICAL_FEATURES,
            *CONTINUOUS_FEATURES,
        )
        self.seed = seed
        self.weather_fills = weather_fills
        train_df = fill_missing(labelled_df, CONSTANT_FILL_VALUES).filter(
            "split = 'train'"
        )
        self.scaling = fit_scaling(train_df, CONTINUOUS_FEATURES)
        self.feature_fills = (
            dict.fromkeys(CONTINUOUS_FEATURES, 0.0)
            | self.scaling.means
            | CONSTANT_FILL_VALUES
        )
        self.rows = fill_missing(labelled_df, self.feature_fills)
        self.train = self.rows.filter("split = 'train'")
        self.test = self.rows.filter("split = 'test'")

    @classmethod
    def from_stages(
        cls, stages: FlightStages, seed: int = DEFAULT_SEED
    ) -> TrainingData:
        """Use the held-out year as the test set and all earlier years as the training set."""
        return cls(
            stages.features,
            holdout_split("year", stages.held_out_year),
            stages.weather_fills,
            seed,
        )

    @classmethod
    def from_raw(
        cls,
        spark: SparkSession,
        inputs: RawInputs | str,
        seed: int = DEFAULT_SEED,
        stage_dir: str | None = None,
    ) -> TrainingData:
        """Build from the raw tables via ``from_stages``. Stages are loaded from or saved to ``stage_dir``, if given."""
        return cls.from_stages(FlightStages(spark, inputs, stage_dir), seed)

    @cached_property
    def train_rows(self) -> int:
        """The number of training rows before class balancing."""
        return self.train.count()

    @cached_property
    def encoder(self) -> FeatureEncoder:
        """The feature encoder, fitted on the full training set before class balancing."""
        return FeatureEncoder.fit(
            self.train, CATEGORICAL_FEATURES, self.scaling.deviations
        )

    @cached_property
    def balanced(self) -> DataFrame:
        """The undersampled training set: all delayed flights and roughly as many on-time flights."""
        return undersample(self.train, LABEL, KEY, seed=self.seed)

    @cached_property
    def projection(self) -> PipelineModel:
        """The PCA projection, fitted on the balanced training set."""
        return fit_projection(self.balanced, self.encoder)

    def encode(self, df: DataFrame, with_components: bool = False) -> DataFrame:
        """Add ``features`` and, optionally, ``components`` to training or test rows."""
        encoded_df = self.encoder.transform(df)
        return project(self.projection, encoded_df) if with_components else encoded_df

    def time_folds(self, df: DataFrame, with_components: bool = False) -> Folds:
        """Encode a subset of the training set and split it into time blocks for cross-validation."""
        return self.folds(
            assign_blocked_folds(df, SCHEDULED_DEPARTURE),
            time_block_splits(BLOCKS),
            with_components,
        )

    def folds(
        self, df: DataFrame, splits: list[Split], with_components: bool = False
    ) -> Folds:
        """Encode training rows that have a ``fold_number`` for cross-validation over the given splits."""
        vector_columns = [FEATURES, COMPONENTS] if with_components else [FEATURES]
        return Folds(
            self.encode(df, with_components).select(KEY, LABEL, *vector_columns, FOLD),
            splits,
            LABEL,
            KEY,
        )

    def fit(self, name: str, estimator: Estimator) -> DelayModel:
        """Fit a classifier with fixed hyperparameters on the balanced training set."""
        # Counting the encoded rows would run all the encoder's joins a second time.
        row_count = self.balanced.count()
        return self.model(
            name,
            fit_classifier(
                estimator, self.encode(self.balanced), LABEL, KEY, size=row_count
            ),
        )

    def model(
        self, name: str, classifier: Model | None, vector_col: str = FEATURES
    ) -> DelayModel:
        """Build a ``DelayModel`` from a classifier fitted on this dataset's ``vector_col``."""
        projection = self.projection if vector_col == COMPONENTS else None
        return DelayModel(
            name,
            self.weather_fills,
            self.feature_fills,
            self.encoder,
            classifier,
            projection,
        )

    def tuned_model(self, tuning: TuningResult) -> DelayModel:
        """Build a ``DelayModel`` from the refitted best candidate and its hyperparameter search results."""
        best_candidate_no = tuning.best_no
        return replace(
            self.model(tuning.model_name, tuning.model, tuning.vector),
            params=tuning.best_params._asdict(),
            tuning_metrics=tuning.candidate_records(),
            block_models=[
                trial.model
                for trial in tuning.trials
                if trial.model and trial.candidate_no == best_candidate_no
            ],
        )


def report_predictions(predictions: DataFrame) -> Row:
    """Log and return the confusion matrix counts and F0.5 score for labelled predictions."""
    counts = confusion_counts(predictions, LABEL)
    metrics = with_f_beta(counts).select("tp", "fp", "tn", "fn", "f_beta_score").first()
    log.info("Predictions: tp %d, fp %d, tn %d, fn %d, F0.5 %.4f", *metrics)
    return metrics
