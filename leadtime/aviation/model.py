"""A delay model bundled with the preprocessing artifacts needed for inference."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from leadtime.aviation.features import derive_features
from leadtime.ml.classifiers import predict, predict_constant
from leadtime.ml.components import COMPONENTS, project
from leadtime.ml.encoder import FEATURES, FeatureEncoder
from leadtime.ml.scaling import fill_missing
from leadtime.sources.files import read_json, write_json
from leadtime.sources.stored import RevisionStore

_METADATA_FILE = "model.json"
_METADATA_FIELDS = (
    "name",
    "weather_fills",
    "feature_fills",
    "params",
    "tuning_metrics",
)


@dataclass(frozen=True)
class DelayModel:
    """Fill values, encoder, optional projection and classifier. Without a classifier, always predicts on time.

    ``params`` and ``tuning_metrics`` record the hyperparameter search that selected the classifier.
    ``block_models`` holds the models fitted on individual time blocks, if they were retained.
    """

    name: str
    weather_fills: dict[str, float]
    feature_fills: dict[str, float]
    encoder: FeatureEncoder
    classifier: Model | None
    projection: PipelineModel | None = None
    params: dict = field(default_factory=dict)
    tuning_metrics: list[dict] = field(default_factory=list)
    block_models: list[Model] = field(default_factory=list)

    def predict(self, features: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability`` (or ``margin``) to a batch or streaming feature DataFrame."""
        if self.classifier is None:
            return predict_constant(features)
        encoded_df = self.encoder.transform(fill_missing(features, self.feature_fills))
        if self.projection is None:
            return predict(self.classifier, encoded_df).drop(FEATURES)
        return predict(
            self.classifier, project(self.projection, encoded_df), COMPONENTS
        ).drop(FEATURES, COMPONENTS)

    def predict_joined(self, joined_df: DataFrame) -> DataFrame:
        """Derive features and run ``predict`` for flights already joined to their previous leg and weather."""
        return self.predict(derive_features(joined_df, self.weather_fills))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to ``path``, superseding any earlier revision."""
        stages = {
            "classifier": [self.classifier] if self.classifier else [],
            "projection": self.projection.stages if self.projection else [],
            "block_models": self.block_models,
        }
        artifact_names = [name for name, models in stages.items() if models]

        def write_revision(revision_dir: str) -> None:
            for name in artifact_names:
                PipelineModel(stages[name]).save(f"{revision_dir}/{name}")
            self.encoder.save(spark, revision_dir)
            metadata = {name: getattr(self, name) for name in _METADATA_FIELDS}
            write_json(
                spark,
                f"{revision_dir}/{_METADATA_FILE}",
                {**metadata, "parts": artifact_names},
            )

        RevisionStore(spark, path).add(write_revision)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DelayModel:
        """Load the latest complete model revision from ``path``. No training data is needed."""
        revision_dir = RevisionStore(spark, path).latest()
        metadata = read_json(spark, f"{revision_dir}/{_METADATA_FILE}")
        artifacts = {
            name: PipelineModel.load(f"{revision_dir}/{name}")
            for name in metadata.pop("parts")
        }
        return cls(
            **metadata,
            encoder=FeatureEncoder.load(spark, revision_dir),
            classifier=(
                artifacts["classifier"].stages[0] if "classifier" in artifacts else None
            ),
            projection=artifacts.get("projection"),
            block_models=(
                artifacts["block_models"].stages if "block_models" in artifacts else []
            ),
        )
