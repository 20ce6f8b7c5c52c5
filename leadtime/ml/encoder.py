"""Encode rows as sparse vectors of one-hot categorical features and scaled numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    unwrap_udt,
)

from leadtime.ml.categories import index_categories
from leadtime.ml.scaling import scale
from leadtime.operators.columns import quoted
from leadtime.operators.joins import broadcast_if_small
from leadtime.sources.files import read_json, write_json

FEATURES = "features"

_ENCODER_FILE = "encoder.json"
_LEVELS_TABLE = "levels"


@dataclass(frozen=True, eq=False)
class FeatureEncoder:
    """Fitted encoder that outputs a one-hot block per categorical feature, followed by the scaled numeric features.

    Each block has one index per level seen in training, ordered by descending frequency, then lexicographically.
    An unseen level encodes as all zeros, so new airports and carriers still get a prediction.

    ``levels`` is a lookup table of ``(feature, level, level_index)``. It is joined to the input and never collected,
    so feature cardinality is not limited.
    """

    levels: DataFrame
    block_sizes: dict[str, int]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        categorical_cols: Sequence[str],
        stddevs: dict[str, float],
    ) -> FeatureEncoder:
        """Learn the levels from training data. ``stddevs``, from ``fit_scaling``, defines the numeric features."""
        indexed_df = index_categories(train_df, categorical_cols, lit(True))
        levels_df = broadcast_if_small(
            indexed_df.select("feature", "level", "level_index")
        )
        sizes = dict(levels_df.groupBy("feature").count().collect())
        return cls(
            levels_df, {name: sizes.get(name, 0) for name in categorical_cols}, stddevs
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureEncoder:
        """Load an encoder from a directory written by ``save``."""
        levels_df = broadcast_if_small(spark.read.parquet(f"{path}/{_LEVELS_TABLE}"))
        return cls(levels_df, **read_json(spark, f"{path}/{_ENCODER_FILE}"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoder to a directory: levels as Parquet, and the remaining fields as JSON."""
        self.levels.write.parquet(f"{path}/{_LEVELS_TABLE}")
        write_json(
            spark,
            f"{path}/{_ENCODER_FILE}",
            {"block_sizes": self.block_sizes, "deviations": self.deviations},
        )

    @property
    def widths(self) -> dict[str, int]:
        """The number of dimensions per feature, in vector order."""
        return self.block_sizes | dict.fromkeys(self.deviations, 1)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return sum(self.block_sizes.values()) + len(self.deviations)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` vector to a batch or streaming DataFrame with no missing numeric values."""
        sizes = {name: size for name, size in self.block_sizes.items() if size}
        index_cols, one_hot_cols = (
            [f"_{name}_{suffix}" for name in sizes] for suffix in ("index", "block")
        )
        # With "feature=level" as the join key, all joins share one lookup table, which Spark broadcasts only once.
        lookup_df = self.levels.select(
            concat_ws("=", "feature", "level").alias("_term"), "level_index"
        )
        result_df = scale(df, self.deviations)
        for (name, size), index_col in zip(sizes.items(), index_cols):
            keyed_df = result_df.withColumn(
                "_term", concat(lit(f"{name}="), col(quoted(name)).cast("string"))
            )
            joined_df = keyed_df.join(
                lookup_df.withColumnRenamed("level_index", "_found"), "_term", "left"
            )
            # Map unseen levels to the last index, which the one-hot encoder drops.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
            level_index = coalesce("_found", lit(size)).alias(
                index_col, metadata=metadata
            )
            result_df = joined_df.select("*", level_index).drop("_term", "_found")
        if sizes:
            result_df = (
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols)
                .fit(result_df)
                .transform(result_df)
            )
        input_cols = [*one_hot_cols, *(f"{name}_scaled" for name in self.deviations)]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES
        ).transform(result_df)
        return assembled_df.drop(*index_cols, *input_cols).withMetadata(
            FEATURES, self._attributes
        )

    @property
    def _attributes(self) -> dict:
        """Metadata marking one-hot features as binary, so tree learners keep levels too rare for their sample."""
        binary_attrs = [
            {"idx": index} for index in range(sum(self.block_sizes.values()))
        ]
        return {"ml_attr": {"num_attrs": self.width, "attrs": {"binary": binary_attrs}}}


def explode_vector_entries(
    df: DataFrame, key: str, vector: str = FEATURES
) -> DataFrame:
    """Return one ``(key, position, value)`` row per non-zero entry, without densifying the vectors."""
    vectors_df = df.select(key, unwrap_udt(vector).alias("vector"))
    entries_df = vectors_df.select(
        key, "vector.indices", posexplode("vector.values").alias("place", "value")
    )
    return entries_df.filter("value != 0").selectExpr(
        key, "coalesce(indices[place], place) AS position", "value"
    )
