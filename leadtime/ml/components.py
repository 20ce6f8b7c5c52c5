"""Principal component analysis (PCA) of encoded features.

Only the top components are computed, by iterating over the sparse rows with the same algorithm for any feature
count. No square matrix is materialized on the driver or in a task: memory scales with features x components.
"""

from __future__ import annotations

import uuid
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCAModel
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit

from leadtime.ml.covariance import Covariance
from leadtime.ml.encoder import FEATURES, FeatureEncoder
from leadtime.ml.subspace import TOLERANCE, find_leading_eigenpairs
from leadtime.sources.tables import create_small_dataframe

COMPONENTS = "components"
DEFAULT_COMPONENTS = 5

# Eigenvalue error is roughly the square of eigenvector error, so variance ratios alone need fewer passes.
_SHARE_TOLERANCE = 1e-7


class PrincipalAxes(NamedTuple):
    """Unit-length principal ``axes`` as columns, their ``variances`` in descending order, and the total variance."""

    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls, covariance: Covariance, k: int, tolerance: float = TOLERANCE
    ) -> PrincipalAxes:
        """Compute the top ``k`` principal axes, each signed so that its largest coordinate is positive.

        Axes with equal variance, including zero variance, form an arbitrary orthonormal set.
        """
        if covariance.count < 2:
            raise ValueError("Principal components need at least two training rows.")
        variances, axes, _ = find_leading_eigenpairs(
            covariance.multiply, len(covariance.means), k, tolerance
        )
        return cls(axes, variances, float(covariance.variances.sum()))

    @property
    def shares(self) -> np.ndarray:
        """The explained variance ratio of each axis, or 0 if the total variance is zero."""
        return self.variances / (self.total_variance or 1)

    def model(
        self, input_col: str = FEATURES, output_col: str = COMPONENTS
    ) -> PCAModel:
        """Convert the axes to an MLlib model, which projects batch or streaming data in the JVM and can be saved."""
        n_features, k = self.axes.shape
        model_args = DenseMatrix(n_features, k, self.axes.ravel("F")), DenseVector(
            self.shares
        )
        # PySpark has no public API for building a PCAModel from precomputed axes.
        model = PCAModel._create_from_java_class(
            "org.apache.spark.ml.feature.PCAModel", uuid.uuid4().hex, *model_args
        )
        return model._set(k=k, inputCol=input_col, outputCol=output_col)


def fit_projection(
    train_df: DataFrame, encoder: FeatureEncoder, k: int = DEFAULT_COMPONENTS
) -> PipelineModel:
    """Fit a model that adds ``components``, the uncentred projection of encoded rows onto the top ``k`` axes."""
    return PipelineModel(
        [PrincipalAxes.fit(_compute_covariance(train_df, encoder), k).model()]
    )


def project(projection: PipelineModel, encoded_df: DataFrame) -> DataFrame:
    """Add the vector column ``components`` to encoded rows."""
    return projection.transform(encoded_df).select(*encoded_df.columns, COMPONENTS)


def explained_variance(
    train_df: DataFrame, encoder: FeatureEncoder, k: int
) -> DataFrame:
    """Return the top components' explained variance ratios and their cumulative sum; empty if there is no variance."""
    covariance, ratios = _compute_covariance(train_df, encoder), []
    if covariance.variances.any():
        ratios = PrincipalAxes.fit(
            covariance, min(k, encoder.width), _SHARE_TOLERANCE
        ).shares.tolist()
    records = [
        (component, *pair)
        for component, pair in enumerate(zip(ratios, accumulate(ratios)), start=1)
    ]
    variance_df = create_small_dataframe(
        train_df.sparkSession,
        records,
        "component int, variance_share double, cumulative_share double",
    )
    return variance_df.withColumn(
        "cumulative_share", least("cumulative_share", lit(1.0))
    )


def _compute_covariance(train_df: DataFrame, encoder: FeatureEncoder) -> Covariance:
    return Covariance.of(encoder.transform(train_df), FEATURES, encoder.width)
