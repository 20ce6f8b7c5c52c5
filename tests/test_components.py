from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql.functions import isnotnull, when

from leadtime.ml.components import PrincipalAxes, fit_projection, project
from leadtime.ml.covariance import Covariance
from leadtime.ml.encoder import FeatureEncoder
from leadtime.ml.subspace import OVERSAMPLING_VECTORS, find_leading_eigenpairs
from leadtime.sources.tables import create_small_dataframe
from tests.builders import NAN

SPECTRA = {
    "falling": 1 / np.arange(1, 301),
    "nearly flat": np.linspace(1, 0.99, 300),
    "tied beyond the block": np.repeat([3.0, 2.0, 1.0], [2, 98, 200]),
    "of low rank": np.append([5.0, 1e-6], np.zeros(298)),
    "narrower than a block": np.arange(7.0, 0, -1),
    "zero": np.zeros(40),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_finds_leading_eigenpairs_with_bounded_block_width(name):
    spectrum, block_widths = SPECTRA[name], []
    rotation = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, num_passes = find_leading_eigenpairs(
        multiply, len(spectrum), 5
    )
    np.testing.assert_allclose(eigenvalues, spectrum[:5], atol=1e-12)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-10
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(5), atol=1e-12)
    assert (eigenvectors.max(axis=0) >= -eigenvectors.min(axis=0)).all()
    assert num_passes == len(block_widths) < 60
    assert max(block_widths) <= 5 + OVERSAMPLING_VECTORS


def test_raises_on_non_convergence_or_too_many_components():
    with pytest.raises(ArithmeticError, match="in 2 passes"):
        find_leading_eigenpairs(
            lambda block: SPECTRA["falling"][:, None] * block, 300, 5, max_passes=2
        )
    with pytest.raises(ValueError, match="between 1 and 3 axes"):
        find_leading_eigenpairs(lambda block: block, 3, 4)


def make_vector_df(spark, vectors):
    array_df = create_small_dataframe(spark, zip(vectors), "values array<double>")
    return array_df.select(
        when(isnotnull("values"), array_to_vector("values")).alias("features")
    )


def test_covariance_products_match_numpy(spark):
    df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "int(log(id + 1) * 3) AS kind",
        "id * id % 97 AS code",
        "1e6 + sin(id) AS a",
        "double(id % 50 = 0) * id AS b",
    )
    encoder = FeatureEncoder.fit(df, ["kind", "code"], {"a": 1.0, "b": 1000.0})
    encoded_df = encoder.transform(df)
    expected_covariance = np.cov(
        np.stack(
            encoded_df.select(vector_to_array("features")).toArrow()[0].to_numpy()
        ).T
    )
    covariance = Covariance.of(encoded_df, "features", encoder.width)
    block = np.random.default_rng(1).standard_normal((encoder.width, 3))

    assert 0 < len(covariance.common) < 20
    np.testing.assert_allclose(
        covariance.variances, expected_covariance.diagonal(), rtol=1e-8
    )
    np.testing.assert_allclose(
        covariance.multiply(block), expected_covariance @ block, atol=1e-10
    )


def test_dense_pca_matches_mllib_and_model_round_trips(spark, tmp_path):
    data = (
        np.random.default_rng(2).standard_normal((200, 40)) * 0.7 ** np.arange(40) + 1
    )
    df = make_vector_df(spark, [*data.tolist(), None])
    pca = PrincipalAxes.fit(Covariance.of(df, "features", 40), 4)
    mllib_pca = PCA(k=4, inputCol="features", outputCol="stock").fit(df.dropna())
    np.testing.assert_allclose(
        np.abs(pca.axes), np.abs(mllib_pca.pc.toArray()), atol=1e-9
    )
    np.testing.assert_allclose(
        pca.shares, mllib_pca.explainedVariance.toArray(), rtol=1e-10
    )

    PipelineModel([pca.model()]).save(str(tmp_path / "axes"))
    projected_rows = project(
        PipelineModel.load(str(tmp_path / "axes")), df.dropna()
    ).collect()
    np.testing.assert_allclose(
        [row.components.toArray() for row in projected_rows],
        data @ pca.axes,
        atol=1e-12,
    )


def test_pca_handles_70k_dimensions(spark):
    """With 3 frequent categories out of 70,000 and the rest equally rare, a 4x4 matrix has the same top eigenvalues."""
    frequent_counts = np.array([9000, 6000, 3000])
    num_rare = 69_997
    num_rows = frequent_counts.sum() + num_rare
    category_expr = "CASE WHEN id < 9000 THEN -1 WHEN id < 15000 THEN -2 WHEN id < 18000 THEN -3 ELSE id END AS code"
    df = spark.range(num_rows).selectExpr(category_expr)
    encoder = FeatureEncoder.fit(df, ["code"], {})
    projection = fit_projection(df, encoder, 3)
    projected_df = project(projection, encoder.transform(df)).select(
        vector_to_array("components").alias("pc")
    )

    means = np.append(frequent_counts, np.sqrt(num_rare)) / num_rows
    reduced_covariance = (
        np.diag(np.append(frequent_counts, 1)) - num_rows * np.outer(means, means)
    ) / (num_rows - 1)
    assert projection.stages[0].pc.numRows == 70_000
    np.testing.assert_allclose(
        projected_df.selectExpr(
            *(f"variance(pc[{axis}])" for axis in range(3))
        ).first(),
        np.linalg.eigvalsh(reduced_covariance)[:0:-1],
        rtol=1e-9,
    )


@pytest.mark.parametrize(
    ("lists", "message"),
    [
        ([], "two training rows"),
        ([[1.0, 2.0]], "two training rows"),
        ([[1.0, NAN]], "finite"),
        ([[1.0] * 3], "2 pos"),
    ],
)
def test_rejects_invalid_training_vectors(spark, lists, message):
    with pytest.raises(ValueError, match=message):
        PrincipalAxes.fit(Covariance.of(make_vector_df(spark, lists), "features", 2), 1)
