"""Matrix-free multiplication by the covariance matrix of a DataFrame of sparse vectors.

Each product is one pass over the checkpointed rows: every task computes a partial product for its partition, and Spark
sums them by feature index. Cost scales with the non-zero entries, and driver memory is independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, expr, inline, unwrap_udt

from leadtime.session import add_package_to_worker_path
from leadtime.sources.workspace import checkpoint_with_metrics

# Features present in at least this fraction of rows are treated as dense: at most 16 per entry of an average row.
_DENSITY_THRESHOLD = 1 / 16
_ROWS_PER_BATCH = 8192


@dataclass(frozen=True, eq=False)
class Covariance:
    """Sample covariance of ``count`` checkpointed ``rows`` of ``(positions, values)``, with diagonal ``variances``.

    Features indexed by ``common`` are densified and centred before multiplication, since one with a large mean, such
    as air pressure, would otherwise lose most of its precision. The rest stay sparse; their means are small relative
    to their standard deviations and are subtracted afterwards.
    """

    rows: DataFrame
    count: int
    means: np.ndarray
    variances: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, encoded_df: DataFrame, vector: str, width: int) -> Covariance:
        """Checkpoint dense or sparse vectors of length ``width`` and compute their statistics, skipping nulls."""
        vectors_df = encoded_df.select(unwrap_udt(vector).alias("vector")).filter(
            "vector IS NOT NULL"
        )
        positions_sql = "coalesce(vector.indices, transform(vector.values, (value, place) -> place)) AS positions"
        df, metrics = checkpoint_with_metrics(
            vectors_df.selectExpr(positions_sql, "vector.values"), count=F.count("*")
        )
        count = metrics["count"]

        # Detect constant features with min = max, since the computed mean and variance are subject to rounding error.
        entries_df = df.select(
            inline(arrays_zip("positions", "values")).alias("position", "value")
        )
        moments_df = entries_df.groupBy("position").agg(
            F.count("*"),
            expr("if(min(value) = max(value), min(value), avg(value))"),
            expr("if(min(value) = max(value), 0D, var_pop(value))"),
        )
        indices, *moments = (
            column.to_numpy() for column in moments_df.toArrow().columns
        )
        if indices.max(initial=-1) >= width or not np.isfinite(moments).all():
            raise ValueError(
                f"The vectors in {vector} must have {width} positions, all of them finite."
            )
        entry_counts, mean, variance = feature_stats = np.zeros((3, width))
        feature_stats[:, indices] = moments
        density = entry_counts / max(count, 1)
        variances = (
            entry_counts * (variance + (1 - density) * mean**2) / max(count - 1, 1)
        )
        return cls(
            df,
            count,
            density * mean,
            variances,
            np.flatnonzero(density >= _DENSITY_THRESHOLD),
        )

    def multiply(self, block: np.ndarray) -> np.ndarray:
        """Multiply the covariance matrix by ``block``, which has one row per feature."""
        spark = self.rows.sparkSession
        num_cols = block.shape[1]
        broadcast_args = spark.sparkContext.broadcast((block, self.means, self.common))

        def multiply_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = _scatter_product(batches, *broadcast_args.value)
            (nonzero_idx,) = np.nonzero(sums.any(axis=1))
            products = pa.ListArray.from_arrays(
                np.arange(len(nonzero_idx) + 1) * num_cols, sums[nonzero_idx].ravel()
            )
            yield pa.record_batch({"position": nonzero_idx, "products": products})

        add_package_to_worker_path(spark)
        partials_df = self.rows.mapInArrow(
            multiply_partition, "position long, products array<double>"
        )
        sum_expr = expr(
            f"array({', '.join(f'sum(products[{column}])' for column in range(num_cols))})"
        )
        try:
            indices, products = (
                partials_df.groupBy("position").agg(sum_expr).toArrow().columns
            )
        finally:
            broadcast_args.destroy()
        product = np.zeros(block.shape)
        product[indices.to_numpy()] = (
            pc.list_flatten(products).to_numpy().reshape(-1, num_cols)
        )
        return product / (self.count - 1)


def _scatter_product(
    batches: Iterator[pa.RecordBatch],
    block: np.ndarray,
    means: np.ndarray,
    dense_indices: np.ndarray,
) -> np.ndarray:
    """Sum the outer product of each row with its centred projection onto ``block``.

    The projections sum to zero over the full dataset, so sparse features need no centring in the left factor.
    """
    dense_lookup = np.full(len(means), -1)
    dense_lookup[dense_indices] = np.arange(len(dense_indices))
    sparse_mean = np.where(dense_lookup < 0, means, 0) @ block
    axes = np.ascontiguousarray(block.T)
    sums = np.zeros(block.shape)
    for chunk in (
        batch.slice(i, _ROWS_PER_BATCH)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_BATCH)
    ):
        indices, values = (
            chunk[name].flatten().to_numpy() for name in ("positions", "values")
        )
        row_ids = np.repeat(
            np.arange(len(chunk)), pc.list_value_length(chunk["values"]).to_numpy()
        )
        is_dense = dense_lookup[indices] >= 0
        dense = np.zeros((len(chunk), len(dense_indices)))
        dense[row_ids[is_dense], dense_lookup[indices[is_dense]]] = values[is_dense]
        dense -= means[dense_indices]
        row_ids = row_ids[~is_dense]
        indices = indices[~is_dense]
        values = values[~is_dense]
        unique_indices, inverse = np.unique(indices, return_inverse=True)

        projections = axes[:, dense_indices] @ dense.T - sparse_mean[:, None]
        for column, (axis, projection) in enumerate(zip(axes, projections)):
            projection += np.bincount(row_ids, values * axis[indices], len(chunk))
            sums[unique_indices, column] += np.bincount(
                inverse, values * projection[row_ids], len(unique_indices)
            )
        sums[dense_indices] += (projections @ dense).T
    return sums
