"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Uses block subspace iteration. Each pass extends the subspace with the residuals of the current Ritz vectors, then
restarts from the current and previous Ritz vectors, which converges about as fast as an unrestarted Krylov
method (Knyazev, 2001). The basis never exceeds four blocks of columns.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

TOLERANCE = 1e-11
MAX_PASSES = 300
# Extra vectors per block, so that eigenvalues clustered near the k-th do not slow convergence.
OVERSAMPLING_VECTORS = 16

_NEW_DIRECTION_TOLERANCE = 1e-7


class Eigenpairs(NamedTuple):
    """Eigenvalues in descending order, their unit eigenvectors as columns, and the number of passes to converge."""

    values: np.ndarray
    vectors: np.ndarray
    passes: int


def find_leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    dim: int,
    k: int,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> Eigenpairs:
    """Return the ``k`` largest eigenpairs of a symmetric positive semi-definite matrix with ``dim`` rows.

    Converges when no residual norm exceeds ``tolerance`` times the largest eigenvalue, or raises ``ArithmeticError``
    after ``max_passes``. Each eigenvector is signed so that its largest-magnitude component is positive.
    """
    if not 1 <= k <= dim:
        raise ValueError(
            f"Vectors of {dim} positions have between 1 and {dim} axes, not {k}."
        )
    block_size = min(k + OVERSAMPLING_VECTORS, dim)
    basis = products = np.empty((dim, 0))
    directions = np.random.default_rng(0).standard_normal((dim, block_size))
    for passes in range(1, max_passes + 1):
        new_basis = _orthonormalize_against(basis, directions)
        basis, products = np.hstack([basis, new_basis]), np.hstack(
            [products, matmul(new_basis)]
        )
        values, rotation = (
            part[..., ::-1] for part in np.linalg.eigh(basis.T @ products)
        )
        vectors = basis @ rotation[:, :block_size]
        residuals = products @ rotation[:, :block_size] - vectors * values[:block_size]
        unconverged = np.linalg.norm(residuals, axis=0) > tolerance * values[0]
        log.info(
            "Pass %d: %d of %d axes have settled", passes, k - unconverged[:k].sum(), k
        )
        if not unconverged[:k].any() or basis.shape[1] == dim:
            signs = np.sign(
                vectors[np.abs(vectors[:, :k]).argmax(axis=0), np.arange(k)]
            )
            return Eigenpairs(np.maximum(values[:k], 0), vectors[:, :k] * signs, passes)

        # The basis starts with the previous pass's Ritz vectors, so identity columns select them.
        restart = np.linalg.qr(
            np.hstack(
                [rotation[:, : 2 * block_size], np.eye(len(rotation), block_size)]
            )
        ).Q
        basis, products, directions = (
            basis @ restart,
            products @ restart,
            residuals[:, unconverged],
        )
    raise ArithmeticError(
        f"The {k} leading axes have not settled to {tolerance} in {max_passes} passes."
    )


def _orthonormalize_against(basis: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Orthonormalize ``directions`` against an orthonormal basis, dropping linearly dependent directions."""
    directions = directions / np.linalg.norm(directions, axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        directions - basis @ (basis.T @ directions), full_matrices=False
    )
    # Reorthogonalize to remove basis components left by rounding error.
    new_basis = left_vectors[:, singular_values > _NEW_DIRECTION_TOLERANCE]
    return np.linalg.qr(new_basis - basis @ (basis.T @ new_basis)).Q
