"""Eigendecomposition of a positive semidefinite matrix by pivoted Cholesky and one-sided Jacobi (Veselić and Hari, 1989).

The matrix is factored as ``L @ L.T``. Rotating two columns of ``L`` preserves that product, so once all columns are
orthogonal their squared norms are the eigenvalues and their directions the eigenvectors. Small eigenvalues keep
their relative accuracy even where the dimensions differ greatly in scale, which matters when dividing by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_EPSILON = np.finfo(np.float64).eps
_MAX_SWEEPS = 60

# Columns are rotated in chunks that fit in the CPU cache.
_CHUNK_BYTES = 1 << 19

# A dimension is treated as linearly dependent once its residual is within this many rounding errors per dimension.
_NOISE_FACTOR = 64


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as columns.

    Signs are normalized so that the largest-magnitude entry of each eigenvector is positive.
    """
    columns = orthogonalize(pivoted_cholesky(matrix))
    eigenvalues = np.einsum("ij,ij->j", columns, columns)
    order = np.argsort(-eigenvalues, kind="stable")
    eigenvectors = columns[:, order] / np.sqrt(eigenvalues[order])
    signs = [np.sign(vector[np.abs(vector).argmax()]) for vector in eigenvectors.T]
    return eigenvalues[order], eigenvectors * signs


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Return a Cholesky factor of shape ``(n, rank)``. It is triangular when its rows are taken in pivot order."""
    size = len(matrix)
    factor = np.zeros((size, size))
    residual = np.diag(matrix).astype(np.float64)
    tolerance = _NOISE_FACTOR * size * _EPSILON * residual
    for rank in range(size):
        if not (is_independent := residual > tolerance).any():
            return factor[:, :rank]
        pivot = np.where(is_independent, residual, 0).argmax()
        column = (matrix[:, pivot] - factor[:, :rank] @ factor[pivot, :rank]) / np.sqrt(
            residual[pivot]
        )
        factor[:, rank] = np.where(np.isneginf(residual), 0, column)
        residual -= column**2
        residual[pivot] = -np.inf
    return factor


def orthogonalize(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal to working precision."""
    columns = factor.T.copy()
    tolerance = max(len(factor), 8) * _EPSILON
    n_chunks = columns.nbytes // _CHUNK_BYTES + 1
    sweep = [
        pairs
        for disjoint in _round_robin_pairs(len(columns))
        for pairs in np.array_split(disjoint, n_chunks)
    ]
    for _ in range(_MAX_SWEEPS):
        if not sum(_rotate(columns, pairs, tolerance) for pairs in sweep):
            return columns.T
    raise ArithmeticError(f"the columns are not orthogonal after {_MAX_SWEEPS} sweeps")


def _round_robin_pairs(n: int) -> Iterator[np.ndarray]:
    """Yield every pair of ``n`` indices once, in round-robin rounds of disjoint pairs that can be rotated together."""
    indices = np.arange(n + n % 2)
    for _ in range(len(indices) - 1):
        pairs = np.column_stack([indices, indices[::-1]])[: len(indices) // 2]
        yield pairs[pairs.max(axis=1) < n]
        indices[1:] = np.roll(indices[1:], 1)


def _rotate(columns: np.ndarray, pairs: np.ndarray, tolerance: float) -> int:
    """Orthogonalize disjoint column pairs in place using the smaller angle, and return the number of pairs rotated."""
    paired = columns[pairs]
    (left_sq_norm, right_sq_norm), dot_product = np.vecdot(paired, paired).T, np.vecdot(
        paired[:, 0], paired[:, 1]
    )
    needs_rotation = np.abs(dot_product) > tolerance * np.sqrt(left_sq_norm) * np.sqrt(
        right_sq_norm
    )
    ratio = (right_sq_norm - left_sq_norm)[needs_rotation] / (
        2 * dot_product[needs_rotation]
    )
    tangent = np.copysign(1, ratio) / (np.abs(ratio) + np.hypot(1, ratio))
    cosine = 1 / np.hypot(1, tangent)
    rotations = np.column_stack(
        [cosine, -cosine * tangent, cosine * tangent, cosine]
    ).reshape(-1, 2, 2)
    columns[pairs[needs_rotation]] = rotations @ paired[needs_rotation]
    return np.count_nonzero(needs_rotation)
