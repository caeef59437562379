"""Eigendecomposition of a symmetric matrix by spectral divide and conquer.

Follows Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer Algorithms for the
Symmetric Eigenvalue Decomposition and the SVD" (2013). The polar factor of a shifted matrix is +1 on the eigenvectors
above the shift and -1 on those below, so it gives the projector onto either side. Each side is an invariant subspace,
and is split recursively until the matrix is diagonal on it.
"""

from collections.abc import Iterator

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
_MAX_SHIFTS = 20


def compute_eigenpairs(
    matrix: np.ndarray, n_largest: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues in descending order and the unit eigenvectors as columns.

    The largest-magnitude entry of each eigenvector is positive. If `n_largest` is set, only that many eigenpairs
    are returned, and subspaces that contain none of them are not split.
    """
    size = len(matrix)
    scale = np.abs(matrix).max(initial=0) or 1.0
    n_eigenpairs = size if n_largest is None else min(n_largest, size)
    if not n_eigenpairs:
        return np.empty(0), np.empty((size, 0))
    matrix = matrix / scale
    values, vectors = _diagonalize(
        matrix, n_eigenpairs, 10 * np.sqrt(size) * _EPSILON * np.linalg.norm(matrix)
    )
    order = np.argsort(-values, kind="stable")[:n_eigenpairs]
    values, vectors = values[order], vectors[:, order]
    return values * scale, vectors * np.sign(
        vectors[np.abs(vectors).argmax(axis=0), np.arange(n_eigenpairs)]
    )


def compute_polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a nonsingular matrix.

    Uses the QR-based dynamically weighted Halley iteration (QDWH). Each step maps the singular values from
    [sigma_min, 1] as close to 1 as a rational function of its degree can.
    """
    size, sigma_min = len(matrix), _EPSILON
    factor = matrix / np.linalg.norm(matrix)
    while 1 - sigma_min > 4 * _EPSILON:
        gamma = np.cbrt(4 * (1 - sigma_min**2) / sigma_min**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(2 - gamma + 2 * (2 - sigma_min**2) / (sigma_min**2 * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q_upper, q_lower = np.vsplit(
            np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q, 2
        )
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q_upper @ q_lower.T
        sigma_min = sigma_min * (a + b * sigma_min**2) / (1 + c * sigma_min**2)
    return factor


def _diagonalize(
    matrix: np.ndarray, n_largest: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Recursively compute eigenpairs, including at least the top `n_largest`."""
    if np.linalg.norm(matrix - np.diag(matrix.diagonal())) <= tolerance:
        return matrix.diagonal(), np.eye(len(matrix))
    values, vectors = [], []
    for basis in _find_invariant_subspaces(matrix, tolerance):
        if n_largest > 0:
            restricted = basis.T @ matrix @ basis
            subspace_values, subspace_vectors = _diagonalize(
                (restricted + restricted.T) / 2, n_largest, tolerance
            )
            values.append(subspace_values)
            vectors.append(basis @ subspace_vectors)
        n_largest -= basis.shape[1]
    return np.concatenate(values), np.hstack(vectors)


def _find_invariant_subspaces(matrix: np.ndarray, tolerance: float) -> list[np.ndarray]:
    """Split the spectrum at a shift and return orthonormal bases of the invariant subspaces above and below it."""
    identity = np.eye(len(matrix))
    rng = np.random.default_rng(0)
    for shift in _generate_shifts(matrix, rng):
        shifted = matrix - shift * identity
        projector = (compute_polar_factor(shifted) + identity) / 2
        rank = round(projector.trace())
        if not 0 < rank < len(matrix):
            continue
        basis = rng.standard_normal(matrix.shape)
        # The second pass removes rounding error left by the first.
        for _ in range(2):
            basis = np.linalg.qr(projector @ basis[:, :rank], mode="complete").Q
        upper_basis, lower_basis = np.hsplit(basis, [rank])
        if np.linalg.norm(lower_basis.T @ shifted @ upper_basis) <= tolerance:
            return [upper_basis, lower_basis]
    raise ArithmeticError("no shift divides the spectrum; is the matrix symmetric?")


def _generate_shifts(matrix: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the estimated median eigenvalue, then random shifts near the mean in case a shift equals an eigenvalue."""
    yield np.median(matrix.diagonal())
    size, mean = len(matrix), matrix.diagonal().mean()
    # The spectrum extends at least this far on both sides of the mean.
    radius = np.linalg.norm(matrix - mean * np.eye(size)) / size
    yield from mean + radius * rng.uniform(-0.5, 0.5, _MAX_SHIFTS)
