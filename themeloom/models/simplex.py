"""Sparse convex combinations of series that best approximate a target. Runs on executors and needs only NumPy.

Each series is one row of `residuals` relative to the target. The weights sum to 1, so a combination's residual is the
same weighted sum of those rows, and the optimum is the minimum-norm point of their convex hull.
"""

import numpy as np

_TOLERANCE = 1e-12


def fit_sparse_weights(residuals: np.ndarray, max_nonzero: int) -> np.ndarray:
    """Fit at most `max_nonzero` nonzero weights, doing no worse than the best fit on the first `max_nonzero` series.

    Best subset selection is computationally hard. Besides the leading series, two heuristics are tried: greedy
    forward selection, and keeping the series with the largest weights in the full fit.
    """
    subsets = (
        np.arange(max_nonzero),
        np.argsort(-fit_nonnegative_weights(residuals), kind="stable")[:max_nonzero],
    )
    candidates = [
        np.bincount(subset, fit_nonnegative_weights(residuals[subset]), len(residuals))
        for subset in subsets
    ]
    return min(
        [*candidates, fit_nonnegative_weights(residuals, max_nonzero)],
        key=lambda weights: np.linalg.norm(weights @ residuals),
    )


def fit_nonnegative_weights(
    residuals: np.ndarray, max_nonzero: int | None = None
) -> np.ndarray:
    """Fit the optimal non-negative weights. If `max_nonzero` is set, stop once that many series are selected.

    The Lawson-Hanson active set method for non-negative least squares (NNLS) finds coefficients that bring the
    weighted residuals closest to 0 and their own sum closest to 1. Normalising them to sum to 1 gives the weights.
    """
    norms = np.linalg.norm(residuals, axis=1)
    if norms.min() <= _TOLERANCE:
        return np.eye(len(residuals))[norms.argmin()]
    columns = np.vstack([residuals.T / norms.min(), np.ones(len(residuals))])
    scales = np.linalg.norm(columns, axis=0)
    basis, columns = np.linalg.qr(columns / scales)
    target = basis[-1]
    coefs = np.zeros(len(residuals))
    while np.count_nonzero(coefs) < (max_nonzero or len(residuals)):
        error = target - columns @ coefs
        is_selected = coefs > 0
        is_selected[np.where(is_selected, -np.inf, error @ columns).argmax()] = True
        new_coefs = _solve_active_set(columns, target, coefs, is_selected)
        if np.linalg.norm(target - columns @ new_coefs) >= np.linalg.norm(error) * (
            1 - _TOLERANCE
        ):
            break
        coefs = new_coefs
    return coefs / scales / np.sum(coefs / scales)


def _solve_active_set(
    columns: np.ndarray, target: np.ndarray, coefs: np.ndarray, is_selected: np.ndarray
) -> np.ndarray:
    """Step towards the least squares solution on the selected columns, dropping any whose coefficient reaches 0."""
    while True:
        solution = np.zeros_like(coefs)
        solution[is_selected] = np.linalg.lstsq(
            columns[:, is_selected], target, rcond=None
        )[0]
        if not (is_blocking := solution < 0).any():
            return solution * (solution > _TOLERANCE)
        step_size = np.min(coefs[is_blocking] / (coefs - solution)[is_blocking])
        coefs = coefs + step_size * (solution - coefs)
        is_selected = coefs > _TOLERANCE
