"""Pearson correlations of series with missing values. Runs on executors and needs only NumPy and Arrow."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_ROWS_PER_BATCH = 256
# A variance below this fraction of the mean square is rounding error, so the series counts as constant on those days.
_MIN_VARIATION = 1e-12
# Per-day margin that covers float32 rounding error in the correlation bound.
_ROUNDING_TOLERANCE = 1e-5


def to_matrix(series: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to the rows of a matrix, replacing nulls with NaN."""
    list_array = (
        series.combine_chunks() if isinstance(series, pa.ChunkedArray) else series
    )
    return (
        list_array.flatten().to_numpy(zero_copy_only=False).reshape(len(list_array), -1)
    )


def iter_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of `left` row indices and their correlations with every row of `right`.

    Uses pairwise-complete observations. A correlation is NaN if the series overlap on fewer than `min_days` days, or
    if either is constant over the overlap.
    """
    (left, left_mask), (right, right_mask) = _centre_series(left), _centre_series(right)
    for start in range(0, len(left), _ROWS_PER_BATCH):
        rows = np.arange(start, min(start + _ROWS_PER_BATCH, len(left)))
        batch, batch_mask = left[rows], left_mask[rows]
        n_days = batch_mask @ right_mask.T
        left_sums = batch @ right_mask.T
        right_sums = batch_mask @ right.T
        left_squares = n_days * (np.square(batch) @ right_mask.T)
        right_squares = n_days * (batch_mask @ np.square(right).T)
        left_var = left_squares - np.square(left_sums)
        right_var = right_squares - np.square(right_sums)
        both_vary = (left_var > _MIN_VARIATION * left_squares) & (
            right_var > _MIN_VARIATION * right_squares
        )
        var_product = np.where(
            both_vary & (n_days >= min_days), left_var * right_var, np.nan
        )
        yield rows, (n_days * (batch @ right.T) - left_sums * right_sums) / np.sqrt(
            var_product
        )


def collision_probability(correlation: float, n_bits: int) -> float:
    """Return the probability that two series without missing values share an `n_bits` random-hyperplane signature."""
    return (1 - math.acos(correlation) / math.pi) ** n_bits


def count_required_trials(trial_prob: float, target_prob: float) -> int:
    """Return the number of independent trials needed for at least one success with probability `target_prob`."""
    return (
        math.ceil(math.log1p(-target_prob) / math.log1p(-trial_prob))
        if max(trial_prob, target_prob) < 1
        else 1
    )


def find_connected_components(
    series: np.ndarray, threshold: float, min_days: int
) -> np.ndarray:
    """Label each row with its component's minimum row index, treating correlations of at least `threshold` as edges."""
    return _leaders(
        series, _to_unit_vectors(series), [np.arange(len(series))], threshold, min_days
    )


def approximate_connected_components(
    series: np.ndarray,
    threshold: float,
    min_days: int,
    block_size: int,
    recall: float,
    seed: int,
) -> np.ndarray:
    """Approximate `find_connected_components` by comparing rows only within locality-sensitive hash blocks.

    A pair whose correlation is at the threshold shares a block with probability `recall`.
    """
    if len(series) <= 2 * block_size:
        return find_connected_components(series, threshold, min_days)
    unit_vectors = _to_unit_vectors(series)
    rng = np.random.default_rng(seed)
    n_bits = ((len(series) - 1) // block_size).bit_length()

    def iter_blocks() -> Iterator[np.ndarray]:
        for _ in range(
            count_required_trials(collision_probability(threshold, n_bits), recall)
        ):
            normals = rng.standard_normal(
                (unit_vectors.shape[1], n_bits), dtype=np.float32
            )
            signatures = (unit_vectors @ normals > 0) @ (1 << np.arange(n_bits))
            order = rng.permutation(len(unit_vectors))
            order = order[np.argsort(signatures[order], kind="stable")]
            for bucket in np.split(
                order, np.flatnonzero(np.diff(signatures[order])) + 1
            ):
                yield from np.array_split(bucket, len(bucket) // (2 * block_size) + 1)

    return _leaders(series, unit_vectors, iter_blocks(), threshold, min_days)


def sum_pair_correlations(
    series: np.ndarray, left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[float, int]:
    """Return the sum and count of non-NaN correlations for row indices i in `left` and j in `right` with i < j."""
    total, count = 0.0, 0
    for rows, corr in iter_correlations(series[left], series[right], min_days):
        valid_corr = corr[(left[rows, None] < right) & ~np.isnan(corr)]
        total = total + valid_corr.sum()
        count = count + len(valid_corr)
    return total, count


def _leaders(
    series: np.ndarray,
    unit_vectors: np.ndarray,
    blocks: Iterable[np.ndarray],
    threshold: float,
    min_days: int,
) -> np.ndarray:
    """Return each row's component root (minimum row index), using only edges within the given blocks of row indices."""
    roots = np.arange(len(series))
    is_missing = np.isnan(series)
    is_missing &= ~is_missing.all(axis=0)
    n_missing = is_missing.sum(axis=1)
    for block in blocks:
        # The bound cannot prune series with many missing values. Sorting these few first keeps them on one side of
        # the comparison.
        block = block[np.argsort(-n_missing[block], kind="stable")]
        for left, right in _iter_candidate_pairs(
            unit_vectors[block], is_missing[block], roots[block], threshold, min_days
        ):
            left, right = block[left], block[right]
            for rows, corr in iter_correlations(series[left], series[right], min_days):
                a, b = np.nonzero(corr >= threshold)
                roots = _merge_components(roots, left[rows[a]], right[b])
    return roots


def _iter_candidate_pairs(
    unit_vectors: np.ndarray,
    is_missing: np.ndarray,
    roots: np.ndarray,
    threshold: float,
    min_days: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of row index arrays that together cover all edges between different components.

    If one unit vector's k missing days account for a fraction g of another's sum of squares, at least
    1 - g (1 + k / min_days) of the latter's variance remains on the overlap, and the shift in its mean adds at most
    g k / (2 min_days) to the covariance. After correcting for both, the dot product of any two series joined by an
    edge is at least the threshold.
    """
    missing_ratio = is_missing.sum(axis=1, keepdims=True) / max(min_days, 1)
    slack = is_missing * (threshold * (1 + missing_ratio) + missing_ratio / 2).astype(
        np.float32
    )
    squares = np.square(unit_vectors)
    left = np.hstack([unit_vectors, squares, slack])
    right = np.hstack([unit_vectors, slack, squares])
    for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
        bounds = left[start : start + _ROWS_PER_BATCH] @ right[start:].T
        a, b = np.divmod(
            np.flatnonzero(
                bounds >= threshold - _ROUNDING_TOLERANCE * unit_vectors.shape[1]
            ),
            bounds.shape[1],
        )
        is_candidate = (a < b) & (roots[start + a] != roots[start + b])
        if is_candidate.any():
            yield start + np.flatnonzero(
                np.bincount(a[is_candidate])
            ), start + np.flatnonzero(np.bincount(b[is_candidate]))


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the components of each edge (a[i], b[i]) with vectorised union-find and return the updated roots."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _to_unit_vectors(series: np.ndarray) -> np.ndarray:
    """Centre and L2-normalise each series, returning float32 vectors."""
    unit_vectors = np.empty(series.shape, np.float32)
    for start in range(0, len(series), _ROWS_PER_BATCH):
        centred, _ = _centre_series(series[start : start + _ROWS_PER_BATCH])
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        unit_vectors[start : start + _ROWS_PER_BATCH] = centred / np.where(
            norms > 0, norms, 1
        )
    return unit_vectors


def _centre_series(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred series with missing values set to 0, and a mask that is 1 for observed values."""
    has_value = (~np.isnan(series)).astype(float)
    means = np.nansum(series, axis=1) / has_value.sum(axis=1).clip(1)
    return np.nan_to_num(series - means[:, None]), has_value
