"""PCA whitening: centre embeddings, project them onto their principal axes, and scale each axis to unit variance.

Spark aggregates the mean and then the covariance over all vectors. The covariance matrix, whose size depends only on
the dimension, is eigendecomposed (see `spectral`), and the resulting projection is broadcast. No vector is shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    forall,
    lit,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from themeloom.llm.arrays import from_lists, counts_to_offsets, to_lists
from themeloom.llm.spectral import compute_eigenpairs
from themeloom.llm.workers import prepare_workers

# Limits the covariance matrix and the broadcast projection to 128 MB each.
MAX_DIMENSIONS = 4096
# A variance below this fraction of the largest is indistinguishable from rounding error.
_MIN_VARIANCE = 1e-11


def is_valid_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    is_finite = forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))
    return coalesce((size(vector) > 0) & is_finite, lit(False))


def quantize(vector: Column, steps: int) -> Column:
    """Scale a vector by `steps` and round down to integers, so near-duplicates become equal."""
    return transform(vector, lambda x: floor(x.cast("double") * steps))


@dataclass(frozen=True)
class Moments:
    """The count, per-dimension sums and population covariance of a set of vectors.

    Integer sums are exact as long as the sums of absolute values stay below 2 ** 53.
    """

    count: int
    sums: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str = "embedding") -> "Moments":
        """Compute the moments of the valid vectors with the most common length; ties go to the greater length."""
        prepare_workers(df.sparkSession)
        vectors = df.select(col(column).alias("vector"))
        length_counts = (
            vectors.filter(is_valid_vector(col("vector")))
            .groupBy(size("vector").alias("width"))
            .count()
        )
        dim, count = length_counts.orderBy(desc("count"), desc("width")).first() or (
            0,
            0,
        )
        if dim > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors have at most {MAX_DIMENSIONS} dimensions, not {dim}"
            )
        if not count:
            return cls(0, np.empty(0), np.empty((0, 0)))
        sums = _sum_over_batches(vectors, dim, lambda matrix: matrix.sum(axis=0))

        def compute_scatter_matrix(matrix: np.ndarray) -> np.ndarray:
            centred = matrix - sums / count
            return centred.T @ centred

        return cls(
            count,
            sums,
            _sum_over_batches(vectors, dim, compute_scatter_matrix).reshape(dim, dim)
            / count,
        )

    @property
    def mean(self) -> np.ndarray:
        """The mean vector."""
        return self.sums / max(self.count, 1)

    def scaled_deviation(self, vector: Column) -> Column:
        """Return an integer vector's exact squared distance from the mean times count ** 2, or null on overflow."""
        sums = lit(self.sums.tolist()).try_cast("ARRAY<BIGINT>")
        diffs = zip_with(
            vector,
            sums,
            lambda x, total: try_subtract(try_multiply(x, lit(self.count)), total),
        )
        return aggregate(
            diffs,
            lit(0).cast("long"),
            lambda acc, diff: try_add(acc, try_multiply(diff, diff)),
        )


@dataclass(frozen=True)
class Whitener:
    """A fitted PCA whitening model, with the principal `axes` as columns ordered by descending `variances`."""

    moments: Moments
    variances: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, column: str = "embedding", n_components: int | None = None
    ) -> "Whitener":
        """Fit the principal components of the vectors that `Moments` includes, optionally only the top `n_components`.

        Duplicate rows count separately. Zero-variance directions cannot be scaled and are dropped, so an empty
        table or a single vector yields no components. If variances tie, the axes within that subspace are arbitrary.
        """
        moments = Moments.of(df, column)
        variances, axes = compute_eigenpairs(moments.covariance, n_components)
        noise_floor = np.square(_MIN_VARIANCE * moments.mean).sum()
        has_variance = variances > max(
            _MIN_VARIANCE * variances.max(initial=0), noise_floor
        )
        return cls(moments, variances[has_variance], axes[:, has_variance])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def whiten(
        self, df: DataFrame, column: str = "embedding", into: str = "whitened"
    ) -> DataFrame:
        """Add or overwrite the column `into` with the whitened vectors, preserving all other columns.

        The result is null for a vector that is invalid or whose length differs from the fitted dimension.
        """
        prepare_workers(df.sparkSession)
        broadcast_model = df.sparkSession.sparkContext.broadcast(
            (self.moments.mean, self.axes / np.sqrt(self.variances))
        )

        @arrow_udf("ARRAY<DOUBLE>")
        def whiten_vectors(vectors: pa.Array) -> pa.Array:
            mean, projection = broadcast_model.value
            matrix, is_valid = _stack_valid_vectors(vectors, len(mean))
            whitened = to_lists(
                ((matrix - mean) @ projection).ravel(),
                np.full(len(matrix), projection.shape[1]),
            )
            return whitened.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        # Mark the UDF nondeterministic so that a filter on the result does not evaluate it again.
        return df.withColumn(into, whiten_vectors.asNondeterministic()(column))

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

        This measures numerical error on the training data, and drift on new data.
        """
        whitened = self.whiten(df, column, into="vector").select("vector")
        dim = len(self.variances)

        def compute_gram_matrix(matrix: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([np.ones(len(matrix)), matrix])
            return augmented.T @ augmented

        # Whitened vectors are already centred, so their count, sums and products can be computed in one pass.
        totals = _sum_over_batches(whitened, dim, compute_gram_matrix)
        if not totals.any():
            return 0.0
        means = totals.reshape(dim + 1, -1) / totals[0]
        return float(
            np.abs(
                means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:]) - np.eye(dim)
            ).max(initial=0)
        )


def _stack_valid_vectors(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the finite vectors of length `dim` as matrix rows, and a mask of the input vectors included."""
    values, lengths = from_lists(vectors)
    values = values.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
    n_finite = np.diff(
        counts_to_offsets(np.isfinite(values))[counts_to_offsets(lengths)]
    )
    is_valid = (lengths == dim) & (n_finite == dim) & (dim > 0)
    return values[np.repeat(is_valid, lengths)].reshape(is_valid.sum(), dim), is_valid


def _sum_over_batches(
    vectors: DataFrame, dim: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of `batch_fn` over all batches. Spark merges the partial sums before collecting."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.ravel(
            sum(
                batch_fn(_stack_valid_vectors(batch["vector"], dim)[0])
                for batch in batches
            )
        )
        yield pa.record_batch(
            {"cell": np.arange(len(total)), "value": total.astype(np.float64)}
        )

    partial_sums = vectors.mapInArrow(
        sum_partition, "cell BIGINT, value DOUBLE"
    ).groupBy("cell")
    return (
        partial_sums.agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
