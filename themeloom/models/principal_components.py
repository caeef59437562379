"""Principal component analysis (PCA) of stock returns.

The stock-by-day matrix is never collected. Each task computes a partial day-by-day Gram matrix and Spark sums
them. Only that sum, whose size depends on the calendar alone, is decomposed on the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from themeloom.operators.returns import Market

_MIN_EXPLAINED_SHARE = 1e-12
_LOADINGS_SCHEMA = pa.schema(
    {
        "component": pa.int32(),
        "trade_date": pa.date32(),
        "loading": pa.float64(),
        "explained_share": pa.float64(),
    }
)


def compute_principal_components(market: Market, n_components: int) -> DataFrame:
    """Return each component's loading per trading day and its explained variance ratio.

    Returns are centred per stock, and missing returns are imputed with the stock's mean. Signs are chosen so that
    each component's largest-magnitude loading is positive.
    """
    gram_matrix = _compute_gram_matrix(market.vectors(), len(market.calendar))
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix, UPLO="L")
    total_variance, rows = np.trace(gram_matrix), []
    for component in range(1, min(n_components, len(eigenvalues)) + 1):
        variance, loadings = eigenvalues[-component], eigenvectors[:, -component]
        if total_variance > 0 and variance / total_variance >= _MIN_EXPLAINED_SHARE:
            loadings = loadings * np.sign(loadings[np.abs(loadings).argmax()])
            rows += [
                dict(
                    zip(
                        _LOADINGS_SCHEMA.names,
                        (component, day, loading, variance / total_variance),
                        strict=True,
                    )
                )
                for day, loading in zip(market.calendar.days, loadings, strict=True)
            ]
    return market.quotes.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _LOADINGS_SCHEMA)
    )


def _compute_gram_matrix(vectors: DataFrame, n_days: int) -> np.ndarray:
    """Sum the outer products of each stock's centred returns and return the lower triangle."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial = np.zeros((n_days, n_days))
        for batch in batches:
            returns = (
                batch["returns"]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, n_days)
            )
            centred = np.nan_to_num(
                returns - np.nanmean(returns, axis=1, keepdims=True)
            )
            partial += centred.T @ centred
        rows, columns = np.tril_indices(n_days)
        yield pa.record_batch(
            [rows * n_days + columns, partial[rows, columns]], names=["cell", "product"]
        )

    partials = vectors.select("returns").mapInArrow(
        compute_partial_gram, "cell BIGINT, product DOUBLE"
    )
    entries = partials.groupBy("cell").agg(F.sum("product").alias("product")).toArrow()
    gram_matrix = np.zeros((n_days, n_days))
    gram_matrix.flat[entries["cell"].to_numpy()] = entries["product"].to_numpy()
    return gram_matrix
