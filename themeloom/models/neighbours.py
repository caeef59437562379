"""Approximate nearest neighbour search over daily time series, ranked by correlation.

The UDFs do not depend on this package, so executors need only NumPy and Arrow.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from themeloom.functions.stats import EPSILON
from themeloom.models.blocks import Blocking
from themeloom.scaling.runtime import run_concurrently, materialize

_MATCH_SCHEMA = "id STRING, neighbour STRING, correlation DOUBLE"
_PARTITIONINGS_PER_PASS = 2


def find_nearest_neighbours(
    vectors: DataFrame,
    n_neighbours: int,
    min_quality: float = 0.95,
    block_size: int | None = None,
    n_probes: int = 256,
) -> DataFrame:
    """Return up to `n_neighbours` (id, place, neighbour, correlation) rows per unit vector, with correlation > 0.

    Vectors are compared within blocks regardless of input size. One full scan finds the exact neighbours of
    `n_probes` sampled vectors. Passes with new, larger blocks then run until the sum of the correlations found for
    those probes reaches `min_quality` times the exact sum. `vectors` should be stored or checkpointed.
    """
    probes, n_vectors = run_concurrently(
        vectors.sparkSession,
        vectors.orderBy(xxhash64("id"), "id").limit(n_probes).toArrow,
        vectors.count,
    )
    match = _make_matcher(n_neighbours)

    def match_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (match(probes, pa.table(batch)) for batch in batches)

    def match_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("id")
        return pa.table(match(block, block))

    def sum_probe_correlations(matches: DataFrame) -> float:
        probe_matches = matches.filter(col("id").isin(probes["id"].to_pylist()))
        return probe_matches.selectExpr("coalesce(sum(correlation), 0D)").first()[0]

    exact_sum = sum_probe_correlations(
        _select_top_neighbours(
            vectors.mapInArrow(match_probes, _MATCH_SCHEMA), n_neighbours
        )
    )
    blocking = Blocking(n_vectors, block_size) if block_size else Blocking.of(n_vectors)
    neighbours = None
    for start in count(step=_PARTITIONINGS_PER_PASS):
        blocks = blocking.blocks(vectors, range(start, start + _PARTITIONINGS_PER_PASS))
        matches = blocks.applyInArrow(match_block, _MATCH_SCHEMA)
        neighbours = materialize(
            _select_top_neighbours(
                (
                    matches
                    if neighbours is None
                    else matches.union(neighbours.drop("place"))
                ),
                n_neighbours,
            )
        )
        if sum_probe_correlations(neighbours) >= min_quality * exact_sum - EPSILON:
            return neighbours
        blocking = blocking.widened()


def _make_matcher(n_neighbours: int) -> Callable[[pa.Table, pa.Table], pa.RecordBatch]:
    """Build a function that returns the top candidates for each query vector by dot product."""

    def to_matrix(table: pa.Table) -> np.ndarray:
        return (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )

    def match(queries: pa.Table, candidates: pa.Table) -> pa.RecordBatch:
        scores = to_matrix(queries) @ to_matrix(candidates).T
        # Keep one extra candidate because a vector may match itself.
        k = min(n_neighbours + 1, len(candidates))
        top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        ids = (
            queries["id"].to_numpy().repeat(k),
            candidates["id"].to_numpy()[top_k.ravel()],
        )
        return pa.record_batch(
            [*ids, np.take_along_axis(scores, top_k, 1).ravel()],
            ["id", "neighbour", "correlation"],
        )

    return match


def _select_top_neighbours(matches: DataFrame, n_neighbours: int) -> DataFrame:
    rank_sql = "row_number() OVER (PARTITION BY id ORDER BY correlation DESC, neighbour) AS place"
    return (
        matches.filter(f"id != neighbour AND correlation > {EPSILON}")
        .groupBy("id", "neighbour")
        .agg(expr("least(max(correlation), 1D) AS correlation"))
        .selectExpr("id", rank_sql, "neighbour", "correlation")
        .filter(f"place <= {n_neighbours}")
    )
