"""Connected components of highly correlated series, found without an all-pairs comparison.

Random-projection locality-sensitive hashing (LSH) assigns series to a few large cells over several rounds. Each task
repeatedly hashes its cell into small blocks in the same way and computes exact correlations within each block. Until
cells reach their maximum size, adding series increases the rounds within tasks but not the replication in the shuffle.

There are no false positives, but edges may be missed. Recall is estimated by comparing a sample of probe series with
all series, and hashing continues until enough of the probes' edges fall within the groups found.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    array_compact,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from themeloom.functions.evaluation import compute_once
from themeloom.graphs.components import connected_components
from themeloom.models import pearson
from themeloom.models.blocks import Blocking
from themeloom.scaling.runtime import scratch_table, pickle_module_by_value, spread

pickle_module_by_value(pearson)

_N_CELLS = 8
# More cells are used if the mean size would exceed this. A cell with twice the mean size is split.
_MAX_CELL_SIZE = 200_000
# Probability that two series in the same cell share a block when their correlation is at the threshold.
_RECALL_IN_CELL = 0.9


@dataclass(frozen=True)
class CorrelationSearch:
    """Connects series whose correlation over at least `min_days` overlapping days is at least `threshold`.

    The search stops once it reaches the target `recall` on the edges of `n_probes` sampled series. It falls back to a
    tiled all-pairs comparison if `recall` is 1, or once hashing has cost as much as that comparison would.
    """

    threshold: float = 0.7
    min_days: int = 40
    recall: float = 0.99
    block_size: int = 512
    n_probes: int = 512

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall <= 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")

    def groups(self, series_df: DataFrame) -> DataFrame:
        """Return (id, group) for each (id, daily values) row with an edge; `group` is the component's minimum id."""
        series_df = scratch_table(self._linkable(series_df.toDF("id", "series")))
        n_series = series_df.count()
        n_buckets = n_series // self.block_size + 1
        n_rounds = self.n_deals(n_series)
        groups = None
        for start in range(0, n_buckets if self.recall < 1 else 0, n_rounds):
            cells = self._cells(n_series).blocks(
                series_df, range(start, start + n_rounds), keep_vector=False
            )
            edges = self._links(cells, in_blocks=True)
            groups = connected_components(
                edges if groups is None else edges.union(groups)
            ).toDF("id", "group")
            if self.measured_recall(series_df, groups) >= self.recall:
                return groups
        all_tiles = tiles(
            series_df.drop("vector").withColumn("group", lit("")), lit(n_buckets)
        )
        return connected_components(self._links(all_tiles)).toDF("id", "group")

    def n_divisions(self, n_series: int) -> int:
        """Return the number of independent block-level LSH rounds needed to reach `recall` at the threshold."""
        collision_prob = pearson.collision_probability(
            self.threshold, Blocking(n_series, self.block_size).n_bits
        )
        return pearson.count_required_trials(collision_prob, self.recall)

    def n_deals(self, n_series: int) -> int:
        """Return the number of cell-level LSH rounds needed to reach `recall` at the threshold, assuming no nulls."""
        cells = self._cells(n_series)
        if cells.size == self.block_size:
            return self.n_divisions(n_series)
        return pearson.count_required_trials(
            _RECALL_IN_CELL
            * pearson.collision_probability(self.threshold, cells.n_bits),
            self.recall,
        )

    def measured_recall(self, series_df: DataFrame, groups: DataFrame) -> float:
        """Return the fraction of probe edges with both endpoints in the same group, or 1 if there are no edges."""
        labelled = series_df.join(groups, "id", "left").selectExpr(
            "id", "series", "xxhash64(coalesce(group, id)) AS group"
        )
        probes = labelled.orderBy(xxhash64("id"), "id").limit(self.n_probes).toArrow()
        if not len(probes):
            return 1.0
        probe_series = pearson.to_matrix(probes["series"])
        threshold = self.threshold
        min_days = self.min_days
        probe_ids = probes["id"].to_numpy()
        probe_groups = probes["group"].to_numpy()

        def check_probe_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_ids = batch["id"].to_numpy(zero_copy_only=False)
                batch_groups = batch["group"].to_numpy()
                for rows, corr in pearson.iter_correlations(
                    pearson.to_matrix(batch["series"]), probe_series, min_days
                ):
                    row_idx, probe_idx = np.nonzero(corr >= threshold)
                    is_found = batch_groups[rows[row_idx]] == probe_groups[probe_idx]
                    yield pa.record_batch(
                        {
                            "is_found": is_found[
                                batch_ids[rows[row_idx]] != probe_ids[probe_idx]
                            ]
                        }
                    )

        probe_edges = labelled.mapInArrow(check_probe_edges, "is_found BOOLEAN")
        return probe_edges.selectExpr("coalesce(avg(int(is_found)), 1D)").first()[0]

    def _linkable(self, df: DataFrame) -> DataFrame:
        """Keep non-constant series with at least `min_days` values, and add a centred `vector` for hashing."""
        df = compute_once(df, known=array_compact("series"))
        df = df.filter(
            f"size(known) >= {self.min_days} AND array_min(known) < array_max(known)"
        )
        df = compute_once(
            df, mean=expr("aggregate(known, 0D, (total, x) -> total + x) / size(known)")
        )
        return df.selectExpr(
            "id", "series", "transform(series, x -> coalesce(x - mean, 0D)) AS vector"
        )

    def _cells(self, n_series: int) -> Blocking:
        return Blocking(
            n_series,
            max(min(math.ceil(n_series / _N_CELLS), _MAX_CELL_SIZE), self.block_size),
        )

    def _links(self, cells: GroupedData, in_blocks: bool = False) -> DataFrame:
        """Return a spanning forest of the components found in each cell, with at most one edge per series and cell."""
        threshold = self.threshold
        min_days = self.min_days
        block_size = self.block_size

        def find_cell_edges(cell: pa.Table) -> pa.Table:
            cell = cell.sort_by("id")
            series = pearson.to_matrix(cell["series"])
            if in_blocks:
                seed = abs(cell["block"][0].as_py())
                roots = pearson.approximate_connected_components(
                    series, threshold, min_days, block_size, _RECALL_IN_CELL, seed
                )
            else:
                roots = pearson.find_connected_components(series, threshold, min_days)
            non_roots = np.flatnonzero(roots != np.arange(len(cell)))
            return pa.table(
                {
                    "id": cell["id"].take(non_roots),
                    "leader": cell["id"].take(roots[non_roots]),
                }
            )

        return cells.applyInArrow(find_cell_edges, "id STRING, leader STRING")


def tiles(df: DataFrame, n_buckets: Column) -> GroupedData:
    """Hash each `group` into buckets and build one tile per unordered (`part`, `other`) pair, including self-pairs."""
    tiled = df.withColumn("part", pmod(xxhash64("id"), n_buckets))
    tiled = tiled.withColumn("other", explode(sequence(lit(0), n_buckets - 1)))
    tiled = tiled.withColumns(
        {"low": least("part", "other"), "high": greatest("part", "other")}
    )
    return spread(tiled, "group", "low", "high").groupBy("group", "low", "high")
