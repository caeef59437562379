"""Exact near-duplicate detection for embeddings using dual-tree traversal of a cover tree.

Levels are nested, and the radius halves at each level below the root. The top of the tree is built and traversed with
joins (see `upper_tree`), the rest within tasks (see `cells` and `cover_tree`). Node pairs are pruned using only centres
and radii, and points are shuffled only for the unresolved pairs.

The cost is quadratic in the number of children of a node. Uniformly distributed high-dimensional vectors are nearly
all children of the root, so, as with any exact method, no pruning is possible among them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from xxhash import xxh3_128_digest

from themeloom.llm.arrays import from_lists, counts_to_offsets, concat_ranges, to_lists
from themeloom.llm.cells import Cell, build_cells, build_tree_tiles
from themeloom.llm.cover_tree import (
    ROUNDING_TOLERANCE,
    chord_distance,
    find_linked_nodes,
    iter_point_pairs,
)
from themeloom.llm.frames import stored
from themeloom.llm.links import (
    TALLY_SCHEMA,
    LinkSummary,
    assign_link_groups,
    resolve_pair_ids,
)
from themeloom.llm.upper_tree import UpperTree
from themeloom.llm.workers import prepare_workers


@dataclass(frozen=True)
class CosineJoin:
    """Links (vec_id, embedding) rows whose double-precision cosine similarity is at least `threshold`.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are never linked. Neither are
    vectors of different dimensions. Repeated rows count as ordinary duplicates. `cell_bytes` (maximum cell size) and
    `fan_out` (maximum children per node that are split above the cell level) do not affect the result.
    """

    threshold: float = 0.95
    cell_bytes: int = 4 << 20
    fan_out: int = 32

    def __post_init__(self) -> None:
        if not -1 < self.threshold < 1 - ROUNDING_TOLERANCE**2 or self.fan_out < 2:
            raise ValueError(
                "the threshold lies strictly between -1 and 1, and a node has at least two children"
            )

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return one row (vec_id, n_links, component_id, kept) per vector.

        `component_id` is the minimum vec_id in the row's connected component, and rows with that id are marked
        `kept`. A row with a null id is never kept. Other columns are ignored, and empty input returns no rows.
        """
        members, items, tiles, upper_tree_summaries = self._tiles(vectors, settle=True)
        threshold = self.threshold

        def summarize_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for left, right in _iter_cell_pairs(batches):
                yield _summarize_links(left, right, threshold).rows()

        summaries = reduce(
            DataFrame.union,
            upper_tree_summaries,
            tiles.mapInArrow(summarize_tiles, TALLY_SCHEMA),
        )
        return assign_link_groups(members, items, summaries).selectExpr(
            "member AS vec_id",
            "n_links",
            "first AS component_id",
            "coalesce(member = first, false) AS kept",
        )

    def pairs(self, vectors: DataFrame) -> DataFrame:
        """Return (id_a, id_b, cosine) for linked pairs of distinct unit vectors, using each one's minimum vec_id."""
        _, items, tiles, _ = self._tiles(vectors, settle=False)
        threshold = self.threshold

        def find_similar_pairs(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for left, right in _iter_cell_pairs(batches):
                for nodes in find_linked_nodes(left.tree, right.tree, threshold):
                    for a, b in iter_point_pairs(left.tree, right.tree, nodes):
                        a, b = (a[a < b], b[a < b]) if left is right else (a, b)
                        cosines = np.vecdot(left.tree.points[a], right.tree.points[b])
                        yield pa.record_batch(
                            [left.items.take(a), right.items.take(b), cosines],
                            ["a", "b", "cosine"],
                        )

        return resolve_pair_ids(
            tiles.mapInArrow(find_similar_pairs, "a BINARY, b BINARY, cosine DOUBLE"),
            items,
        )

    def _tiles(
        self, vectors: DataFrame, settle: bool
    ) -> tuple[DataFrame, DataFrame, DataFrame, list[DataFrame]]:
        """Return the row-to-item mapping, distinct items, tree pairs to traverse and upper-tree link summaries."""
        prepare_workers(vectors.sparkSession)
        raw = vectors.selectExpr(
            "vec_id AS member", "CAST(embedding AS ARRAY<DOUBLE>) AS vector"
        )
        members = stored(
            raw.mapInArrow(
                _normalize_vectors,
                raw.withColumn("item", lit(None).cast("binary")).schema,
            )
        )
        agg_exprs = (
            "count(*) AS copies",
            "min(member) AS first",
            "first(vector) AS vector",
        )
        items = stored(
            members.filter("item IS NOT NULL")
            .groupBy("item")
            .agg(*map(expr, agg_exprs))
        )
        tree = UpperTree(
            float(chord_distance(self.threshold)), self.cell_bytes, self.fan_out
        )
        traversal = tree.descend(items.drop("first"), settle)
        tiles = build_tree_tiles(
            build_cells(traversal, self.cell_bytes), traversal.pairs, tree.reach
        )
        return members.drop("vector"), items, tiles, traversal.tallies


def _iter_cell_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Cell, Cell]]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            cell = Cell.read(left)
            yield cell, Cell.read(right) if right.is_valid else cell


def _summarize_links(left: Cell, right: Cell, threshold: float) -> LinkSummary:
    """Count links and merge components at the node level.

    When a cell is compared with itself, each link is visited in both directions and each point matches itself.
    """
    right_offset = 0 if left is right else len(left.items)
    summary = LinkSummary(pa.concat_arrays([left.items[:right_offset], right.items]))
    for a, b in find_linked_nodes(left.tree, right.tree, threshold):
        summary.join(left.tree.starts[a], right.tree.starts[b] + right_offset)
        sides = [
            (left, 0, a, right.n_rows(b)),
            (right, right_offset, b, left.n_rows(a)),
        ]
        for cell, offset, nodes, n_matches in sides[: 2 if right_offset else 1]:
            nodes, inverse = np.unique(nodes, return_inverse=True)
            starts = cell.tree.starts[nodes] + offset
            sizes = cell.tree.sizes[nodes]
            points = concat_ranges(starts, sizes)
            np.add.at(
                summary.n_links,
                points,
                np.repeat(np.bincount(inverse, n_matches).astype(np.int64), sizes),
            )
            summary.join(points, np.repeat(starts, sizes))
    if left is right:
        summary.n_links -= left.copies
    return summary


def _normalize_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """L2-normalize each valid vector and use its digest as the item key. Invalid vectors get a null key."""
    for batch in batches:
        values, counts = from_lists(batch["vector"])
        # Adding zero turns -0.0 into 0.0. Null components are converted to NaN.
        values = values.to_numpy(zero_copy_only=False) + 0.0
        digests = []
        for vector in np.split(values, counts_to_offsets(counts)[1:-1]):
            max_abs = np.abs(vector).max(initial=0)
            is_valid = 0 < max_abs < np.inf
            if is_valid:
                vector /= max_abs
                vector /= np.sqrt(np.square(vector).sum())
            digests.append(xxh3_128_digest(vector) if is_valid else None)
        columns = [
            batch["member"],
            to_lists(values, counts),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, ["member", "vector", "item"])
