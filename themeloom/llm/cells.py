"""Build the lower levels of a distributed cover tree and the tiles for the last stage of dual-tree traversal.

In high dimensions a node can have more children than fit in one task. Its members are therefore sorted along a
space-filling curve and split into *cells*, each of which builds some of those children and their subtrees.

Two cells are first compared using only their *top trees* (`Cell.crown`): the centres and radii down to the highest
nodes whose radius is at most the link distance. Points are shuffled only for the subtrees rooted at those nodes
(`Cell.buds`) that this comparison cannot prune.
"""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from themeloom.llm.arrays import from_lists, counts_to_offsets, to_lists, to_matrix
from themeloom.llm.cover_tree import CoverTree, find_nearby_leaves
from themeloom.llm.frames import stored
from themeloom.llm.upper_tree import TraversalState, expand_child_pairs
from themeloom.scaling.runtime import get_shuffle_partitions, spread

_NODE_FIELDS = [field.name for field in fields(CoverTree)][1:]
_TREE_SCHEMA = (
    "STRUCT<items ARRAY<BINARY>, copies ARRAY<BIGINT>, points ARRAY<{}>, starts ARRAY<BIGINT>, "
    "sizes ARRAY<BIGINT>, radii ARRAY<DOUBLE>, first_children ARRAY<BIGINT>, n_children ARRAY<BIGINT>>"
)
_EXACT_TREE = _TREE_SCHEMA.format("DOUBLE")
_CROWN = _TREE_SCHEMA.format("FLOAT")
_CELLS_PER_TASK = 16
_CURVE_AXES, _CURVE_BITS = 16, 20


@dataclass(frozen=True)
class Cell:
    """A cover tree with the item and input row count for each of its points."""

    items: pa.Array
    copies: np.ndarray
    tree: CoverTree

    @classmethod
    def read(cls, row: pa.StructScalar) -> "Cell":
        """Deserialize a cell from an Arrow struct produced by `Cell.row`."""
        points = row["points"].values.to_numpy().reshape(len(row["items"]), -1)
        tree = CoverTree(
            points, *(row[name].values.to_numpy() for name in _NODE_FIELDS)
        )
        return cls(row["items"].values, row["copies"].values.to_numpy(), tree)

    @classmethod
    def of_buds(cls, buds: pa.StructArray) -> "Cell":
        """Build a cell by merging subtrees serialized by `Cell.buds` under a new root."""
        items, n_points = from_lists(buds.field("items"))
        copies, points, *nodes = (
            buds.field(name).flatten().to_numpy()
            for name in ("copies", "points", *_NODE_FIELDS)
        )
        subtrees = CoverTree(points.reshape(len(items), -1), *nodes)
        return cls(
            items,
            copies,
            subtrees.grafted(n_points, from_lists(buds.field("starts"))[1]),
        )

    def row(self) -> pa.StructArray:
        """Serialize the cell as a single-element struct array."""
        return self._rows(
            np.array([len(self.items)]), np.array([len(self.tree.starts)])
        )

    def buds(self, radius: float) -> pa.StructArray:
        """Split the tree at `radius` and serialize one struct per subtree, in the order of the top tree's points."""
        subtrees, n_points, n_nodes = self.tree.subtrees(radius)
        return Cell(self.items, self.copies, subtrees)._rows(n_points, n_nodes)

    def crown(self, radius: float) -> "Cell":
        """Return the top tree as a cell in which each subtree's centre represents all of that subtree's rows."""
        top_tree, subtree_roots = self.tree.crown(radius)
        return Cell(
            self.items.take(self.tree.starts[subtree_roots]),
            self.n_rows(subtree_roots),
            top_tree,
        )

    def n_rows(self, nodes: np.ndarray) -> np.ndarray:
        """Return the number of input rows each node represents."""
        row_offsets = counts_to_offsets(self.copies)
        starts = self.tree.starts[nodes]
        return row_offsets[starts + self.tree.sizes[nodes]] - row_offsets[starts]

    def _rows(self, n_points: np.ndarray, n_nodes: np.ndarray) -> pa.StructArray:
        columns = [to_lists(self.items, n_points), to_lists(self.copies, n_points)]
        columns.append(
            to_lists(self.tree.points.ravel(), n_points * self.tree.points.shape[1])
        )
        columns += [
            to_lists(getattr(self.tree, name), n_nodes) for name in _NODE_FIELDS
        ]
        return pa.StructArray.from_arrays(
            columns, ["items", "copies", "points", *_NODE_FIELDS]
        )


def build_cells(state: TraversalState, cell_bytes: int) -> DataFrame:
    """Split each upper-tree leaf's members into cells of at most `cell_bytes`, as (parent, node, ball, tree) rows."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _cut(batches, cell_bytes):
            tree, order = CoverTree.build(
                to_matrix(rows["vector"]), rows["half"][0].as_py()
            )
            cell = Cell(
                rows["item"].take(order).combine_chunks(),
                rows["copies"].to_numpy()[order],
                tree,
            )
            ball = pa.array([{"centre": tree.points[0], "radius": tree.radii[0]}])
            yield pa.record_batch(
                [rows["node"][:1].combine_chunks(), ball, cell.row()],
                ["parent", "ball", "tree"],
            )

    n_cells = (
        state.nodes.filter("parent IS NULL").agg(F.sum("n_bytes")).first()[0] or 0
    ) // cell_bytes + 1
    n_tasks = max(
        min(2 * n_cells - 1, get_shuffle_partitions(state.nodes.sparkSession)),
        n_cells // _CELLS_PER_TASK,
    )
    members = state.placed.join(state.nodes.select("node", "head", "half"), "node")
    members = members.withColumn("place", arrow_udf(_z_order_keys, "BINARY")("vector"))
    # Sort each node's centre first so that it becomes the centre of the node's first child.
    sort_keys = "node", expr("item != head"), "place", "item"
    members = (
        members.repartitionByRange(n_tasks, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("head", "place")
    )
    schema = f"parent BIGINT, ball STRUCT<centre ARRAY<DOUBLE>, radius DOUBLE>, tree {_EXACT_TREE}"
    return stored(
        members.mapInArrow(build_trees, schema).withColumn(
            "node", expr("xxhash64(tree.items[0])")
        )
    )


def build_tree_tiles(
    cells: DataFrame, parent_pairs: DataFrame, max_distance: float
) -> DataFrame:
    """Return (left, right) tree tiles that cover each link in `parent_pairs` once. `right` is null for self-pairs."""
    pairs = stored(
        expand_child_pairs(parent_pairs, cells, max_distance).select("a", "b")
    )
    self_tiles = cells.join(
        pairs.filter("a = b").selectExpr("a AS node"), "node", "semi"
    )
    self_tiles = self_tiles.selectExpr(
        "tree AS left", f"CAST(NULL AS {_EXACT_TREE}) AS right"
    )
    if (cross_pairs := pairs.filter("a != b")).isEmpty():
        return self_tiles

    def explode_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, cell in _iter_cells(batches):
            trees = cell.buds(max_distance)
            yield pa.record_batch(
                [np.full(len(trees), node), np.arange(len(trees)), trees],
                ["node", "bud", "tree"],
            )

    subtrees = cells.select("node", "tree").mapInArrow(
        explode_subtrees, f"node BIGINT, bud BIGINT, tree {_EXACT_TREE}"
    )
    candidates = spread(
        subtrees.join(
            _find_candidate_subtrees(cells, cross_pairs, max_distance), ["node", "bud"]
        ),
        "a",
        "b",
    )
    return self_tiles.union(
        candidates.groupBy("a", "b").applyInArrow(
            _assemble_tiles, f"left {_EXACT_TREE}, right {_EXACT_TREE}"
        )
    )


def extract_top_trees(cells: DataFrame, max_distance: float) -> DataFrame:
    """Return (node, tree) rows with the top tree of each cell."""

    def truncate_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, cell in _iter_cells(batches):
            yield pa.record_batch(
                [[node], cell.crown(max_distance).row()], ["node", "tree"]
            )

    return stored(
        cells.select("node", "tree").mapInArrow(
            truncate_trees, f"node BIGINT, tree {_CROWN}"
        )
    )


def _find_candidate_subtrees(
    cells: DataFrame, pairs: DataFrame, max_distance: float
) -> DataFrame:
    """Return (a, b, node, bud) rows for subtrees that may be within `max_distance` of one in the pair's other cell."""

    def traverse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b, left, right in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            leaves_by_side = find_nearby_leaves(
                Cell.read(left).tree, Cell.read(right).tree, max_distance
            )
            nodes = np.repeat(
                [a.as_py(), b.as_py()], [len(leaves) for leaves in leaves_by_side]
            )
            columns = [
                pa.repeat(a, len(nodes)),
                pa.repeat(b, len(nodes)),
                nodes,
                np.concatenate(leaves_by_side),
            ]
            yield pa.record_batch(columns, ["a", "b", "node", "bud"])

    top_trees = extract_top_trees(cells, max_distance)
    # A tile's cost scales with its size in bytes, so adaptive execution balances the tasks without another shuffle.
    tiles = pairs.join(top_trees.toDF("a", "left"), "a").join(
        top_trees.toDF("b", "right"), "b"
    )
    schema = "a BIGINT, b BIGINT, node BIGINT, bud BIGINT"
    return stored(tiles.select("a", "b", "left", "right").mapInArrow(traverse, schema))


def _assemble_tiles(buds: pa.Table) -> pa.Table:
    trees = buds["tree"].combine_chunks()
    nodes = buds["node"].to_numpy()
    sides = [
        Cell.of_buds(trees.filter(nodes == buds[side][0].as_py())).row()
        for side in "ab"
    ]
    return pa.table(sides, ["left", "right"])


def _iter_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Cell]]:
    return (
        (node.as_py(), Cell.read(tree))
        for batch in batches
        for node, tree in zip(batch["node"], batch["tree"])
    )


def _cut(batches: Iterator[pa.RecordBatch], cell_bytes: int) -> Iterator[pa.Table]:
    """Split rows sorted by node into cells, starting a new cell at each node boundary or at the size limit."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        nodes = rows["node"].to_numpy()
        while len(rows):
            n_rows = min(
                np.searchsorted(nodes, nodes[0], "right"),
                max(cell_bytes // (8 * len(rows["vector"][0])), 1),
            )
            if n_rows == len(rows):
                break
            yield rows[:n_rows]
            rows, nodes = rows[n_rows:], nodes[n_rows:]
        buffered = rows.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _z_order_keys(vectors: pa.Array) -> pa.Array:
    """Compute Z-order keys from fixed random projections of unit vectors. Nearby vectors tend to sort together."""
    dims = vectors.value_lengths().to_numpy()
    quantized = np.empty((len(vectors), _CURVE_AXES), np.uint32)
    for dim in np.unique(dims):
        axes = np.random.default_rng(0).normal(size=(dim, _CURVE_AXES))
        axes /= np.linalg.norm(axes, axis=0)
        # Unlike matmul, einsum rounds a row identically in any batch, so a retried task gives the same sort order.
        projections = np.einsum(
            "ij,jk->ik", to_matrix(vectors.filter(dims == dim)), axes
        )
        quantized[dims == dim] = np.clip(
            (projections + 1) * 2 ** (_CURVE_BITS - 1), 0, 2**_CURVE_BITS - 1
        )
    bit_planes = [
        np.packbits(quantized >> bit & 1, axis=1)
        for bit in reversed(range(_CURVE_BITS))
    ]
    return pa.array(map(bytes, np.hstack(bit_planes)), pa.binary())
