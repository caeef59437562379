"""Cover trees over unit vectors, and a dual-tree traversal that finds all nearby pairs between two trees.

A node covers its points within a power-of-two radius of its centre. Its children cover them within half that
radius and are separated by more than that half. The first child shares its parent's centre (Beygelzimer, Kakade
and Langford, 2006).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from themeloom.llm.arrays import counts_to_offsets, counts_to_segment_ids, concat_ranges

# Distances computed from dot products lose half their significant digits near zero. All bounds allow for this error.
ROUNDING_TOLERANCE = 1e-6
# With at least this many child pairs, a matrix product is cheaper than gathering the pairs.
_MATRIX_PAIRS = 1 << 10
_BATCH_ELEMENTS = 1 << 20

NodePairs = tuple[np.ndarray, np.ndarray]


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree rooted at node 0.

    A node's points are `sizes` consecutive rows beginning at `starts`, with its centre first. `radii` holds the
    exact covering radii. A leaf is stored as its own only child.
    """

    points: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    radii: np.ndarray
    first_children: np.ndarray
    n_children: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, max_child_radius: float = math.inf
    ) -> tuple["CoverTree", np.ndarray]:
        """Return the tree and the permutation applied to `points`. No child's radius exceeds `max_child_radius`."""
        order = np.arange(len(points))
        extents, node_attrs = [(0, len(points))], []
        for node, (start, size) in enumerate(extents):
            if size == 1:
                node_attrs.append((0.0, node, 1))
                continue
            members = points[order[start : start + size]]
            radius = float(chord_distance((members @ members[0]).min()))
            if radius > ROUNDING_TOLERANCE:
                labels = build_greedy_net(
                    members,
                    separation=min(
                        max_child_radius, 2.0 ** (math.ceil(math.log2(radius)) - 1)
                    ),
                )
            else:
                labels = np.arange(size)
            order[start : start + size] = order[
                start + np.argsort(labels, kind="stable")
            ]
            counts = np.bincount(labels)
            node_attrs.append((radius, len(extents), len(counts)))
            extents += zip(
                (start + counts_to_offsets(counts)).tolist(), counts.tolist()
            )
        return (
            cls(points[order], *map(np.array, (*zip(*extents), *zip(*node_attrs)))),
            order,
        )

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        """Return the centre of each node."""
        return self.points[self.starts[nodes]]

    def children(self, node: int) -> np.ndarray:
        """Return the indices of a node's children."""
        return self.first_children[node] + np.arange(self.n_children[node])

    def crown(self, radius: float) -> tuple["CoverTree", np.ndarray]:
        """Return the single-precision top tree and the indices of its leaves in the original tree.

        The top tree ends at the highest nodes whose radius is at most `radius`.
        """
        internal, leaves = self._cut(radius)
        nodes = np.union1d(internal, leaves)
        leaf_starts = self.starts[leaves]
        starts, ends = np.searchsorted(
            leaf_starts, [self.starts[nodes], self.starts[nodes] + self.sizes[nodes]]
        )
        is_internal = self.radii[nodes] > radius
        first_children = np.searchsorted(
            nodes, np.where(is_internal, self.first_children[nodes], nodes)
        )
        node_attrs = (
            self.radii[nodes],
            first_children,
            np.where(is_internal, self.n_children[nodes], 1),
        )
        return (
            CoverTree(
                self.centres(leaves).astype(np.float32),
                starts,
                ends - starts,
                *node_attrs,
            ),
            leaves,
        )

    def subtrees(self, radius: float) -> tuple["CoverTree", np.ndarray, np.ndarray]:
        """Split at `radius` and return the concatenated, locally indexed subtrees with their point and node counts."""
        ancestors, roots = self._cut(radius)
        nodes = np.setdiff1d(np.arange(len(self.starts)), ancestors)
        subtree_ids = (
            np.searchsorted(self.starts[roots], self.starts[nodes], "right") - 1
        )
        nodes = nodes[np.argsort(subtree_ids, kind="stable")]
        n_nodes = np.bincount(subtree_ids)
        local_ids = np.zeros_like(self.starts)
        local_ids[nodes] = concat_ranges(np.zeros_like(n_nodes), n_nodes)
        starts = self.starts[nodes] - np.repeat(self.starts[roots], n_nodes)
        node_attrs = (
            self.radii[nodes],
            local_ids[self.first_children[nodes]],
            self.n_children[nodes],
        )
        return (
            CoverTree(self.points, starts, self.sizes[nodes], *node_attrs),
            self.sizes[roots],
            n_nodes,
        )

    def grafted(self, n_points: np.ndarray, n_nodes: np.ndarray) -> "CoverTree":
        """Merge `subtrees` under a new root. Their roots are copied right after it, as siblings must be adjacent."""
        roots = counts_to_offsets(n_nodes)[:-1]
        starts = self.starts + np.repeat(counts_to_offsets(n_points)[:-1], n_nodes)
        first_children = (
            self.first_children + np.repeat(roots, n_nodes) + len(roots) + 1
        )
        columns = starts, self.sizes, self.radii, first_children, self.n_children
        new_root = 0, len(self.points), 2.0, 1, len(roots)
        return CoverTree(
            self.points,
            *(
                np.r_[value, column[roots], column]
                for value, column in zip(new_root, columns)
            ),
        )

    def _cut(self, radius: float) -> tuple[np.ndarray, np.ndarray]:
        """Split the tree at the highest nodes whose radius is at most `radius`.

        Returns the ancestors of those subtree roots, and the roots themselves in point order.
        """
        levels = [np.zeros(1, int)]
        while len(to_expand := levels[-1][self.radii[levels[-1]] > radius]):
            levels.append(
                concat_ranges(
                    self.first_children[to_expand], self.n_children[to_expand]
                )
            )
        nodes = np.concatenate(levels)
        subtree_roots = nodes[self.radii[nodes] <= radius]
        return (
            nodes[self.radii[nodes] > radius],
            subtree_roots[np.argsort(self.starts[subtree_roots])],
        )


def find_linked_nodes(
    left: CoverTree, right: CoverTree, threshold: float
) -> Iterator[NodePairs]:
    """Yield node pairs in which every point pair has a cosine similarity of at least `threshold`.

    Each matching point pair is covered exactly once. Both trees are traversed together: a node pair is pruned if
    its bounding balls are too far apart, and emitted without descending if even its furthest points must match.
    """
    max_distance = chord_distance(threshold)
    stack = [(np.zeros(1, int), np.zeros(1, int))]
    while stack:
        for a, b, cosines in _iter_child_pairs(left, right, stack.pop(), max_distance):
            distances = chord_distance(cosines)
            margin = left.radii[a] + right.radii[b] + ROUNDING_TOLERANCE
            both_leaves = (left.sizes[a] == 1) & (right.sizes[b] == 1)
            is_linked = np.where(
                both_leaves, cosines >= threshold, distances + margin <= max_distance
            )
            should_expand = (
                ~both_leaves & ~is_linked & (distances - margin <= max_distance)
            )
            if is_linked.any():
                yield a[is_linked], b[is_linked]
            if should_expand.any():
                stack.append((a[should_expand], b[should_expand]))


def find_nearby_leaves(
    left: CoverTree, right: CoverTree, max_distance: float
) -> list[np.ndarray]:
    """For each top tree, return the point indices of leaves whose balls may be within `max_distance` of the other's."""
    # Allow for twice the maximum error of a squared distance in single precision.
    max_distance += math.sqrt((left.points.shape[1] + 4) * 2.0**-22)
    masks = np.zeros(len(left.starts), bool), np.zeros(len(right.starts), bool)
    stack = [(np.zeros(1, int), np.zeros(1, int))]
    while stack:
        for a, b, cosines in _iter_child_pairs(left, right, stack.pop(), max_distance):
            distances = chord_distance(cosines)
            margin = left.radii[a] + right.radii[b] + ROUNDING_TOLERANCE
            in_range = distances - margin <= max_distance
            is_final = (left.sizes[a] == 1) & (right.sizes[b] == 1) | (
                distances + margin <= max_distance
            )
            masks[0][a[in_range & is_final]] = masks[1][b[in_range & is_final]] = True
            if (should_expand := in_range & ~is_final).any():
                stack.append((a[should_expand], b[should_expand]))
    return [
        np.unique(concat_ranges(tree.starts[mask], tree.sizes[mask]))
        for tree, mask in zip((left, right), masks)
    ]


def iter_point_pairs(
    left: CoverTree, right: CoverTree, node_pairs: NodePairs
) -> Iterator[NodePairs]:
    """Yield the row indices of all point pairs in `node_pairs`, in batches."""
    a, b = node_pairs
    return _iter_cartesian_batches(
        left.starts[a],
        left.sizes[a],
        right.starts[b],
        right.sizes[b],
        left.points.shape[1],
    )


def build_greedy_net(points: np.ndarray, separation: float) -> np.ndarray:
    """Return each point's cluster label. Any point not covered by an earlier centre becomes a new centre."""
    labels = np.full(len(points), -1)
    min_cosine, n_centres = 1 - separation**2 / 2, 0
    for row, point in enumerate(points):
        if labels[row] < 0:
            remaining = labels[row:]
            remaining[(remaining < 0) & (points[row:] @ point > min_cosine)] = (
                remaining[0]
            ) = n_centres
            n_centres += 1
    return labels


def _iter_child_pairs(
    left: CoverTree, right: CoverTree, node_pairs: NodePairs, max_distance: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of child pairs with the cosine similarity of their centres, pruning some out-of-range pairs."""
    a, b = node_pairs
    use_matmul = left.n_children[a] * right.n_children[b] >= _MATRIX_PAIRS
    for node_a, node_b in zip(a[use_matmul], b[use_matmul]):
        rows = left.children(node_a)
        columns = right.children(node_b)
        centres = right.centres(columns).T
        distance_bounds = right.radii[columns] + max_distance + ROUNDING_TOLERANCE
        for batch in np.array_split(
            rows, len(rows) * len(columns) // _BATCH_ELEMENTS + 1
        ):
            cosines = left.centres(batch) @ centres
            row, column = np.nonzero(
                cosines >= 1 - np.add.outer(left.radii[batch], distance_bounds) ** 2 / 2
            )
            yield batch[row], columns[column], cosines[row, column]

    a, b = a[~use_matmul], b[~use_matmul]
    child_ranges = (
        left.first_children[a],
        left.n_children[a],
        right.first_children[b],
        right.n_children[b],
    )
    for rows, columns in _iter_cartesian_batches(*child_ranges, left.points.shape[1]):
        yield rows, columns, np.vecdot(left.centres(rows), right.centres(columns))


def _iter_cartesian_batches(
    left_starts: np.ndarray,
    left_counts: np.ndarray,
    right_starts: np.ndarray,
    right_counts: np.ndarray,
    dim: int,
) -> Iterator[NodePairs]:
    """Yield the Cartesian product of each pair of ranges, in batches small enough to gather `dim` values per pair."""
    segment_ids = counts_to_segment_ids(left_counts)
    rows = concat_ranges(left_starts, left_counts)
    batch_ids = np.cumsum(right_counts[segment_ids]) * dim // _BATCH_ELEMENTS
    for batch in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(batch_ids)) + 1):
        counts = right_counts[segment_ids[batch]]
        yield np.repeat(rows[batch], counts), concat_ranges(
            right_starts[segment_ids[batch]], counts
        )
