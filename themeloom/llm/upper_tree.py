"""The upper levels of a cover tree over a table of unit vectors, built and traversed with joins.

Every node is centred on one of its members, and its children cover it within half its scale. A child that holds a
significant fraction of a large node becomes an upper-tree node itself. The members of all other children form their
parent's residual node, or *rim*, and their subtrees are built inside tasks (see `cells`).

Each traversal level prunes node pairs whose bounding balls are too far apart, and resolves those whose balls are
so close that all their members are linked. Large groups of near-duplicates are thus counted without pairwise comparison.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from themeloom.llm.arrays import to_matrix
from themeloom.llm.cover_tree import ROUNDING_TOLERANCE, build_greedy_net
from themeloom.llm.frames import stored, uniform
from themeloom.scaling.runtime import spread

# To become a node, a child needs at least this many sampled members, representing at least this fraction of a cell.
_LEAST_DRAWN, _LEAST_SHARE = 4, 1 / 4
_SAMPLES_PER_CHILD = 32
_SIZE_AGGREGATES = "count(*) AS n", "sum(8L * size(vector)) AS n_bytes"


@dataclass(frozen=True)
class TraversalState:
    """The result of traversing the upper tree.

    `nodes` holds all nodes and rims, and `placed` assigns each item to its deepest one. `pairs` holds the unresolved
    pairs (a, b) of those leaf nodes, and `tallies` the link counts from resolved pairs.

    Each node has a `parent`, a centre item (`head`), a bounding `ball`, and the scale of its children (`half`).
    """

    nodes: DataFrame
    placed: DataFrame
    pairs: DataFrame
    tallies: list[DataFrame]


@dataclass(frozen=True)
class UpperTree:
    """A cover tree linking items within distance `reach`. Nodes over `cell_bytes` get up to `fan_out` children."""

    reach: float
    cell_bytes: int
    fan_out: int

    def descend(self, items: DataFrame, settle: bool) -> TraversalState:
        """Build and traverse the tree over (item, copies, vector). If `settle` is false, pairs are left unresolved.

        Scales halve from 2, and nothing can be pruned below reach / 2, so there are about log2(4 / reach) levels.
        """
        members = items.selectExpr(
            "xxhash64(size(vector)) AS node", "item", "copies", "vector"
        )
        root_aggs = (
            "min(item) AS head",
            "struct(min_by(vector, item) AS centre, 2D AS radius) AS ball",
            *_SIZE_AGGREGATES,
        )
        level = members.groupBy("node").agg(*map(expr, root_aggs))
        level = stored(
            level.selectExpr(
                "*", "1D AS half", "bigint(NULL) AS parent", "false AS is_rim"
            )
        )
        pairs = level.selectExpr(
            "node AS a", "node AS b", "ball AS ball_a", "ball AS ball_b"
        )
        is_resolved = lit(settle) & (col("furthest") + ROUNDING_TOLERANCE <= self.reach)
        nodes, leaf_members, link_counts = level, [], []
        while True:
            large_nodes = level.filter(
                f"NOT is_rim AND n_bytes > {self.cell_bytes} AND 2 * ball.radius > {self.reach}D"
            )
            if (
                large_nodes.isEmpty()
                or (centres := self._centres(members, large_nodes)).isEmpty()
            ):
                return TraversalState(
                    nodes,
                    reduce(DataFrame.union, leaf_members, members),
                    pairs,
                    link_counts,
                )
            leaf_members.append(members.join(centres, "node", "anti"))
            members, level = _assign_to_children(members, large_nodes, centres)
            nodes = nodes.unionByName(level)
            pairs = stored(expand_child_pairs(pairs, level, self.reach))
            if not (resolved := pairs.filter(is_resolved)).isEmpty():
                link_counts.append(
                    _aggregate_resolved_pairs(
                        resolved, reduce(DataFrame.union, leaf_members, members)
                    )
                )
            pairs = pairs.filter(~is_resolved)

    def _centres(self, members: DataFrame, large_nodes: DataFrame) -> DataFrame:
        """Return the centres (node, item, vector) of the largest children, using a greedy net over a bounded sample."""

        def select_centres(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by([("is_head", "descending"), ("item", "ascending")])
            points = to_matrix(sample["vector"])
            _, centres = np.unique(
                build_greedy_net(points, sample["half"][0].as_py()), return_index=True
            )
            counts = np.bincount(
                (points @ points[centres].T).argmax(axis=1), minlength=len(centres)
            )
            min_count = max(
                _LEAST_DRAWN,
                _LEAST_SHARE
                * self.cell_bytes
                * len(sample)
                / sample["n_bytes"][0].as_py(),
            )
            largest = np.argsort(-counts, kind="stable")[: self.fan_out]
            return sample.select(["node", "item", "vector"]).take(
                centres[largest[counts[largest] >= min_count]]
            )

        is_sampled = (
            uniform(col("item"), col("node")) * col("n")
            < _SAMPLES_PER_CHILD * self.fan_out
        )
        sample = members.join(large_nodes.drop("ball"), "node").withColumn(
            "is_head", expr("item = head")
        )
        sample = sample.filter(is_sampled | col("is_head")).groupBy("node")
        return stored(
            sample.applyInArrow(
                select_centres, "node BIGINT, item BINARY, vector ARRAY<DOUBLE>"
            )
        )


def expand_child_pairs(
    pairs: DataFrame, children: DataFrame, max_distance: float
) -> DataFrame:
    """Expand node pairs to pairs of their `children` (parent, node, ball), pruning those beyond `max_distance`.

    This is one level of the dual-tree traversal. A node without children is carried forward unchanged.
    """
    pairs = pairs.selectExpr("a", "b", "ball_a", "ball_b", "a = b AS is_one_node")
    for side in "ab":
        side_children = children.selectExpr(
            f"parent AS {side}", "node AS child", "ball"
        )
        pairs = spread(pairs.join(side_children, side, "left"), "a", "b", "child")
        replacements = {
            side: coalesce("child", side),
            f"ball_{side}": coalesce("ball", f"ball_{side}"),
        }
        pairs = pairs.withColumns(replacements).drop("child", "ball")
    distance = expr(_euclidean_distance_sql("ball_a.centre", "ball_b.centre"))
    radius_sum = expr("ball_a.radius + ball_b.radius")
    is_candidate = expr("a = b") | (
        distance - radius_sum <= max_distance + ROUNDING_TOLERANCE
    )
    return (
        pairs.filter("a <= b OR NOT is_one_node")
        .filter(is_candidate)
        .withColumn("furthest", distance + radius_sum)
    )


def _assign_to_children(
    members: DataFrame, parents: DataFrame, centres: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign each member to the nearest of its node's `centres` if that centre covers it, or otherwise to the rim."""
    centres = centres.selectExpr(
        "node", "xxhash64(node, item) AS child", "item AS head", "vector AS centre"
    )
    candidates = stored(
        centres.groupBy("node").agg(
            expr("collect_list(struct(child, centre)) AS choices")
        )
    )
    distances_sql = f"transform(choices, choice -> struct({_euclidean_distance_sql('vector', 'choice.centre')} AS gap, choice.child))"
    assigned = stored(
        members.join(candidates, "node")
        .join(parents.select("node", "half"), "node")
        .selectExpr("*", f"inline(array(array_min({distances_sql})))")
        .selectExpr(
            "IF(gap <= half, child, xxhash64(node)) AS node",
            "item",
            "copies",
            "vector",
            "gap",
        )
    )
    stats = assigned.groupBy(col("node").alias("child")).agg(
        *map(expr, ("max(gap) AS radius", *_SIZE_AGGREGATES))
    )
    children = centres.join(parents.select("node", "half"), "node")
    rims = parents.selectExpr("node", "xxhash64(node) AS child", "head", "ball", "half")
    level = (
        children.unionByName(rims, allowMissingColumns=True)
        .join(stats, "child")
        .selectExpr(
            *(
                "node AS parent",
                "child AS node",
                "head",
                "n",
                "n_bytes",
                "centre IS NULL AS is_rim",
            ),
            "IF(centre IS NULL, ball, struct(centre, radius)) AS ball",
            "IF(centre IS NULL, half, least(half, pow(2, ceil(log2(radius)))) / 2) AS half",
        )
    )
    return assigned.drop("gap"), stored(level)


def _aggregate_resolved_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Return (item, leader, n_links) rows for node pairs where every member of one links to all of the other."""
    nodes = stored(
        members.groupBy("node").agg(
            F.sum("copies").alias("n_rows"), F.min("item").alias("head")
        )
    )
    edges = pairs.select("a", "b").union(pairs.filter("a != b").select("b", "a"))
    for side in "ab":
        edges = edges.join(nodes.toDF(side, f"n_rows_{side}", f"head_{side}"), side)
    aggs = expr("sum(n_rows_b) AS n_partners"), expr("bool_or(a = b) AS meets_itself")
    degrees = stored(edges.groupBy(col("a").alias("node"), "head_a").agg(*aggs))
    counts = members.join(degrees, "node").selectExpr(
        "item", "head_a", "n_partners - IF(meets_itself, copies, 0)"
    )
    return counts.union(edges.selectExpr("head_a", "head_b", "0L"))


def _euclidean_distance_sql(left: str, right: str) -> str:
    return f"sqrt(aggregate(zip_with({left}, {right}, (x, y) -> x - y), 0D, (total, gap) -> total + gap * gap))"
