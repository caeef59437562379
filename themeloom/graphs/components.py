"""Connected components using the alternating large-star/small-star algorithm.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and no step
collects all of a node's neighbours in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from themeloom.scaling.runtime import scratch_table
from themeloom.scaling.skew import lookup_join


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) rows for a two-column edge list, labelling each component by its minimum node."""
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
    )
    edges = scratch_table(edges.distinct())
    while not _is_star_forest(edges):
        edges = scratch_table(_small_star(_large_star(edges)))
    roots = edges.selectExpr("parent AS node", "parent").distinct()
    return edges.unionByName(roots).withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least_parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, grandparents, "parent", how="left")
    return joined.selectExpr(
        "node", "coalesce(least_parent, parent) AS parent"
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_parents(edges), "node")
    return joined.selectExpr(
        "IF(parent = least_parent, node, parent) AS node", "least_parent AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, is_child)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("bool_or(is_child) AND count(*) > 1 AS is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()
