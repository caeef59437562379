"""Shortest-path distances between concepts, where two concepts are one hop apart if they share a stock."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from themeloom.graphs.network import Network
from themeloom.operators.merge import union_batches
from themeloom.scaling.runtime import materialize


def shortest_distances(network: Network, sources: DataFrame) -> DataFrame:
    """Return each concept's `nearest_source` and the distance to it as `n_steps`, breaking ties by source name.

    Runs a multi-source breadth-first search through the stock nodes, so it never builds a
    concept-to-concept adjacency list. Unreachable concepts get nulls.
    """
    concepts = network.edges.select("concept").distinct()
    source_concepts = concepts.join(sources, "concept", "left_semi")
    levels = [
        materialize(
            source_concepts.selectExpr(
                "concept", "0 AS n_steps", "concept AS nearest_source"
            )
        )
    ]
    nearest_source = expr("min(nearest_source) AS nearest_source")
    with network.pinned():
        for n_steps in count(1):
            if levels[-1].isEmpty():
                break
            stocks = (
                network.join_concepts(levels[-1]).groupBy("symbol").agg(nearest_source)
            )
            neighbours = (
                network.join_stocks(stocks).groupBy("concept").agg(nearest_source)
            )
            # In an undirected network, any neighbour already visited is in one of the last two levels.
            frontier = neighbours.join(
                union_batches(*levels[-2:]).select("concept"), "concept", "left_anti"
            )
            levels.append(materialize(frontier.withColumn("n_steps", lit(n_steps))))
    return concepts.join(union_batches(*levels), "concept", "left")
