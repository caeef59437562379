"""Community detection on the bipartite concept-stock network by modularity optimization.

Modularity (Barber, "Modularity and community detection in bipartite networks", 2007) is the fraction of
memberships within communities minus the fraction expected under random assignment. A market-wide
concept has expected edges to every community, so it does not collapse the market into a single one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from themeloom.graphs.network import Network, union_nodes
from themeloom.scaling.runtime import scratch_table
from themeloom.scaling.skew import lookup_join


@dataclass(frozen=True)
class _CommunityAssignment:
    """The `community` and `degree` of each concept and stock, and the resulting modularity."""

    concepts: DataFrame
    stocks: DataFrame
    modularity: float


def detect_communities(network: Network, min_improvement: float = 0.01) -> DataFrame:
    """Return each node with its community and community size. Communities are named after their largest concept.

    Each concept starts in its own community. An iteration merges communities into better-connected larger ones,
    then reassigns all stocks, followed by all concepts, to their best community. Iteration stops when modularity
    improves by less than `min_improvement`. The result is deterministic.
    """
    edges = network.edges
    n_edges = max(network.edges.count(), 1)
    degrees = (
        edges.groupBy(key).agg(count("*").alias(f"{key}_degree"))
        for key in ("concept", "symbol")
    )
    network = network.with_edges(scratch_table(network.join_both(*degrees)))
    singletons = edges.groupBy("concept").agg(
        expr("concept AS community"), expr("count(*) AS degree")
    )
    with network.pinned():
        best = _refine_assignment(network, singletons, n_edges)
        while True:
            assignment = _refine_assignment(
                network, _merge_communities(network, best, n_edges), n_edges
            )
            improvement = assignment.modularity - best.modularity
            best = assignment if improvement > 0 else best
            if improvement < min_improvement:
                return _summarize_communities(best)


def _refine_assignment(
    network: Network, concepts: DataFrame, n_edges: int
) -> _CommunityAssignment:
    stocks = _assign_best_community(
        network.join_concepts(concepts), "symbol", concepts, n_edges
    )
    concepts = _assign_best_community(
        network.join_stocks(stocks), "concept", stocks, n_edges
    )
    surplus = concepts.selectExpr("coalesce(sum(surplus), 0D)").first()[0]
    return _CommunityAssignment(
        concepts.drop("surplus"), stocks.drop("surplus"), round(surplus / n_edges, 9)
    )


def _assign_best_community(
    edges: DataFrame, node_col: str, opposite_nodes: DataFrame, n_edges: int
) -> DataFrame:
    """Assign each node to the neighbouring community where its edge count most exceeds the expected count."""
    degree = col(f"{node_col}_degree").alias("degree")
    edge_counts = edges.groupBy(node_col, degree, "community").agg(
        expr("count(*) AS n_edges")
    )
    candidates = lookup_join(
        edge_counts, _community_volumes(opposite_nodes, "volume"), "community"
    )
    best_expr = f"max(struct(n_edges - degree / {n_edges} * volume AS surplus, community, degree)) AS best"
    return scratch_table(
        candidates.groupBy(node_col).agg(expr(best_expr)).select(node_col, "best.*")
    )


def _merge_communities(
    network: Network, assignment: _CommunityAssignment, n_edges: int
) -> DataFrame:
    """Merge each community into its highest-gain neighbour if that one is larger, and return the updated concepts."""
    edge_communities = network.join_both(
        assignment.concepts.selectExpr("concept", "community AS x"),
        assignment.stocks.selectExpr("symbol", "community AS y"),
    )
    edge_counts = (
        edge_communities.filter("x != y")
        .selectExpr("stack(2, x, y, y, x) AS (community, other)")
        .groupBy("community", "other")
        .agg(expr("count(*) AS n_edges"))
    )
    volumes = (
        _community_volumes(assignment.concepts, "concepts")
        .join(_community_volumes(assignment.stocks, "stocks"), "community")
        .selectExpr(
            "community",
            "struct(concepts + stocks AS total, community, concepts, stocks)",
        )
    )
    edge_counts = lookup_join(
        edge_counts, volumes.toDF("community", "ours"), "community"
    )
    edge_counts = lookup_join(edge_counts, volumes.toDF("other", "theirs"), "other")
    expected_expr = f"ours.concepts / {n_edges} * theirs.stocks + ours.stocks / {n_edges} * theirs.concepts"
    candidate_expr = f"struct(n_edges - ({expected_expr}) AS gain, other, theirs > ours AS is_larger)"
    merge_targets = scratch_table(
        edge_counts.groupBy("community")
        .agg(expr(f"max({candidate_expr}) AS best"))
        .filter("best.gain > 0 AND best.is_larger")
        .selectExpr("community", "best.other AS target")
    )
    concepts = assignment.concepts
    # The target may itself be merged into another community. Resolving a second hop saves an iteration.
    for _ in range(2):
        joined = lookup_join(concepts, merge_targets, "community", how="left")
        concepts = joined.selectExpr(
            "concept", "coalesce(target, community) AS community", "degree"
        )
    return concepts


def _community_volumes(nodes: DataFrame, output_col: str) -> DataFrame:
    return nodes.groupBy("community").agg(F.sum("degree").alias(output_col))


def _summarize_communities(assignment: _CommunityAssignment) -> DataFrame:
    nodes = union_nodes(assignment.concepts, assignment.stocks)
    summaries = nodes.groupBy("community").agg(
        expr("min(struct(node_kind, -degree, node)).node AS name"),
        expr("count_if(node_kind = 'concept') AS n_concepts"),
        expr("count_if(node_kind = 'stock') AS n_stocks"),
    )
    return lookup_join(nodes, summaries, "community").selectExpr(
        "node_kind",
        "node",
        "name AS community",
        "n_concepts",
        "n_stocks",
        f"{assignment.modularity}D AS modularity",
    )
