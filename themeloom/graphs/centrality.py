"""PageRank on the similarity-weighted membership network."""

import math

from numpy.polynomial import Chebyshev, Polynomial
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from themeloom.graphs.network import Network, union_nodes
from themeloom.scaling.runtime import run_concurrently, materialize

DAMPING = 0.85
_TOLERANCE = 2e-8
_ITERATIONS_PER_CHECKPOINT = 2


def pagerank(network: Network) -> DataFrame:
    """Compute PageRank and return (node_kind, node, score) rows. Edges must have a positive `similarity`.

    Let G be the damped transition matrix from concepts to stocks and back. The concept scores are the series
    b + Gb + GGb + ..., where b is the restart contribution. Summing it term by term takes over fifty
    iterations. The network is undirected, so G's eigenvalues lie between 0 and the damping factor squared,
    and a Chebyshev polynomial reaches the same accuracy in under a third of the iterations.
    """
    concept_weights = network.edges.groupBy("concept").agg(
        expr("sum(similarity) AS concept_weight")
    )
    stock_weights = network.edges.groupBy("symbol").agg(
        expr("sum(similarity) AS stock_weight")
    )
    transitions = network.join_both(concept_weights, stock_weights).selectExpr(
        "concept",
        "symbol",
        "similarity / concept_weight AS to_stock",
        "similarity / stock_weight AS to_concept",
    )
    edges, n_nodes = run_concurrently(
        transitions.sparkSession,
        lambda: materialize(transitions),
        concept_weights.union(stock_weights).count,
    )
    transition_network = network.with_edges(edges)
    restart_prob = (1 - DAMPING) / max(n_nodes, 1)
    restart_expr = f"{restart_prob}D * sum(to_stock + {DAMPING}D * to_concept)"

    def propagate_to_stocks(concept_scores: DataFrame) -> DataFrame:
        incoming = transition_network.join_concepts(
            concept_scores.hint("shuffle_hash")
        ).groupBy("symbol")
        return incoming.agg(expr(f"{DAMPING}D * sum(score * to_stock) AS flow"))

    leading_coef, *remaining_coefs = _series_coefficients(DAMPING**2)
    with transition_network.pinned():
        concept_scores = edges.groupBy("concept").agg(
            expr(f"{leading_coef}D * {restart_expr} AS score")
        )
        for iteration, coef in enumerate(remaining_coefs, start=1):
            score_expr = f"{DAMPING}D * sum(flow * to_concept) + {coef}D * {restart_expr} AS score"
            incoming = transition_network.join_stocks(
                propagate_to_stocks(concept_scores).hint("shuffle_hash")
            ).groupBy("concept")
            concept_scores = incoming.agg(expr(score_expr))
            if (len(remaining_coefs) - iteration) % _ITERATIONS_PER_CHECKPOINT == 0:
                concept_scores = materialize(concept_scores)
        stock_scores = materialize(
            propagate_to_stocks(concept_scores).selectExpr(
                "symbol", f"{restart_prob}D + flow AS score"
            )
        )
    return union_nodes(concept_scores, stock_scores)


def _series_coefficients(bound: float) -> list[float]:
    """Return polynomial coefficients approximating 1 / (1 - x) on [0, `bound`], highest power first.

    The approximation is exact at `bound`.
    """
    degree = math.ceil(math.acosh(1 / _TOLERANCE) / math.acosh(2 / bound - 1))
    error = Chebyshev.basis(degree, domain=[0, bound]).convert(
        kind=Polynomial
    ) * Polynomial([-bound, 1])
    series = (1 - error / error(1)) // Polynomial([1, -1])
    return series.coef[::-1].tolist()
