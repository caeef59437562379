"""Nearest-neighbour search over stocks by the cosine similarity of their concept profiles.

Most stocks share a market-wide concept, so comparing every pair with a common concept would be close to a
cross join. The search starts from a few seed candidates per stock and refines them through neighbours of
neighbours, at a constant cost per stock. A norm bound, based on Anastasiu and Karypis, "L2Knng" (2015),
identifies every stock that could still improve a given top-k list. It is used to compute exact results for a
fixed-size sample of probe stocks, which serve as ground truth for measuring search quality.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, expr, row_number, xxhash64

from themeloom.functions.stats import EPSILON
from themeloom.graphs.network import Network
from themeloom.scaling.runtime import run_concurrently, materialize, scratch_table
from themeloom.scaling.series import SeriesScan
from themeloom.scaling.skew import (
    HotKeys,
    find_tiled_join_hot_keys,
    salted_join,
    tiled_join,
)

_BOUND_LEVELS = 32
_CANDIDATE_COLUMNS = ("symbol", "degree", "peer", "peer_degree")
_RESULT_COLUMNS = ("symbol", "place", "peer", "cosine")
_MIN_IMPROVEMENT = 0.001


def find_nearest_peers(
    network: Network,
    n_peers: int = 10,
    quality: float = 0.95,
    n_probes: int = 128,
    every_place: bool = False,
) -> DataFrame:
    """Return up to `n_peers` rows of (symbol, place, peer, cosine) per stock. Edge similarities must be positive.

    Cosines are exact, and their sum over the probe stocks is at least `quality` times the optimal sum.
    If `every_place` is set or refinement stalls, the norm bound is applied to all stocks. This scales superlinearly
    with network size, but guarantees `quality` at every rank for every stock, so `quality=1` gives exact results.
    """
    profiles = network.with_edges(materialize(_build_profiles(network)))
    peer_profiles = profiles.edges.selectExpr(
        "concept",
        "shape",
        "symbol AS peer",
        *(
            f"{column} AS peer_{column}"
            for column in ("degree", "weight", "reach", "broader")
        ),
    )

    def merge_candidates(peers: DataFrame, candidates: DataFrame) -> DataFrame:
        scored = _score_candidates(
            candidates.join(peers, ["symbol", "peer"], "left_anti"), profiles.edges
        )
        return scratch_table(
            _select_top_peers(peers.drop("place").unionByName(scored), n_peers)
        )

    def refine_with_bound(peers: DataFrame, min_quality: float) -> DataFrame:
        thresholds = peers.filter(f"place = {n_peers}").selectExpr(
            "symbol", f"cosine / {min_quality}D AS bar"
        )
        return merge_candidates(
            peers,
            _find_candidates_by_bound(profiles.join_stocks(thresholds), peer_profiles),
        )

    def sum_probe_cosines(peers: DataFrame) -> float:
        return peers.filter(is_probe).selectExpr("coalesce(sum(cosine), 0D)").first()[0]

    top_peers = scratch_table(
        _select_top_peers(
            _score_candidates(
                _seed_candidates(profiles, peer_profiles, n_peers), profiles.edges
            ),
            n_peers,
        )
    )
    if not every_place:
        probes = (
            top_peers.filter("place = 1")
            .orderBy(xxhash64("symbol"), "symbol")
            .limit(n_probes)
            .collect()
        )
        is_probe = col("symbol").isin([probe.symbol for probe in probes])
        optimal_sum = sum_probe_cosines(
            refine_with_bound(top_peers.filter(is_probe), 1.0)
        )
        previous_sum = 0.0
        while (
            current_sum := sum_probe_cosines(top_peers)
        ) >= previous_sum + _MIN_IMPROVEMENT * optimal_sum:
            if current_sum >= quality * optimal_sum - EPSILON:
                return top_peers.select(*_RESULT_COLUMNS)
            top_peers = merge_candidates(top_peers, _expand_candidates(top_peers))
            previous_sum = current_sum
    return refine_with_bound(top_peers, quality).select(*_RESULT_COLUMNS)


def _build_profiles(network: Network) -> DataFrame:
    """Compute each edge's `weight` in its stock's L2-normalized profile, along with two prefix norms.

    With a stock's concepts ordered by descending size, `broader` is the prefix norm excluding the current
    concept, and `reach` includes it. `shape` is a prefix hash: stocks with equal values have the same concepts
    up to the current one, with similarities within a factor of two.
    """
    sizes = network.edges.groupBy("concept").agg(expr("-count(*) AS minus_size"))
    norms = network.edges.groupBy("symbol").agg(
        expr("count(*) AS degree"), expr("sqrt(sum(similarity * similarity)) AS norm")
    )
    weighted = network.join_both(sizes, norms).selectExpr(
        "*", "similarity / norm AS weight"
    )
    edge_hash = expr("hash(concept, floor(log2(similarity)))")
    scan = SeriesScan(
        ["minus_size", "concept"],
        totals={"squares": expr("weight * weight"), "shape": edge_hash},
    )
    return scan.over(weighted, network.common_stocks).selectExpr(
        "symbol",
        "concept",
        "degree",
        "weight",
        "shape",
        "sqrt(least(squares, 1D)) AS reach",
        "sqrt(greatest(squares - weight * weight, 0D)) AS broader",
    )


def _seed_candidates(
    profiles: Network, peer_profiles: DataFrame, n_peers: int
) -> DataFrame:
    """Select initial candidates from the top stocks by weight per concept and by prefix norm per `shape`.

    The first set ensures that a stock with fewer than `n_peers` candidates has been compared with every stock it
    shares a concept with. The second raises the pruning threshold within large groups of similar stocks, which
    would otherwise need an all-pairs comparison.
    """

    def select_top_members(order_col: str, *keys: str) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(desc(order_col), "peer")
        )
        return peer_profiles.withColumn("place", rank).filter(f"place <= {n_peers + 1}")

    weight_matches = profiles.join_concepts(
        select_top_members("peer_weight", "concept")
    )
    top_by_prefix = select_top_members("peer_reach", "concept", "shape")
    prefix_matches = salted_join(
        profiles.edges,
        top_by_prefix,
        profiles.large_concepts,
        ["symbol"],
        also_on=["shape"],
    )
    return (
        weight_matches.selectExpr(
            *_CANDIDATE_COLUMNS, "weight * peer_weight AS known_part", "0D AS likely"
        )
        .unionByName(
            prefix_matches.selectExpr(
                *_CANDIDATE_COLUMNS, "0D AS known_part", "reach * peer_reach AS likely"
            )
        )
        .filter("symbol != peer")
        .groupBy(*_CANDIDATE_COLUMNS)
        .agg(expr("greatest(sum(known_part), max(likely)) AS promise"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY symbol ORDER BY promise DESC, peer) AS place",
        )
        .filter(f"place <= {2 * n_peers}")
        .select(*_CANDIDATE_COLUMNS)
    )


def _expand_candidates(peers: DataFrame) -> DataFrame:
    """Return each stock's two-hop neighbours and reverse neighbours as candidates."""
    second_hop = peers.selectExpr("symbol AS via", "peer", "peer_degree")
    first_hop = peers.selectExpr("symbol", "degree", "peer AS via")
    two_hop = salted_join(
        first_hop, second_hop, HotKeys.find(first_hop, "via"), ["symbol"]
    ).select(*_CANDIDATE_COLUMNS)
    return (
        two_hop.union(peers.select("peer", "peer_degree", "symbol", "degree"))
        .filter("symbol != peer")
        .distinct()
    )


def _find_candidates_by_bound(
    edges_with_threshold: DataFrame, peer_profiles: DataFrame
) -> DataFrame:
    """Return every pair whose cosine may exceed the stock's threshold (`bar`).

    At the smallest concept that two stocks share, their cosine is at most the product of their weights plus
    the product of their `broader` norms, and therefore at most the product of their `reach` norms. Members
    are bucketed by `reach`, and each stock is joined only with the buckets that could exceed its threshold.
    """
    levels_expr = f"explode(sequence(int(bar / reach * {_BOUND_LEVELS}), {_BOUND_LEVELS})) AS level"
    queries = edges_with_threshold.filter("reach > bar").selectExpr("*", levels_expr)
    members = peer_profiles.drop("shape").selectExpr(
        "*", f"int(peer_reach * {_BOUND_LEVELS}) AS level"
    )
    hot_keys = run_concurrently(
        members.sparkSession,
        lambda: find_tiled_join_hot_keys(queries, "concept", "level"),
        lambda: find_tiled_join_hot_keys(members, "concept", "level"),
    )
    return (
        tiled_join(queries, members, hot_keys, (["symbol"], ["peer"]))
        .filter(
            "symbol != peer AND weight * peer_weight + broader * peer_broader > bar"
        )
        .select(*_CANDIDATE_COLUMNS)
        .distinct()
    )


def _score_candidates(candidates: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute each candidate pair's exact cosine by looking up the shorter profile's concepts in the longer one."""
    pairs = candidates.selectExpr(
        *_CANDIDATE_COLUMNS,
        "IF(degree <= peer_degree, symbol, peer) AS shorter",
        "IF(degree <= peer_degree, peer, symbol) AS longer",
    )
    pairs = materialize(pairs)
    hot_shorter, hot_longer = run_concurrently(
        pairs.sparkSession,
        lambda: HotKeys.find(pairs, "shorter"),
        lambda: HotKeys.find(pairs, "longer"),
    )
    pair_cols = ["symbol", "peer"]
    shorter_weights = salted_join(
        pairs,
        profiles.selectExpr("symbol AS shorter", "concept", "weight AS x"),
        hot_shorter,
        pair_cols,
    )
    longer_weights = profiles.selectExpr("symbol AS longer", "concept", "weight AS y")
    products = salted_join(
        shorter_weights, longer_weights, hot_longer, pair_cols, also_on=["concept"]
    )
    return products.groupBy(*_CANDIDATE_COLUMNS).agg(
        expr("least(sum(x * y), 1D) AS cosine")
    )


def _select_top_peers(scored: DataFrame, n_peers: int) -> DataFrame:
    rank_expr = (
        "row_number() OVER (PARTITION BY symbol ORDER BY cosine DESC, peer) AS place"
    )
    return scored.selectExpr("*", rank_expr).filter(f"place <= {n_peers}")
