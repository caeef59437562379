"""Random-walk link prediction that suggests new concepts for a stock from the stocks it shares concepts with."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from themeloom.graphs.network import Network
from themeloom.operators.merge import union_batches
from themeloom.scaling.runtime import (
    run_concurrently,
    materialize,
    scratch_table,
    spread,
)
from themeloom.scaling.series import SeriesScan
from themeloom.scaling.skew import HotKeys, salt_and_repartition, lookup_join

_WALKS_PER_BATCH = 32
# Size limits for collecting a concept's members or a stock's concepts into a single array.
_MOST_LISTED_MEMBERS = 4096
_MOST_LISTED_CONCEPTS = 64


def suggest_concepts(
    network: Network, n_suggestions: int = 10, max_error: float = 0.01
) -> DataFrame:
    """Return (symbol, place, concept, score) rows for the top concepts that each stock does not yet belong to.

    The score is the probability that a random walk (stock -> concept -> other member -> concept) ends at
    the suggested concept. It is estimated by sampling walks from every edge, at a cost per edge that is
    independent of concept size; the exact probability would require pairing all members of each concept.
    Walks are added until the mean standard error of the returned scores is at most `max_error`. The number
    needed per edge does not grow with the network. Sampling is hash-based, so the result is deterministic.
    Concept popularity breaks ties and pads short lists.
    """
    concepts = _rank_and_encode_concepts(
        network.edges.groupBy("concept").agg(expr("count(*) AS size"))
    )
    degrees = network.edges.groupBy("symbol").agg(expr("count(*) AS degree"))
    edges = scratch_table(
        _with_edge_indices(network, network.join_both(concepts.drop("rank"), degrees))
    )
    members, hot_symbols = run_concurrently(
        edges.sparkSession,
        lambda: scratch_table(_with_concept_lists(edges)),
        lambda: HotKeys.find(edges, "symbol", fan_out=_WALKS_PER_BATCH),
    )
    # Take one extra popular concept per existing membership, so enough remain after those are filtered out.
    fallback_ranks = f"sequence(IF(concept_no = 1, 1, concept_no + {n_suggestions}), concept_no + {n_suggestions})"
    popular = edges.selectExpr("symbol", f"explode({fallback_ranks}) AS rank")
    popular = popular.join(concepts, "rank").selectExpr(
        "symbol", "code", "0 AS visits", "rank"
    )
    rank_expr = "row_number() OVER (PARTITION BY symbol ORDER BY visits + tie_break DESC, code) AS place"
    visit_counts = popular
    walk_ids = range(_WALKS_PER_BATCH)
    while True:
        endpoints = _sample_walk_endpoints(members, walk_ids).selectExpr(
            "*", "1 AS visits"
        )
        candidates = union_batches(
            endpoints,
            visit_counts,
            edges.selectExpr("symbol", "code", "true AS is_known"),
        )
        candidates = salt_and_repartition(candidates, hot_symbols, by=["code"])
        visit_counts = scratch_table(
            candidates.groupBy(*candidates.drop("visits", "rank", "is_known").columns)
            .agg(
                expr("sum(visits) AS visits"),
                expr("min(rank) AS rank"),
                expr("count(is_known) AS n_known"),
            )
            .filter("n_known = 0")
            .select("symbol", "code", "visits", "rank")
        )
        suggestions = visit_counts.withColumn(
            "tie_break", expr("coalesce(0.5D / rank, 0D)")
        ).selectExpr("*", rank_expr)
        suggestions = materialize(
            suggestions.filter(f"place <= {n_suggestions}").join(degrees, "symbol")
        )
        # The variance of a visit count is at most its mean.
        error = (
            suggestions.selectExpr("coalesce(avg(sqrt(visits) / degree), 0D)").first()[
                0
            ]
            / walk_ids.stop
        )
        if error <= max_error:
            score_expr = f"(visits + tie_break) / degree / {walk_ids.stop} AS score"
            return lookup_join(suggestions, concepts, "code").selectExpr(
                "symbol", "place", "concept", score_expr
            )
        walk_ids = range(
            walk_ids.stop, walk_ids.stop * math.ceil((error / max_error) ** 2)
        )


def _with_edge_indices(network: Network, edges: DataFrame) -> DataFrame:
    """Add 1-based edge indices within each concept and each stock, so that a walk can sample edges by index."""
    edges = SeriesScan(["symbol"], totals={"member_no": lit(1)}).over(
        edges, network.large_concepts
    )
    return SeriesScan(["concept"], totals={"concept_no": lit(1)}).over(
        edges, network.common_stocks
    )


def _rank_and_encode_concepts(sizes: DataFrame) -> DataFrame:
    """Add each concept's popularity `rank` and an integer surrogate key, `code`, that preserves name order."""
    encoded = SeriesScan(["concept"], totals={"code": lit(1)}).over_all(
        sizes.withColumn("minus_size", -col("size"))
    )
    ranked = SeriesScan(["minus_size", "concept"], totals={"rank": lit(1)}).over_all(
        encoded
    )
    return scratch_table(ranked.drop("minus_size"))


def _with_concept_lists(edges: DataFrame) -> DataFrame:
    """Add `codes`, the stock's concept codes ordered by `concept_no`, to the edges of low-degree stocks."""
    is_low_degree = col("degree") <= _MOST_LISTED_CONCEPTS
    stock_window = "PARTITION BY symbol ORDER BY concept_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    with_codes = edges.filter(is_low_degree).selectExpr(
        "*", f"collect_list(code) OVER ({stock_window}) AS codes"
    )
    return union_batches(with_codes, edges.filter(~is_low_degree))


def _sample_walk_endpoints(edges: DataFrame, walk_ids: range) -> DataFrame:
    """Return one (symbol, code) row per completed walk, holding its origin stock and final concept.

    Hops are array lookups, so most walks finish within a single task. Only a hop from a high-degree concept
    or stock requires a join. The join keys include an edge index, so hubs cause no skew.
    """

    def build_next_index_expr(index_col: str, count_col: str, random_expr: str) -> str:
        """Build a SQL expression that samples one of `count_col` edges, excluding the incoming edge."""
        return f"({index_col} + pmod({random_expr}, greatest({count_col} - 1, 1))) % {count_col} + 1 AS {index_col}"

    def sample_members(start_edges: DataFrame, *extra_cols: str) -> DataFrame:
        walks = start_edges.selectExpr(
            "*", f"explode(sequence({walk_ids.start}, {walk_ids.stop - 1})) AS walk"
        )
        # Systematic sampling: the walks in a batch visit evenly spaced members to avoid unnecessary repeats.
        offset_expr = (
            f"pmod(xxhash64(symbol, concept, walk DIV {_WALKS_PER_BATCH}), size)"
        )
        sample_expr = f"{offset_expr} + walk * greatest(size DIV {_WALKS_PER_BATCH}, 1)"
        draw_expr = "xxhash64(symbol, concept, walk) AS draw"
        return walks.selectExpr(
            "symbol AS origin",
            build_next_index_expr("member_no", "size", sample_expr),
            draw_expr,
            *extra_cols,
        )

    member_cols = ("symbol", "degree", "concept_no", "codes")
    small_concept_edges = spread(
        edges.filter(f"size BETWEEN 2 AND {_MOST_LISTED_MEMBERS}"), "concept"
    )
    member_lists = small_concept_edges.groupBy("concept", "size").agg(
        sort_array(collect_list(struct("member_no", *member_cols))).alias("roster")
    )
    local_walks = sample_members(
        member_lists.selectExpr("*", "inline(roster)"), "roster"
    )
    local_walks = local_walks.selectExpr(
        "origin", "draw", "get(roster, int(member_no) - 1) AS member"
    )

    large_concept_edges = edges.filter(f"size > {_MOST_LISTED_MEMBERS}")
    joined_walks = sample_members(
        spread(large_concept_edges, "concept", "symbol"), "code"
    )
    joined_walks = joined_walks.join(
        large_concept_edges.select("code", "member_no", *member_cols).hint(
            "shuffle_hash"
        ),
        ["code", "member_no"],
    )

    final_hops = (
        local_walks.select(
            "origin", "draw", *(f"member.{column}" for column in member_cols)
        )
        .union(joined_walks.select("origin", "draw", *member_cols))
        .selectExpr(
            "origin",
            "symbol",
            "degree",
            "codes",
            build_next_index_expr("concept_no", "degree", "draw"),
        )
    )
    local_endpoints = final_hops.filter(f"degree BETWEEN 2 AND {_MOST_LISTED_CONCEPTS}")
    local_endpoints = local_endpoints.selectExpr(
        "origin", "get(codes, int(concept_no) - 1) AS code"
    ).filter("code IS NOT NULL")
    is_high_degree = col("degree") > _MOST_LISTED_CONCEPTS
    hub_edges = (
        edges.filter(is_high_degree)
        .select("symbol", "concept_no", "code")
        .hint("shuffle_hash")
    )
    joined_endpoints = final_hops.filter(is_high_degree).join(
        hub_edges, ["symbol", "concept_no"]
    )
    return local_endpoints.union(
        joined_endpoints.select("origin", "code")
    ).withColumnRenamed("origin", "symbol")
