"""Overlap metrics, association rules and clustering for concepts that share stocks.

Concept pairs come from a self-join on symbol, so a market-wide concept adds just one row per
membership. The expensive case is a hub: a stock that belongs to very many concepts. When the output
needs all of a hub's pairs, a tiled join distributes them across tasks. Otherwise, concepts with the
same set of hubs are grouped and joined once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    expr,
    lit,
    sha2,
    shiftright,
    size,
    to_json,
    xxhash64,
)

from themeloom.functions.stats import EPSILON
from themeloom.graphs.components import connected_components
from themeloom.scaling.runtime import run_concurrently, materialize, scratch_table
from themeloom.scaling.series import SeriesScan
from themeloom.scaling.skew import (
    HotKeys,
    find_tiled_join_hot_keys,
    lookup_join,
    tiled_join,
)

_A_IS_SMALLER = "a_size < b_size OR (a_size = b_size AND a < b)"


def overlaps(members: DataFrame) -> DataFrame:
    """Return the shared stock count, Jaccard similarity and containment of each overlapping concept pair."""
    return _count_pairs(
        _join_concept_pairs(_with_concept_size(members), "symbol")
    ).selectExpr(
        "least(a, b) AS concept_a",
        "greatest(a, b) AS concept_b",
        "n_shared",
        "n_shared / (a_size + b_size - n_shared) AS jaccard",
        "n_shared / a_size AS containment",
    )


def association_rules(
    members: DataFrame, min_stocks: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Mine concept rules {A, B} -> C that meet the minimum support (`min_stocks`) and confidence.

    Triples are generated only from frequent pairs, using their smallest concept as the base.
    """
    sized_members = _with_concept_size(members)
    shared_stocks, n_stocks = run_concurrently(
        members.sparkSession,
        lambda: materialize(_join_on_shared_stocks(sized_members, min_stocks)),
        lambda: sized_members.select("symbol").distinct().count(),
    )
    frequent_pairs = (
        shared_stocks.groupBy("a", "b")
        .agg(expr("count(*) AS n_pair"))
        .filter(f"n_pair >= {min_stocks}")
    )
    pair_members = lookup_join(shared_stocks, frequent_pairs, "a", "b").selectExpr(
        "symbol", "a AS base", "a_size AS base_size", "b AS concept", "b_size AS size"
    )
    frequent_triples = (
        _join_concept_pairs(materialize(pair_members), "symbol", "base", "base_size")
        .groupBy("base", "a", "b", "base_size", "a_size", "b_size")
        .agg(expr("count(*) AS n_all"))
        .filter(f"n_all >= {min_stocks}")
    )
    rules = frequent_triples.selectExpr(
        "n_all",
        """stack(3, base, a, b, b_size,
                    base, b, a, a_size,
                    a, b, base, base_size) AS (a, b, implied_concept, implied_size)""",
    )
    return (
        lookup_join(rules, frequent_pairs, "a", "b")
        .filter(col("n_all") >= min_confidence * col("n_pair"))
        .selectExpr(
            "least(a, b) AS concept_a",
            "greatest(a, b) AS concept_b",
            "implied_concept",
            "n_pair",
            "n_all",
            "n_all / n_pair AS confidence",
            f"n_all / n_pair * {n_stocks} / implied_size AS lift",
        )
    )


def cluster_concepts(members: DataFrame, min_jaccard: float = 0.25) -> DataFrame:
    """Cluster concepts into the connected components of pairs with Jaccard similarity of at least `min_jaccard`.

    Each cluster's `family` label is its first concept name in sort order.
    """
    members = materialize(members.select("concept", "symbol"))
    concepts = materialize(_with_canonical_concepts(members))
    canonical_concepts = concepts.filter("concept = original").select("concept", "size")
    similar_pairs = _find_similar_pairs(
        materialize(lookup_join(members, canonical_concepts, "concept")), min_jaccard
    )
    components = connected_components(
        similar_pairs.union(concepts.select("concept", "original"))
    )
    assignments = materialize(
        concepts.join(
            components.withColumnRenamed("node", "concept"), "concept", "left"
        ).selectExpr("concept", "coalesce(component, concept) AS family")
    )
    cluster_sizes = (
        lookup_join(members, assignments, "concept")
        .groupBy("family")
        .agg(
            expr("count(DISTINCT concept) AS n_concepts"),
            expr("count(DISTINCT symbol) AS n_stocks"),
        )
    )
    return lookup_join(assignments, cluster_sizes, "family")


def _with_concept_size(members: DataFrame) -> DataFrame:
    """Return (symbol, concept, size) rows, where size is the concept's member count."""
    pairs = members.select("symbol", "concept")
    sizes = pairs.groupBy("concept").agg(expr("count(*) AS size"))
    return materialize(lookup_join(pairs, sizes, "concept"))


def _join_concept_pairs(sized_members: DataFrame, *keys: str) -> DataFrame:
    """Self-join on `keys` to produce concept pairs (`a`, `b`), where `a` sorts first by size and then name."""
    hot_keys = find_tiled_join_hot_keys(sized_members, *keys)
    left, right = (
        sized_members.selectExpr(*keys, f"concept AS {side}", f"size AS {side}_size")
        for side in "ab"
    )
    matches = tiled_join(left, right, (hot_keys, hot_keys), (["a"], ["b"]))
    return matches.filter(_A_IS_SMALLER)


def _tiled_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Join concepts `a` with concepts `b` on a key that may be skewed on either side."""
    hot_keys = run_concurrently(
        left.sparkSession,
        lambda: find_tiled_join_hot_keys(left, key),
        lambda: find_tiled_join_hot_keys(right, key),
    )
    return tiled_join(left, right, hot_keys, (["a"], ["b"]))


def _count_pairs(matches: DataFrame) -> DataFrame:
    return matches.groupBy("a", "b", "a_size", "b_size").agg(
        expr("count(*) AS n_shared")
    )


def _join_on_shared_stocks(sized_members: DataFrame, min_shared: int) -> DataFrame:
    """Pair concepts by symbol, guaranteeing complete results only for pairs sharing at least `min_shared` stocks.

    A hub is a stock whose concept pairs would outnumber all memberships. Hubs are excluded from the self-join and
    looked up afterwards, for pairs that share a non-hub stock or at least `min_shared` hubs.
    """
    hubs = scratch_table(
        sized_members.groupBy("symbol")
        .count()
        .filter(f"count > sqrt({sized_members.count()})")
        .select("symbol")
    )
    matches = _join_concept_pairs(
        sized_members.join(hubs, "symbol", "left_anti"), "symbol"
    )
    hub_sets = sized_members.join(hubs, "symbol").groupBy("concept", "size")
    hub_sets = materialize(
        hub_sets.agg(expr("sort_array(collect_list(symbol)) AS hubs"))
    )
    candidates = (
        matches.drop("symbol")
        .unionByName(_find_pairs_sharing_hubs(hub_sets, min_shared))
        .distinct()
    )
    for side in "ab":
        candidates = lookup_join(
            candidates, hub_sets.drop("size").toDF(side, f"{side}_hubs"), side
        )
    common_hubs = candidates.withColumn(
        "symbol", explode(array_intersect("a_hubs", "b_hubs"))
    )
    return matches.unionByName(common_hubs.select(*matches.columns))


def _find_pairs_sharing_hubs(hub_sets: DataFrame, min_shared: int) -> DataFrame:
    """Find concept pairs that share at least `min_shared` hubs by comparing deduplicated hub sets."""
    concepts = hub_sets.filter(size("hubs") >= min_shared).withColumn(
        "kind", sha2(to_json("hubs"), 256)
    )
    distinct_sets = concepts.select("kind", "hubs").distinct()
    set_members = distinct_sets.selectExpr(
        "explode(hubs) AS symbol", "kind AS concept", "size(hubs) AS size"
    )
    set_pairs = (
        _count_pairs(_join_concept_pairs(set_members, "symbol"))
        .filter(col("n_shared") >= min_shared)
        .select("a", "b")
    )
    related_sets = (
        set_pairs.union(set_pairs.select("b", "a"))
        .union(distinct_sets.select("kind", "kind"))
        .toDF("own_kind", "kind")
    )
    left = concepts.selectExpr(
        "kind AS own_kind", "concept AS a", "size AS a_size"
    ).join(related_sets, "own_kind")
    right = concepts.selectExpr("kind", "concept AS b", "size AS b_size")
    return (
        _tiled_join(materialize(left), right, "kind")
        .filter(_A_IS_SMALLER)
        .select("a", "a_size", "b", "b_size")
    )


def _with_canonical_concepts(members: DataFrame) -> DataFrame:
    """Return each concept with its size and canonical concept (`original`).

    The canonical concept is the first by name with the same member set, compared by a 128-bit fingerprint.
    """
    concepts = members.groupBy("concept").agg(
        expr("count(*) AS size"),
        expr("bit_xor(xxhash64(1, symbol)) AS left_print"),
        expr("bit_xor(xxhash64(2, symbol)) AS right_print"),
    )
    fingerprint_cols = ("size", "left_print", "right_print")
    canonical_concepts = concepts.groupBy(*fingerprint_cols).agg(
        F.min("concept").alias("original")
    )
    return lookup_join(concepts, canonical_concepts, *fingerprint_cols).select(
        "concept", "size", "original"
    )


def _find_similar_pairs(sized_members: DataFrame, min_jaccard: float) -> DataFrame:
    """Return a subset of the pairs meeting `min_jaccard` that has the same connected components as the full set."""
    members_by_side = {
        side: sized_members.selectExpr(f"concept AS {side}", "symbol") for side in "ab"
    }
    shared_stocks = (
        _generate_candidate_pairs(sized_members, min_jaccard)
        .join(members_by_side["a"], "a")
        .join(members_by_side["b"], ["b", "symbol"])
    )
    meets_threshold = col("n_shared") >= min_jaccard * expr(
        "a_size + b_size - n_shared"
    )
    return _count_pairs(shared_stocks).filter(meets_threshold).select("a", "b")


def _generate_candidate_pairs(
    sized_members: DataFrame, min_jaccard: float
) -> DataFrame:
    """Generate candidate pairs for exact Jaccard verification using prefix and positional filtering.

    Each concept's stocks are ordered by ascending degree. Its suffix at a stock is that stock and all later ones,
    and `tail` is the suffix length. Two concepts cannot overlap by more than their suffixes at their first shared
    stock, so both suffixes must be long enough. Among concepts with the same suffix, the smallest is similar to
    every concept that any of them matches through that suffix, and to the matching concepts in the group too.
    Only this representative is joined against the rest, so hubs produce stars instead of cliques.
    """
    degrees = sized_members.groupBy("symbol").agg(expr("-count(*) AS minus_degree"))
    hash_cols = {
        f"imprint_{seed}": shiftright(xxhash64(lit(seed), "symbol"), 32)
        for seed in range(3)
    }
    scan = SeriesScan(["minus_degree", "symbol"], totals={"tail": lit(1), **hash_cols})
    suffixes = scan.over(
        lookup_join(sized_members, degrees, "symbol"),
        HotKeys.find(sized_members, "concept"),
    )
    suffixes = materialize(
        suffixes.filter(
            f"minus_degree < -1 AND tail >= {min_jaccard}D * size - {EPSILON}"
        )
    )

    # Minimum overlap needed to reach `min_jaccard`, as a fraction of the sum of both concept sizes.
    min_overlap_ratio = min_jaccard / (1 + min_jaccard) - EPSILON
    representatives = suffixes.groupBy("symbol", "tail", *hash_cols).agg(
        expr("min(struct(size, concept)) AS least")
    )
    matches = _tiled_join(
        suffixes.selectExpr(
            "symbol", "concept AS a", "size AS a_size", "tail AS a_tail"
        ),
        materialize(
            representatives.selectExpr(
                "symbol", "least.concept AS b", "least.size AS b_size", "tail AS b_tail"
            )
        ),
        "symbol",
    )
    candidates = matches.filter(
        f"a != b AND least(a_tail, b_tail) >= {min_overlap_ratio}D * (a_size + b_size)"
    )
    pair_expr = f"IF({_A_IS_SMALLER}, (a, a_size, b, b_size), (b AS a, b_size AS a_size, a AS b, a_size AS b_size))"
    return scratch_table(
        candidates.selectExpr(f"{pair_expr} AS pair").select("pair.*").distinct()
    )
