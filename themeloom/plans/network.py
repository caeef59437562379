"""Graph analytics jobs on the current concept-stock membership network."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from themeloom.defaults import PERIOD_END, PERIOD_START, TRAINING_END
from themeloom.graphs import (
    centrality,
    communities,
    distances,
    overlap,
    peers,
    suggestions,
)
from themeloom.graphs.network import Network
from themeloom.operators import heat, membership
from themeloom.plans.loading import load_members, load_signals
from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.sources.inputs import read_table


def concept_overlap(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Count shared members for each overlapping concept pair to identify related or redundant concepts."""
    return overlap.overlaps(load_members(spark, data_dir, as_of))


def concept_association_rules(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    min_stocks: int = 3,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules where membership in two concepts predicts membership in a third."""
    return overlap.association_rules(
        load_members(spark, data_dir, as_of), min_stocks, min_confidence
    )


def concept_families(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    min_jaccard: float = 0.25,
) -> DataFrame:
    """Group concepts into families: connected components of the pairs whose overlap meets `min_jaccard`."""
    return overlap.cluster_concepts(load_members(spark, data_dir, as_of), min_jaccard)


def concept_stock_centrality(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Compute similarity-weighted PageRank for every concept and stock in the membership network."""
    return centrality.pagerank(
        Network.of(load_members(spark, data_dir, as_of).filter("similarity > 0"))
    )


def signal_contagion_distance(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    min_similarity: float = 0.7,
) -> DataFrame:
    """Compute each concept's shortest-path distance, via shared core stocks, to a breakout in the last seven days."""
    core_members_df = (
        load_members(spark, data_dir, end)
        .filter(col("similarity") >= min_similarity)
        .drop("similarity")
    )

    def load_recent_breakouts() -> DataFrame:
        breakouts_df = heat.get_breakouts(load_signals(spark, data_dir, start, end))
        return materialize(
            breakouts_df.filter(col("signal_date") > end - timedelta(days=7))
        )

    return distances.shortest_distances(
        *run_concurrently(
            spark, lambda: Network.of(core_members_df), load_recent_breakouts
        )
    )


def stock_communities(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    min_improvement: float = 0.002,
) -> DataFrame:
    """Detect densely connected communities of concepts and stocks that can serve as sector proxies."""
    network = Network.of(load_members(spark, data_dir, as_of).drop("similarity"))
    return communities.detect_communities(network, min_improvement)


def approx_stock_peers(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    n_peers: int = 10,
    every_place: bool = False,
) -> DataFrame:
    """Find each stock's nearest peers by the cosine similarity of their concept profiles."""
    network = Network.of(load_members(spark, data_dir, as_of).filter("similarity > 0"))
    return peers.find_nearest_peers(network, n_peers, every_place=every_place)


def member_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = TRAINING_END,
    n_suggestions: int = 10,
    max_error: float = 0.01,
) -> DataFrame:
    """Suggest concepts in which each stock has no membership history, using only events up to `as_of`."""
    events_df = membership.filter_events_until(
        read_table(spark, data_dir, "membership_log"), as_of
    )
    network = Network.of(events_df.select(*membership.PAIR_KEY).distinct())
    return suggestions.suggest_concepts(network, n_suggestions, max_error)
