"""Graph algorithms and models recover known structure in synthetic data and have no look-ahead bias."""

from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    day,
    override_skew_threshold,
    collect_sorted_rows,
    run_jobs,
    write_inputs,
)
from themeloom.graphs import overlap
from themeloom.graphs.communities import detect_communities
from themeloom.graphs.components import connected_components
from themeloom.graphs.distances import shortest_distances
from themeloom.graphs.network import Network
from themeloom.graphs.peers import find_nearest_peers
from themeloom.graphs.suggestions import suggest_concepts
from themeloom.models.clusters import cluster_vectors
from themeloom.models.neighbours import find_nearest_neighbours
from themeloom.models.pure_returns import ridge_by_concept

EDGES_SCHEMA = "concept STRING, symbol STRING"


def random_vectors(spark, n_vectors, n_days):
    matrix = np.random.default_rng(1).standard_normal((n_vectors, n_days))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(matrix)]
    return matrix, spark.createDataFrame(rows, "id STRING, vector ARRAY<DOUBLE>")


def test_long_shuffled_chain_forms_one_connected_component(spark):
    chain = Random(1).sample(range(100), 100)
    edges_df = spark.createDataFrame(
        [*pairwise(chain), (500, 501), (501, 500), (600, 600)], "a INT, b INT"
    )
    assert dict(collect_sorted_rows(connected_components(edges_df))) == dict.fromkeys(
        chain, 0
    ) | {500: 500, 501: 500}


def test_cluster_concepts_handles_hub_stock_shared_by_all_concepts(spark):
    non_hub_stocks = {
        "a": "",
        "b": "1",
        "c": "234",
        "too large": "5678",
        "x": "ABCD",
        "y": "AEFG",
        "z": "BHIJK",
    }
    members_df = spark.createDataFrame(
        [(name, s) for name in non_hub_stocks for s in ["hub", *non_hub_stocks[name]]],
        EDGES_SCHEMA,
    )
    families = dict(
        collect_sorted_rows(overlap.cluster_concepts(members_df), "concept", "family")
    )
    assert families == {
        "a": "a",
        "b": "a",
        "c": "a",
        "too large": "too large",
        "x": "x",
        "y": "x",
        "z": "z",
    }


def make_hub_memberships(spark, n_concepts, hubs_of):
    """Build concepts with shared hub stocks and two to seven unique stocks each, plus a market-wide concept."""
    edges = [
        (f"c{n}", s)
        for n in range(n_concepts)
        for s in [*hubs_of(n), *(f"{n}.{k}" for k in range(2 + n % 6))]
    ]
    return spark.createDataFrame(
        [*edges, *{("market", symbol) for _, symbol in edges}], EDGES_SCHEMA
    )


@pytest.mark.parametrize(
    "hubs_of",
    [lambda n: "AB", lambda n: "ABCDE", lambda n: Random(n).sample("ABCD", 2)],
)
def test_candidate_pairs_scale_linearly_with_concept_count(spark, hubs_of):
    small_df, large_df = (
        overlap._generate_candidate_pairs(
            overlap._with_concept_size(make_hub_memberships(spark, n, hubs_of)), 0.25
        )
        for n in (120, 480)
    )
    assert large_df.count() <= min(5 * small_df.count(), 5 * 480)


def test_cluster_concepts_matches_brute_force(spark):
    rng = Random(2)
    stock_sets = {
        f"c{n:03d}": {
            str(int(rng.paretovariate(0.25))) for _ in range(rng.randint(1, 25))
        }
        for n in range(150)
    }
    expected = {name: name for name in stock_sets}
    for a, b in combinations(stock_sets, 2):
        if 4 * len(stock_sets[a] & stock_sets[b]) >= len(stock_sets[a] | stock_sets[b]):
            min_label, max_label = sorted((expected[a], expected[b]))
            expected = {
                name: min_label if family == max_label else family
                for name, family in expected.items()
            }
    members_df = spark.createDataFrame(
        [(name, symbol) for name in stock_sets for symbol in stock_sets[name]],
        EDGES_SCHEMA,
    )
    assert (
        dict(
            collect_sorted_rows(
                overlap.cluster_concepts(members_df), "concept", "family"
            )
        )
        == expected
    )
    assert 10 < len(set(expected.values())) < 140


def test_shared_stock_join_prunes_pairs_sharing_too_few_hubs(spark):
    members_df = make_hub_memberships(
        spark, 700, lambda n: "ABC" if n < 4 else Random(n).sample("ABCDE", 2)
    )
    pairs_df = (
        overlap._join_on_shared_stocks(overlap._with_concept_size(members_df), 3)
        .select("a", "b")
        .distinct()
    )
    assert pairs_df.where("b != 'market'").count() == 4 * 3 // 2


def test_shortest_distances_breaks_ties_by_source_name(spark):
    edges = [(concept, a + b) for a, b in pairwise("zpqrbst") for concept in (a, b)] + [
        ("island", "alone")
    ]
    sources_df = spark.createDataFrame(
        [("z",), ("b",), ("b",), ("unlisted",)], "concept STRING"
    )
    distances_df = shortest_distances(
        Network.of(spark.createDataFrame(edges, EDGES_SCHEMA)), sources_df
    )
    assert collect_sorted_rows(distances_df) == [
        *[("b", 0, "b"), ("island", None, None), ("p", 1, "z"), ("q", 2, "b")],
        *[("r", 1, "b"), ("s", 1, "b"), ("t", 2, "b"), ("z", 0, "z")],
    ]


def test_community_detection_recovers_sectors_despite_market_wide_concept(spark):
    rng = Random(1)
    stocks = {sector: [f"{sector}{i}" for i in range(12)] for sector in "abcd"}
    edges = [
        (f"{s} theme {n}", stock)
        for s in stocks
        for n in range(6)
        for stock in rng.sample(stocks[s], 7)
    ]
    edges += [("market", stock) for sector in stocks for stock in stocks[sector]]
    nodes_df = detect_communities(
        Network.of(spark.createDataFrame(edges, EDGES_SCHEMA))
    ).where("node != 'market'")
    sector_communities = {
        (node[0], community)
        for node, community in collect_sorted_rows(nodes_df, "node", "community")
    }
    assert (
        len(sector_communities)
        == len({community for _, community in sector_communities})
        == 4
    )


def test_peer_search_at_full_quality_is_exact(spark):
    rng = np.random.default_rng(1)
    profiles = rng.random((120, 12)) * (rng.random((120, 12)) < 1 / np.arange(1, 13))
    edges = [
        (f"c{c}", f"{s:03d}", float(profiles[s, c]))
        for s, c in zip(*profiles.nonzero())
    ]
    with override_skew_threshold(spark, 50):
        network = Network.of(
            spark.createDataFrame(edges, f"{EDGES_SCHEMA}, similarity DOUBLE")
        )
        peers = collect_sorted_rows(
            find_nearest_peers(network, n_peers=3, quality=1.0, every_place=True),
            "symbol",
            "place",
            "cosine",
        )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    expected = -np.sort(np.eye(120) - profiles @ profiles.T)[:, :3]
    assert [cosine for _, _, cosine in peers] == pytest.approx(expected.ravel())


def test_peer_search_refines_until_quality_target_is_met(spark):
    rng = np.random.default_rng(2)
    profiles = rng.random((300, 40)) * (rng.random((300, 40)) < np.r_[1, [0.15] * 39])
    edges = [
        (f"c{c}", f"{s:03d}", float(profiles[s, c]))
        for s, c in zip(*profiles.nonzero())
    ]
    peers_df = find_nearest_peers(
        Network.of(spark.createDataFrame(edges, f"{EDGES_SCHEMA}, similarity DOUBLE")),
        n_peers=5,
    )
    profiles /= np.linalg.norm(profiles, axis=1, keepdims=True)
    assert (
        np.sum(collect_sorted_rows(peers_df, "cosine"))
        >= 0.93 * np.sort(profiles @ profiles.T - np.eye(300))[:, -5:].sum()
    )


def test_random_walk_scores_converge_to_requested_tolerance(spark):
    edges = [("large", str(n)) for n in range(201)] + [
        ("rare" if n < 10 else "common", str(n)) for n in range(200)
    ]
    suggestions_df = suggest_concepts(
        Network.of(spark.createDataFrame(edges, EDGES_SCHEMA)), max_error=0.003
    )
    scores = dict(
        collect_sorted_rows(suggestions_df.where("symbol = '200'"), "concept", "score")
    )
    assert scores == pytest.approx({"common": 0.95, "rare": 0.05}, abs=0.01)


def test_neighbour_search_refines_low_quality_first_pass(spark):
    matrix, vectors_df = random_vectors(spark, 600, 20)
    correlations = collect_sorted_rows(
        find_nearest_neighbours(vectors_df, 3, block_size=8, n_probes=64), "correlation"
    )
    assert (
        np.sum(correlations)
        >= 0.93 * np.sort(matrix @ matrix.T - np.eye(600))[:, -3:].sum()
    )


def test_clustering_is_independent_of_input_partitioning(spark):
    _, vectors_df = random_vectors(spark, 60, 4)
    first_df, second_df = (
        cluster_vectors(df, 3) for df in (vectors_df, vectors_df.repartition(7))
    )
    assert collect_sorted_rows(first_df, "id", "cluster_no") == collect_sorted_rows(
        second_df, "id", "cluster_no"
    )


def test_clustering_iterates_until_convergence(spark):
    matrix, vectors_df = random_vectors(spark, 200, 3)
    clusters = dict(
        collect_sorted_rows(
            cluster_vectors(vectors_df, 6, iterations=1), "id", "cluster_no"
        )
    )
    labels = np.array([clusters[str(i)] for i in range(200)])
    centroids = np.array(
        [matrix[labels == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert (
        np.linalg.norm(matrix[:, None] - centroids, axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98


@pytest.mark.parametrize("n_vectors", [0, 1, 2])
def test_fewer_vectors_than_clusters_yields_singleton_clusters(spark, n_vectors):
    clusters_df = cluster_vectors(random_vectors(spark, n_vectors, 4)[1], 12)
    assert collect_sorted_rows(clusters_df, "cluster_no", "distance") == [
        (i, 0.0) for i in range(n_vectors)
    ]


def test_ridge_fits_constant_returns_with_intercept_only(spark):
    members_df = spark.range(30).selectExpr(
        "string(id % 4) AS concept", "string(id) AS symbol", "id / 30 AS similarity"
    )
    targets_df = spark.range(40).selectExpr("string(id) AS symbol", "0.1D AS target")
    assert (
        collect_sorted_rows(
            ridge_by_concept(members_df, targets_df), "coefficient", "intercept"
        )
        == [pytest.approx((0, 0.1))] * 4
    )


def test_predictions_have_no_lookahead_bias(spark, awkward_dir, tmp_path):
    tables = generate_edge_case_tables()
    tables["membership_log"] = [
        row
        for row in tables["membership_log"]
        if row["event_date"] and row["event_date"] <= day("09-30")
    ]
    tables["raw_heat"] = [
        row | {"val1": "999"} if str(row["obs_date"]).startswith("2023-12") else row
        for row in tables["raw_heat"]
    ]
    job_names = ("member_suggestions", "removal_risk", "breakout_forecast")
    baseline, altered = (
        run_jobs(spark, job_names, data_dir)
        for data_dir in (awkward_dir, write_inputs(tmp_path, **tables))
    )

    def collect_predictions(result):
        pdf = (
            result.result()
            .to_pandas()
            .drop(columns=["was_removed", "next_signal"], errors="ignore")
        )
        before_cutoff_pdf = (
            pdf[pdf.trade_date < day("12-01")] if "trade_date" in pdf else pdf
        )
        return sorted(before_cutoff_pdf.itertuples(index=False))

    for name in job_names:
        assert (
            collect_predictions(altered[name])
            == collect_predictions(baseline[name])
            != []
        )
