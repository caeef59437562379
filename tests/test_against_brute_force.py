"""Validate models and estimates against dense NumPy computations or holdout outcomes after the training period."""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.all_pairs import expected_theme_candidates
from tests.support import override_skew_threshold, run_jobs, run_sql
from themeloom.jobs import JOBS
from themeloom.plain_sql import has_plain_sql

MODEL_JOBS = [name for name in JOBS if not has_plain_sql(name)]
TRAINING_END = date(2023, 9, 30)


@dataclass
class Case:
    """A test dataset and its job results. Only realistic data contains predictive signal."""

    data_dir: str
    results: dict
    is_realistic: bool

    def result(self, name: str) -> pd.DataFrame:
        return self.results[name].result().to_pandas()

    def sql(self, name: str) -> pd.DataFrame:
        return run_sql(name, self.data_dir).to_pandas()

    def similarities(self) -> pd.DataFrame:
        members = self.sql("current_members").query("similarity > 0")
        return members.pivot(
            index="symbol", columns="concept", values="similarity"
        ).fillna(0)

    def concept_vectors(self) -> pd.DataFrame:
        return_index = self.sql("concept_return_index_asof")
        returns = return_index.pivot(
            index="concept", columns="trade_date", values="weighted_return"
        )
        returns = returns[returns.max(axis=1) - returns.min(axis=1) >= 1e-9]
        return normalize_rows(returns.sub(returns.mean(axis=1), axis=0))


@pytest.fixture(scope="module", params=["sample", "awkward with hot keys"])
def case(request, spark, data_root, awkward_dir):
    if request.param == "sample":
        return Case(
            f"{data_root}/sf0.01",
            run_jobs(spark, MODEL_JOBS, f"{data_root}/sf0.01"),
            True,
        )
    with override_skew_threshold(spark, 6):
        return Case(awkward_dir, run_jobs(spark, MODEL_JOBS, awkward_dir), False)


def normalize_rows(matrix):
    return matrix.div(np.linalg.norm(matrix, axis=1), axis=0)


def roc_auc(labels, scores):
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def check_neighbour_lists(neighbours, vectors, k):
    """Validate (id, rank, neighbour id, score) rows and return the actual and exact top-k scores by rank."""
    query_ids, ranks, neighbour_ids, scores = (
        neighbours[column].to_numpy() for column in neighbours
    )
    row_indices = vectors.index.get_indexer(query_ids)
    column_indices = vectors.index.get_indexer(neighbour_ids)
    exact = vectors.to_numpy() @ vectors.to_numpy().T
    np.fill_diagonal(exact, 0)
    np.testing.assert_allclose(scores, exact[row_indices, column_indices], atol=1e-9)
    assert (
        len(set(zip(query_ids, neighbour_ids)))
        == len(set(zip(query_ids, ranks)))
        == len(neighbours)
        and scores.min() > 0
    )
    actual = np.zeros((len(vectors), k))
    actual[row_indices, ranks - 1] = scores
    assert (np.diff(actual) <= 0).all()
    return actual, -np.sort(-exact.clip(0))[:, :k]


def test_distinct_stock_estimates(case):
    events = case.sql("dated_events")
    labels = [
        events.event_date.astype(str).str[:7],
        events.event_date.astype(str).str[:4],
        "all",
    ]
    keys = ["concept", "period_label"]
    exact = (
        pd.concat(events.assign(period_label=label) for label in labels)
        .groupby(keys)
        .symbol
    )
    estimates = case.result("approx_distinct_stocks").set_index(keys).sort_index()
    assert estimates.n_rows.to_dict() == exact.size().to_dict()
    assert (
        (estimates.n_stocks - exact.nunique()).abs() <= 0.03 * exact.nunique()
    ).all()


def test_return_quantile_estimates(case):
    returns = case.sql("member_returns").dropna()
    groups = returns.groupby(
        ["concept", returns.trade_date.astype(str).str[:7]]
    ).pct_chg.agg(sorted)
    estimates = case.result("approx_member_return_quantiles")
    assert len(estimates) == len(groups)
    for row in estimates.itertuples():
        exact = groups[row.concept, str(row.month_end)[:7]]
        assert row.n_values == len(exact)
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            low = math.floor((quantile - 0.01) * len(exact))
            high = math.ceil((quantile + 0.01) * len(exact)) + 1
            assert (
                exact[max(low, 1) - 1] - 1e-12
                <= estimate
                <= exact[min(high, len(exact)) - 1] + 1e-12
            )


def test_pagerank_matches_exact_solution(case):
    weights = case.similarities()
    nodes = [("stock", name) for name in weights.index] + [
        ("concept", name) for name in weights.columns
    ]
    adjacency = np.zeros((len(nodes), len(nodes)))
    adjacency[: len(weights), len(weights) :] = weights
    adjacency += adjacency.T
    system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
    scores = (
        case.result("concept_stock_centrality").set_index(["node_kind", "node"]).score
    )
    assert scores.to_dict() == pytest.approx(dict(zip(nodes, exact)), rel=1e-7, abs=0)


def test_communities_cover_all_nodes_and_report_correct_modularity(case):
    edges = case.sql("current_members")
    nodes = case.result("stock_communities")
    community = nodes.set_index(["node_kind", "node"]).community
    assert len(nodes) == edges.concept.nunique() + edges.symbol.nunique()
    left = edges.concept.map(community["concept"])
    right = edges.symbol.map(community["stock"])
    expected = (
        left.value_counts(normalize=True) * right.value_counts(normalize=True)
    ).sum()
    assert nodes.modularity.unique() == pytest.approx(
        [(left == right).mean() - expected]
    )
    assert (
        nodes.groupby("community").node.transform("size")
        == nodes.n_concepts + nodes.n_stocks
    ).all()
    assert nodes.modularity[0] > (0.45 if case.is_realistic else 0.2)


def test_approx_peer_scores_are_close_to_exact_top_k(case):
    actual, exact = check_neighbour_lists(
        case.result("approx_stock_peers"), normalize_rows(case.similarities()), 10
    )
    assert actual.sum() >= 0.95 * exact.sum() and ((actual > 0) == (exact > 0)).all()


def test_every_place_option_bounds_peer_score_error_at_each_rank(spark, case):
    neighbours = JOBS["approx_stock_peers"](
        spark, case.data_dir, every_place=True
    ).toPandas()
    actual, exact = check_neighbour_lists(
        neighbours, normalize_rows(case.similarities()), 10
    )
    assert (actual >= 0.92 * exact - 1e-12).all()


def test_approx_correlated_concept_scores_are_close_to_exact_top_k(case):
    actual, exact = check_neighbour_lists(
        case.result("approx_correlated_concepts"), case.concept_vectors(), 5
    )
    assert actual.sum() >= 0.95 * exact.sum()


def test_concepts_are_assigned_to_nearest_centroid(case):
    vectors = case.concept_vectors()
    clusters = case.result("concept_clusters").set_index("concept").sort_index()
    centroids = vectors.groupby(clusters.cluster_no).mean()
    distances = np.linalg.norm(
        vectors.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[
        np.arange(len(vectors)), centroids.index.get_indexer(clusters.cluster_no)
    ]
    np.testing.assert_allclose(clusters.distance, assigned_distances, atol=1e-9)
    assert (
        10 <= len(centroids) <= 12
        and (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    )


def test_principal_components_match_dense_svd(case):
    returns = case.sql("daily_returns").pivot(
        index="symbol", columns="trade_date", values="pct_chg"
    )
    _, singular_values, right_vectors = np.linalg.svd(
        returns.sub(returns.mean(axis=1), axis=0).fillna(0), False
    )
    components = (
        case.result("return_principal_components")
        .sort_values("trade_date")
        .groupby("component")
    )
    assert list(components.groups) == [1, 2, 3]
    for (_, rows), singular_value, vector in zip(
        components, singular_values, right_vectors
    ):
        np.testing.assert_allclose(
            rows.loading, vector * np.sign(max(vector, key=abs)), atol=1e-8
        )
        np.testing.assert_allclose(
            rows.explained_share, singular_value**2 / (singular_values**2).sum()
        )


def test_ridge_loss_is_within_tolerance_of_optimum(case):
    target = case.sql("daily_returns").groupby("symbol").pct_chg.mean()
    members = case.sql("current_members").query("symbol in @target.index")
    features = members.pivot(
        index="symbol", columns="concept", values="similarity"
    ).reindex(target.index)
    model = case.result("pure_concept_returns").set_index("concept").sort_index()
    assert model.n_stocks.to_dict() == features.count().to_dict()
    x = features.fillna(0).to_numpy()
    y = target.to_numpy()

    def ridge_loss(coefficients, intercept):
        return (
            (y - intercept - x @ coefficients) ** 2
        ).sum() + coefficients @ coefficients

    centred = x - x.mean(axis=0)
    optimum = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ y)
    assert ridge_loss(model.coefficient, model.intercept.iloc[0]) <= 1.001 * ridge_loss(
        optimum, (y - x @ optimum).mean()
    )


def test_suggestions_exclude_training_pairs_and_beat_popularity_baseline(case):
    events = case.sql("dated_events")
    suggestions = case.result("member_suggestions")
    train = events[events.event_date <= TRAINING_END].drop_duplicates(
        ["symbol", "concept"]
    )
    by_popularity = (
        train.groupby("concept")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_pairs = {
        (symbol, concept)
        for symbol, concepts in train.groupby("symbol").concept
        for concept in by_popularity.difference(concepts, sort=False)[:10]
    }
    pairs = set(zip(suggestions.symbol, suggestions.concept))
    assert len(pairs) == len(suggestions) == len(baseline_pairs) and not pairs & set(
        zip(train.symbol, train.concept)
    )
    assert (
        suggestions.sort_values("place")
        .groupby("symbol")
        .score.is_monotonic_decreasing.all()
    )
    if case.is_realistic:
        added = events[(events.event_date > TRAINING_END) & (events.status == "ADD")]
        added = set(zip(added.symbol, added.concept))
        assert len(pairs & added) > 2 * len(baseline_pairs & added)


def test_removal_risk_auc_beats_similarity_baseline(case):
    events = case.sql("dated_events").sort_values(["event_date", "seq"])
    members = (
        events[events.event_date <= TRAINING_END]
        .groupby(["concept", "symbol"])
        .last()
        .query("status == 'ADD'")
    )
    removed = events[
        events.event_date.between(date(2023, 10, 1), date(2023, 12, 29))
        & (events.status == "REMOVE")
    ]
    risk = case.result("removal_risk").set_index(["concept", "symbol"]).sort_index()
    assert (
        risk.similarity.equals(members.similarity)
        and risk.probability.between(0, 1).all()
    )
    assert (
        risk.was_removed == risk.index.isin(list(zip(removed.concept, removed.symbol)))
    ).all()
    if case.is_realistic:
        baseline = roc_auc(risk.was_removed, -risk.similarity)
        assert roc_auc(risk.was_removed, risk.probability) > baseline + 0.05


def test_breakout_forecast_log_loss_beats_constant_baseline(case):
    heat_index = case.sql("concept_heat_index").sort_values(["trade_date", "seq"])
    heat_index["next_signal"] = heat_index.groupby("concept").signal.shift(-1)
    expected = (
        heat_index[heat_index.trade_date > TRAINING_END]
        .set_index(["concept", "seq"])
        .next_signal.dropna()
    )
    forecast = case.result("breakout_forecast").set_index(["concept", "seq"])
    assert (
        len(forecast) == len(expected)
        and forecast.next_signal.to_dict() == expected.to_dict()
    )
    assert forecast.probability.between(0, 1, inclusive="neither").all()

    def log_loss(probability):
        return -np.log(
            np.where(forecast.next_signal == 1, probability, 1 - probability)
        ).mean()

    if case.is_realistic:
        assert log_loss(forecast.probability) < 0.92 * log_loss(
            forecast.next_signal.mean()
        )


@pytest.mark.parametrize("prices", ["stock_returns", "session_returns"])
def test_emerging_concepts_match_all_pairs_reference(case, prices):
    quotes = (
        pd.read_parquet(f"{case.data_dir}/{prices}.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
    )
    quotes = quotes[pd.to_datetime(quotes.trade_date).dt.year == 2023]
    returns = quotes.pivot_table(index="trade_date", columns="symbol", values="pct_chg")
    expected = expected_theme_candidates(
        returns,
        list(
            case.sql("current_members")[["concept", "symbol"]].itertuples(index=False)
        ),
    )
    rows = [
        tuple(row.values())
        for row in case.results["emerging_concepts"].result().to_pylist()
    ]
    assert sorted(row[1:] for row in rows if row[0] == prices) == expected and (
        rows or not case.is_realistic
    )
