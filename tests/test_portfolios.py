"""Check tracking baskets against the exact optimum, and value at risk against reference SQL and a hand-computed case."""

from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.awkward_data import SYMBOLS, generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    day,
    make_event,
    override_skew_threshold,
    make_quote,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)
from themeloom.models.simplex import fit_nonnegative_weights, fit_sparse_weights
from themeloom.plans.portfolios import concept_tracking_baskets, concept_value_at_risk


def distance_to_convex_hull(points):
    """Return the distance from the origin to the convex hull of the row vectors by enumerating every face."""
    distances = []
    for size in range(1, len(points) + 1):
        for first, *others in combinations(points, size):
            edges = np.reshape(others, (size - 1, len(first))) - first
            coefficients = np.linalg.lstsq(edges.T, -first)[0]
            if (coefficients >= 0).all() and coefficients.sum() <= 1:
                distances.append(np.linalg.norm(first + coefficients @ edges))
    return min(distances)


@pytest.mark.parametrize("n_days", [1, 3, 40])
def test_nonnegative_weights_are_optimal_with_duplicate_and_outlier_series(n_days):
    for seed in range(40):
        rng = np.random.default_rng(seed)
        active_returns = rng.standard_normal(
            (7, n_days)
        ) + seed % 3 * rng.standard_normal(n_days)
        active_returns[1], active_returns[2], active_returns[3] = (
            active_returns[0],
            1000 * active_returns[2],
            active_returns[3] * (seed % 10 > 0),
        )
        weights = fit_nonnegative_weights(active_returns)
        assert weights.min() >= 0 and weights.sum() == pytest.approx(1)
        assert np.linalg.norm(weights @ active_returns) == pytest.approx(
            distance_to_convex_hull(active_returns), abs=1e-9
        )


def test_sparse_weights_prefer_offsetting_pair_over_first_candidates():
    active_returns = np.random.default_rng(0).standard_normal((12, 60))
    active_returns[11] = -3 * active_returns[10]
    assert fit_sparse_weights(active_returns, 3) == pytest.approx(
        [0] * 10 + [0.75, 0.25]
    )


def assert_valid_baskets(baskets, data_dir):
    intervals = run_sql("nonzero_exposures", data_dir).to_pandas()
    end = day("12-31")
    holdings = intervals[
        (intervals.exposure > 0)
        & (intervals.valid_from <= end)
        & (intervals.valid_through >= end)
    ]
    returns = (
        run_sql("daily_returns", data_dir)
        .to_pandas()
        .pivot(index="symbol", columns="trade_date")["pct_chg"]
    )
    baskets = dict(list(baskets.groupby("concept")))
    assert baskets
    for concept, stocks in holdings.groupby("concept"):
        eligible = stocks[stocks.symbol.isin(returns.index)].round({"exposure": 9})
        if len(eligible) > 10:
            basket = baskets.pop(concept)
            target = np.average(
                returns.reindex(stocks.symbol).fillna(0),
                axis=0,
                weights=stocks.exposure,
            )
            active_returns = (returns.fillna(0) - target) / np.sqrt(len(target))
            top_symbols = eligible.sort_values(
                ["exposure", "symbol"], ascending=[False, True]
            ).symbol[:10]
            tracking_error = np.linalg.norm(
                basket.weight.to_numpy() @ active_returns.loc[basket.symbol]
            )
            assert (
                len(basket) <= 10
                and basket.symbol.is_unique
                and basket.symbol.isin(eligible.symbol).all()
            )
            assert basket.weight.min() > 0 and basket.weight.sum() == pytest.approx(
                1, abs=1e-12
            )
            assert basket.tracking_error.to_numpy() == pytest.approx(
                tracking_error, abs=1e-9
            )
            assert (
                tracking_error
                <= distance_to_convex_hull(active_returns.loc[top_symbols].to_numpy())
                + 1e-9
            )
    assert not baskets


def test_baskets_on_sample_data(spark, data_root):
    assert_valid_baskets(
        concept_tracking_baskets(spark, f"{data_root}/sf0.01").toPandas(),
        f"{data_root}/sf0.01",
    )


def test_baskets_on_edge_case_data_with_hot_keys(spark, awkward_dir):
    with override_skew_threshold(spark, 20):
        assert_valid_baskets(
            concept_tracking_baskets(spark, awkward_dir).toPandas(), awkward_dir
        )


@pytest.mark.parametrize("hot_key_rows", [20, 200])
def test_value_at_risk_on_extended_edge_case_data_with_hot_keys(
    spark, tmp_path, hot_key_rows
):
    tables = generate_edge_case_tables()
    pct_changes = np.random.default_rng(0).standard_normal((50, 12))
    for (week, stock_idx), pct_chg in np.ndenumerate(pct_changes):
        tables["stock_returns"].append(
            make_quote(
                day("01-03") + timedelta(weeks=week), SYMBOLS[stock_idx], pct_chg
            )
        )
    tables["membership_log"].append(
        make_event("short", SYMBOLS[1], "01-02", similarity=-0.5, seq=10**6)
    )
    data_dir = write_inputs(tmp_path, **tables)
    expected = run_sql("concept_value_at_risk", data_dir)
    assert True in expected["is_breach"].to_pylist()
    with override_skew_threshold(spark, hot_key_rows):
        assert_same_rows(concept_value_at_risk(spark, data_dir).toArrow(), expected)


def test_value_at_risk_uses_pre_membership_returns_and_excludes_ties_from_breaches(
    spark, tmp_path
):
    log = [
        make_event("AI", "A", "01-01", similarity=0.25),
        make_event("AI", "B", "01-05", similarity=0.75),
    ]
    log += [
        make_event("unpriced", "C", "01-05"),
        make_event("hedged", "A", "01-01"),
        make_event("hedged", "B", "01-01", "ADD", -0.5),
    ]
    pct_changes = {
        "A": [-4.0, -8.0, -4.0, -4.0, -16.0],
        "B": [9.0, 4.0, None, -8.0, 0.0],
    }
    returns = [
        make_quote(f"01-0{n}", symbol, pct_chg)
        for symbol in pct_changes
        for n, pct_chg in enumerate(pct_changes[symbol], start=1)
    ]
    data_dir = write_inputs(tmp_path, membership_log=log, stock_returns=returns)
    assert collect_sorted_rows(
        concept_value_at_risk(spark, data_dir, n_scenarios=3, n_worst=2)
    ) == [
        ("AI", day("01-04"), 4, 6, 4, False),
        ("AI", day("01-05"), 1, 4, 4, True),
        ("unpriced", day("01-05"), 0, 0, 0, False),
    ]


@pytest.mark.parametrize("job", [concept_tracking_baskets, concept_value_at_risk])
def test_empty_returns_produce_empty_output(spark, tmp_path, job):
    log = [make_event("AI", f"S{i}", "01-02") for i in range(12)]
    assert (
        collect_sorted_rows(job(spark, write_inputs(tmp_path, membership_log=log)))
        == []
    )
