"""Emerging themes match a brute-force all-pairs search. All returns are synthetic, with injected correlated groups."""

from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.all_pairs import find_correlated_groups, expected_theme_candidates
from tests.support import day, make_event, make_quote, collect_sorted_rows, write_inputs
from themeloom.models import pearson
from themeloom.models.correlated_groups import CorrelationSearch
from themeloom.models.emerging import ThemeScreen
from themeloom.operators.returns import Market
from themeloom.plans.models import emerging_concepts
from themeloom.scaling.runtime import spread

N_EARLIER, N_RECENT = 100, 80
DAYS = [day("09-01") + timedelta(offset) for offset in range(-N_EARLIER, N_RECENT)]


def make_quotes(returns):
    return [
        make_quote(DAYS[day_no], f"{stock:04d}", pct_chg)
        for (stock, day_no), pct_chg in np.ndenumerate(returns)
    ]


def collect_candidates(spark, returns, memberships, screen):
    market = Market.of(
        spark.createDataFrame(pa.Table.from_pylist(make_quotes(returns)))
    )
    members_df = spark.createDataFrame(
        [(name, f"{stock:04d}") for name, stock in memberships],
        "concept STRING, symbol STRING",
    )
    return collect_sorted_rows(screen.candidates(market, members_df, DAYS[N_EARLIER]))


def make_synthetic_market():
    """Build returns and memberships with groups that narrowly pass or fail each rule, starting at stocks 0, 10, 20, etc."""
    rng = np.random.default_rng(1)
    returns = rng.standard_normal((150, len(DAYS))) + 0.4 * rng.standard_normal(
        len(DAYS)
    )
    new, half_covered, covered, old, min_history, short_history = (
        np.arange(start, start + 6) for start in range(0, 60, 10)
    )
    for stocks in (
        new,
        half_covered,
        covered,
        min_history,
        short_history,
        [60, 61, 62],
    ):
        returns[stocks, N_EARLIER:] += 3 * rng.standard_normal(N_RECENT)
    returns[old] += 3 * rng.standard_normal(len(DAYS))
    # A chain in which adjacent stocks are correlated but the two ends are not.
    angles = np.linspace(0, np.pi / 2 + 0.4, 6)
    returns[70:76, N_EARLIER:] += (
        9 * np.c_[np.cos(angles), np.sin(angles)] @ rng.standard_normal((2, N_RECENT))
    )
    returns[80:86] = 0.1
    returns[80, -1], returns[81, -2], returns[80, -2], returns[81, -1] = (
        5,
        5,
        np.nan,
        np.nan,
    )
    (
        returns[min_history, :-40],
        returns[short_history, :-39],
        returns[5, :-50],
        returns[4, -20:],
    ) = (np.nan,) * 4
    return returns, [
        *(("half", stock) for stock in half_covered[:3]),
        *(("most", stock) for stock in covered[:4]),
    ]


@pytest.mark.parametrize(
    "search",
    [CorrelationSearch(block_size=16), CorrelationSearch(recall=1, block_size=5)],
)
def test_proposes_only_new_cohesive_groups_not_covered_by_a_concept(spark, search):
    returns, memberships = make_synthetic_market()
    candidates = collect_candidates(spark, returns, memberships, ThemeScreen(search))
    returns_pdf = pd.DataFrame(returns.T, index=DAYS).rename(columns="{:04d}".format)
    assert candidates == expected_theme_candidates(
        returns_pdf, [(name, f"{stock:04d}") for name, stock in memberships]
    )
    assert Counter(row[0] for row in candidates) == {"0000": 6, "0010": 6, "0040": 6}


def test_screens_tables_independently_and_can_ignore_market_wide_concepts(
    spark, tmp_path
):
    returns, memberships = make_synthetic_market()
    log = [
        make_event(name, f"{stock:04d}", "01-02")
        for name, stock in [*memberships, *(("market", n) for n in range(6, 150))]
    ]
    data_dir = write_inputs(
        tmp_path, membership_log=log, session_returns=make_quotes(returns)
    )
    for options, expected_ids in (({}, [0]), ({"market_wide_share": 0.5}, [0, 10, 40])):
        candidates = set(
            collect_sorted_rows(
                emerging_concepts(spark, data_dir, **options), "prices", "candidate"
            )
        )
        assert candidates == {
            ("session_returns", f"{group_id:04d}") for group_id in expected_ids
        }


def make_series_df(spark, matrix):
    series = pa.array(list(matrix), pa.list_(pa.float64()), from_pandas=True)
    return spark.createDataFrame(
        pa.table({"id": [f"{n:04d}" for n in range(len(matrix))], "series": series})
    )


def pairs_within(groups):
    return {
        pair
        for members in groups
        for pair in combinations(sorted(map(int, members)), 2)
    }


def test_blocking_meets_recall_target_for_near_threshold_groups_with_few_blocks(
    spark, monkeypatch
):
    monkeypatch.delattr("themeloom.models.correlated_groups.tiles")
    rng = np.random.default_rng(2)
    search = CorrelationSearch(recall=0.95, block_size=64)
    matrix = rng.standard_normal((4000, N_RECENT))
    matrix[:800] += 1.5 * rng.standard_normal((200, N_RECENT)).repeat(4, axis=0)
    matrix[:800:7, :35] = np.nan
    correlations = pd.DataFrame(matrix[:800].T).corr().to_numpy()
    edges = set(zip(*np.nonzero(np.triu(correlations, 1) >= 0.7)))
    connected_pairs = pairs_within(find_correlated_groups(correlations))
    found_pairs = pairs_within(
        search.groups(make_series_df(spark, matrix))
        .toPandas()
        .groupby("group")["id"]
        .agg(list)
    )
    assert len(found_pairs & edges) >= search.recall * len(edges) > 400
    # One missed edge can disconnect several pairs.
    assert found_pairs <= connected_pairs and len(found_pairs) >= 0.9 * len(
        connected_pairs
    )
    assert search.n_divisions(len(matrix)) * search.block_size < len(matrix) / 3


def test_work_per_stock_grows_slower_than_sqrt_of_stock_count():
    assert CorrelationSearch().n_divisions(
        2_000_000
    ) < 10 * CorrelationSearch().n_divisions(20_000)


def test_group_larger_than_block_size_stays_intact_and_measured_recall_detects_split(
    spark,
):
    rng = np.random.default_rng(3)
    search = CorrelationSearch(block_size=32, n_probes=2000)
    matrix = rng.standard_normal((1500, N_RECENT))
    matrix[:500] += 20 * rng.standard_normal(N_RECENT)
    series_df = make_series_df(spark, matrix)
    groups_df = search.groups(series_df)
    assert collect_sorted_rows(groups_df) == [
        (f"{stock:04d}", "0000") for stock in range(500)
    ]
    split_groups_df = groups_df.selectExpr(
        "id", "IF(id < '0250', '0000', '0250') AS group"
    )
    assert search.measured_recall(series_df, split_groups_df) == pytest.approx(
        249 / 499
    )


def test_shuffled_rows_per_stock_do_not_grow_with_stock_count(spark, monkeypatch):
    shuffled_dfs = []
    monkeypatch.setattr(
        "themeloom.models.blocks.spread",
        lambda rows, key: shuffled_dfs.append(rows) or spread(rows, key),
    )
    for n_stocks in (200, 2000):
        matrix = np.random.default_rng(4).standard_normal((n_stocks, N_RECENT))
        assert (
            CorrelationSearch(block_size=16)
            .groups(make_series_df(spark, matrix))
            .isEmpty()
        )
    small_df, large_df = shuffled_dfs
    assert large_df.count() == 10 * small_df.count()
    assert "vector" not in large_df.columns


@pytest.mark.parametrize("threshold", [0.5, 0.7, 0.9])
def test_finds_correlated_pairs_when_missing_values_mask_most_variance(threshold):
    rng = np.random.default_rng(5)
    matrix = rng.standard_normal((600, N_RECENT))
    matrix += (threshold / (1 - threshold)) ** 0.5 * rng.standard_normal(
        (300, N_RECENT)
    ).repeat(2, axis=0)
    for stock in range(0, 600, 2):
        missing_days = rng.permutation(N_RECENT)[: rng.integers(42)]
        matrix[stock, missing_days], matrix[stock + 1, missing_days] = (
            np.nan,
            rng.normal(0, 30),
        )
        matrix[stock : stock + 2, missing_days[::3]] = matrix[[stock + 1, stock]][
            :, missing_days[::3]
        ]
    labels = pearson.find_connected_components(matrix, threshold, 40)
    a, b = np.nonzero(
        np.triu(pd.DataFrame(matrix.T).corr(min_periods=40).to_numpy() >= threshold, 1)
    )
    assert len(a) > 100 and (labels[a] == labels[b]).all()
