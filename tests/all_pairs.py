"""Brute-force reference implementation of theme discovery that compares all pairs of stocks."""

from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from themeloom.defaults import RECENT_START


def find_correlated_groups(correlations: np.ndarray) -> list[list[int]]:
    """Return the connected components of two or more stocks linked by correlations of at least 0.7."""
    labels = np.arange(len(correlations))
    for a, b in zip(*np.nonzero(correlations >= 0.7)):
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return [
        np.flatnonzero(labels == label).tolist()
        for label, size in Counter(labels).items()
        if size > 1
    ]


def expected_theme_candidates(
    returns: pd.DataFrame, edges: Sequence[tuple[str, str]]
) -> list:
    """Return the sorted candidate rows, given one returns column per stock and (concept, symbol) membership edges."""

    def mean_corr(correlations: np.ndarray, stocks: list[int]) -> float | None:
        values = [
            correlations[pair]
            for pair in combinations(stocks, 2)
            if not np.isnan(correlations[pair])
        ]
        return np.mean(values) if values else None

    is_recent, rows = returns.index >= RECENT_START, []
    prior, recent = (
        returns[mask].corr(min_periods=40).to_numpy()
        for mask in (~is_recent, is_recent)
    )
    for stocks in find_correlated_groups(recent):
        recent_avg, prior_avg, symbols = (
            mean_corr(recent, stocks),
            mean_corr(prior, stocks),
            set(returns.columns[stocks]),
        )
        max_overlap = max(
            Counter(concept for concept, symbol in edges if symbol in symbols).values(),
            default=0,
        )
        if (
            len(stocks) >= max(4, 2 * max_overlap)
            and recent_avg >= 0.7
            and (prior_avg is None or prior_avg <= 0.4)
        ):
            rows += [
                (min(symbols), symbol, len(stocks), recent_avg, prior_avg, max_overlap)
                for symbol in symbols
            ]
    return [pytest.approx(row, abs=1e-8) for row in sorted(rows)]
