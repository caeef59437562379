"""Jobs that derive stock-selection factors from concepts and backtest them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.operators import factors, index, membership, returns
from themeloom.operators.index import Holdings
from themeloom.plans.loading import (
    load_holdings,
    load_holdings_and_signals,
    load_quotes,
)


def stock_factor_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Score each stock at every month-end by its concepts' returns (momentum) and breakouts (attention)."""
    holdings, signals = load_holdings_and_signals(spark, data_dir, start, end)
    return _compute_scores(
        holdings,
        start,
        end,
        factors.compute_monthly_totals(signals, "signal", "attention"),
    )


def factor_rank_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Compute the monthly rank correlation between stock scores and the next month's returns."""
    scores = stock_factor_scores(spark, data_dir, start=start, end=end)
    return factors.compute_rank_correlations(
        scores, _load_forward_returns(spark, data_dir, start, end)
    )


def factor_quintile_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Build monthly momentum quintile portfolios and compute their forward returns and turnover."""
    scores = _compute_scores(
        load_holdings(spark, data_dir, start, end, "asof"), start, end
    )
    return factors.build_quintile_portfolios(
        scores, _load_forward_returns(spark, data_dir, start, end)
    )


def _compute_scores(
    holdings: Holdings, start: date, end: date, *extra_totals: DataFrame
) -> DataFrame:
    """Score stocks on momentum and any additional factors, passed as monthly totals per concept."""
    totals = factors.compute_monthly_totals(
        index.return_index(holdings), "weighted_return", "momentum"
    )
    for factor_totals in extra_totals:
        totals = totals.join(factor_totals, ["concept", "month_end"], "full")
    exposures = membership.get_month_end_exposures(
        holdings.exposures.intervals, start, end
    )
    return factors.compute_stock_scores(
        exposures, totals, holdings.exposures.large_concepts
    )


def _load_forward_returns(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    return factors.compute_forward_returns(
        returns.compute_daily_means(load_quotes(spark, data_dir, start, end))
    )
