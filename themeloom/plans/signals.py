"""Jobs that relate heat and its breakouts to returns, stocks and news."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.operators import backtest, feed, heat, membership, news, signal_studies
from themeloom.plans.loading import (
    load_holdings_and_heat,
    load_holdings_and_signals,
    load_ids,
    load_signals,
)
from themeloom.scaling.runtime import run_concurrently
from themeloom.scaling.skew import HotKeys
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse


def signal_forward_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    horizons: Sequence[int] = (1, 5, 20),
) -> DataFrame:
    """Compute the compounded concept and market returns over the trading days after each breakout."""
    holdings, signals = load_holdings_and_signals(spark, data_dir, start, end)
    return signal_studies.compute_forward_returns(
        heat.get_breakouts(signals), holdings, horizons
    )


def signal_stock_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """List the stocks exposed to a concept with a heat breakout on each day."""
    log = read_table(spark, data_dir, "membership_log")
    signals, large_concepts = run_concurrently(
        spark,
        lambda: load_signals(spark, data_dir, start, end),
        lambda: HotKeys.find(log, "concept"),
    )
    intervals = membership.build_exposure_intervals(log, end)
    return signal_studies.build_stock_alerts(
        heat.get_breakouts(signals), intervals, large_concepts
    )


def signal_news_match(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Return the story count and the latest story in each breakout's three-day lookback window."""
    news_items = feed.news_items(
        feed.get_current_responses(
            read_table(spark, data_dir, "feed_responses"), "news"
        )
    )
    breakouts = heat.get_breakouts(load_signals(spark, data_dir, start, end))
    matched = signal_studies.match_news(breakouts, news.extract_stories(news_items))
    return matched.select("concept", "signal_date", "n_stories", "story_date", "title")


def heat_return_lead_lag(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Correlate each concept's heat changes with its returns at leads and lags of up to three days."""
    holdings, heat_series = load_holdings_and_heat(spark, data_dir, start, end)
    heat_vectors = heat.build_closing_vectors(
        heat_series, "hot_index", holdings.calendar, "heats"
    )
    return signal_studies.compute_lead_lag(
        heat_vectors.join(load_ids(spark, data_dir), "concept_id"), holdings
    )


def breakout_strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    hold_days: int = 5,
    more_than: int = 10,
    output: str | None = None,
) -> DataFrame:
    """Backtest holding the stocks of broad concepts for `hold_days` after each breakout, and store the positions."""
    holdings, signals = load_holdings_and_signals(spark, data_dir, start, end)
    positions = backtest.build_breakout_positions(
        holdings, heat.get_breakouts(signals), hold_days, more_than
    )
    stored_positions = (
        Warehouse(spark, output).versioned("strategy_holdings").replace(positions)
    )
    return backtest.compute_portfolio_history(stored_positions, holdings.market)
