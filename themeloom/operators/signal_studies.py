"""Heat breakout analysis: forward returns, exposed stocks and related news."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    date_add,
    explode,
    expr,
    lit,
    product,
    struct,
)

from themeloom.functions.stats import (
    correlation,
    round_for_ranking,
    growth_factor,
    percent_gain,
)
from themeloom.operators.index import Holdings, build_index_vectors
from themeloom.scaling.skew import HotKeys, salted_join


def compute_forward_returns(
    breakouts: DataFrame, holdings: Holdings, horizons: Sequence[int]
) -> DataFrame:
    """Compute compounded concept and market returns over each trading-day horizon after a breakout.

    Horizons that extend past the end of the calendar are dropped.
    """
    exploded_horizons = explode(lit(list(horizons)))
    # Safe to broadcast: one row per trading day and horizon, regardless of input size.
    market_returns = (
        holdings.market.mean_returns()
        .withColumn("horizon", exploded_horizons)
        .selectExpr("*", "explode(sequence(day_no - horizon + 1, day_no)) AS first_day")
        .groupBy("first_day", "horizon")
        .agg(
            percent_gain(product(growth_factor(col("market_return")))).alias(
                "market_return"
            )
        )
        .filter(f"first_day + horizon <= {len(holdings.calendar)}")
    )
    horizon_returns = expr("slice(concept_returns, first_day + 1, horizon)")
    growth = aggregate(
        horizon_returns,
        lit(1.0),
        lambda acc, pct_return: acc * growth_factor(pct_return),
    )
    return (
        breakouts.join(build_index_vectors(holdings), "concept")
        .withColumn("first_day", holdings.calendar.day_from(date_add("signal_date", 1)))
        .join(broadcast(market_returns), "first_day")
        .select(
            "concept",
            "signal_date",
            "horizon",
            percent_gain(growth).alias("concept_return"),
            "market_return",
        )
    )


def build_stock_alerts(
    breakouts: DataFrame, intervals: DataFrame, hot_concepts: HotKeys
) -> DataFrame:
    """Aggregate breakouts per day and stock: concept count, total exposure and highest-exposure concept."""
    signal_dates = breakouts.groupBy("concept").agg(
        collect_list("signal_date").alias("dates")
    )
    dates_in_interval = "filter(dates, day -> day >= valid_from AND (valid_to IS NULL OR day < valid_to))"
    return (
        salted_join(
            intervals.filter("exposure > 0"), signal_dates, hot_concepts, by=["symbol"]
        )
        .selectExpr(
            "concept",
            "symbol",
            "exposure",
            f"explode({dates_in_interval}) AS signal_date",
        )
        .withColumn("precedence", struct(-round_for_ranking("exposure"), "concept"))
        .groupBy("signal_date", "symbol")
        .agg(
            expr("count(*) AS n_concepts"),
            expr("sum(exposure) AS total_exposure"),
            expr("min(precedence).concept AS top_concept"),
        )
    )


def match_news(
    breakouts: DataFrame, stories: DataFrame, lookback_days: int = 2
) -> DataFrame:
    """Add the story count and latest story to each (concept_id, signal_date), over that day and the lookback."""
    recent_news = (
        stories.groupBy("concept_id", "story_date")
        .agg(expr("count(*) AS n_stories"), expr("min(title) AS title"))
        .selectExpr("*", f"explode(sequence(0, {lookback_days})) AS age")
        .groupBy("concept_id", expr("date_add(story_date, age) AS signal_date"))
        .agg(
            expr("sum(n_stories) AS n_stories"),
            expr("max(story_date) AS story_date"),
            expr("max_by(title, story_date) AS title"),
        )
    )
    return breakouts.join(recent_news, ["concept_id", "signal_date"], "left").fillna(
        {"n_stories": 0}
    )


def compute_lead_lag(
    heat_vectors: DataFrame, holdings: Holdings, max_lag: int = 3, min_days: int = 20
) -> DataFrame:
    """Correlate log changes in the `heats` array with index returns. A positive lag means heat leads returns."""
    return (
        build_index_vectors(holdings, only_days_with_members=True)
        .join(heat_vectors, "concept")
        .selectExpr("*", f"explode(sequence({-max_lag}, {max_lag})) AS lag_days")
        .selectExpr("*", "posexplode(heats) AS (day_no, heat)")
        .selectExpr(
            "concept",
            "lag_days",
            "heat",
            "get(heats, day_no - 1) AS previous",
            "get(concept_returns, day_no + lag_days) AS index_return",
        )
        .filter("heat > 0 AND previous > 0 AND index_return IS NOT NULL")
        .selectExpr("*", "ln(heat / previous) AS heat_change")
        .groupBy("concept", "lag_days")
        .agg(
            expr("count(*) AS n_days"),
            correlation("heat_change", "index_return").alias("correlation"),
        )
        .filter(col("n_days") >= min_days)
    )
