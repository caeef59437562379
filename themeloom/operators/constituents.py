"""Weights, return contributions and betas of index constituents."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    last_day,
    percentile_approx,
    row_number,
    when,
)

from themeloom.functions.stats import correlation, round_for_ranking, slope
from themeloom.operators.index import (
    TOTAL_EXPOSURE_SQL,
    Holdings,
    build_index_vectors,
    explode_priced_days,
    explode_span_days,
)
from themeloom.operators.vectors import build_dense_vectors
from themeloom.scaling.runtime import spread
from themeloom.scaling.skew import HotKeys, salted_join

# Approximate quantiles have a relative rank error of at most about 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_daily_exposures(holdings: Holdings) -> DataFrame:
    """Return one row per concept, trading day and stock with a non-zero exposure."""
    return explode_span_days(spread(holdings.spans, "concept", "symbol")).select(
        "concept",
        holdings.calendar.date_at("day_no").alias("trade_date"),
        "symbol",
        "exposure",
    )


def compute_daily_weights(holdings: Holdings) -> DataFrame:
    """Compute each stock's daily weight, return and contribution. Contributions sum to the index return."""

    def sum_exposures(spans: DataFrame) -> DataFrame:
        totals = (
            explode_span_days(spans)
            .groupBy("concept", "day_no")
            .agg(expr(f"{TOTAL_EXPOSURE_SQL} AS total"))
        )
        return build_dense_vectors(totals, "concept", "total", "totals")

    totals = holdings.per_concept(holdings.spans, sum_exposures)
    spans = salted_join(
        holdings.priced_spans(),
        totals,
        holdings.exposures.large_concepts,
        by=["symbol"],
    )
    return (
        explode_priced_days(spans)
        .select(
            "concept",
            holdings.calendar.date_at("day_no").alias("trade_date"),
            "symbol",
            expr("exposure / totals[day_no] AS weight"),
            "pct_chg",
        )
        .filter("weight IS NOT NULL")
        .selectExpr("*", "coalesce(weight * pct_chg, 0D) AS contribution")
    )


def compute_monthly_contributions(weights: DataFrame) -> DataFrame:
    """Sum each stock's daily index contributions per concept and month, without compounding."""
    return weights.groupBy(
        "concept", last_day("trade_date").alias("month_end"), "symbol"
    ).agg(expr("sum(contribution) AS contribution"), expr("count(*) AS n_days"))


def get_top_movers(contributions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` stocks by absolute contribution per concept and month.

    Spark also applies the limit on `place` before the shuffle, so large concepts do not cause skew.
    """
    rank_window = Window.partitionBy("concept", "month_end").orderBy(
        round_for_ranking(F.abs("contribution")).desc(), "symbol"
    )
    ranked = contributions.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return ranked.select(
        "concept", "month_end", "place", "symbol", "contribution", "n_days"
    )


def compute_member_return_quantiles(holdings: Holdings) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of members' daily returns per concept and month."""
    month_end = last_day(holdings.calendar.date_at("day_no")).alias("month_end")

    def compute_quantiles(spans: DataFrame) -> DataFrame:
        quantiles = percentile_approx("pct_chg", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY)
        return (
            explode_priced_days(spans)
            .filter("pct_chg IS NOT NULL")
            .select("concept", month_end, "pct_chg")
            .groupBy("concept", "month_end")
            .agg(expr("count(*) AS n_values"), quantiles.alias("q"))
        )

    return holdings.per_concept(holdings.priced_spans(), compute_quantiles).selectExpr(
        "concept", "month_end", "n_values", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95"
    )


def compute_member_betas(
    members: DataFrame, holdings: Holdings, min_days: int = 20
) -> DataFrame:
    """Compute each member's beta and correlation to its concept's index, over all days when both have a return."""
    concept_returns = build_index_vectors(holdings, only_days_with_members=True)
    pairs = salted_join(
        members,
        holdings.market.vectors(),
        holdings.exposures.common_stocks,
        ["concept"],
        "left",
    )
    pairs = salted_join(
        pairs, concept_returns, holdings.exposures.large_concepts, ["symbol"], "left"
    )
    daily_returns = pairs.selectExpr(
        "*", "posexplode_outer(returns) AS (day_no, own)"
    ).selectExpr(
        *members.columns,
        "IF(own IS NULL, NULL, concept_returns[day_no]) AS index_return",
        "IF(concept_returns[day_no] IS NULL, NULL, own) AS stock_return",
    )
    has_min_days = count("stock_return") >= min_days
    return daily_returns.groupBy(*members.columns).agg(
        count("stock_return").alias("n_days"),
        when(has_min_days, slope("stock_return", "index_return")).alias("beta"),
        when(has_min_days, correlation("index_return", "stock_return")).alias(
            "correlation"
        ),
    )


def cap_weights(
    exposures: DataFrame, large_concepts: HotKeys, cap: float = 0.1
) -> DataFrame:
    """Cap each stock's weight per concept and month-end, redistributing the excess to the other stocks.

    Concepts with too few stocks to stay under the cap are excluded. No iteration is needed: if the m
    largest stocks are capped, the rest are scaled by (1 - m * cap) / their total exposure, and the
    correct m is the one that maximizes this scale. Fewer than 1 / cap stocks can be capped.
    """
    keys = ["concept", "month_end"]
    top_n = int(1 / cap + 1e-9)
    rank_window = Window.partitionBy(*keys).orderBy(desc("exposure"), "symbol")
    ranked = exposures.select(
        *keys, "symbol", row_number().over(rank_window).alias("place")
    )
    scales = (
        exposures.join(ranked.filter(col("place") <= top_n), [*keys, "symbol"], "left")
        .groupBy(*keys, expr(f"coalesce(place - 1, {top_n}) AS n_capped"))
        .agg(expr("sum(exposure) AS exposure"))
        .selectExpr(
            "*",
            "sum(exposure) OVER (PARTITION BY concept, month_end ORDER BY n_capped DESC) AS uncapped",
        )
        .groupBy(*keys)
        .agg(
            expr("sum(exposure) AS total"),
            expr(f"max((1 - n_capped * {cap}D) / uncapped) AS scale"),
            expr(f"max(n_capped) = {top_n} AS is_broad"),
        )
        .filter("is_broad")
    )
    return salted_join(
        exposures, scales, large_concepts, by=["symbol"], also_on=["month_end"]
    ).selectExpr(
        *keys,
        "symbol",
        "exposure / total AS raw_weight",
        f"least({cap}D, scale * exposure) AS capped_weight",
    )
