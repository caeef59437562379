"""Concept-based factor scores for stocks, and tests of whether they predict returns.

Each month is a single group containing every stock, so ranks are computed with `SeriesScan`, which
splits large groups into ranges, rather than with a window function.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, last_day, lit

from themeloom.functions.stats import correlation, round_for_ranking
from themeloom.scaling.runtime import materialize
from themeloom.scaling.series import SeriesScan
from themeloom.scaling.skew import HotKeys, salted_join

FACTORS = ("momentum", "attention")


def compute_monthly_totals(
    daily: DataFrame, value_col: str, output_col: str
) -> DataFrame:
    """Sum `value_col` per concept and month into `output_col`."""
    by_month = daily.groupBy("concept", last_day("trade_date").alias("month_end"))
    return by_month.agg(F.sum(value_col).alias(output_col))


def compute_stock_scores(
    exposures: DataFrame, totals: DataFrame, large_concepts: HotKeys
) -> DataFrame:
    """Score each stock at each month-end by the exposure-weighted mean of its concepts' monthly totals."""
    factor_cols = [
        column for column in totals.columns if column not in ("concept", "month_end")
    ]
    return (
        salted_join(
            exposures,
            totals,
            large_concepts,
            by=["symbol"],
            how="left",
            also_on=["month_end"],
        )
        .groupBy("month_end", "symbol")
        .agg(
            expr("count(*) AS n_concepts"),
            *(
                expr(f"sum(exposure * coalesce({name}, 0)) / sum(exposure) AS {name}")
                for name in factor_cols
            ),
        )
    )


def compute_forward_returns(daily_returns: DataFrame) -> DataFrame:
    """Sum each stock's daily returns over the month after each month-end, without compounding."""
    previous_month_end = expr("date_sub(trunc(trade_date, 'month'), 1) AS month_end")
    return daily_returns.groupBy(previous_month_end, "symbol").agg(
        expr("sum(pct_chg) AS forward_return")
    )


def compute_rank_correlations(
    scores: DataFrame, forward_returns: DataFrame
) -> DataFrame:
    """Compute the Spearman correlation between scores and next-month returns, per month and factor."""
    variables = [*FACTORS, "forward_return"]
    values = materialize(
        scores.join(forward_returns, ["month_end", "symbol"])
        .unpivot(["month_end", "symbol"], variables, "variable", "value")
        .withColumn("value", round_for_ranking("value"))
    )
    ranks = (
        _with_average_ranks(values)
        .groupBy("month_end", "symbol")
        .pivot("variable", variables)
        .max("rank")
    )
    return (
        ranks.unpivot(
            ["month_end", "forward_return"], list(FACTORS), "factor_name", "score"
        )
        .groupBy("month_end", "factor_name")
        .agg(
            expr("count(*) AS n_stocks"),
            correlation("score", "forward_return").alias("rank_correlation"),
        )
    )


def build_quintile_portfolios(
    scores: DataFrame, forward_returns: DataFrame, factor: str = "momentum"
) -> DataFrame:
    """Sort stocks into monthly quintiles by `factor`; return each one's size, entrant count and mean forward return."""
    values = materialize(
        scores.select("month_end", "symbol", round_for_ranking(factor).alias("value"))
    )
    ranked = SeriesScan(["value", "symbol"], totals={"place": lit(1)}).over(
        values, HotKeys.find(values, "month_end")
    )
    # Safe to broadcast: one row per month, regardless of data volume.
    stocks_per_month = values.groupBy("month_end").count()
    symbol_window = "(PARTITION BY symbol ORDER BY month_end)"
    same_quintile = f"""lag(quintile) OVER {symbol_window} = quintile
                 AND lag(month_end) OVER {symbol_window} = last_day(add_months(month_end, -1))"""
    return (
        ranked.join(broadcast(stocks_per_month), "month_end")
        .selectExpr(
            "month_end", "symbol", "int(5 * (place - 1) DIV count + 1) AS quintile"
        )
        .selectExpr("*", f"({same_quintile}) IS NOT TRUE AS entered")
        .join(forward_returns, ["month_end", "symbol"], "left")
        .groupBy("month_end", "quintile")
        .agg(
            expr("count(*) AS n_stocks"),
            expr("count_if(entered) AS n_entered"),
            expr("avg(forward_return) AS mean_return"),
        )
    )


def _with_average_ranks(values: DataFrame) -> DataFrame:
    """Rank `value` within each month and variable, assigning ties their average rank."""
    group_keys = ["month_end", "variable"]
    hot_groups = HotKeys.find(values, *group_keys)
    value_counts = values.groupBy(*group_keys, "value").count()
    ranks = (
        SeriesScan(["value"], totals={"last_place": col("count")})
        .over(value_counts, hot_groups)
        .selectExpr(*group_keys, "value", "last_place - (count - 1) / 2 AS rank")
    )
    join_keys = (*group_keys, "value")
    hot_values = (
        HotKeys.find(values, *join_keys) if hot_groups else HotKeys(join_keys, {})
    )
    return salted_join(values, ranks, hot_values, by=["symbol"])
