"""Backtest a strategy that holds a concept's stocks for a few days after each breakout."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    explode,
    expr,
    product,
    sequence,
)

from themeloom.functions.evaluation import literal_array
from themeloom.functions.stats import growth_factor
from themeloom.operators.index import Holdings
from themeloom.operators.merge import union_batches
from themeloom.operators.returns import Market
from themeloom.scaling.runtime import materialize
from themeloom.scaling.skew import salted_join


def build_breakout_positions(
    holdings: Holdings, breakouts: DataFrame, hold_days: int, size_threshold: int
) -> DataFrame:
    """Return daily (trade_date, symbol, weight) positions, with the number of concepts held each day.

    A concept is held on the `hold_days` trading days after a breakout if it had more than `size_threshold` stocks the
    previous day; the lag avoids look-ahead bias. Concepts are equally weighted and their stocks are exposure-weighted.
    """
    calendar = holdings.calendar
    hot_keys = holdings.exposures.large_concepts
    first_day = calendar.day_from(date_add("signal_date", 1))
    holding_periods = (
        breakouts.select(
            "concept",
            explode(sequence(first_day, first_day + hold_days - 1)).alias("day_no"),
        )
        .filter(col("day_no") < len(calendar))
        .groupBy("concept")
        .agg(collect_set("day_no").alias("days"))
    )
    spans = holdings.exposures.intervals.filter("exposure > 0").withColumns(
        {
            bound: calendar.day_from(date_add(bound, 1))
            for bound in ("valid_from", "valid_to")
        }
    )
    spans = salted_join(spans, holding_periods, hot_keys, by=["symbol"]).selectExpr(
        "concept",
        "symbol",
        "exposure",
        "filter(days, day -> day >= valid_from AND day < valid_to) AS days",
    )
    spans = materialize(spans)
    held_concepts = materialize(
        spans.withColumn("day_no", explode("days"))
        .groupBy("concept", "day_no")
        .agg(expr("sum(exposure) AS total"), expr("count(*) AS n_stocks"))
        .filter(col("n_stocks") > size_threshold)
    )
    n_held = dict(held_concepts.groupBy("day_no").count().collect())
    n_concepts = literal_array(
        [n_held.get(day_no, 0) for day_no in range(len(calendar))], "BIGINT"
    )[col("day_no")]
    totals = held_concepts.groupBy("concept").agg(
        expr("collect_list(struct(day_no, total)) AS totals")
    )
    return (
        salted_join(spans, totals, hot_keys, by=["symbol"])
        .selectExpr(
            "symbol",
            "exposure",
            "inline(filter(totals, held -> array_contains(days, held.day_no)))",
        )
        .groupBy("day_no", "symbol")
        .agg(expr("sum(exposure / total) AS shares"))
        .withColumns(
            {"trade_date": calendar.date_at("day_no"), "n_concepts": n_concepts}
        )
        .selectExpr(
            "trade_date", "symbol", "shares / n_concepts AS weight", "n_concepts"
        )
    )


def compute_portfolio_history(
    positions: DataFrame, market: Market, base: float = 1000.0
) -> DataFrame:
    """Compute daily position counts, return, turnover and the portfolio level compounded from `base`."""
    calendar = market.calendar
    daily_positions = calendar.number(positions).drop("trade_date")
    stock_days = union_batches(
        daily_positions,
        daily_positions.selectExpr(
            "day_no + 1 AS day_no", "symbol", "weight AS previous"
        ),
        market.daily().select("day_no", "symbol", "pct_chg"),
    )
    daily = (
        stock_days.filter(col("day_no") < len(calendar))
        .groupBy("day_no", "symbol")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("weight", "previous", "pct_chg", "n_concepts")
            )
        )
        .groupBy(calendar.date_at("day_no").alias("trade_date"))
        .agg(
            expr("coalesce(max(n_concepts), 0) AS n_concepts"),
            expr("count(weight) AS n_stocks"),
            expr("coalesce(sum(weight * pct_chg), 0D) AS portfolio_return"),
            expr("sum(abs(coalesce(weight, 0D) - coalesce(previous, 0D))) AS turnover"),
        )
    )
    # An unpartitioned window is safe here: only one row per trading day remains.
    window = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "portfolio_level",
        base * product(growth_factor(col("portfolio_return"))).over(window),
    )
