"""Performance reports on the return index. A concept has one row per trading day, so window partitions are small."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    date_add,
    expr,
    greatest,
    isnull,
    lit,
    product,
    row_number,
    struct,
    when,
)

from themeloom.functions.evaluation import compute_once
from themeloom.functions.stats import round_for_ranking, growth_factor, percent_gain
from themeloom.functions.status import canonical_status, is_addition, is_removal
from themeloom.operators.calendars import Calendar
from themeloom.operators.index import (
    Holdings,
    Index,
    build_index_vectors,
    return_index,
    explode_span_days,
)
from themeloom.operators.merge import union_batches
from themeloom.operators.records import filter_rejected
from themeloom.operators.returns import Market
from themeloom.operators.vectors import build_dense_vectors
from themeloom.scaling.runtime import spread
from themeloom.scaling.skew import HotKeys, lookup_join, salted_join


def compute_index_levels(index_df: DataFrame, base_level: float = 1000.0) -> DataFrame:
    """Compound daily returns into an index level starting from `base_level`, with its running peak and drawdown."""
    cumulative_window = (
        Window.partitionBy("concept")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    level = base_level * product(growth_factor(col("weighted_return"))).over(
        cumulative_window
    )
    return (
        index_df.select("concept", "trade_date", level.alias("index_level"))
        .withColumn(
            "peak_level",
            greatest(F.max("index_level").over(cumulative_window), lit(base_level)),
        )
        .selectExpr("*", "1 - index_level / peak_level AS drawdown")
    )


def pivot_monthly_returns(index_df: DataFrame) -> DataFrame:
    """Pivot one year of the index into compounded returns per concept, in columns m01 to m12 and full_year."""
    monthly_df = index_df.groupBy("concept", F.month("trade_date").alias("month")).agg(
        product(growth_factor(col("weighted_return"))).alias("growth")
    )
    return (
        monthly_df.withColumn("gain", percent_gain(col("growth")))
        .groupBy("concept")
        .agg(
            *(
                expr(f"max(IF(month = {month}, gain, NULL)) AS m{month:02d}")
                for month in range(1, 13)
            ),
            percent_gain(product("growth")).alias("full_year"),
        )
    )


def build_leaderboard(index_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's `top_n` best and worst concepts, with their streak of consecutive trading days on that list."""
    stacked_df = index_df.withColumn(
        "score", round_for_ranking("weighted_return")
    ).selectExpr("*", "stack(2, 'best', -score, 'worst', score) AS (side, sort_key)")
    rank_window = Window.partitionBy("day_no", "side").orderBy("sort_key", "concept")
    top_n_df = stacked_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    streak_window = "(PARTITION BY side, concept ORDER BY day_no)"
    streak_start_expr = (
        f"IF(lag(day_no) OVER {streak_window} = day_no - 1, NULL, day_no) AS entered_on"
    )
    streak_expr = f"day_no - max(entered_on) OVER {streak_window} + 1 AS streak"
    return top_n_df.selectExpr("*", streak_start_expr).selectExpr(
        "trade_date", "side", "place", "concept", "weighted_return", streak_expr
    )


def slices(ranges_df: DataFrame, index: Index) -> DataFrame:
    """Return the index rows for each range's concept from `start_date` onward."""
    days_agg = expr(
        "collect_list(struct(trade_date AS index_date, weighted_return)) AS days"
    )
    hot_keys = HotKeys.find(ranges_df, "concept", fan_out=len(index.calendar))
    return (
        salted_join(
            ranges_df,
            index.rows.groupBy("concept").agg(days_agg),
            hot_keys,
            by=["range_id"],
        )
        .selectExpr("range_id", "concept", "start_date", "inline(days)")
        .filter("start_date IS NULL OR index_date >= start_date")
        .drop("start_date")
    )


def compute_period_indexes(ranges_df: DataFrame, holdings: Holdings) -> DataFrame:
    """Compute the anchored index for each range's concept as if it were built for that period alone.

    From a period's first anchor onward, its index matches that of any longer period. Each concept is therefore
    computed once, from `holdings` covering all ranges, and only the days before a range's first anchor are zeroed.
    """
    calendar = holdings.calendar
    anchors = holdings.anchors
    series_df = build_dense_vectors(
        return_index(holdings), "concept", "struct(weighted_return, n_members)", "days"
    )
    first_anchor = calendar.day_from(
        anchors.date_at(anchors.day_from(calendar.date_at("first_day")))
    )
    periods_df = (
        _with_series(ranges_df, series_df, calendar)
        .filter("first_day < stop_day")
        .withColumn("anchored", first_anchor)
    )
    return explode_span_days(periods_df).select(
        "range_id",
        "concept",
        calendar.date_at("day_no").alias("trade_date"),
        expr(
            "IF(day_no < anchored, 0D, days[day_no].weighted_return) AS weighted_return"
        ),
        expr("IF(day_no < anchored, 0, days[day_no].n_members) AS n_members"),
    )


def join_index_and_heat(
    ranges_df: DataFrame, index_df: DataFrame, heat_df: DataFrame
) -> DataFrame:
    """For each range, full outer join its concept's index to the latest heat row per date and add the cumulative return."""
    heat_struct = "struct(concept_index, hot_index, signal)"
    daily_df = (
        union_batches(
            index_df.select("concept", "trade_date", "weighted_return"), heat_df
        )
        .groupBy("concept", "trade_date")
        .agg(
            expr("max(weighted_return) AS weighted_return"),
            expr(f"max_by({heat_struct}, seq) AS heat"),
        )
    )
    series_df = daily_df.groupBy("concept").agg(
        expr("collect_list(struct(trade_date, weighted_return, heat)) AS days")
    )
    is_in_range = "day -> coalesce(day.trade_date >= start_date, true) AND coalesce(day.trade_date <= end_date, true)"
    range_series_df = lookup_join(ranges_df, series_df, "concept").selectExpr(
        "range_id", f"filter(days, {is_in_range}) AS days"
    )
    cumulative_window = (
        Window.partitionBy("range_id")
        .orderBy("trade_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total_return = percent_gain(
        product(growth_factor(col("weighted_return"))).over(cumulative_window)
    )
    return (
        spread(range_series_df, "range_id")
        .selectExpr("range_id", "inline(days)")
        .select(
            "range_id",
            "trade_date",
            "weighted_return",
            total_return.alias("total_return"),
            "heat.*",
        )
    )


def find_invalid_ranges(ranges_df: DataFrame, concepts_df: DataFrame) -> DataFrame:
    """Return the ranges that reference an unknown concept or end before they start, with a `reject_reason`."""
    known_concepts_df = concepts_df.selectExpr("concept", "true AS is_known").distinct()
    reason = when(isnull("is_known"), "unknown_concept").when(
        expr("start_date > end_date"), "reversed_range"
    )
    validated_df = lookup_join(
        ranges_df, known_concepts_df, "concept", how="left"
    ).withColumn("reject_reason", reason)
    return filter_rejected(validated_df.drop("is_known"))


def compute_range_statistics(ranges_df: DataFrame, holdings: Holdings) -> DataFrame:
    """Compute each range's total return, volatility and maximum drawdown by aggregating its array of daily returns."""

    def build_state(level: Column, peak: Column, drawdown: Column) -> Column:
        return struct(
            level.alias("level"), peak.alias("peak"), drawdown.alias("drawdown")
        )

    def update_state(acc: Column, return_pct: Column) -> Column:
        level = acc["level"] * growth_factor(return_pct)
        drawdown = greatest(acc["drawdown"], 1 - level / acc["peak"])
        return build_state(level, greatest(acc["peak"], level), drawdown)

    periods_df = (
        _with_series(ranges_df, build_index_vectors(holdings), holdings.calendar)
        .filter("first_day < stop_day")
        .selectExpr(
            "range_id",
            "bigint(stop_day - first_day) AS n_days",
            "slice(concept_returns, first_day + 1, stop_day - first_day) AS days",
        )
    )
    periods_df = compute_once(
        periods_df,
        path=aggregate("days", build_state(lit(1.0), lit(1.0), lit(0.0)), update_state),
        mean=expr("aggregate(days, 0D, (total, x) -> total + x) / n_days"),
    )
    sum_of_squares = (
        "aggregate(days, 0D, (total, x) -> total + (x - mean) * (x - mean))"
    )
    stats_df = periods_df.select(
        "range_id",
        "n_days",
        percent_gain(col("path.level")).alias("total_return"),
        expr(f"sqrt(try_divide({sum_of_squares}, n_days - 1)) AS volatility"),
        expr("path.drawdown AS max_drawdown"),
    )
    return (
        ranges_df.select("range_id")
        .join(stats_df, "range_id", "left")
        .fillna({"n_days": 0})
    )


def compute_tracking_error(holdings: Holdings, feed_levels_df: DataFrame) -> DataFrame:
    """Compute each concept's tracking error against the daily returns implied by the feed's `levels` array."""
    return_diffs_df = (
        build_index_vectors(holdings, only_days_with_members=True)
        .join(feed_levels_df, "concept")
        .selectExpr(
            "concept",
            "levels",
            "posexplode(concept_returns) AS (day_no, weighted_return)",
        )
        .selectExpr(
            "*", "get(levels, day_no) AS level", "get(levels, day_no - 1) AS previous"
        )
        .filter("weighted_return IS NOT NULL AND level > 0 AND previous > 0")
        .selectExpr("concept", "weighted_return - 100 * (level / previous - 1) AS gap")
    )
    return return_diffs_df.groupBy("concept").agg(
        expr("count(*) AS n_days"),
        expr("avg(gap) AS mean_gap"),
        expr("max(abs(gap)) AS worst_gap"),
        expr("stddev_samp(gap) AS tracking_error"),
    )


def run_event_study(
    events_df: DataFrame, market: Market, days_before: int = 5, days_after: int = 10
) -> DataFrame:
    """Compute the mean excess return over the market on the trading days around additions and removals."""
    distinct_events_df = (
        events_df.filter(is_addition() | is_removal())
        .select("symbol", "event_date", canonical_status().alias("status"))
        .distinct()
        .withColumn("day_zero", market.calendar.day_from("event_date"))
        .filter(col("day_zero") < len(market.calendar))
    )
    return (
        lookup_join(distinct_events_df, market.vectors(), "symbol")
        .selectExpr(
            "*", f"explode(sequence({-days_before}, {days_after})) AS day_offset"
        )
        .selectExpr(
            "*",
            "day_zero + day_offset AS day_no",
            "get(returns, day_zero + day_offset) AS pct_chg",
        )
        .filter("pct_chg IS NOT NULL")
        .join(broadcast(market.mean_returns()), "day_no")
        .groupBy("status", "day_offset")
        .agg(
            expr("count(*) AS n_events"),
            expr("avg(pct_chg - market_return) AS mean_excess"),
        )
    )


def _with_series(
    ranges_df: DataFrame, series_df: DataFrame, calendar: Calendar
) -> DataFrame:
    """Convert ranges to day-number spans and join them to `series_df` on concept, dropping unknown concepts."""
    periods_df = ranges_df.select(
        "range_id",
        "concept",
        when(isnull("start_date"), 0)
        .otherwise(calendar.day_from("start_date"))
        .alias("first_day"),
        calendar.day_from(date_add("end_date", 1)).alias("stop_day"),
    )
    hot_keys = HotKeys.find(ranges_df, "concept", fan_out=len(calendar))
    return salted_join(periods_df, series_df, hot_keys, by=["range_id"])
