"""Concept performance reports, based on the as-of index in which membership events take effect immediately."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.operators import heat, index, performance
from themeloom.plans.loading import (
    load_holdings,
    load_holdings_and_heat,
    load_ids,
    load_market,
)
from themeloom.sources.inputs import read_table


def concept_index_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compound each concept's returns into an index level (base 1000), with its running peak and drawdown."""
    return performance.compute_index_levels(
        index.return_index(load_holdings(spark, data_dir, start, end, "asof"))
    )


def range_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compute the total return, volatility and maximum drawdown for each study period's concept."""
    holdings = load_holdings(spark, data_dir, start, end, "asof")
    return performance.compute_range_statistics(
        read_table(spark, data_dir, "date_ranges"), holdings
    )


def monthly_return_table(
    spark: SparkSession, data_dir: str, *, year: int = PERIOD_END.year
) -> DataFrame:
    """Build a pivot table of each concept's compounded monthly and full-year returns for `year`."""
    holdings = load_holdings(
        spark, data_dir, date(year, 1, 1), date(year, 12, 31), "asof"
    )
    return performance.pivot_monthly_returns(index.return_index(holdings))


def concept_leaderboard(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    places: int = 10,
) -> DataFrame:
    """Rank each day's top and bottom concepts among those with enough members, including their streak lengths."""
    index_df = index.return_index(load_holdings(spark, data_dir, start, end, "asof"))
    return performance.build_leaderboard(index.filter_by_member_count(index_df), places)


def index_tracking(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Measure the tracking error of the computed returns against the index reported by the feed."""
    holdings, series = load_holdings_and_heat(spark, data_dir, start, end)
    levels_df = heat.build_closing_vectors(
        series, "concept_index", holdings.calendar, "levels"
    )
    return performance.compute_tracking_error(
        holdings, levels_df.join(load_ids(spark, data_dir), "concept_id")
    )


def membership_event_study(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compute mean market-adjusted stock returns from five days before to ten days after an addition or removal."""
    events_df = read_table(spark, data_dir, "membership_log").filter(
        col("event_date").between(start, end)
    )
    return performance.run_event_study(
        events_df, load_market(spark, data_dir, start, end)
    )
