"""Jobs that track which stocks belong to each concept over time."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.operators import membership, sketches, snapshots
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse


def membership_as_of(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Return the membership events effective on or before `as_of`."""
    return membership.filter_events_until(
        read_table(spark, data_dir, "membership_log"), as_of
    )


def membership_latest(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Return the latest event and membership status for each concept-stock pair as of a date."""
    return membership.get_latest_events(
        read_table(spark, data_dir, "membership_log"), as_of
    )


def members_never_removed(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Return the stocks added to each concept and never removed, as of a date."""
    rule_results_df = membership.evaluate_membership_rules(
        read_table(spark, data_dir, "membership_log"), as_of
    )
    return rule_results_df.filter("by_never_removed").select("concept", "symbol")


def membership_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily net membership change and mean similarity for each concept-stock pair."""
    daily_df = membership.aggregate_daily_events(
        read_table(spark, data_dir, "membership_log")
    )
    return daily_df.selectExpr(
        "concept", "symbol", "event_date", "delta", "mean_similarity AS similarity"
    )


def membership_running_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative additions minus removals per concept-stock pair; a positive total means it is active."""
    history_df = membership.build_pair_history(
        read_table(spark, data_dir, "membership_log")
    )
    return history_df.selectExpr(
        "concept",
        "symbol",
        "valid_from AS event_date",
        "net_count",
        "net_count > 0 AS is_active",
    )


def active_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each concept-stock pair's exposure as validity intervals between consecutive events."""
    return membership.build_exposure_intervals(
        read_table(spark, data_dir, "membership_log")
    )


def membership_rule_disagreement(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Find memberships where the never-removed, latest-event and net-count rules disagree."""
    rule_results_df = membership.evaluate_membership_rules(
        read_table(spark, data_dir, "membership_log"), as_of
    )
    return rule_results_df.filter(
        "by_never_removed != by_latest OR by_latest != by_net_count"
    ).drop("similarity")


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous membership periods of each concept-stock pair, with start and end dates."""
    return membership.build_membership_periods(
        read_table(spark, data_dir, "membership_log")
    )


def membership_restatements(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Find month-end memberships restated by later refreshes, which introduce look-ahead bias in backtests."""
    return snapshots.find_restatements(
        read_table(spark, data_dir, "membership_log"), start, end
    )


def concept_turnover(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Count the stocks added to and removed from each concept between consecutive month-ends."""
    return snapshots.compute_monthly_turnover(
        read_table(spark, data_dir, "membership_log"), start, end
    )


def approx_distinct_stocks(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate the distinct stocks in each concept's events per month, per year and overall, from stored sketches."""
    sketches_df = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "membership_log")
    )
    stored_df = (
        Warehouse(spark, output)
        .versioned("monthly_stock_sketches")
        .replace(sketches_df)
    )
    return sketches.estimate_all_periods(stored_df)
