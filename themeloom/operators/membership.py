"""Derive each concept's stock membership over time from the event log.

There are three membership rules, which intentionally differ:

- never removed: the stock was added and has no removal. Used by the concept-to-stocks map.
- latest: the stock's last event is an addition. Used by the stock-to-concepts map.
- net count: additions outnumber removals, including duplicates. Used by the return index.

All rules build on `aggregate_daily_events`. It collapses duplicate events with a map-side combine,
leaving at most one row per (concept, stock) pair and date, so window partitions are always small.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by

from themeloom.functions.status import is_addition, is_removal
from themeloom.operators.calendars import Calendar

PAIR_KEY = ("concept", "symbol")
_PAIR_WINDOW = "(PARTITION BY concept, symbol ORDER BY event_date)"
_CUMULATIVE_WINDOW = (
    "(PARTITION BY concept, symbol ORDER BY event_date ROWS UNBOUNDED PRECEDING)"
)


def filter_events_until(events_df: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Keep dated events, up to and including `cutoff` if given."""
    return events_df.filter(
        col("event_date") <= cutoff if cutoff else "event_date IS NOT NULL"
    )


def aggregate_daily_events(
    events_df: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Aggregate events per concept, stock and date into add/remove flags, net change, mean similarity and latest values."""
    return (
        filter_events_until(events_df, cutoff)
        .withColumns({"adds": is_addition(), "removes": is_removal()})
        .groupBy(*PAIR_KEY, "event_date")
        .agg(
            expr("bool_or(adds) AS was_added"),
            expr("bool_or(removes) AS was_removed"),
            expr("sum(int(adds) - int(removes)) AS delta"),
            expr("avg(similarity) AS mean_similarity"),
            expr("max_by(adds, seq) AS is_member"),
            expr("max_by(similarity, seq) AS last_similarity"),
        )
    )


def build_pair_history(events_df: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return each pair's state under each rule from one event date (`valid_from`) to the next (`valid_to`)."""
    return aggregate_daily_events(events_df, cutoff).selectExpr(
        *PAIR_KEY,
        "event_date AS valid_from",
        f"lead(event_date) OVER {_PAIR_WINDOW} AS valid_to",
        "delta",
        f"sum(delta) OVER {_CUMULATIVE_WINDOW} AS net_count",
        "mean_similarity AS similarity",
        f"bool_or(was_added) OVER {_CUMULATIVE_WINDOW} AND NOT bool_or(was_removed) OVER {_CUMULATIVE_WINDOW} AS by_never_removed",
        "is_member AS by_latest",
    )


def build_exposure_intervals(
    events_df: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Build validity intervals of `exposure`: the similarity while the net count is positive, else 0."""
    return with_exposure(build_pair_history(events_df, cutoff))


def with_exposure(history_df: DataFrame) -> DataFrame:
    """Convert `build_pair_history` output to exposure intervals, adding `exposure` and dropping the rule flags."""
    history_df = history_df.drop("by_never_removed", "by_latest")
    return history_df.selectExpr("*", "IF(net_count > 0, similarity, 0D) AS exposure")


def get_month_end_exposures(
    intervals_df: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the positive exposures in effect at each month-end from `start` to `end`."""
    month_end_df = Calendar.month_ends(start, end).expand(
        intervals_df.filter("exposure > 0"), "month_end"
    )
    return month_end_df.select("concept", "month_end", "symbol", "exposure")


def get_latest_events(events_df: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return each pair's latest event by date and then arrival order, with an `is_member` flag."""
    # Aggregating a string forces a sort. Grouping by the name lets a hash aggregate deduplicate first.
    grouped_events = filter_events_until(events_df, cutoff).groupBy(
        *PAIR_KEY, "event_date", "symbol_name"
    )
    event_struct = "struct(symbol_name, event_date, similarity, is_member)"
    return (
        grouped_events.agg(
            expr("max(seq) AS seq"),
            expr("max_by(similarity, seq) AS similarity"),
            max_by(is_addition(), "seq").alias("is_member"),
        )
        .groupBy(*PAIR_KEY)
        .agg(expr(f"max_by({event_struct}, struct(event_date, seq)) AS latest"))
        .select(*PAIR_KEY, "latest.*")
    )


def evaluate_membership_rules(
    events_df: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Return each pair's membership flags under the three rules, along with its latest similarity."""
    return (
        aggregate_daily_events(events_df, cutoff)
        .groupBy(*PAIR_KEY)
        .agg(
            expr("bool_or(was_added) AND NOT bool_or(was_removed) AS by_never_removed"),
            expr("max_by(is_member, event_date) AS by_latest"),
            expr("sum(delta) > 0 AS by_net_count"),
            expr("max_by(last_similarity, event_date) AS similarity"),
        )
    )


def get_members(events_df: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Return (concept, symbol, similarity) for each member under the latest-event rule."""
    return (
        evaluate_membership_rules(events_df, cutoff)
        .filter("by_latest")
        .select(*PAIR_KEY, "similarity")
    )


def build_membership_periods(
    events_df: DataFrame, cutoff: date | None = None
) -> DataFrame:
    """Build each pair's continuous membership periods under the latest-event rule."""
    transitions_df = (
        aggregate_daily_events(events_df, cutoff)
        .selectExpr("*", f"lag(is_member, 1, false) OVER {_PAIR_WINDOW} AS was_member")
        .filter("is_member != was_member")
        .selectExpr(
            "*",
            f"row_number() OVER {_PAIR_WINDOW} AS turn_no",
            f"lead(event_date) OVER {_PAIR_WINDOW} AS left_on",
        )
    )
    return transitions_df.filter("is_member").selectExpr(
        *PAIR_KEY,
        "int((turn_no + 1) DIV 2) AS spell_no",
        "event_date AS joined_on",
        "left_on",
        "last_similarity AS entry_similarity",
        "datediff(left_on, event_date) AS n_days",
    )
