"""Point-in-time membership snapshots: concept and stock maps, monthly turnover, and restatements."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from themeloom.functions.status import is_addition
from themeloom.operators.calendars import Calendar
from themeloom.operators.membership import (
    PAIR_KEY,
    filter_events_until,
    build_pair_history,
)


def member_list_aggregates(member_expr: str, output_col: str) -> list[Column]:
    """Return aggregates for a sorted, comma-separated list and count of non-null values, which must be distinct."""
    return [
        expr(
            f"array_join(sort_array(collect_list({member_expr})), ',') AS {output_col}"
        ),
        expr(f"count({member_expr}) AS n_{output_col}"),
    ]


def get_states_on_dates(
    log: DataFrame, dates: Calendar, history: DataFrame | None = None
) -> DataFrame:
    """Return the concept-stock states valid on at least one of `dates`. The maps need nothing else from the log.

    Pass `history` to reuse a stored `build_pair_history` result that covers the log up to the last date.
    """
    if history is None:
        history = build_pair_history(log, max(dates.days, default=date.min))
    return history.filter(
        dates.day_from("valid_from") < dates.day_from("valid_to")
    ).select(*PAIR_KEY, "valid_from", "valid_to", "by_never_removed", "by_latest")


def concept_stocks(states: DataFrame, dates: Calendar) -> DataFrame:
    """List the stocks added and never removed as of each date, for every concept with an event by then."""
    return (
        dates.expand(states, "record_date")
        .groupBy("record_date", "concept")
        .agg(*member_list_aggregates("IF(by_never_removed, symbol, NULL)", "stocks"))
    )


def stock_concepts(states: DataFrame, dates: Calendar) -> DataFrame:
    """List the concepts whose latest event for a stock is an addition, per date. Stocks with none are omitted."""
    return (
        dates.expand(states.filter("by_latest"), "record_date")
        .groupBy("record_date", "symbol")
        .agg(*member_list_aggregates("concept", "concepts"))
    )


def build_membership_maps(states: DataFrame, dates: Calendar) -> dict[str, DataFrame]:
    """Build both maps, keyed by name. They are not inverses: a re-added stock appears only in `stock_concepts`."""
    return {
        "concept_stocks": concept_stocks(states, dates),
        "stock_concepts": stock_concepts(states, dates),
    }


def union_maps(maps: dict[str, DataFrame]) -> DataFrame:
    """Union both timestamped maps into (map_name, record_date, map_key, members, n_members, updated_at)."""

    def to_common_schema(map_name: str, key_col: str, members_col: str) -> DataFrame:
        return maps[map_name].selectExpr(
            f"'{map_name}' AS map_name",
            "record_date",
            f"{key_col} AS map_key",
            f"{members_col} AS members",
            f"n_{members_col} AS n_members",
            "updated_at",
        )

    by_concept = to_common_schema("concept_stocks", "concept", "stocks")
    return by_concept.unionByName(
        to_common_schema("stock_concepts", "symbol", "concepts")
    )


def compute_monthly_turnover(log: DataFrame, start: date, end: date) -> DataFrame:
    """Compute each concept's membership turnover between consecutive month-ends."""
    dates = Calendar.month_ends(start.replace(day=1) - timedelta(days=1), end)
    members = dates.expand(
        build_pair_history(log, end).filter("by_latest"), "present_on"
    )
    # Each month-end member counts toward that month's closing snapshot and the next month's opening snapshot.
    stack_expr = "stack(2, present_on, true, last_day(date_add(present_on, 1)), false) AS (month_end, closes)"
    return (
        members.selectExpr(*PAIR_KEY, stack_expr)
        .filter(col("month_end").between(start, end))
        .groupBy(*PAIR_KEY, "month_end")
        .agg(expr("bool_or(NOT closes) AS at_start"), expr("bool_or(closes) AS at_end"))
        .groupBy("concept", "month_end")
        .agg(
            expr("count_if(at_start) AS n_start"),
            expr("count_if(at_end) AS n_end"),
            expr("count_if(NOT at_start) AS n_joined"),
            expr("count_if(NOT at_end) AS n_left"),
        )
        .selectExpr("*", "(n_joined + n_left) / (n_start + n_end) AS turnover")
    )


def find_restatements(log: DataFrame, start: date, end: date) -> DataFrame:
    """Find month-end memberships that differ between the full log and the rows known as of that date."""
    first_refresh = log.selectExpr("date(min(updated_at))").first()[0] or end
    dates = Calendar.month_ends(max(start, first_refresh), end)
    # Duplicates loaded between the same two month-ends are interchangeable, so keep only the latest.
    deduplicated_events = (
        filter_events_until(log, end)
        .groupBy(
            *PAIR_KEY,
            "event_date",
            dates.date_at(dates.day_from("updated_at")).alias("known_by"),
        )
        .agg(F.max("seq").alias("seq"), max_by(is_addition(), "seq").alias("adds"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY concept, symbol ORDER BY event_date, seq) AS recency",
            "event_date AS valid_from",
            "date(NULL) AS valid_to",
        )
    )
    return (
        dates.expand(deduplicated_events, "record_date")
        .groupBy("record_date", *PAIR_KEY)
        .agg(
            expr(
                "max_by(adds, recency) FILTER (WHERE known_by <= record_date) IS TRUE AS member_then"
            ),
            expr("max_by(adds, recency) AS member_now"),
        )
        .filter("member_then != member_now")
    )
