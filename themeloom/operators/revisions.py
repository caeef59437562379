"""Incremental updates to a stored return index for late-arriving or corrected returns."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, get, lit, when

from themeloom.functions.stats import EPSILON
from themeloom.operators.calendars import Calendar
from themeloom.operators.index import Holdings, return_index
from themeloom.operators.returns import Market

# Maps each trading day to [row count, latest load time]. Dates and times are ISO strings for JSON serialization.
Coverage = dict[str, list]


def build_initial_index(holdings: Holdings) -> DataFrame:
    """Build the index before any revisions, with every row marked 'kept'."""
    return return_index(holdings).selectExpr(
        "concept",
        "trade_date",
        "weighted_return",
        "weighted_return AS previous_return",
        "'kept' AS change_kind",
    )


def compute_coverage(quotes: DataFrame) -> Coverage:
    """Return the row count and latest load time for each trading day."""
    daily_stats = (
        quotes.groupBy("trade_date").agg(count("*"), F.max("loaded_at")).collect()
    )
    return {
        day.isoformat(): [n_rows, loaded_at.isoformat()]
        for day, n_rows, loaded_at in daily_stats
    }


def find_changed_days(
    previous: Coverage, current: Coverage, start: date, end: date
) -> Calendar:
    """Find the days in the date range whose coverage has changed since the stored index was built."""
    days = (
        date.fromisoformat(day)
        for day in previous.keys() | current.keys()
        if previous.get(day) != current.get(day)
    )
    return Calendar(day for day in days if start <= day <= end)


def get_late_arrivals(market: Market, previous: Coverage) -> DataFrame:
    """Return rows loaded after their day's load-time watermark in `previous`, or on days without one."""
    watermarks = [
        previous.get(day.isoformat(), [0, None])[1] for day in market.calendar.days
    ]
    watermark = get(
        lit(watermarks).cast("ARRAY<TIMESTAMP_NTZ>"),
        market.calendar.day_from("trade_date"),
    )
    return market.quotes.filter(coalesce(col("loaded_at") > watermark, lit(True)))


def revise_index(
    stored_index: DataFrame, holdings: Holdings, late_arrivals: DataFrame
) -> DataFrame:
    """Recompute the index for the days in `holdings` and compare it with the stored values.

    `change_kind` is 'new' if there is no stored value, 'restated' if `late_arrivals` has a row for a stock the
    concept held that day (even if the value is unchanged), and 'kept' otherwise. A changed value is also marked
    'restated', because late rows with an old load time are missing from `late_arrivals`.
    """
    arrival_vectors = replace(holdings.market, quotes=late_arrivals).vectors("arrived")
    spans = holdings.attach(holdings.priced_spans(), arrival_vectors, "arrived")
    is_restated = expr(
        "bool_or(get(arrived, day_no - first_day) IS NOT NULL) AS is_restated"
    )
    previous_returns = holdings.calendar.number(stored_index).selectExpr(
        "concept", "day_no", "weighted_return AS previous_return"
    )
    return (
        return_index(holdings, is_restated, priced_spans=spans)
        .join(previous_returns, ["concept", "day_no"], "left")
        .selectExpr(
            "concept",
            "trade_date",
            "weighted_return",
            "previous_return",
            f"""CASE WHEN previous_return IS NULL THEN 'new'
                    WHEN is_restated OR abs(weighted_return - previous_return) > {EPSILON} THEN 'restated'
                    ELSE 'kept' END AS change_kind""",
        )
    )


def reset_stale_change_kinds(
    stored_index: DataFrame, updated_days: Calendar
) -> DataFrame:
    """For days outside the latest update, reset `change_kind` to 'kept' and `previous_return` to the current value."""
    was_updated = updated_days.contains("trade_date")
    previous_return = when(was_updated, col("previous_return")).otherwise(
        col("weighted_return")
    )
    change_kind = when(was_updated, col("change_kind")).otherwise("kept")
    return stored_index.withColumns(
        {"previous_return": previous_return, "change_kind": change_kind}
    )
