"""Maintain the membership event log. Every refresh appends the full history again."""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from themeloom.functions.parsing import timestamp_ntz_literal
from themeloom.functions.status import canonical_status, is_addition, is_removal
from themeloom.operators.calendars import Calendar
from themeloom.operators.merge import union_batches
from themeloom.operators.records import reject_where
from themeloom.scaling.runtime import materialize
from themeloom.scaling.series import SeriesScan
from themeloom.scaling.skew import HotKeys, lookup_join, summarize_by_key
from themeloom.schemas import LOG_COLUMN_WIDTHS

EVENT_KEY = ("concept", "symbol", "event_date", "status")
EVENT_VALUES = ("symbol_name", "similarity")
EVENT_COLUMNS = (
    "symbol",
    "symbol_name",
    "event_date",
    "similarity",
    "concept",
    "status",
)
# Up to 2 ** 12 consecutive positions in a source share one offset.
_SEQ_RANGE_BITS = 12
# Number of hash buckets for partitioning events, small enough for every task to keep a count per bucket.
_N_BUCKETS = 1 << 16


def get_next_seq(log: DataFrame) -> int:
    """Return the next sequence number, or 0 if the log is empty."""
    return log.selectExpr("coalesce(max(seq) + 1, 0)").first()[0]


def as_log_rows(
    events: DataFrame, order: Sequence[str], first_seq: int, run_time: datetime
) -> DataFrame:
    """Add the run timestamp to events and assign sequence numbers in `order`, starting at `first_seq`.

    The last column of `order` is an event's integer position in its source; the other columns identify the source.
    The sequence number is that position plus the offset of the range containing it, so it is deterministic across
    partitionings and retries, and the events are never sorted. A missing position within a range leaves a gap.
    """
    *source_cols, position_col = order
    range_keys = [*source_cols, "_stretch"]
    events = events.withColumn("_stretch", shiftright(position_col, _SEQ_RANGE_BITS))
    bounds = events.groupBy(*range_keys).agg(
        F.min(position_col).alias("_first"), F.max(position_col).alias("_last")
    )
    offsets = SeriesScan(
        range_keys, totals={"_end": expr("_last - _first + 1")}
    ).over_all(bounds)
    seq = expr(f"{first_seq}L + _end - 1 - (_last - {position_col}) AS seq")
    return events.join(offsets, range_keys).select(
        seq, *EVENT_COLUMNS, timestamp_ntz_literal(run_time).alias("updated_at")
    )


def replace_concept_events(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all log rows of each concept in `updates` with its new rows.

    Other concepts are left unchanged: a failed or empty fetch must not delete a concept's history.
    """
    return lookup_join(
        log, updates.select("concept").distinct(), "concept", how="left_anti"
    ).unionByName(updates)


def reject_oversized_values(validated: DataFrame) -> DataFrame:
    """Reject events that exceed the log's column widths, since truncating a name would change its identity."""
    too_wide = " OR ".join(
        f"length({column}) > {width}" for column, width in LOG_COLUMN_WIDTHS.items()
    )
    return reject_where(validated, too_wide, "too_wide")


def count_by_concept(**tables: DataFrame) -> DataFrame:
    """Count rows per concept in each table (0 if absent), naming each count column after its keyword argument."""
    counts = [
        df.groupBy("concept").agg(count("*").alias(name)) for name, df in tables.items()
    ]
    return _sum_counts(union_batches(*counts), "concept", tables)


def plan_rebuild(log: DataFrame, current_names: DataFrame) -> DataFrame:
    """Map each concept in the log to its `current_name` and the latest refresh date of any concept with that name."""
    refreshes = log.groupBy("concept").agg(
        expr("date(max(updated_at)) AS refresh_date")
    )
    names = lookup_join(
        refreshes,
        current_names.select("concept", "current_name"),
        "concept",
        how="left",
    )
    names = materialize(
        names.withColumn("current_name", coalesce("current_name", "concept"))
    )
    latest = names.groupBy("current_name").agg(F.max("refresh_date").alias("kept_date"))
    return lookup_join(names.drop("refresh_date"), latest, "current_name")


def split_by_refresh(log: DataFrame, plan: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename concepts per `plan_rebuild` and return (retained, archived) rows, each with its `original_name`."""
    renamed = log.join(plan, "concept").withColumnsRenamed(
        {"concept": "original_name", "current_name": "concept"}
    )
    is_retained = expr("date(updated_at) = kept_date")
    return renamed.filter(is_retained), renamed.filter(~is_retained)


def summarize_rebuild(
    retained: DataFrame, archived: DataFrame, as_of: date
) -> DataFrame:
    """Count each concept's retained and archived rows, archive-only events, and members gained or lost at `as_of`."""
    df = union_batches(
        retained.withColumn("is_kept", lit(True)),
        archived.withColumn("is_kept", lit(False)),
    )
    events = df.groupBy(
        "concept", "symbol", "event_date", canonical_status().alias("status")
    ).agg(
        expr("count_if(is_kept) AS n_kept"),
        expr("count_if(NOT is_kept) AS n_archived"),
        expr("max(seq) AS last_seq"),
        expr("max(IF(is_kept, seq, NULL)) AS last_kept_seq"),
        expr("date(max(updated_at)) AS refresh_date"),
    )

    def is_member(seq_col: str) -> Column:
        order = when(
            (col("event_date") <= as_of) & isnotnull(seq_col),
            struct("event_date", seq_col),
        )
        return coalesce(max_by(is_addition(), order), lit(False))

    count_aggs = (F.sum(name).alias(name) for name in ("n_kept", "n_archived"))
    common_aggs = expr("max(refresh_date) AS refresh_date"), *count_aggs
    memberships = events.groupBy("concept", "symbol").agg(
        *common_aggs,
        expr("count_if(n_kept = 0) AS n_withdrawn"),
        is_member("last_seq").alias("was_member"),
        is_member("last_kept_seq").alias("is_member"),
    )
    return memberships.groupBy("concept").agg(
        *common_aggs,
        expr("sum(n_withdrawn) AS n_withdrawn"),
        expr("count_if(is_member AND NOT was_member) AS n_gained"),
        expr("count_if(was_member AND NOT is_member) AS n_lost"),
    )


def compact_log(log: DataFrame) -> DataFrame:
    """Deduplicate dated events, keeping their latest values, first and last seen times, and occurrence count.

    Duplicates are scattered across the log, one per refresh, so map-side aggregation would make each task hold
    nearly all of its input. Rows are therefore shuffled before aggregating, except in hot buckets.
    """
    df = log.filter("event_date IS NOT NULL").withColumn("status", canonical_status())
    df = df.withColumn("lot", pmod(xxhash64(*EVENT_KEY), lit(_N_BUCKETS)))
    common_aggs = [
        expr("max_by(similarity, seq) AS similarity"),
        expr("min(first_seen) AS first_seen"),
        expr("max(last_seen) AS last_seen"),
        expr("sum(n_copies) AS n_copies"),
    ]

    def merge_duplicates(bucketed: DataFrame) -> DataFrame:
        # Aggregating strings forces a sort. Grouping by the name lets a hash aggregate merge duplicates first.
        return (
            bucketed.selectExpr(
                "*",
                "updated_at AS first_seen",
                "updated_at AS last_seen",
                "1 AS n_copies",
            )
            .groupBy(*EVENT_KEY, "lot", "symbol_name")
            .agg(expr("max(seq) AS seq"), *common_aggs)
            .groupBy(*EVENT_KEY, "lot")
            .agg(expr("max_by(symbol_name, seq) AS symbol_name"), *common_aggs)
        )

    return summarize_by_key(df, HotKeys.find(df, "lot"), merge_duplicates).drop("lot")


def summarize_concepts(log: DataFrame) -> DataFrame:
    """Return each concept's row count, distinct stock count, and first and last event dates."""
    return log.groupBy("concept").agg(
        expr("count(*) AS n_rows"),
        expr("count(DISTINCT symbol) AS n_symbols"),
        expr("min(event_date) AS first_event"),
        expr("max(event_date) AS last_event"),
    )


def audit_refreshes(log: DataFrame) -> DataFrame:
    """Count rows, concepts, dropped concepts, new events, missing dates and unknown statuses per refresh date."""
    df = log.withColumns(
        {
            "refresh_date": col("updated_at").cast("date"),
            "is_odd": ~(is_addition() | is_removal()),
            "status": canonical_status(),
        }
    )
    refresh_calendar = Calendar.of(df, "refresh_date")
    events = df.groupBy(*EVENT_KEY).agg(expr("min(refresh_date) AS refresh_date"))
    concepts = (
        df.groupBy("concept", "refresh_date")
        .agg(
            expr("count(*) AS n_rows"),
            expr("count_if(event_date IS NULL) AS n_undated"),
            expr("count_if(is_odd) AS n_odd_status"),
        )
        .selectExpr(
            "*",
            "lead(refresh_date) OVER (PARTITION BY concept ORDER BY refresh_date) AS seen_next",
        )
        .withColumn(
            "due_next",
            refresh_calendar.date_at(refresh_calendar.day_from("refresh_date") + 1),
        )
    )
    counts = union_batches(
        concepts.selectExpr(
            "refresh_date", "n_rows", "1 AS n_concepts", "n_undated", "n_odd_status"
        ),
        concepts.filter("NOT seen_next <=> due_next").selectExpr(
            "due_next AS refresh_date", "1 AS n_lost_concepts"
        ),
        events.selectExpr("refresh_date", "1 AS n_new_events"),
    )
    count_cols = (
        "n_rows",
        "n_concepts",
        "n_lost_concepts",
        "n_new_events",
        "n_undated",
        "n_odd_status",
    )
    return _sum_counts(counts, "refresh_date", count_cols)


def _sum_counts(df: DataFrame, key: str, count_cols: Iterable[str]) -> DataFrame:
    return df.groupBy(key).agg(
        *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in count_cols)
    )
