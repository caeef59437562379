"""Compute the similarity-weighted daily return of each concept.

The work scales with memberships times trading days, which is far larger than either input. To avoid
shuffling that product, each membership stays a single row holding a span of day numbers. It is joined
to its stock's returns as one array and exploded to daily rows only in the task that aggregates them.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, struct, when

from themeloom.operators import returns as stock_returns
from themeloom.operators.calendars import Calendar
from themeloom.operators.membership import (
    PAIR_KEY,
    build_exposure_intervals,
    with_exposure,
)
from themeloom.operators.returns import Market
from themeloom.operators.vectors import build_dense_vectors
from themeloom.scaling.runtime import run_concurrently, materialize, scratch_table
from themeloom.scaling.skew import HotKeys, salted_join, summarize_by_key

Alignment = Literal["anchored", "asof"]

# Exposures cancel out if net exposure is at most this fraction of gross exposure; the remainder is rounding error.
CANCELLATION_TOLERANCE = 1e-12
# The sum of a concept's exposures, or null if they cancel out.
TOTAL_EXPOSURE_SQL = f"IF(abs(sum(exposure)) > {CANCELLATION_TOLERANCE} * sum(abs(exposure)), sum(exposure), NULL)"
# Exploding an interval to daily rows within a task costs about as much as shuffling this many rows.
_ROWS_PER_INTERVAL = 10


@dataclass(frozen=True)
class Exposures:
    """Index inputs derived from the membership event log.

    intervals: (concept, symbol, exposure, valid_from, valid_to), for non-zero exposures.
    concepts: every concept in the log, including those that never have holdings.
    event_dates: a `valid_from` for every date on which any concept has an event.
    """

    intervals: DataFrame
    concepts: DataFrame
    event_dates: DataFrame
    large_concepts: HotKeys
    common_stocks: HotKeys

    @classmethod
    def of(
        cls,
        events_df: DataFrame,
        cutoff: date | None = None,
        history_df: DataFrame | None = None,
    ) -> "Exposures":
        """Build exposures up to `cutoff`, reading the event log once into a deduplicated checkpoint.

        If `build_pair_history` output up to `cutoff` is passed as `history_df`, only concepts are read from the log.
        """
        if history_df is None:
            history_df = names_df = materialize(
                _intervals_and_concepts(events_df, cutoff)
            )
        else:
            history_df = with_exposure(history_df)
            names_df = scratch_table(events_df.select("concept").distinct())
        stock_history_df = history_df.filter("symbol IS NOT NULL")
        intervals_df = stock_history_df.filter("exposure != 0")
        hot_keys = run_concurrently(
            events_df.sparkSession,
            *(
                partial(HotKeys.find, intervals_df, key, fan_out=_ROWS_PER_INTERVAL)
                for key in PAIR_KEY
            ),
        )
        return cls(
            intervals_df,
            names_df.select("concept").distinct(),
            stock_history_df.select("valid_from"),
            *hot_keys,
        )

    def only(self, names_df: DataFrame) -> "Exposures":
        """Filter to the concepts in `names_df`. Event dates still cover the whole log."""
        selected_df = scratch_table(names_df.select("concept").distinct())
        intervals_df, concepts_df = (
            df.join(selected_df, "concept", "left_semi")
            for df in (self.intervals, self.concepts)
        )
        return replace(self, intervals=intervals_df, concepts=concepts_df)

    def delayed_to(self, anchors: Calendar) -> "Exposures":
        """Return a copy with each change deferred to the first anchor date on or after it."""
        aligned_bounds = {
            bound: anchors.date_at(anchors.day_from(bound))
            for bound in ("valid_from", "valid_to")
        }
        return replace(self, intervals=self.intervals.withColumns(aligned_bounds))


def _intervals_and_concepts(events_df: DataFrame, cutoff: date | None) -> DataFrame:
    # Undated and post-cutoff rows only show that their concept exists, so they collapse into one null-symbol row.
    is_effective = (col("event_date") <= cutoff) if cutoff else isnotnull("event_date")
    symbol = when(is_effective, col("symbol"))
    event_date = when(is_effective, col("event_date")).otherwise(date(1970, 1, 1))
    intervals_df = build_exposure_intervals(
        events_df.withColumns({"symbol": symbol, "event_date": event_date})
    )
    return intervals_df.select(
        "concept", "symbol", "exposure", "valid_from", "valid_to"
    )


@dataclass(frozen=True)
class Holdings:
    """Each concept's holdings per trading day, refreshed on the `anchors` dates if given and daily otherwise."""

    exposures: Exposures
    market: Market
    anchors: Calendar | None = None

    @classmethod
    def of(
        cls,
        events_df: DataFrame,
        returns_df: DataFrame,
        start: date | None,
        end: date | None,
        alignment: Alignment,
        history_df: DataFrame | None = None,
    ) -> "Holdings":
        """Align the event log's exposures to the trading days from `start` to `end`.

        With "asof", each day reflects every event up to that day. With "anchored", holdings are refreshed
        only on trading days in the period on which any concept has an event: weekend events and
        earlier history take effect on the next such day. `history_df` is passed to `Exposures.of`.
        """
        period_returns_df = stock_returns.between(returns_df, start, end)
        exposures, market = run_concurrently(
            events_df.sparkSession,
            lambda: Exposures.of(events_df, end, history_df),
            lambda: Market.of(period_returns_df),
        )
        return cls.aligned(exposures, market, alignment)

    @classmethod
    def aligned(
        cls, exposures: Exposures, market: Market, alignment: Alignment
    ) -> "Holdings":
        """Build holdings from a period's precomputed exposures and market. See `of` for the alignment modes."""
        if alignment not in get_args(Alignment):
            raise ValueError(f"unknown alignment {alignment!r}")
        if alignment == "asof":
            return cls(exposures, market)
        anchors = Calendar(
            set(Calendar.of(exposures.event_dates, "valid_from").days)
            & set(market.calendar.days)
        )
        return cls(exposures.delayed_to(anchors), market, anchors)

    def only(self, names_df: DataFrame) -> "Holdings":
        """Filter to the concepts in `names_df`."""
        return replace(self, exposures=self.exposures.only(names_df))

    @property
    def calendar(self) -> Calendar:
        """The market's trading calendar."""
        return self.market.calendar

    @cached_property
    def spans(self) -> DataFrame:
        """(concept, symbol, exposure) rows from day number `first_day` (inclusive) to `stop_day` (exclusive)."""
        return self.spans_of(self.exposures.intervals)

    def spans_of(self, intervals_df: DataFrame) -> DataFrame:
        """Convert date intervals to day-number `spans`, dropping those with no trading days."""
        return intervals_df.select(
            "concept",
            "symbol",
            "exposure",
            self.calendar.day_from("valid_from").alias("first_day"),
            self.calendar.day_from("valid_to").alias("stop_day"),
        ).filter("first_day < stop_day")

    def attach(
        self, spans_df: DataFrame, stock_vectors_df: DataFrame, array_col: str
    ) -> DataFrame:
        """Join each span to its stock's `array_col`, sliced to the span's days; null if the stock has no array."""
        joined_df = salted_join(
            spans_df,
            stock_vectors_df,
            self.exposures.common_stocks,
            by=["concept"],
            how="left",
        )
        return self.own_days(joined_df, array_col)

    @staticmethod
    def own_days(spans_df: DataFrame, array_col: str) -> DataFrame:
        """Slice the calendar-length `array_col` to each span's days."""
        return spans_df.withColumn(
            array_col, expr(f"slice({array_col}, first_day + 1, stop_day - first_day)")
        )

    def priced_spans(self) -> DataFrame:
        """Return the spans with a `returns` array covering each span's days."""
        vectors_df = self.market.vectors()
        # Skewed concepts are aggregated separately, so materialize the arrays to avoid building them in both branches.
        return self.attach(
            self.spans,
            materialize(vectors_df) if self.exposures.large_concepts else vectors_df,
            "returns",
        )

    def per_concept(
        self, spans_df: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `aggregate_fn`, which explodes spans to daily rows and aggregates them within each concept.

        Each concept is padded with a placeholder span covering the whole calendar, so no days are missing.
        """
        padding_df = self.exposures.concepts.selectExpr(
            "concept", "0 AS first_day", f"{len(self.calendar)} AS stop_day"
        )
        spans_df = spans_df.unionByName(
            padding_df.filter("stop_day > 0"), allowMissingColumns=True
        )
        return summarize_by_key(spans_df, self.exposures.large_concepts, aggregate_fn)


@dataclass(frozen=True)
class Index:
    """A computed or stored return index, with one row per concept in `concepts` and `day_no`."""

    rows: DataFrame
    concepts: DataFrame
    calendar: Calendar

    @classmethod
    def built_from(cls, holdings: Holdings) -> "Index":
        """Compute the index from `holdings`."""
        return cls(
            return_index(holdings), holdings.exposures.concepts, holdings.calendar
        )

    @classmethod
    def stored(cls, index_df: DataFrame) -> "Index":
        """Reconstruct the index from a stored table."""
        calendar = Calendar.of(index_df, "trade_date")
        numbered_df = index_df.withColumn("day_no", calendar.day_from("trade_date"))
        return cls(numbered_df, index_df.select("concept").distinct(), calendar)

    def vectors(self) -> DataFrame:
        """Return each concept's weighted returns as a `concept_returns` array indexed by day number."""
        return build_dense_vectors(
            self.rows, "concept", "weighted_return", "concept_returns"
        )


def explode_span_days(spans_df: DataFrame) -> DataFrame:
    """Explode each span to one row per `day_no`."""
    return spans_df.selectExpr(
        "*", "explode(sequence(first_day, stop_day - 1)) AS day_no"
    )


def explode_priced_days(priced_spans: DataFrame) -> DataFrame:
    """Explode each span to one row per `day_no`, with the stock's return as `pct_chg` (null if missing)."""
    return explode_span_days(priced_spans).selectExpr(
        "*", "get(returns, day_no - first_day) AS pct_chg"
    )


def return_index(
    holdings: Holdings, *extra_aggs: Column, priced_spans: DataFrame | None = None
) -> DataFrame:
    """Compute the index per concept and trading day, plus any `extra_aggs` over the `explode_priced_days` rows.

    `weighted_return` is in percent and not compounded. A stock with a missing return keeps its weight and
    contributes 0; `priced_weight` is the fraction of the weight that has a return. Days without
    holdings yield 0.
    """

    def aggregate_daily_returns(spans_df: DataFrame) -> DataFrame:
        def normalize_by_exposure(sum_expr: str) -> str:
            return f"coalesce({sum_expr} / {TOTAL_EXPOSURE_SQL}, 0D)"

        return (
            explode_priced_days(spans_df)
            .groupBy("concept", "day_no")
            .agg(
                expr(
                    f"{normalize_by_exposure('sum(exposure * pct_chg)')} AS weighted_return"
                ),
                expr(
                    f"{normalize_by_exposure('sum(IF(pct_chg IS NULL, NULL, exposure))')} AS priced_weight"
                ),
                expr("count(exposure) AS n_members"),
                *extra_aggs,
            )
        )

    spans_df = holdings.priced_spans() if priced_spans is None else priced_spans
    return holdings.per_concept(spans_df, aggregate_daily_returns).withColumn(
        "trade_date", holdings.calendar.date_at("day_no")
    )


def build_index_vectors(
    holdings: Holdings, only_days_with_members: bool = False
) -> DataFrame:
    """Compute each concept's weighted returns as a `concept_returns` array indexed by day number."""
    value_expr = (
        "IF(n_members > 0, weighted_return, NULL)"
        if only_days_with_members
        else "weighted_return"
    )
    return build_dense_vectors(
        return_index(holdings), "concept", value_expr, "concept_returns"
    )


def filter_by_member_count(index_df: DataFrame, threshold: int = 10) -> DataFrame:
    """Keep the index rows with enough members to be quoted, i.e. more than `threshold`."""
    return index_df.filter(col("n_members") > threshold)


def build_exposure_vectors(intervals_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Collect chronological arrays of `exposures` and their starting day numbers (`first_days`) per concept and stock."""
    runs_df = intervals_df.select(
        *PAIR_KEY,
        struct(calendar.day_from("valid_from").alias("first_day"), "exposure").alias(
            "run"
        ),
    )
    runs_df = runs_df.groupBy(*PAIR_KEY).agg(
        expr("sort_array(collect_list(run)) AS runs")
    )
    return runs_df.selectExpr(
        *PAIR_KEY, "runs.exposure AS exposures", "runs.first_day AS first_days"
    )
