"""Operators for concept heat (a popularity score) and its Bollinger band breakout signals.

The operators take typed observations and partition by `concept_id`, so an id with several names is
computed once. Windows are row-based, not date-based: a duplicate date counts as another row.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import avg, col, count, expr, lag, lit, stddev_samp, when

from themeloom.operators.calendars import Calendar
from themeloom.operators.catalog import STORED_ORDER
from themeloom.operators.records import select_accepted_heat, clean_heat
from themeloom.operators.vectors import build_day_vectors
from themeloom.scaling.series import SeriesScan
from themeloom.scaling.skew import HotKeys


@dataclass(frozen=True)
class BollingerBand:
    """Upper Bollinger band: the mean of the last `rows` heat values plus `width` sample standard deviations."""

    rows: int = 20
    width: float = 2.0

    def measure(self, window: WindowSpec) -> dict[str, Column]:
        """Return the rolling statistics used by `mean`, `std` and `upper`; bands with equal `rows` share them."""
        frame = window.rowsBetween(1 - self.rows, 0)
        return {
            f"count_{self.rows}": count("hot_index").over(frame),
            f"mean_{self.rows}": avg("hot_index").over(frame),
            f"std_{self.rows}": stddev_samp("hot_index").over(frame),
        }

    @property
    def std(self) -> str:
        """SQL for the rolling standard deviation; null unless the window is full and has no nulls."""
        return f"IF(count_{self.rows} = {self.rows}, std_{self.rows}, NULL)"

    @property
    def mean(self) -> str:
        """SQL for the rolling mean. A constant window uses its value, as rounding could put the mean just above it."""
        return f"CASE WHEN {self.std} = 0 THEN hot_index WHEN {self.std} > 0 THEN mean_{self.rows} END"

    @property
    def upper(self) -> str:
        """SQL for the upper band."""
        return f"({self.mean} + {float(self.width)}D * {self.std})"

    def signal(self, window: WindowSpec) -> Column:
        """Return 1 where heat crosses from strictly below the upper band to strictly above it, else 0."""
        distance_to_band = expr(f"{self.upper} - hot_index")
        return when(
            (lag(distance_to_band).over(window) > 0) & (distance_to_band < 0), 1
        ).otherwise(0)

    def apply(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        """Add the rolling statistics and the `signal` column."""
        return df.withColumns(self.measure(window)).withColumn(
            "signal", self.signal(window)
        )


@dataclass(frozen=True)
class HeatSeries:
    """Typed heat observations (`rows`), same-date tiebreaker columns (`arrival`) and skewed ids (`long`)."""

    rows: DataFrame
    arrival: Sequence[str]
    long: HotKeys

    @classmethod
    def of(
        cls, raw_df: DataFrame, arrival_cols: Sequence[str] = STORED_ORDER
    ) -> "HeatSeries":
        """Build a series from raw observations, dropping invalid rows."""
        return cls(clean_heat(raw_df), arrival_cols, HotKeys.find(raw_df, "concept_id"))

    @classmethod
    def of_checked(
        cls, validated_df: DataFrame, arrival_cols: Sequence[str] = STORED_ORDER
    ) -> "HeatSeries":
        """Build a series from the accepted rows of stored `validate_heat` output."""
        return cls(
            select_accepted_heat(validated_df),
            arrival_cols,
            HotKeys.find(validated_df, "concept_id"),
        )

    def between(self, start: date, end: date) -> "HeatSeries":
        """Filter to an inclusive date range. Forward fill and the band's warm-up restart at `start`."""
        return HeatSeries(
            self.rows.filter(col("trade_date").between(start, end)),
            self.arrival,
            self.long,
        )

    def scan(self, **steps) -> DataFrame:
        """Run a SeriesScan with `steps` over each id's rows, ordered by date and then arrival."""
        return SeriesScan(["trade_date", *self.arrival], **steps).over(
            self.rows, self.long
        )


def forward_fill(heat: HeatSeries) -> DataFrame:
    """Forward-fill the feed's index level over non-trading days. Heat values are never filled."""
    return heat.scan(carried=_index_level_columns())


def with_rolling_band(heat: HeatSeries, band: BollingerBand) -> DataFrame:
    """Add `band_mean`, `band_std` and `upper_band`."""
    return heat.scan(trailing=band.apply, lookback=band.rows).selectExpr(
        *heat.rows.columns,
        f"{band.mean} AS band_mean",
        f"{band.std} AS band_std",
        f"{band.upper} AS upper_band",
    )


def compute_signals(heat: HeatSeries, band: BollingerBand) -> DataFrame:
    """Forward-fill the index level, and add the breakout `signal` and the per-series row number `point_no`."""
    signals_df = heat.scan(
        totals={"point_no": lit(1)},
        carried=_index_level_columns(),
        trailing=band.apply,
        lookback=band.rows,
    )
    return signals_df.select(*heat.rows.columns, "signal", "point_no")


def get_breakouts(named_signals_df: DataFrame) -> DataFrame:
    """Return the distinct (concept, concept_id, signal_date) rows with a breakout signal."""
    breakouts_df = named_signals_df.filter("signal = 1")
    return breakouts_df.selectExpr(
        "concept", "concept_id", "trade_date AS signal_date"
    ).distinct()


def build_chart_points(named_signals_df: DataFrame) -> DataFrame:
    """Return index level and heat as numbered chart points, with `marker` set to the index level on breakouts."""
    return named_signals_df.selectExpr(
        "concept",
        "int(point_no) AS point_no",
        "trade_date",
        "concept_index",
        "hot_index",
        "IF(signal = 1, concept_index, NULL) AS marker",
    )


def sweep_band_parameters(
    heat: HeatSeries, window_sizes: Sequence[int], widths: Sequence[float]
) -> DataFrame:
    """Return the banded row count, signal count and last signal date per id and band setting, using one shared sort."""
    bands = [BollingerBand(size, width) for size in window_sizes for width in widths]

    def apply_all_bands(df: DataFrame, window: WindowSpec) -> DataFrame:
        stat_cols = {
            name: column
            for size in window_sizes
            for name, column in BollingerBand(size).measure(window).items()
        }
        signal_cols = {
            f"signal_{i}": band.signal(window) for i, band in enumerate(bands)
        }
        return df.withColumns(stat_cols).withColumns(signal_cols)

    agg_exprs = [
        f"""struct({band.rows} AS window_rows, {float(band.width)}D AS band_width,
                   count({band.std}) AS n_banded, sum(signal_{i}) AS n_signals,
                   max(IF(signal_{i} = 1, trade_date, NULL)) AS last_signal)"""
        for i, band in enumerate(bands)
    ]
    return (
        heat.scan(trailing=apply_all_bands, lookback=max(window_sizes))
        .groupBy("concept_id")
        .agg(expr(f"array({', '.join(agg_exprs)}) AS settings"))
        .selectExpr("concept_id", "inline(settings)")
    )


def build_closing_vectors(
    heat: HeatSeries, value_expr: str, calendar: Calendar, output_col: str
) -> DataFrame:
    """Build the array `output_col` per id from each trading day's last `value_expr`, without forward filling."""
    return build_day_vectors(
        calendar.number(heat.rows),
        heat.long,
        f"max_by({value_expr}, seq)",
        len(calendar),
        output_col,
    )


def _index_level_columns() -> dict[str, Column]:
    return {"concept_index": col("concept_index")}
