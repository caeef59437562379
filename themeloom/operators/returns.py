"""Daily stock returns, in percent. A trading day is any date with a return for at least one stock."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from themeloom.functions.parsing import is_finite
from themeloom.operators.calendars import Calendar
from themeloom.operators.vectors import build_day_vectors, pack_day_vectors
from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.scaling.skew import HotKeys, hot_key_rows


def between(returns: DataFrame, start: date | None, end: date | None) -> DataFrame:
    """Filter to an inclusive date range, where None means unbounded. The filter is pushed down to the scan."""
    returns = returns.filter(col("trade_date") >= start) if start else returns
    return returns.filter(col("trade_date") <= end) if end else returns


def filter_valid_returns(returns: DataFrame) -> DataFrame:
    """Keep rows with a non-null symbol and trade date and a finite return."""
    return returns.dropna(subset=["trade_date", "symbol"]).filter(
        is_finite(col("pct_chg"))
    )


def compute_daily_means(quotes: DataFrame) -> DataFrame:
    """Average the valid returns per stock and day, including duplicates and corrections."""
    return quotes.groupBy("trade_date", "symbol").agg(
        expr("avg(pct_chg) AS pct_chg"), expr("count(*) AS n_values")
    )


@dataclass(frozen=True)
class Market:
    """Valid return rows, their trading calendar, and the symbols that are hot keys.

    `lies_by_stock` is True when the source table is bucketed by stock.
    """

    quotes: DataFrame
    calendar: Calendar
    busy_stocks: HotKeys
    lies_by_stock: bool = False

    @classmethod
    def of(cls, returns: DataFrame) -> "Market":
        """Build a market from `returns`, finding the trading days and hot keys in a single scan."""
        quotes = filter_valid_returns(returns)
        spark = returns.sparkSession
        hashed_quotes = quotes.withColumn("stock", xxhash64("symbol"))
        counts = hashed_quotes.groupingSets(
            [["trade_date"], ["stock"]], "trade_date", "stock"
        ).count()
        counts = materialize(
            counts.filter(f"stock IS NULL OR count > {hot_key_rows(spark)}")
        )
        calendar, hot_symbols = run_concurrently(
            spark,
            lambda: Calendar(
                row.trade_date for row in counts.filter("stock IS NULL").collect()
            ),
            lambda: HotKeys.of_counts(
                counts.filter("stock IS NOT NULL").drop("trade_date"), "symbol"
            ),
        )
        return cls(quotes, calendar, hot_symbols)

    @classmethod
    def on(cls, calendar: Calendar, returns: DataFrame) -> "Market":
        """Build a market restricted to an existing trading calendar."""
        quotes = filter_valid_returns(returns).filter(calendar.contains("trade_date"))
        return cls(quotes, calendar, HotKeys.find(quotes, "symbol"))

    def daily(self) -> DataFrame:
        """Return the result of `compute_daily_means` with the calendar index `day_no` added."""
        return compute_daily_means(self.quotes).withColumn(
            "day_no", self.calendar.day_from("trade_date")
        )

    def vectors(self, output_col: str = "returns") -> DataFrame:
        """Return one array of daily returns per stock, indexed by trading day."""
        indexed_quotes = self.quotes.withColumn(
            "day_no", self.calendar.day_from("trade_date")
        )
        if self.lies_by_stock:
            return pack_day_vectors(
                indexed_quotes,
                ["symbol"],
                "avg(pct_chg)",
                len(self.calendar),
                output_col,
            )
        return build_day_vectors(
            indexed_quotes,
            self.busy_stocks,
            "avg(pct_chg)",
            len(self.calendar),
            output_col,
        )

    def mean_returns(self) -> DataFrame:
        """Average returns across all stocks per `day_no`. The row count is bounded by the calendar length."""
        daily_returns = self.vectors().selectExpr(
            "posexplode(returns) AS (day_no, pct_chg)"
        )
        return daily_returns.groupBy("day_no").agg(
            expr("avg(pct_chg) AS market_return")
        )


def find_gaps(market: Market) -> DataFrame:
    """Find runs of missing trading days between each stock's first and last return."""
    rows_after_gap = (
        market.daily()
        .selectExpr(
            "*",
            "lag(day_no) OVER (PARTITION BY symbol ORDER BY day_no) + 1 AS first_missing",
        )
        .filter("first_missing < day_no")
    )
    return rows_after_gap.select(
        "symbol",
        market.calendar.date_at("first_missing").alias("gap_start"),
        market.calendar.date_at(col("day_no") - 1).alias("gap_end"),
        expr("bigint(day_no - first_missing) AS n_days"),
        expr("pct_chg AS resume_return"),
    )
