"""Jobs that depend only on stock returns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.operators import returns
from themeloom.plans.loading import load_market, load_quotes, load_returns


def returns_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Read the raw stock returns for a period, including duplicates and gaps."""
    return load_returns(spark, data_dir, start, end).select(
        "trade_date", "symbol", "pct_chg"
    )


def daily_returns(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Average the valid returns in a period by stock and trading day."""
    return returns.compute_daily_means(load_quotes(spark, data_dir, start, end))


def return_gaps(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END
) -> DataFrame:
    """Find the date ranges in which a listed stock has no returns. These gaps dampen its concepts' indexes."""
    return returns.find_gaps(load_market(spark, data_dir, start, end))
