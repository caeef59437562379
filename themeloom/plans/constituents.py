"""Jobs that analyze the constituents of each concept's index."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.operators import constituents, membership
from themeloom.operators.index import Alignment
from themeloom.plans.loading import load_holdings, load_members
from themeloom.scaling.runtime import materialize
from themeloom.scaling.skew import HotKeys
from themeloom.sources.inputs import read_table


def exposure_calendar_align(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    alignment: Alignment = "anchored",
) -> DataFrame:
    """Return the stock exposures used by each concept's index on each trading day."""
    return constituents.compute_daily_exposures(
        load_holdings(spark, data_dir, start, end, alignment)
    )


def constituent_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    alignment: Alignment = "anchored",
) -> DataFrame:
    """Compute each stock's daily weight, return and index contribution per concept."""
    return constituents.compute_daily_weights(
        load_holdings(spark, data_dir, start, end, alignment)
    )


def return_attribution(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    places: int = 5,
) -> DataFrame:
    """Rank the stocks with the largest index contributions, positive or negative, per concept and month."""
    weights = constituents.compute_daily_weights(
        load_holdings(spark, data_dir, start, end, "anchored")
    )
    return constituents.get_top_movers(
        constituents.compute_monthly_contributions(weights), places
    )


def stock_concept_beta(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compute each member's beta and correlation to its concept, alongside the feed's similarity score."""
    holdings = load_holdings(spark, data_dir, start, end, "asof")
    return constituents.compute_member_betas(
        load_members(spark, data_dir, end), holdings
    )


def approx_member_return_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of members' daily returns per concept and month."""
    return constituents.compute_member_return_quantiles(
        load_holdings(spark, data_dir, start, end, "asof")
    )


def capped_weights(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    cap: float = 0.1,
) -> DataFrame:
    """Cap each stock's month-end weight in a concept and redistribute the excess to the other stocks."""
    intervals = membership.build_exposure_intervals(
        read_table(spark, data_dir, "membership_log"), end
    )
    exposures = materialize(membership.get_month_end_exposures(intervals, start, end))
    return constituents.cap_weights(exposures, HotKeys.find(exposures, "concept"), cap)
