"""Portfolio construction and risk jobs for concepts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.models.baskets import build_tracking_baskets
from themeloom.models.value_at_risk import compute_value_at_risk
from themeloom.plans.loading import load_holdings


def concept_tracking_baskets(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    n_stocks: int = 10,
    pool_size: int = 40,
) -> DataFrame:
    """Build a weighted basket of up to `n_stocks` stocks to track the returns of each concept with enough members.

    Membership is evaluated as of `end`, and each basket is selected from the concept's `pool_size` largest exposures.
    """
    return build_tracking_baskets(
        load_holdings(spark, data_dir, start, end, "asof"), end, n_stocks, pool_size
    )


def concept_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    n_scenarios: int = 100,
    n_worst: int = 5,
) -> DataFrame:
    """Compute value at risk (VaR) by historical simulation on each day's weights, and flag VaR breaches.

    Scenarios are the previous `n_scenarios` trading days within the period, so the first `n_scenarios` trading days
    produce no rows.
    """
    return compute_value_at_risk(
        load_holdings(spark, data_dir, start, end, "asof"), n_scenarios, n_worst
    )
