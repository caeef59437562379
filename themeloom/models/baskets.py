"""Sparse stock baskets that track concept indices.

A concept's target return is aggregated over all its stocks like any index. Only the fit runs in a single task, on a
bounded candidate pool of the highest-exposure stocks, so a concept may have any number of stocks.
"""

from dataclasses import replace
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, isnull, lit, row_number

from themeloom.functions.stats import round_for_ranking
from themeloom.models import simplex
from themeloom.operators.index import Holdings, build_index_vectors
from themeloom.scaling.runtime import materialize, pickle_module_by_value, spread
from themeloom.scaling.skew import salted_join

pickle_module_by_value(simplex)


def build_tracking_baskets(
    holdings: Holdings, as_of: date, n_stocks: int = 10, pool_size: int = 40
) -> DataFrame:
    """Fit weights for at most `n_stocks` per concept, for concepts with more than `n_stocks` stocks that have returns.

    The target is the return that the positive exposures at `as_of` would have earned on each trading day, treating
    missing returns as 0. `tracking_error` is the basket's RMSE against that target. The basket is selected from the
    top `pool_size` stocks by exposure, and is never worse than the best basket of the top `n_stocks`.
    """
    if not 0 < n_stocks < pool_size:
        raise ValueError("a basket has at least one stock, and fewer than its pool")
    is_valid = (col("valid_from") <= as_of) & (
        isnull("valid_to") | (col("valid_to") > as_of)
    )
    positions = holdings.exposures.intervals.filter(is_valid & (col("exposure") > 0))
    full_period = {
        "valid_from": holdings.calendar.date_at(lit(0)),
        "valid_to": lit(None).cast("date"),
    }
    static_exposures = replace(
        holdings.exposures, intervals=positions.withColumns(full_period)
    )
    targets = build_index_vectors(replace(holdings, exposures=static_exposures))

    returns = materialize(holdings.market.vectors())
    common_stocks = holdings.exposures.common_stocks
    eligible = salted_join(
        positions, returns.select("symbol"), common_stocks, by=["concept"]
    )
    exposure_window = Window.partitionBy("concept").orderBy(
        round_for_ranking("exposure").desc(), "symbol"
    )
    pools = eligible.select(
        "concept", "symbol", row_number().over(exposure_window).alias("place")
    )
    pools = salted_join(
        pools.filter(col("place") <= pool_size), returns, common_stocks, by=["concept"]
    )

    def fit_basket(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("place")
        active_returns = (
            np.nan_to_num(np.stack(pool["returns"].to_numpy()))
            - pool["concept_returns"][0].values.to_numpy()
        )
        weights = (
            simplex.fit_sparse_weights(active_returns, n_stocks)
            if len(pool) > n_stocks
            else np.zeros(len(pool))
        )
        errors = np.full(
            len(pool), np.sqrt(np.mean(np.square(weights @ active_returns)))
        )
        columns = {
            "concept": pool["concept"],
            "symbol": pool["symbol"],
            "weight": weights,
            "tracking_error": errors,
        }
        return pa.table(columns).filter(weights > 0)

    grouped_pools = spread(pools, "concept").join(targets, "concept").groupBy("concept")
    return grouped_pools.applyInArrow(
        fit_basket,
        "concept STRING, symbol STRING, weight DOUBLE, tracking_error DOUBLE",
    )
