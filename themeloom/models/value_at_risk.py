"""Value at risk (VaR) by historical simulation, applying the returns of preceding days to each day's holdings.

The full memberships x days x scenarios product is never shuffled. Each membership is shuffled once with its stock's
returns, and one matrix product per task gives the sums for all days and scenarios. Large concepts are split into
slices whose partial sums are then merged. The UDF needs only NumPy and Arrow.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from themeloom.functions.evaluation import compute_once
from themeloom.functions.stats import EPSILON
from themeloom.operators.index import CANCELLATION_TOLERANCE, Holdings
from themeloom.scaling.runtime import materialize, spread
from themeloom.scaling.skew import salted_join

_SPANS_PER_BATCH = 1000


def compute_value_at_risk(
    holdings: Holdings, n_scenarios: int = 100, n_worst: int = 5
) -> DataFrame:
    """Compute risk measures and the realised loss for each concept and day with weights and `n_scenarios` prior days.

    `value_at_risk` is the smallest of the `n_worst` largest losses and `expected_shortfall` is their mean, both in
    percent. A stock is included in every scenario, even those before it joined the concept. A stock with a missing
    return keeps its weight and contributes a zero return.
    """
    if not 0 < n_worst <= n_scenarios:
        raise ValueError("the worst scenarios must be at least one and at most all")
    spans = holdings.spans.filter(col("stop_day") > n_scenarios)
    large_concepts = holdings.exposures.large_concepts
    spans = salted_join(
        spans,
        holdings.market.vectors(),
        holdings.exposures.common_stocks,
        ["concept"],
        how="left",
    )
    salted = (
        large_concepts.scatter(spans, "slice", by=["symbol"])
        if large_concepts
        else spans.withColumn("slice", lit(0))
    )
    daily_sums = _compute_daily_sums(salted, len(holdings.calendar), n_scenarios)
    if large_concepts:
        daily_sums = materialize(daily_sums)
        daily_sums = daily_sums.filter(~large_concepts.contains()).unionByName(
            _merge_partial_sums(daily_sums.filter(large_concepts.contains()))
        )

    pnl_sql = f"slice(sums, 4, {n_scenarios})"
    worst_pnl = expr(
        f"slice(IF(sums[0] > 0, sort_array({pnl_sql}), sort_array({pnl_sql}, false)), 1, {n_worst})"
    )
    valid_days = compute_once(
        daily_sums.filter(f"abs(sums[0]) > {CANCELLATION_TOLERANCE} * sums[1]"),
        worst=worst_pnl,
    )
    return valid_days.select(
        "concept",
        holdings.calendar.date_at("day_no").alias("trade_date"),
        expr(f"0 - worst[{n_worst - 1}] / sums[0] AS value_at_risk"),
        expr(
            f"0 - aggregate(worst, 0D, (total, gain) -> total + gain) / {n_worst} / sums[0] AS expected_shortfall"
        ),
        expr("0 - sums[2] / sums[0] AS actual_loss"),
    ).selectExpr("*", f"actual_loss - value_at_risk > {EPSILON} AS is_breach")


def _compute_daily_sums(spans: DataFrame, n_days: int, n_scenarios: int) -> DataFrame:
    """Compute a `sums` array of net exposure, gross exposure and P&L values per concept slice and `day_no`.

    The P&L values start with the day itself, followed by each historical scenario from newest to oldest.
    """

    def aggregate_slice(spans: pa.Table) -> pa.Table:
        days = np.arange(n_scenarios, n_days, dtype=np.int32)[:, None]
        sums = np.zeros((len(days), n_scenarios + 3))
        for batch in spans.to_batches(_SPANS_PER_BATCH):
            exposures, starts, stops = (
                batch[name].to_numpy() for name in ("exposure", "first_day", "stop_day")
            )
            positions = exposures * ((starts <= days) & (days < stops))
            returns = np.nan_to_num(
                batch["returns"].flatten().to_numpy(zero_copy_only=False)
            ).reshape(-1, n_days)
            pnl = (
                positions[:, batch["returns"].is_valid().to_numpy(zero_copy_only=False)]
                @ returns
            )
            pnl = np.take_along_axis(pnl, days - np.arange(n_scenarios + 1), axis=1)
            sums += np.column_stack(
                [positions.sum(axis=1), np.abs(positions).sum(axis=1), pnl]
            )
        sums_array = pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, sums.shape[1]), sums.ravel()
        )
        concept = pa.repeat(spans["concept"][0], len(days))
        return pa.table(
            {"concept": concept, "day_no": days.ravel(), "sums": sums_array}
        ).filter(sums[:, 1] > 0)

    slices = spread(spans.drop("symbol"), "concept", "slice").groupBy(
        "concept", "slice"
    )
    return slices.applyInArrow(
        aggregate_slice, "concept STRING, day_no INT, sums ARRAY<DOUBLE>"
    )


def _merge_partial_sums(partial_sums: DataFrame) -> DataFrame:
    exploded = partial_sums.selectExpr(
        "concept", "day_no", "posexplode(sums) AS (place, total)"
    )
    totals = exploded.groupBy("concept", "day_no", "place").agg(
        F.sum("total").alias("total")
    )
    ordered_sums = expr("sort_array(collect_list(struct(place, total))).total AS sums")
    return totals.groupBy("concept", "day_no").agg(ordered_sums)
