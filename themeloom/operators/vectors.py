"""Daily time series stored as one array per key.

Joining a series as a single row and exploding it afterwards shuffles each key once rather than once
per day. Array length is bounded by the calendar length.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from themeloom.functions.evaluation import compute_once
from themeloom.functions.stats import EPSILON
from themeloom.scaling.skew import HotKeys, summarize_by_key

_BLOCK_DAYS = 16


def build_day_vectors(
    df: DataFrame, hot: HotKeys, agg_expr: str, n_days: int, output_col: str
) -> DataFrame:
    """Build one array per `hot.keys` group with the SQL `agg_expr` for each `day_no`; missing days are null."""
    return summarize_by_key(
        df,
        hot,
        lambda rows: pack_day_vectors(rows, hot.keys, agg_expr, n_days, output_col),
    )


def pack_day_vectors(
    df: DataFrame, keys: Sequence[str], agg_expr: str, n_days: int, output_col: str
) -> DataFrame:
    """Like `build_day_vectors`, but leave partitioning to Spark, for input that may be partitioned by key already.

    Days are pre-aggregated into fixed-width blocks. This needs only a hash aggregation and leaves just a few
    rows per key for the slower `collect_list` step.
    """
    slot_aggs = ", ".join(
        f"{agg_expr} FILTER (WHERE slot = {slot})" for slot in range(_BLOCK_DAYS)
    )
    block_ids = f"sequence(0, {max(n_days - 1, 0) // _BLOCK_DAYS})"
    block_or_nulls = (
        f"block -> coalesce(blocks[block], array_repeat(double(NULL), {_BLOCK_DAYS}))"
    )
    return (
        df.selectExpr(
            "*",
            f"int(day_no DIV {_BLOCK_DAYS}) AS block",
            f"day_no % {_BLOCK_DAYS} AS slot",
        )
        .groupBy(*keys, "block")
        .agg(expr(f"array({slot_aggs}) AS slots"))
        .groupBy(*keys)
        .agg(expr("map_from_entries(collect_list(struct(block, slots))) AS blocks"))
        .selectExpr(
            *keys,
            f"slice(flatten(transform({block_ids}, {block_or_nulls})), 1, {n_days}) AS {output_col}",
        )
    )


def build_dense_vectors(
    df: DataFrame, key: str, value_expr: str, output_col: str
) -> DataFrame:
    """Collect the SQL `value_expr` into a day-ordered array per key. Requires exactly one row per key and `day_no`."""
    sorted_values = (
        f"sort_array(collect_list(struct(day_no, {value_expr} AS value))).value"
    )
    return df.groupBy(key).agg(expr(f"{sorted_values} AS {output_col}"))


def build_unit_vectors(df: DataFrame, key: str, series_expr: str) -> DataFrame:
    """Return (id, vector) with each array mean-centered and L2-normalized, so dot products are correlations.

    Arrays must not contain nulls. Constant series cannot be normalized and are dropped.
    """
    df = compute_once(df, days=expr(series_expr)).selectExpr(f"{key} AS id", "days")
    df = df.filter(f"array_max(days) - array_min(days) >= {EPSILON}")
    df = compute_once(
        df, mean=expr("aggregate(days, 0D, (total, x) -> total + x) / size(days)")
    )
    sum_of_squares = (
        "aggregate(days, 0D, (total, x) -> total + (x - mean) * (x - mean))"
    )
    df = compute_once(df, norm=expr(f"sqrt({sum_of_squares})"))
    return df.selectExpr("id", "transform(days, x -> (x - mean) / norm) AS vector")
