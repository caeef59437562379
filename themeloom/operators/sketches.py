"""Mergeable HyperLogLog sketches for approximate distinct counts of the stocks in each concept's events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 KB per sketch.
_LOG2_REGISTERS = 14


def build_monthly_sketches(log: DataFrame) -> DataFrame:
    """Compute the exact log row count and a sketch of the symbols per concept and month."""
    return (
        log.filter("event_date IS NOT NULL")
        # Hash the symbol because the sketch ignores empty strings.
        .selectExpr(
            "concept",
            "trunc(event_date, 'month') AS month",
            "xxhash64(symbol) AS stock",
        )
        .groupBy("concept", "month", "stock")
        .count()
        .groupBy("concept", "month")
        .agg(
            F.sum("count").alias("n_rows"),
            hll_sketch_agg("stock", _LOG2_REGISTERS).alias("stocks"),
        )
    )


def estimate_distinct_symbols(
    sketches: DataFrame, *period_cols: Column | str
) -> DataFrame:
    """Estimate distinct symbols per concept and `period_cols`. Filter `sketches` first for any range of months."""
    return sketches.groupBy("concept", *period_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("stocks")).alias("n_stocks"),
    )


def estimate_all_periods(sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbols per concept for each month, each year and the full history."""
    labels = expr(
        "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all'))"
    )
    return estimate_distinct_symbols(
        sketches.withColumn("period_label", labels), "period_label"
    )
