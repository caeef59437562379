"""Batch processing of requests for a concept's heat over a date range."""

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql.functions import col, expr, lag, trunc

from themeloom.functions.dates import parse_range
from themeloom.functions.evaluation import compute_once
from themeloom.operators.catalog import resolve_concept_ids
from themeloom.operators.heat import BollingerBand, HeatSeries
from themeloom.scaling.skew import HotKeys, salted_join, summarize_by_key, tiled_join

# Estimated join fan-out (observations per request), used to detect concepts with too many requests for
# a single task.
_ROWS_PER_REQUEST = 400


def validate_requests(requests_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Add each request's `concept_id`, parsed `bounds` and `outcome`: bad_range, unknown_concept or ok."""
    parsed_df = compute_once(
        requests_df, bounds=parse_range(col("date_range"), col("as_of"))
    )
    return resolve_concept_ids(parsed_df, catalog_df).selectExpr(
        "*",
        """CASE WHEN bounds IS NULL THEN 'bad_range'
                WHEN concept_id IS NULL THEN 'unknown_concept'
                ELSE 'ok' END AS outcome""",
    )


def find_hot_concepts(validated_df: DataFrame) -> HotKeys:
    """Find the concept ids that are requested often enough to skew a join."""
    return HotKeys.find(validated_df, "concept_id", fan_out=_ROWS_PER_REQUEST)


def with_selection_stats(
    validated_df: DataFrame, heat: HeatSeries, hot_keys: HotKeys
) -> DataFrame:
    """Add statistics of each request's matching rows: `n_rows`, `first_date`, `last_date` and its `last_seq`.

    Observations are pre-aggregated to one row per id and date, so the work per request is bounded by
    the number of dates in the history, regardless of duplicates.
    """

    def collect_daily_stats(observations_df: DataFrame) -> DataFrame:
        return (
            observations_df.groupBy("concept_id", "trade_date")
            .agg(expr("count(*) AS n_rows"), expr("max(seq) AS last_seq"))
            .groupBy("concept_id")
            .agg(expr("collect_list(struct(trade_date, n_rows, last_seq)) AS days"))
        )

    daily_stats_df = summarize_by_key(heat.rows, heat.long, collect_daily_stats)
    days_in_range = expr(
        "filter(days, day -> day.trade_date BETWEEN bounds.from_date AND bounds.to_date)"
    )
    return (
        salted_join(
            validated_df, daily_stats_df, hot_keys, by=["request_id"], how="left"
        )
        .withColumn("days", days_in_range)
        .selectExpr(
            *validated_df.columns,
            """CASE WHEN days IS NULL OR size(days) = 0 THEN 0L
                    WHEN bounds.latest_only THEN 1L
                    ELSE aggregate(days, 0L, (n, day) -> n + day.n_rows) END AS n_rows""",
            "IF(bounds.latest_only, array_max(days.trade_date), array_min(days.trade_date)) AS first_date",
            "array_max(days.trade_date) AS last_date",
            "array_max(days).last_seq AS last_seq",
        )
    )


def answers(
    validated_df: DataFrame, heat: HeatSeries, hot_keys: HotKeys, band: BollingerBand
) -> DataFrame:
    """Return each request's observations, with forward fill and signals based only on rows in its range.

    Window functions run once per id, not once per request. Each row records the earliest dates that its
    signal and filled level depend on, and a request uses each value only if that date is within its range.
    """

    def with_signal_and_lookback_date(df: DataFrame, window: WindowSpec) -> DataFrame:
        return band.apply(df, window).withColumn(
            "signal_from", lag("trade_date", band.rows).over(window)
        )

    history_df = heat.scan(
        carried={
            "filled": col("concept_index"),
            "filled_from": expr("IF(concept_index IS NULL, NULL, trade_date)"),
        },
        trailing=with_signal_and_lookback_date,
        lookback=band.rows,
    ).withColumn("month", trunc("trade_date", "month"))
    months_expr = "explode(sequence(trunc(first_date, 'month'), last_date, INTERVAL 1 MONTH)) AS month"
    request_stats_df = with_selection_stats(
        validated_df.filter("outcome = 'ok'"), heat, hot_keys
    )
    request_months_df = request_stats_df.selectExpr(
        "*", "bounds.latest_only", months_expr
    )
    return (
        tiled_join(
            history_df,
            request_months_df,
            (heat.long, hot_keys),
            (["seq"], ["request_id"]),
            also_on=["month"],
        )
        .filter(
            "trade_date BETWEEN first_date AND last_date AND (NOT latest_only OR seq = last_seq)"
        )
        .selectExpr(
            "request_id",
            "concept",
            "seq",
            "trade_date",
            "IF(NOT latest_only AND filled_from >= first_date, filled, concept_index) AS concept_index",
            "hot_index",
            "IF(NOT latest_only AND signal_from >= first_date, signal, 0) AS signal",
        )
    )
