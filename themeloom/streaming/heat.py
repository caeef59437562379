"""Streaming jobs over heat observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, last, trunc

from themeloom.operators import records
from themeloom.operators.heat import BollingerBand
from themeloom.scaling.runtime import run_concurrently, materialize, spread
from themeloom.sources.inputs import stream_table
from themeloom.sources.warehouse import Warehouse
from themeloom.streaming.runner import (
    process_available,
    process_available_stateful,
    format_load_id,
)

_OBSERVATION_SCHEMA = "trade_date DATE, concept_index DOUBLE, hot_index DOUBLE"
_SIGNALS_SCHEMA = f"concept_id STRING, {_OBSERVATION_SCHEMA}, signal INT"
_STATE_SCHEMA = (
    f"concept_id STRING, last_date DATE, recent ARRAY<STRUCT<{_OBSERVATION_SCHEMA}>>"
)


def stream_weekly_heat(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain weekly open, high, low, close and mean heat per concept, including late observations."""
    observations = records.clean_heat(
        stream_table(spark, data_dir, "raw_heat", files_per_batch)
    )
    weekly_bars = (
        observations.filter("hot_index IS NOT NULL")
        .groupBy("concept_id", trunc("trade_date", "week").alias("week_start"))
        .agg(
            expr("count(*) AS n_values"),
            expr("min_by(hot_index, struct(trade_date, seq)) AS open_heat"),
            expr("max(hot_index) AS high_heat"),
            expr("min(hot_index) AS low_heat"),
            expr("max_by(hot_index, struct(trade_date, seq)) AS close_heat"),
            expr("avg(hot_index) AS mean_heat"),
        )
    )
    warehouse = Warehouse(spark, output)
    table = warehouse.keyed(
        "weekly_heat",
        weekly_bars.schema.toNullable().toDDL(),
        ["concept_id", "week_start"],
    )
    process_available_stateful(weekly_bars, table.upsert, warehouse, "weekly_heat")
    return table.read()


def stream_heat_signals(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Append incoming heat rows with their breakout signal. Written rows are never updated.

    A row not dated after all previous rows for its concept is quarantined as late. Each concept's most
    recent rows are stored in a state table and prepended to the next micro-batch, so the batch jobs' window
    expressions can be reused. Rows are deduplicated before partitioning by concept to limit skew from hot keys.
    """
    warehouse = Warehouse(spark, output)
    band = BollingerBand()
    signals_table = warehouse.appendable("streamed_heat_signals", _SIGNALS_SCHEMA)
    quarantine_table = warehouse.appendable("quarantine/streamed_heat")
    state_table = warehouse.keyed("recent_heat", _STATE_SCHEMA, ["concept_id"])

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        validated = materialize(records.validate_heat(batch_df))
        state = state_table.read(before_batch=batch_no)
        series = materialize(
            _extend_series(
                _drop_late_and_duplicate_rows(
                    records.filter_accepted(validated), state
                ),
                state,
                band,
            )
        )
        new_rows = series.filter("seq IS NOT NULL")
        rejected = records.reject_where(
            validated.join(new_rows, "seq", "left_anti"), "true", "late"
        )
        run_concurrently(
            spark,
            lambda: signals_table.append(new_rows, format_load_id(batch_no)),
            lambda: quarantine_table.append(rejected, format_load_id(batch_no)),
            lambda: state_table.upsert(
                _collect_recent_observations(series, band.rows), batch_no
            ),
        )

    process_available(
        stream_table(spark, data_dir, "raw_heat", files_per_batch),
        process_batch,
        warehouse,
        "heat_signals",
    )
    return signals_table.read()


def _drop_late_and_duplicate_rows(
    observations: DataFrame, known: DataFrame
) -> DataFrame:
    """Keep the first row per concept and date, provided it arrived before all of the concept's later-dated rows."""
    later_dates_window = "(PARTITION BY concept_id ORDER BY trade_date DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    deduplicated = observations.groupBy("concept_id", "trade_date").agg(
        expr("min(seq) AS seq"),
        expr("min_by(concept_index, seq) AS concept_index"),
        expr("min_by(hot_index, seq) AS hot_index"),
    )
    return (
        spread(deduplicated, "concept_id")
        .selectExpr("*", f"min(seq) OVER {later_dates_window} AS overtaken_at")
        .join(known.select("concept_id", "last_date"), "concept_id", "left")
        .filter("(overtaken_at < seq OR trade_date <= last_date) IS NOT TRUE")
        .select(*deduplicated.columns)
    )


def _extend_series(
    new_rows: DataFrame, known: DataFrame, band: BollingerBand
) -> DataFrame:
    """Union new rows with their concepts' history (null `seq`), forward-fill `concept_index` and add signals."""
    history = known.join(new_rows, "concept_id", "left_semi").selectExpr(
        "concept_id", "inline(recent)"
    )
    window = Window.partitionBy("concept_id").orderBy("trade_date")
    filled_index = last("concept_index", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    combined = new_rows.unionByName(history, allowMissingColumns=True)
    return band.apply(
        combined.withColumn("concept_index", filled_index), window
    ).select(*combined.columns, "signal")


def _collect_recent_observations(series: DataFrame, n_rows: int) -> DataFrame:
    recency_rank = (
        "row_number() OVER (PARTITION BY concept_id ORDER BY trade_date DESC) AS age"
    )
    return (
        series.selectExpr("*", recency_rank)
        .filter(col("age") <= n_rows)
        .groupBy("concept_id")
        .agg(
            expr("max(trade_date) AS last_date"),
            expr(
                "collect_list(struct(trade_date, concept_index, hot_index)) AS recent"
            ),
        )
    )
