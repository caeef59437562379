"""Scheduled feed refresh jobs, run as individual stages or as one restartable pipeline."""

from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from themeloom import schemas
from themeloom.defaults import PERIOD_END, PERIOD_START, RUN_TIME
from themeloom.operators import membership, merge
from themeloom.operators.heat import BollingerBand
from themeloom.operators.index import Holdings
from themeloom.plans import stages
from themeloom.plans.loading import index_table, load_returns
from themeloom.scaling.runtime import run_concurrently, scratch_table
from themeloom.sources.folders import AtomicDirectory
from themeloom.sources.inputs import read_table
from themeloom.sources.tables import AppendTable, VersionedTable
from themeloom.sources.warehouse import Warehouse, format_run_id


def refresh_membership_log(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    mode: stages.LogMode = "append",
    output: str | None = None,
) -> DataFrame:
    """Append the membership events from the latest feed responses to the log, and return them.

    Failed concepts and rejected records are quarantined without failing the job. Rerunning with the same
    `run_time` resumes an interrupted run idempotently. The feed delivers full histories, so "append" mode
    accumulates duplicates across runs; "replace" mode overwrites the history of each concept with incoming events.
    """
    responses = read_table(spark, data_dir, "feed_responses")
    return stages.store_feed_events(
        responses, run_time, Warehouse(spark, output), mode
    ).drop("seq")


def refresh_heat_from_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    band_width: float = BollingerBand.width,
    output: str | None = None,
) -> DataFrame:
    """Store every concept's cleaned heat series and breakouts from the latest feed responses."""
    responses = read_table(spark, data_dir, "feed_responses")
    return stages.store_feed_heat(
        responses, BollingerBand(width=band_width), Warehouse(spark, output)
    )


def full_refresh_run(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    run_time: datetime = RUN_TIME,
    mode: stages.LogMode = "append",
    output: str | None = None,
) -> DataFrame:
    """Refresh the log, the snapshots, the return index and the heat signals, and reconcile them.

    Snapshots are taken as of `end`. Each stage writes a completion marker under `runs/` with its row counts and
    its table's current parts. A restart with the same `run_time` skips completed stages and reads the recorded
    parts, even if other runs have written since. See `refresh_membership_log` for `mode`.
    """
    warehouse = Warehouse(spark, output)
    marker_dir = AtomicDirectory(
        spark, warehouse.path_of(f"runs/{format_run_id(run_time)}")
    )
    log_table = warehouse.appendable("membership_log", schemas.MEMBERSHIP_LOG_SCHEMA)
    stocks_table = warehouse.appendable(
        "concept_stocks", schemas.MEMBERSHIP_MAP_SCHEMAS["concept_stocks"]
    )
    responses = read_table(spark, data_dir, "feed_responses")

    def run_stage(
        name: str,
        table: AppendTable | VersionedTable,
        stage_fn: Callable[[], Mapping[str, DataFrame]],
    ) -> DataFrame:
        if not marker_dir.has(f"{name}.json"):
            row_counts = {
                table_name: df.count() for table_name, df in stage_fn().items()
            }
            marker_dir.write_json(
                f"{name}.json",
                {
                    "stage": name,
                    "row_counts": row_counts,
                    "parts": table.current_parts(),
                },
            )
        return table.read_parts(marker_dir.read_json(f"{name}.json")["parts"])

    def refresh_log() -> dict[str, DataFrame]:
        stages.seed_log(log_table, read_table(spark, data_dir, "membership_log"))
        return {
            "membership_log": stages.store_feed_events(
                responses, run_time, warehouse, mode
            )
        }

    def build_index() -> dict[str, DataFrame]:
        holdings = Holdings.of(
            events,
            load_returns(spark, data_dir, start, end),
            start,
            end,
            "anchored",
            pair_history,
        )
        return {"return_index": stages.store_return_index(holdings, warehouse)}

    def refresh_heat() -> dict[str, DataFrame]:
        return {
            "feed_heat": stages.store_feed_heat(responses, BollingerBand(), warehouse)
        }

    events = run_stage("log", log_table, refresh_log)
    # Deduplicate the log once for the next two stages, since that step accounts for most of their reads.
    both_stages_done = marker_dir.has("snapshots.json") and marker_dir.has("index.json")
    pair_history = (
        None
        if both_stages_done
        else scratch_table(membership.build_pair_history(events, end))
    )
    _, index = run_concurrently(
        spark,
        lambda: run_stage(
            "snapshots",
            stocks_table,
            lambda: stages.append_snapshots(
                events, end, run_time, warehouse, pair_history
            ),
        ),
        lambda: run_stage("index", index_table(warehouse), build_index),
    )
    heat = run_stage(
        "heat", warehouse.versioned("feed_heat", schemas.FEED_HEAT_SCHEMA), refresh_heat
    )
    return _reconcile(
        events,
        stocks_table.read_load(stages.snapshot_load_id(end, run_time)),
        index,
        heat,
    )


def _reconcile(
    log: DataFrame, concept_stocks: DataFrame, index: DataFrame, heat: DataFrame
) -> DataFrame:
    """Summarize the stored tables per concept: event, stock and signal counts, and the mean return."""
    combined = merge.union_batches(
        log.select("concept", "seq"),
        concept_stocks.select("concept", "n_stocks"),
        heat.select("concept", "signal"),
        index.select("concept", "weighted_return"),
    )
    return combined.groupBy("concept").agg(
        expr("count(seq) AS n_events"),
        expr("coalesce(sum(n_stocks), 0) AS n_stocks"),
        expr("coalesce(sum(signal), 0) AS n_signals"),
        expr("avg(weighted_return) AS mean_return"),
    )
