"""The four refresh stages. Each writes its own tables and is idempotent."""

from datetime import date, datetime
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from themeloom import schemas
from themeloom.functions.parsing import timestamp_ntz_literal
from themeloom.operators import event_log, feed, heat, index, records, snapshots
from themeloom.operators.calendars import Calendar
from themeloom.operators.catalog import FEED_ORDER, Names
from themeloom.operators.heat import BollingerBand, HeatSeries
from themeloom.operators.index import Holdings
from themeloom.plans.loading import index_table
from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.sources.tables import AppendTable
from themeloom.sources.warehouse import Warehouse, format_run_id

LogMode = Literal["append", "replace"]

_INITIAL_LOAD_ID = "initial"
_ENTRY_ORDER = ("entry_response_id", "entry_no")
_EVENT_ORDER = (*_ENTRY_ORDER, *FEED_ORDER)


def seed_log(log_table: AppendTable, history: DataFrame) -> None:
    """Store `history` once as the log's initial load, shifting its `seq` values to precede any existing rows."""
    if log_table.has_load(_INITIAL_LOAD_ID):
        return
    min_stored_seq = (
        log_table.read().agg(F.min("seq")).first()[0] if log_table.exists() else None
    )
    if min_stored_seq is not None:
        history = history.withColumn(
            "seq", col("seq") - max(event_log.get_next_seq(history) - min_stored_seq, 0)
        )
    log_table.append(history, _INITIAL_LOAD_ID)


def store_events(
    log_table: AppendTable, events: DataFrame, run_time: datetime, mode: LogMode
) -> DataFrame:
    """Write one run's events to the log idempotently, and return the stored rows.

    "append" mode keeps the earlier copies of each concept's history. "replace" mode atomically overwrites them
    for the concepts in `events`, so readers see the old log until the write commits.
    """
    if mode not in get_args(LogMode):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "append":
        return log_table.append(events, format_run_id(run_time))
    full_log = log_table.replace(
        event_log.replace_concept_events(log_table.read(), events),
        format_run_id(run_time),
    )
    return full_log.filter(col("updated_at") == timestamp_ntz_literal(run_time))


def store_feed_events(
    responses: DataFrame, run_time: datetime, warehouse: Warehouse, mode: LogMode
) -> DataFrame:
    """Write the events from the latest constituent responses to the log, and return the stored rows.

    Events are sequenced in catalog order, then in record order within each concept. A failed response
    is quarantined only once, even if it is still among the latest responses in later runs.
    """
    log_table = warehouse.appendable("membership_log", schemas.MEMBERSHIP_LOG_SCHEMA)
    load_id = format_run_id(run_time)
    fetch, first_seq = run_concurrently(
        warehouse.spark,
        lambda: _MaterializedFetch(responses, "constituents"),
        lambda: event_log.get_next_seq(log_table.read()) if log_table.exists() else 0,
    )

    def quarantine_failed_responses() -> None:
        quarantine = warehouse.appendable(
            "quarantine/constituents_responses",
            fetch.failures.schema.toNullable().toDDL(),
        )
        quarantine.append(
            fetch.failures.join(
                quarantine.read(without_load=load_id), "response_id", "left_anti"
            ),
            load_id,
        )

    def validate_and_store_events() -> DataFrame:
        names = fetch.names()
        labeled = names.label(
            records.validate_constituents(feed.constituent_records(fetch.answers)),
            FEED_ORDER,
            how="left",
        )
        validated = materialize(
            records.reject_where(labeled, "concept IS NULL", "unknown_concept")
        )
        build_log_rows = partial(
            event_log.as_log_rows,
            records.filter_accepted(validated),
            _EVENT_ORDER,
            first_seq,
            run_time,
        )
        quarantine_dfs = {
            "quarantine/fetched_constituents": records.filter_rejected(validated),
            "quarantine/constituents_failed_concepts": fetch.failed_concepts(names),
        }
        return run_concurrently(
            warehouse.spark,
            lambda: store_events(log_table, build_log_rows(), run_time, mode),
            lambda: warehouse.append_all(quarantine_dfs, load_id),
        )[0]

    return run_concurrently(
        warehouse.spark, validate_and_store_events, quarantine_failed_responses
    )[0]


def build_snapshot_maps(
    log: DataFrame,
    dates: Calendar,
    run_time: datetime,
    pair_history: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build both membership maps for `dates` in one pass over the log or its stored `build_pair_history` result."""
    states = snapshots.get_states_on_dates(log, dates, pair_history)
    maps = snapshots.build_membership_maps(
        materialize(states) if pair_history is None else states, dates
    )
    return {
        name: df.withColumn("updated_at", timestamp_ntz_literal(run_time))
        for name, df in maps.items()
    }


def snapshot_load_id(record_date: date, run_time: datetime) -> str:
    """Return the load ID for a run's snapshot of `record_date`."""
    return f"{record_date}_{format_run_id(run_time)}"


def append_snapshots(
    log: DataFrame,
    record_date: date,
    run_time: datetime,
    warehouse: Warehouse,
    pair_history: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Append both membership maps for one date to their tables, and return the stored rows."""
    maps = build_snapshot_maps(log, Calendar([record_date]), run_time, pair_history)
    return warehouse.append_all(
        maps, snapshot_load_id(record_date, run_time), schemas.MEMBERSHIP_MAP_SCHEMAS
    )


def store_return_index(holdings: Holdings, warehouse: Warehouse) -> DataFrame:
    """Overwrite the return index table, and return the stored rows."""
    return index_table(warehouse).replace(index.return_index(holdings))


def store_feed_heat(
    responses: DataFrame, band: BollingerBand, warehouse: Warehouse
) -> DataFrame:
    """Overwrite the heat series with those from the latest heat responses, and return the stored rows."""
    fetch = _MaterializedFetch(responses, "heat")
    raw_heat = feed.heat_observations(fetch.answers.filter("concept_id IS NOT NULL"))
    validated, names = run_concurrently(
        warehouse.spark,
        lambda: materialize(
            records.clear_accepted_raw_text(records.validate_heat(raw_heat))
        ),
        fetch.names,
    )

    def store_signals() -> DataFrame:
        series = HeatSeries.of_checked(validated, FEED_ORDER)
        labeled = names.resolved(_ENTRY_ORDER).label(
            heat.compute_signals(series, band), FEED_ORDER, series.long
        )
        return warehouse.versioned("feed_heat", schemas.FEED_HEAT_SCHEMA).replace(
            labeled
        )

    quarantine_dfs = {
        "quarantine/heat_responses": fetch.failures,
        "quarantine/heat_failed_concepts": fetch.failed_concepts(names),
        "quarantine/fetched_heat": records.filter_rejected(validated),
    }
    return run_concurrently(
        warehouse.spark, store_signals, lambda: warehouse.replace_all(quarantine_dfs)
    )[0]


class _MaterializedFetch:
    """The latest responses for the catalog and one endpoint, classified and materialized once for reuse."""

    def __init__(self, responses: DataFrame, endpoint: str):
        relevant_responses = responses.filter(col("endpoint").isin("catalog", endpoint))
        self._landed = materialize(
            feed.get_current_and_failed_responses(relevant_responses)
        )
        self._own = self._landed.filter(col("endpoint") == endpoint)
        self.answers = self._own.filter("outcome = 'ok'")
        self.failures = self._landed.filter("outcome != 'ok'")

    def names(self) -> Names:
        """Return the valid entries of the current catalog."""
        pages = self._landed.filter("endpoint = 'catalog' AND outcome = 'ok'")
        entries = feed.filter_valid_catalog_entries(feed.parse_catalog_items(pages))
        return Names.of(
            materialize(
                entries.withColumnsRenamed(
                    dict(zip(FEED_ORDER, _ENTRY_ORDER, strict=True))
                )
            )
        )

    def failed_concepts(self, names: Names) -> DataFrame:
        """Return the catalog concepts that have no successful response."""
        return feed.failed_concepts(names.entries, self._own)
