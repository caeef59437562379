"""Jobs that load deliveries into the membership log and maintain it."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from themeloom.defaults import DELIVERY_TIME, PERIOD_END
from themeloom.operators import catalog, event_log, merge, records
from themeloom.operators.event_log import EVENT_COLUMNS, EVENT_KEY, EVENT_VALUES
from themeloom.plans.stages import LogMode, seed_log, store_events
from themeloom.scaling.runtime import run_concurrently, materialize, scratch_table
from themeloom.schemas import MEMBERSHIP_LOG_SCHEMA
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse, format_run_id


def membership_normalize(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse each raw constituent record into a typed event, or quarantine it with a reject reason."""
    validated = _load_validated_delivery(spark, data_dir)
    Warehouse(spark, output).versioned("quarantine/constituents").replace(
        records.filter_rejected(validated)
    )
    return validated.select(
        "seq",
        "concept",
        "symbol",
        "symbol_name",
        "event_date",
        "similarity",
        "status",
        "reject_reason",
    )


def batch_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the log with the pending delivery, whose rows have no `seq` yet."""
    pending_events = records.filter_accepted(
        _load_validated_delivery(spark, data_dir)
    ).select(*EVENT_COLUMNS)
    return merge.union_batches(
        read_table(spark, data_dir, "membership_log"), pending_events
    )


def membership_log_append(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = DELIVERY_TIME,
    mode: LogMode = "append",
    output: str | None = None,
) -> DataFrame:
    """Append a delivery to the stored log and reconcile the row counts per concept.

    Rows are not deduplicated, but "replace" mode supersedes the existing rows of the delivered concepts. Rows that
    exceed the log's column widths are quarantined rather than truncated.
    """
    warehouse = Warehouse(spark, output)
    load_id = format_run_id(run_time)
    log = warehouse.appendable("membership_log", MEMBERSHIP_LOG_SCHEMA)
    _, validated = run_concurrently(
        spark,
        lambda: seed_log(log, read_table(spark, data_dir, "membership_log")),
        lambda: materialize(
            event_log.reject_oversized_values(_load_validated_delivery(spark, data_dir))
        ),
    )
    existing = log.read(without_load=load_id)
    events = event_log.as_log_rows(
        records.filter_accepted(validated),
        ["seq"],
        event_log.get_next_seq(existing),
        run_time,
    )
    appended, quarantined = run_concurrently(
        spark,
        lambda: store_events(log, events, run_time, mode),
        lambda: warehouse.appendable("quarantine/deliveries").append(
            records.filter_rejected(validated), load_id
        ),
    )
    return event_log.count_by_concept(
        n_before=existing,
        n_appended=appended,
        n_too_wide=quarantined.filter("reject_reason = 'too_wide'"),
        n_after=log.read(),
    )


def membership_log_compact(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the log across refreshes and write one row per event; undated rows are quarantined."""
    log = read_table(spark, data_dir, "membership_log")
    tables = {
        "compact_log": event_log.compact_log(log),
        "quarantine/undated_events": log.filter("event_date IS NULL"),
    }
    return Warehouse(spark, output).replace_all(tables)["compact_log"]


def membership_log_merge(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert a delivery into the deduplicated log. Reloading the same delivery leaves the events unchanged."""
    warehouse = Warehouse(spark, output)
    table = warehouse.versioned("membership_events")
    validated = records.reject_where(
        _load_validated_delivery(spark, data_dir), "event_date IS NULL", "undated"
    )
    history = event_log.compact_log(read_table(spark, data_dir, "membership_log"))
    target, _ = run_concurrently(
        spark,
        lambda: table.read_or_create(
            merge.build_initial_upsert(history, EVENT_KEY, EVENT_VALUES)
        ),
        lambda: warehouse.versioned("quarantine/merged_constituents").replace(
            records.filter_rejected(validated)
        ),
    )
    source = merge.get_latest_per_key(
        records.filter_accepted(validated), EVENT_KEY, EVENT_VALUES, ["seq"]
    )
    return table.replace(merge.upsert(target, source, EVENT_KEY, EVENT_VALUES))


def membership_log_rebuild(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = PERIOD_END,
    output: str | None = None,
) -> DataFrame:
    """Write each concept's latest refresh under its current name, archive the rest, and summarize the changes."""
    log = read_table(spark, data_dir, "membership_log")
    warehouse = Warehouse(spark, output)
    current_names = catalog.find_name_conflicts(
        read_table(spark, data_dir, "concept_catalog")
    )
    plan = scratch_table(event_log.plan_rebuild(log, current_names))
    rebuilt_log, archive = event_log.split_by_refresh(log, plan)
    rebuilt_log, archive = run_concurrently(
        spark,
        partial(
            warehouse.versioned("rebuilt_log", MEMBERSHIP_LOG_SCHEMA).replace,
            rebuilt_log,
        ),
        partial(
            warehouse.versioned(
                "log_archive", f"{MEMBERSHIP_LOG_SCHEMA}, original_name STRING"
            ).replace,
            archive,
        ),
    )
    name_counts = plan.groupBy(col("current_name").alias("concept")).agg(
        count("*").alias("n_names")
    )
    return name_counts.join(
        event_log.summarize_rebuild(rebuilt_log, archive, as_of), "concept"
    )


def log_refresh_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing concepts, new events and suspect rows for each refresh of the log."""
    return event_log.audit_refreshes(read_table(spark, data_dir, "membership_log"))


def _load_validated_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    delivery = read_table(spark, data_dir, "raw_constituents")
    return records.validate_delivery(
        delivery, read_table(spark, data_dir, "concept_catalog")
    )
