"""Streaming jobs over the membership log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit, max_by, pmod, struct

from themeloom.functions.status import canonical_status, is_addition, is_removal
from themeloom.operators.event_log import EVENT_KEY
from themeloom.operators.membership import PAIR_KEY, filter_events_until
from themeloom.operators.snapshots import member_list_aggregates
from themeloom.scaling.runtime import run_concurrently
from themeloom.scaling.skew import get_max_slices
from themeloom.sources.folders import AtomicDirectory
from themeloom.sources.inputs import stream_table
from themeloom.sources.warehouse import Warehouse
from themeloom.streaming.runner import (
    process_available_stateful,
    format_load_id,
    filter_affected_partitions,
)

_EVENTS_SCHEMA = "concept STRING, symbol STRING, event_date DATE, status STRING"
_MEMBERSHIP_SCHEMA = "concept STRING, symbol STRING, is_member BOOLEAN, bucket INT"


def stream_new_events(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None
) -> DataFrame:
    """Deduplicate addition and removal events, emitting only the first occurrence of each.

    The state store tracks every event seen, so a batch costs one lookup per distinct event and never reads previous
    output. An aggregation is used because, unlike `dropDuplicates`, it combines duplicates before the shuffle.
    All rows in a batch share the batch's start timestamp, so an event is new if its min and max timestamps match.
    """
    warehouse = Warehouse(spark, output)
    events_table = warehouse.appendable("announced_events", _EVENTS_SCHEMA)
    membership_log = filter_events_until(
        stream_table(spark, data_dir, "membership_log", files_per_batch)
    )
    new_events = (
        membership_log.filter(is_addition() | is_removal())
        .withColumns({"status": canonical_status(), "seen_at": current_timestamp()})
        .groupBy(*EVENT_KEY)
        .agg(expr("min(seen_at) = max(seen_at) AS is_new"))
        .filter("is_new")
    )

    def append_events(events: DataFrame, batch_no: int) -> None:
        events_table.append(events, format_load_id(batch_no))

    process_available_stateful(new_events, append_events, warehouse, "new_events")
    return events_table.read()


def stream_membership_state(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None
) -> DataFrame:
    """Incrementally update the stock-to-concepts mapping from log events, which may arrive out of order.

    The state holds the latest event for each concept and stock. Concept lists are rebuilt only for stocks
    in the current batch, and a stock with no remaining concepts is deleted from the mapping.
    """
    warehouse = Warehouse(spark, output)
    memberships_table = warehouse.keyed(
        "live_memberships",
        _MEMBERSHIP_SCHEMA,
        [*PAIR_KEY, "bucket"],
        divide_by="bucket",
    )
    stocks_table = warehouse.keyed(
        "live_stock_concepts",
        "symbol STRING, concepts STRING, n_concepts BIGINT",
        ["symbol"],
    )
    latest_memberships = (
        filter_events_until(
            stream_table(spark, data_dir, "membership_log", files_per_batch)
        )
        .groupBy(*PAIR_KEY)
        .agg(max_by(is_addition(), struct("event_date", "seq")).alias("is_member"))
        .withColumn("bucket", _bucket(spark, memberships_table.folder, "symbol"))
    )

    def process_batch(updates: DataFrame, batch_no: int) -> None:
        unchanged_memberships = (
            filter_affected_partitions(
                updates, memberships_table.read(before_batch=batch_no), "bucket"
            )
            .join(updates.select("symbol").distinct(), "symbol", "left_semi")
            .join(updates, list(PAIR_KEY), "left_anti")
        )
        stock_concepts = (
            updates.unionByName(unchanged_memberships)
            .groupBy("symbol")
            .agg(*member_list_aggregates("IF(is_member, concept, NULL)", "concepts"))
            .withColumn(stocks_table.DELETED, expr("n_concepts = 0"))
        )
        run_concurrently(
            spark,
            lambda: memberships_table.upsert(updates, batch_no),
            lambda: stocks_table.upsert(stock_concepts, batch_no),
        )

    process_available_stateful(
        latest_memberships, process_batch, warehouse, "membership_state"
    )
    return stocks_table.read()


def _bucket(spark: SparkSession, table: AtomicDirectory, *columns: str) -> Column:
    """Return a row's hash bucket. The bucket count is sized for the first writer's session and saved with the table."""
    if not table.has("_layout.json"):
        table.write_json("_layout.json", {"n_buckets": get_max_slices(spark)})
    return pmod(F.hash(*columns), lit(table.read_json("_layout.json")["n_buckets"]))
