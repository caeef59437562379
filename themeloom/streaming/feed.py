"""Streaming jobs over incoming feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from themeloom.functions.status import ADD, REMOVE
from themeloom.operators import feed, merge, records
from themeloom.scaling.runtime import materialize
from themeloom.sources.inputs import stream_table
from themeloom.sources.warehouse import Warehouse
from themeloom.streaming.runner import (
    process_available,
    process_available_stateful,
    format_load_id,
    filter_affected_partitions,
)

_COUNT_COLUMNS = ("n_failed", "n_rejected", "n_events", "n_added", "n_removed")
_BATCH_COUNTS_SCHEMA = f"concept_id STRING, batch_id BIGINT, {', '.join(f'{column} BIGINT' for column in _COUNT_COLUMNS)}"
_INGESTION_LOG_SCHEMA = "concept_id STRING, batch_id BIGINT, digest STRING, outcome STRING, response_id BIGINT"
_LINEAGE_COLUMNS = ("concept_id", "batch_id", "response_id", "item_no")
_EVENT_COLUMNS = ("symbol", "symbol_name", "event_date", "similarity", "status")


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count incoming responses by outcome for each endpoint and ten-minute window."""
    responses = feed.classify_responses(
        stream_table(spark, data_dir, "feed_responses", files_per_batch)
    )
    window_start = expr(
        "make_timestamp_ntz(year(fetched_at), month(fetched_at), day(fetched_at),"
        " hour(fetched_at), minute(fetched_at) - minute(fetched_at) % 10, 0) AS window_start"
    )
    health_metrics = responses.groupBy(window_start, "endpoint").agg(
        *(
            expr(f"count_if(outcome = '{outcome}') AS n_{outcome}")
            for outcome in ("ok", *feed.FAILURE_OUTCOMES)
        ),
        expr("count_if(outcome != 'ok') / count(*) AS failure_share"),
    )
    warehouse = Warehouse(spark, output)
    table = warehouse.keyed(
        "feed_health",
        health_metrics.schema.toNullable().toDDL(),
        ["window_start", "endpoint"],
    )
    process_available_stateful(health_metrics, table.upsert, warehouse, "feed_health")
    return table.read()


def stream_membership_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Ingest membership events from constituent responses exactly once and return counts per fetch.

    A digest of each response is stored in the ingestion log, so duplicates are detected however late
    they arrive. Responses are deduplicated by digest before any response body is shuffled.
    """
    warehouse = Warehouse(spark, output)
    ingestion_log = warehouse.appendable(
        "streamed_landings", _INGESTION_LOG_SCHEMA, divide_by="batch_id"
    )

    def process_batch(responses: DataFrame, batch_no: int) -> None:
        ingested = filter_affected_partitions(
            responses,
            ingestion_log.read(without_load=format_load_id(batch_no)),
            "batch_id",
        )
        new_responses = ingestion_log.append(
            _deduplicate_responses(responses, ingested), format_load_id(batch_no)
        )
        ok_responses = feed.with_bodies(
            new_responses.filter("outcome = 'ok'").select("response_id"), responses
        )
        validated = materialize(
            records.validate_constituents(
                feed.constituent_records(ok_responses, "batch_id")
            )
        )
        tables = {
            "streamed_events": records.filter_accepted(validated).select(
                *_LINEAGE_COLUMNS, *_EVENT_COLUMNS
            ),
            "quarantine/streamed_constituents": records.filter_rejected(validated),
            "quarantine/streamed_responses": feed.get_failed_responses(
                responses, new_responses
            ),
            "fetch_tallies": _compute_batch_counts(new_responses, validated),
        }
        warehouse.append_all(tables, format_load_id(batch_no))

    stream = stream_table(spark, data_dir, "feed_responses", files_per_batch)
    constituents = stream.filter("endpoint = 'constituents' AND concept_id IS NOT NULL")
    process_available(constituents, process_batch, warehouse, "membership_ingest")
    batch_counts = warehouse.appendable("fetch_tallies", _BATCH_COUNTS_SCHEMA).read()
    return batch_counts.groupBy("concept_id", "batch_id").agg(
        *(F.sum(column).alias(column) for column in _COUNT_COLUMNS)
    )


def _deduplicate_responses(responses: DataFrame, ingested: DataFrame) -> DataFrame:
    """Return all failed responses and one copy of each successful response, excluding those already ingested."""
    dedup_keys = ["concept_id", "batch_id", "digest"]
    return (
        feed.classify_responses(responses)
        .withColumn(
            "digest", expr("IF(outcome = 'ok', sha2(body, 256), string(response_id))")
        )
        .groupBy(*dedup_keys, "outcome")
        .agg(expr("min(response_id) AS response_id"))
        .join(ingested, dedup_keys, "left_anti")
    )


def _compute_batch_counts(responses: DataFrame, validated: DataFrame) -> DataFrame:
    combined = merge.union_batches(
        responses.select("concept_id", "batch_id", "outcome"),
        validated.selectExpr(
            "concept_id",
            "batch_id",
            "reject_reason",
            "IF(reject_reason IS NULL, status, NULL) AS status",
        ),
    )
    return combined.groupBy("concept_id", "batch_id").agg(
        expr("count_if(outcome != 'ok') AS n_failed"),
        expr("count(reject_reason) AS n_rejected"),
        expr("count(status) AS n_events"),
        expr(f"count_if(status = '{ADD}') AS n_added"),
        expr(f"count_if(status = '{REMOVE}') AS n_removed"),
    )
