"""Classify raw responses from the upstream feed, select the current ones and flatten their payloads."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    from_json,
    isnull,
    lit,
    posexplode,
    row_number,
    sha2,
    when,
)

from themeloom import schemas
from themeloom.functions import json_text
from themeloom.functions.evaluation import compute_once
from themeloom.scaling.runtime import (
    run_concurrently,
    materialize,
    scratch_table,
    spread,
)

FAILURE_OUTCOMES = ("http_error", "malformed", "auth_error", "api_error")
PER_CONCEPT_ENDPOINTS = ("constituents", "heat", "news")
_FETCH_KEY = ("endpoint", "concept_id", "batch_id")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add `outcome`: the first of `FAILURE_OUTCOMES` that applies, otherwise "ok". The payload is ignored."""
    envelope = json_text.parse_strict_object(
        json_text.disambiguate_zeros(col("body")), schemas.ENVELOPE_SCHEMA
    )
    flag = col("envelope.flag")
    status_code = col("envelope.status_code")
    outcome = (
        when(col("http_status") != 200, "http_error")
        .when(isnull("envelope"), "malformed")
        .when(flag.isNotNull() & ~json_text.is_number_zero(flag), "auth_error")
        .when(~json_text.is_number_zero(status_code), "api_error")
        .otherwise("ok")
    )
    return (
        compute_once(responses, envelope=envelope)
        .withColumn("outcome", outcome)
        .drop("envelope")
    )


def triage_responses(responses: DataFrame) -> DataFrame:
    """Return each response's keys, `outcome` and `is_current` flag, without the body. Bodies are read only once."""
    outcomes = materialize(
        classify_responses(responses).select(
            "response_id", *_FETCH_KEY, "outcome", _body_digest().alias("digest")
        )
    )
    by_digest = outcomes.filter("outcome = 'ok'").groupBy(*_FETCH_KEY, "digest")
    deduped = by_digest.agg(F.min("response_id").alias("response_id"))
    current = _filter_by_fetches(deduped, _get_latest_batches(outcomes)).selectExpr(
        "response_id", "true AS is_current"
    )
    return (
        outcomes.drop("digest")
        .join(current, "response_id", "left")
        .fillna({"is_current": False})
    )


def get_latest_fetches(responses: DataFrame) -> DataFrame:
    """Return the responses in the latest batch for each endpoint and concept, including failures.

    Batch ids are computed from the key columns alone and pushed down to the scan as a filter, so the cost
    scales with the size of the fetch rather than the full history.
    """
    latest = _get_latest_batches(responses)
    # A scratch table gives the planner size statistics, so it can broadcast a small list and avoid shuffling bodies.
    batches, latest = run_concurrently(
        responses.sparkSession,
        latest.select("batch_id").distinct().collect,
        partial(scratch_table, latest),
    )
    *older_batch_ids, latest_batch_id = sorted(row.batch_id for row in batches) or [0]
    fetched = responses.filter(col("batch_id") == latest_batch_id)
    if not older_batch_ids:
        return fetched
    is_older = col("batch_id").isin(older_batch_ids)
    return fetched.union(
        _filter_by_fetches(responses.filter(is_older), latest.filter(is_older))
    )


def get_current_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Return the successful responses in each concept's latest fetch from `endpoint`.

    All pages are kept and duplicates are dropped. A failed fetch does not fall back to an older
    batch, which would present stale data as current.
    """
    fetched = get_current_and_failed_responses(
        responses.filter(col("endpoint") == endpoint)
    )
    return fetched.filter("outcome = 'ok'").drop("outcome")


def get_current_and_failed_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate the responses of the latest fetches and add their `outcome`, in a single pass over the bodies."""
    dedup_key = when(col("http_status") == 200, _body_digest()).otherwise(
        col("response_id").cast("string")
    )
    dedup_window = Window.partitionBy(*_FETCH_KEY, "identity").orderBy("response_id")
    keyed = get_latest_fetches(responses).withColumn("identity", dedup_key)
    # Each task drops its local duplicates before the shuffle.
    deduped = keyed.withColumn("landing", row_number().over(dedup_window)).filter(
        "landing = 1"
    )
    return classify_responses(
        spread(deduped.drop("identity", "landing"), "response_id")
    )


def with_bodies(selected: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the selected responses, evenly repartitioned: JSON compresses so well that splits understate its size."""
    return spread(responses.join(selected, "response_id"), "response_id")


def get_failed_responses(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the failed responses with all their columns and their outcome."""
    return responses.join(
        outcomes.filter("outcome != 'ok'").select("response_id", "outcome"),
        "response_id",
    )


def failed_concepts(entries: DataFrame, fetched: DataFrame) -> DataFrame:
    """Return catalog concepts with no successful response in an endpoint's latest fetches, and their last outcome."""
    attempts = fetched.groupBy("concept_id").agg(
        expr("bool_or(outcome = 'ok') AS answered"),
        expr("max_by(outcome, response_id) AS outcome"),
    )
    return (
        entries.select("concept_id", "concept")
        .distinct()
        .join(attempts, "concept_id", "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "concept_id", "concept", "coalesce(outcome, 'not_fetched') AS outcome"
        )
    )


def parse_catalog_items(answers: DataFrame) -> DataFrame:
    """Parse catalog responses into one row per item, with a `reject_reason` if the id or name is missing."""

    def is_invalid(field: str) -> Column:
        is_scalar = json_text.field_type(col("item_json"), field).isin(
            "string", "number"
        )
        return ~is_scalar | (col(f"entry.{field}") == "")

    items = _explode_json_array(
        answers, json_text.quote_floats(col("body")), schemas.LIST_BODY_SCHEMA, "data"
    )
    return (
        compute_once(items, entry=from_json("item_json", schemas.CATALOG_ENTRY_SCHEMA))
        .withColumn(
            "reason",
            when(is_invalid("id"), "missing_id").when(
                is_invalid("name"), "missing_name"
            ),
        )
        .selectExpr(
            "response_id",
            "item_no",
            "entry.id AS concept_id",
            "entry.name AS concept",
            "item_json",
            "reason AS reject_reason",
        )
    )


def filter_valid_catalog_entries(items: DataFrame) -> DataFrame:
    """Filter the output of `parse_catalog_items` to valid entries."""
    return items.filter("reject_reason IS NULL").drop("item_json", "reject_reason")


def get_latest_catalog(responses: DataFrame) -> DataFrame:
    """Return the valid entries of the current catalog response, including duplicates."""
    return filter_valid_catalog_entries(
        parse_catalog_items(get_current_responses(responses, "catalog"))
    )


def constituent_records(answers: DataFrame, *keep: str) -> DataFrame:
    """Parse each constituent record into a row of raw strings, passing through the response columns in `keep`."""
    records = _parse_records(
        answers,
        schemas.CONSTITUENTS_BODY_SCHEMA,
        "data.symbols",
        schemas.CONSTITUENT_RECORD_SCHEMA,
        *keep,
    )
    return records.withColumnsRenamed(
        {
            "name": "stock_name",
            "conceptSimilarity": "concept_similarity",
            "addDate": "add_date",
            "delDate": "del_date",
        }
    )


def heat_observations(answers: DataFrame) -> DataFrame:
    """Parse each heat observation into a row of raw strings."""
    observations = _parse_records(
        answers, schemas.LIST_BODY_SCHEMA, "data", schemas.HEAT_OBSERVATION_SCHEMA
    )
    return observations.withColumnRenamed("date", "obs_date")


def news_items(answers: DataFrame) -> DataFrame:
    """Return one row per news item. Items have no fixed schema, so their raw JSON is kept verbatim."""
    elements = _explode_json_array(
        answers, col("body"), schemas.LIST_BODY_SCHEMA, "data", as_written=True
    )
    items = elements.filter("startswith(item_json, '{')")
    n_fields = "size(array_distinct(json_object_keys(item_json))) AS n_fields"
    return items.selectExpr(
        "response_id", "item_no", "concept_id", n_fields, "item_json"
    )


def build_retry_list(responses: DataFrame) -> DataFrame:
    """Return the (catalog concept, endpoint) pairs that have no successful response in the latest run."""
    latest_batch_id = responses.agg(F.max("batch_id")).first()[0]
    attempts = (
        classify_responses(
            responses.filter(col("endpoint").isin(*PER_CONCEPT_ENDPOINTS))
        )
        .withColumn("in_run", col("batch_id") == lit(latest_batch_id))
        .groupBy("concept_id", "endpoint")
        .agg(
            expr("bool_or(in_run AND outcome = 'ok') AS answered"),
            expr("max_by(outcome, IF(in_run, response_id, NULL)) AS last_outcome"),
            expr("count_if(in_run) AS n_attempts"),
            expr("max(IF(outcome = 'ok', fetched_at, NULL)) AS last_ok_at"),
        )
    )
    concepts = get_latest_catalog(responses).select("concept_id").distinct()
    return (
        concepts.withColumn("endpoint", explode(lit(list(PER_CONCEPT_ENDPOINTS))))
        .join(attempts, ["concept_id", "endpoint"], "left")
        .filter("answered IS NOT TRUE")
        .selectExpr(
            "concept_id",
            "endpoint",
            "coalesce(last_outcome, 'not_fetched') AS reason",
            "coalesce(n_attempts, 0) AS n_attempts",
            "last_ok_at",
        )
    )


def diff_latest_batches(responses: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the stocks whose set of records differs between a concept's two latest successful batches.

    `outcomes` holds each response's id, endpoint, concept, batch and outcome.
    """
    successful = outcomes.filter(
        "endpoint = 'constituents' AND concept_id IS NOT NULL AND outcome = 'ok'"
    )
    latest_batches = (
        successful.select("concept_id", "batch_id")
        .distinct()
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY concept_id ORDER BY batch_id DESC) AS age",
            "count(*) OVER (PARTITION BY concept_id) AS n_batches",
        )
        .filter("age <= 2 AND n_batches >= 2")
    )
    selected = successful.join(latest_batches, ["concept_id", "batch_id"]).select(
        "response_id", "age"
    )
    return (
        constituent_records(with_bodies(selected, responses), "age")
        .filter("code != ''")
        .groupBy(
            "concept_id",
            "code",
            "isvalid",
            "add_date",
            "del_date",
            "concept_similarity",
        )
        .agg(expr("bool_or(age = 2) AS in_old"), expr("bool_or(age = 1) AS in_new"))
        .groupBy("concept_id", "code")
        .agg(
            expr("count_if(in_old) AS n_old"),
            expr("count_if(in_new) AS n_new"),
            expr("bool_or(in_old != in_new) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            "concept_id",
            "code",
            "CASE WHEN n_old = 0 THEN 'appeared' WHEN n_new = 0 THEN 'vanished' ELSE 'changed' END"
            " AS change_kind",
            "n_old",
            "n_new",
        )
    )


def _body_digest() -> Column:
    return sha2("body", 256)


def _get_latest_batches(responses: DataFrame) -> DataFrame:
    return responses.groupBy("endpoint", "concept_id").agg(
        F.max("batch_id").alias("batch_id")
    )


def _filter_by_fetches(responses: DataFrame, fetches: DataFrame) -> DataFrame:
    join_condition = expr(
        " AND ".join(f"{column} <=> wanted_{column}" for column in _FETCH_KEY)
    )
    return responses.join(
        fetches.toDF(*(f"wanted_{column}" for column in _FETCH_KEY)),
        join_condition,
        "left_semi",
    )


def _explode_json_array(
    answers: DataFrame,
    body: Column,
    schema: str,
    path: str,
    *keep: str,
    as_written: bool = False,
) -> DataFrame:
    elements = posexplode(
        json_text.array_elements(col("body"), schema, path, as_written)
    )
    return answers.withColumn("body", body).select(
        "response_id", "concept_id", *keep, elements.alias("item_no", "item_json")
    )


def _parse_records(
    answers: DataFrame, body_schema: str, path: str, record_schema: str, *keep: str
) -> DataFrame:
    body = json_text.quote_floats(json_text.quote_nested_fields(col("body"), path))
    objects = _explode_json_array(answers, body, body_schema, path, *keep).filter(
        "startswith(item_json, '{')"
    )
    return compute_once(objects, record=from_json("item_json", record_schema)).select(
        "response_id", "item_no", "concept_id", *keep, "record.*"
    )
