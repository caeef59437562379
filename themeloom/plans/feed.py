"""Jobs that process raw feed responses."""

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators import feed, news, records
from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse


def response_triage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Classify every raw response and flag those that belong to the latest fetch.

    Responses with an outcome other than 'ok' are quarantined with their bodies.
    """
    responses = read_table(spark, data_dir, "feed_responses")
    quarantine = Warehouse(spark, output).versioned("quarantine/responses")
    failures = feed.classify_responses(responses).filter("outcome != 'ok'")
    return run_concurrently(
        spark,
        lambda: feed.triage_responses(responses),
        lambda: quarantine.replace(failures),
    )[0]


def catalog_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the entries from the latest catalog response, and quarantine those missing an id or a name."""
    responses = feed.get_current_responses(
        read_table(spark, data_dir, "feed_responses"), "catalog"
    )
    items = materialize(feed.parse_catalog_items(responses))
    tables = {
        "catalog_entries": feed.filter_valid_catalog_entries(items),
        "quarantine/catalog_entries": records.filter_rejected(items),
    }
    return Warehouse(spark, output).replace_all(tables)["catalog_entries"]


def constituent_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the records from each concept's latest constituent response, keeping values as raw strings."""
    responses = read_table(spark, data_dir, "feed_responses")
    return feed.constituent_records(
        feed.get_current_responses(responses, "constituents")
    )


def heat_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the observations from each concept's latest heat response, keeping values as raw strings."""
    return feed.heat_observations(
        feed.get_current_responses(
            read_table(spark, data_dir, "feed_responses"), "heat"
        )
    )


def news_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the full JSON of each concept's latest news items, and quarantine failed responses."""
    responses = read_table(spark, data_dir, "feed_responses").filter(
        "endpoint = 'news'"
    )
    tables = {
        "news": feed.news_items(feed.get_current_responses(responses, "news")),
        "quarantine/news_responses": feed.classify_responses(responses).filter(
            "outcome != 'ok'"
        ),
    }
    return Warehouse(spark, output).replace_all(tables)["news"]


def news_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the field names, JSON types and field frequencies of the news items."""
    responses = read_table(spark, data_dir, "feed_responses")
    items = feed.news_items(feed.get_current_responses(responses, "news")).select(
        "concept_id", "item_json"
    )
    return news.profile_fields(materialize(items))


def constituent_batch_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stocks added, removed or changed between each concept's last two successful fetches."""
    responses = read_table(spark, data_dir, "feed_responses").filter(
        "endpoint = 'constituents'"
    )
    outcomes = feed.classify_responses(responses).select(
        "response_id", "endpoint", "concept_id", "batch_id", "outcome"
    )
    return feed.diff_latest_batches(responses, materialize(outcomes))


def feed_retry_list(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the outstanding requests from the latest feed run, with the retry reason for each."""
    responses = read_table(spark, data_dir, "feed_responses")
    return (
        Warehouse(spark, output)
        .versioned("retry_list")
        .replace(feed.build_retry_list(responses))
    )
