"""Jobs for the catalog of concept names and ids."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators import catalog, event_log, feed, records
from themeloom.sources import catalog_csv
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse


def concept_id_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each catalog name to its id, that id's current name, and the number of ids sharing the name."""
    return catalog.find_name_conflicts(read_table(spark, data_dir, "concept_catalog"))


def concept_id_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each heat request's concept name to its id; unknown names get null."""
    requests = read_table(spark, data_dir, "heat_requests").select(
        "request_id", "concept"
    )
    return catalog.resolve_concept_ids(
        requests, read_table(spark, data_dir, "concept_catalog")
    )


def concept_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize every concept in the log: row and symbol counts, event date range, and catalog id if any."""
    concept_stats = event_log.summarize_concepts(
        read_table(spark, data_dir, "membership_log")
    )
    resolved = catalog.resolve_concept_ids(
        concept_stats, read_table(spark, data_dir, "concept_catalog")
    )
    return resolved.select(
        "concept", "concept_id", "n_rows", "n_symbols", "first_event", "last_event"
    )


def catalog_csv_load(
    spark: SparkSession,
    data_dir: str,
    *,
    csv_path: str | None = None,
    output: str | None = None
) -> DataFrame:
    """Load a catalog CSV export, quarantine invalid lines, and compare the rest with the stored catalog.

    If `csv_path` is omitted, the CSV files are first generated from the `catalog_lines` table.
    """
    warehouse = Warehouse(spark, output)
    if csv_path is None:
        lines = read_table(spark, data_dir, "catalog_lines")
        csv_path = warehouse.export(
            "catalog_csv", partial(catalog_csv.write_lines, lines)
        )
    exported = catalog_csv.read_catalog_csv(spark, csv_path)
    rejected_lines = records.filter_rejected(exported).select(
        "line_text", "reject_reason"
    )
    warehouse.versioned("quarantine/catalog_lines").replace(rejected_lines)
    return catalog.compare_export(
        records.filter_accepted(exported),
        read_table(spark, data_dir, "concept_catalog"),
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest catalog into the stored catalog, flagging new, renamed and missing concepts."""
    table = Warehouse(spark, output).versioned("catalog")
    initial_catalog = catalog.names_by_id(
        read_table(spark, data_dir, "concept_catalog")
    )
    initial_catalog = initial_catalog.selectExpr(
        "*", "string(NULL) AS previous_name", "'new' AS change_kind"
    )
    entries = feed.get_latest_catalog(read_table(spark, data_dir, "feed_responses"))
    feed_catalog = catalog.names_by_id(entries, catalog.FEED_ORDER)
    return table.replace(
        catalog.merge_names(table.read_or_create(initial_catalog), feed_catalog)
    )
