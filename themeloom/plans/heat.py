"""Jobs that process the stored heat observations."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from themeloom.defaults import PERIOD_END, PERIOD_START
from themeloom.functions.dates import DEFAULT_RANGE
from themeloom.operators import catalog, feed, heat, heat_requests, merge, records
from themeloom.operators.catalog import STORED_ORDER, Names
from themeloom.operators.heat import BollingerBand, HeatSeries
from themeloom.plans.loading import heat_table, load_heat, load_ids, load_signals
from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.scaling.skew import HotKeys
from themeloom.schemas import HEAT_INDEX_SCHEMA, INPUT_TABLE_SCHEMAS
from themeloom.sources import charts
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse

_OBSERVATION_KEY = ("concept_id", "trade_date")
_OBSERVATION_VALUES = ("hot_index", "concept_index")


def heat_normalize(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Parse raw heat observations into typed columns and quarantine invalid rows with a reject reason."""
    validated_df = records.validate_heat(read_table(spark, data_dir, "raw_heat"))
    Warehouse(spark, output).versioned("quarantine/heat").replace(
        records.filter_rejected(validated_df)
    )
    return validated_df.select(
        "seq", "concept_id", "trade_date", "hot_index", "concept_index", "reject_reason"
    )


def heat_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full heat history with missing feed index levels forward-filled."""
    return heat.forward_fill(load_heat(spark, data_dir))


def heat_rolling_band(
    spark: SparkSession,
    data_dir: str,
    *,
    band_rows: int = BollingerBand.rows,
    band_width: float = BollingerBand.width,
) -> DataFrame:
    """Compute the rolling mean, standard deviation and upper Bollinger band over each concept ID's heat history."""
    return heat.with_rolling_band(
        load_heat(spark, data_dir), BollingerBand(band_rows, band_width)
    ).drop("concept_index")


def heat_breakout_signal(
    spark: SparkSession,
    data_dir: str,
    *,
    band_rows: int = BollingerBand.rows,
    band_width: float = BollingerBand.width,
) -> DataFrame:
    """Flag observations where heat crosses above the upper Bollinger band, over each concept ID's full history."""
    signals_df = heat.compute_signals(
        load_heat(spark, data_dir), BollingerBand(band_rows, band_width)
    )
    return signals_df.select("seq", "concept_id", "trade_date", "hot_index", "signal")


def concept_heat_index(
    spark: SparkSession,
    data_dir: str,
    *,
    concepts: Sequence[str] | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    band_width: float = BollingerBand.width,
    output: str | None = None,
) -> DataFrame:
    """Write the cleaned heat series and breakout signals for a period, optionally filtered to `concepts`.

    Invalid rows and concept names missing from the catalog are written under `quarantine/`.
    """
    raw_df, catalog_df = read_table(spark, data_dir, "raw_heat"), read_table(
        spark, data_dir, "concept_catalog"
    )
    warehouse = Warehouse(spark, output)
    quarantine_dfs = {}
    table = (
        heat_table(warehouse)
        if concepts is None
        else warehouse.versioned("selected_heat_index", HEAT_INDEX_SCHEMA)
    )
    if concepts is not None:
        requested_df = spark.createDataFrame(
            [(name,) for name in set(concepts)], "concept STRING"
        )
        quarantine_dfs["quarantine/unknown_concepts"] = requested_df.join(
            catalog_df, "concept", "left_anti"
        )
        catalog_df = catalog_df.filter(col("concept").isin(list(concepts)))
        raw_df = raw_df.join(
            catalog_df.select("concept_id").distinct(), "concept_id", "left_semi"
        ).select(*raw_df.columns)
    validated_df, hot_keys, names = run_concurrently(
        spark,
        lambda: materialize(
            records.clear_accepted_raw_text(records.validate_heat(raw_df))
        ),
        lambda: HotKeys.find(raw_df, "concept_id"),
        lambda: Names.of(catalog_df).resolved(),
    )
    quarantine_dfs["quarantine/heat"] = records.filter_rejected(validated_df)

    def write_signals() -> DataFrame:
        series = HeatSeries(
            records.select_accepted_heat(validated_df), STORED_ORDER, hot_keys
        )
        signals_df = heat.compute_signals(
            series.between(start, end), BollingerBand(width=band_width)
        )
        return table.replace(names.label(signals_df, ["seq"], series.long))

    return run_concurrently(
        spark, write_signals, lambda: warehouse.replace_all(quarantine_dfs)
    )[0]


def signal_chart_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    points_per_document: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export a JSON chart document per concept with its index level, heat and breakout markers.

    If `points_per_document` is set, longer series are split into multiple documents, numbered by `part`.
    """
    points_df = heat.build_chart_points(load_signals(spark, data_dir, start, end))
    writer = partial(
        charts.write_charts, points_df, points_per_document=points_per_document
    )
    path = Warehouse(spark, output).export("charts", writer)
    return charts.read_charts(spark, path)


def signal_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    windows: Sequence[int] = (20, 40, 60),
    widths: Sequence[float] = (1.5, 2.0, 2.5),
) -> DataFrame:
    """Count breakouts per concept for each combination of window length and band width."""
    counts_df = heat.sweep_band_parameters(
        load_heat(spark, data_dir).between(start, end), windows, widths
    )
    return load_ids(spark, data_dir).join(counts_df, "concept_id").drop("concept_id")


def heat_range_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each heat request and report the row count and date range of its matching observations."""
    requests_df = read_table(spark, data_dir, "heat_requests")
    validated_df = heat_requests.validate_requests(
        requests_df, read_table(spark, data_dir, "concept_catalog")
    )
    series, hot_concepts = run_concurrently(
        spark,
        lambda: load_heat(spark, data_dir),
        lambda: heat_requests.find_hot_concepts(validated_df),
    )
    stats_df = heat_requests.with_selection_stats(validated_df, series, hot_concepts)
    return stats_df.select("request_id", "outcome", "n_rows", "first_date", "last_date")


def heat_index_on_request(
    spark: SparkSession,
    data_dir: str,
    *,
    concept: str | None = None,
    date_range: str = DEFAULT_RANGE,
    as_of: date = PERIOD_END,
    output: str | None = None,
) -> DataFrame:
    """Return the heat series and breakout signals for each request's date range.

    Requests with an unknown concept or a malformed range are written under `quarantine/`. If `concept` is set,
    a single request built from `concept`, `date_range` and `as_of` is used instead of the requests table.
    """
    if concept is None:
        requests_df = read_table(spark, data_dir, "heat_requests")
    else:
        requests_df = spark.createDataFrame(
            [(0, concept, date_range, as_of)], INPUT_TABLE_SCHEMAS["heat_requests"]
        )
    validated_df = heat_requests.validate_requests(
        requests_df, read_table(spark, data_dir, "concept_catalog")
    )
    quarantine_table = Warehouse(spark, output).versioned("quarantine/heat_requests")
    series, hot_concepts, _ = run_concurrently(
        spark,
        lambda: load_heat(spark, data_dir),
        lambda: heat_requests.find_hot_concepts(validated_df),
        lambda: quarantine_table.replace(
            validated_df.filter("outcome != 'ok'").drop("bounds")
        ),
    )
    return heat_requests.answers(validated_df, series, hot_concepts, BollingerBand())


def heat_upsert(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the feed's latest heat observations into the stored history, overwriting values for matching keys."""
    warehouse = Warehouse(spark, output)
    table = warehouse.versioned("heat_history")
    cleaned_df = records.clean_heat(read_table(spark, data_dir, "raw_heat"))
    history_df = merge.get_latest_per_key(
        cleaned_df, _OBSERVATION_KEY, _OBSERVATION_VALUES, catalog.STORED_ORDER
    )
    feed_df = feed.heat_observations(
        feed.get_current_responses(
            read_table(spark, data_dir, "feed_responses"), "heat"
        )
    )
    feed_df = records.reject_where(
        records.validate_heat(feed_df), "concept_id IS NULL", "missing_concept_id"
    )
    target_df, validated_df = run_concurrently(
        spark,
        lambda: table.read_or_create(
            merge.build_initial_upsert(
                history_df, _OBSERVATION_KEY, _OBSERVATION_VALUES
            )
        ),
        lambda: materialize(feed_df),
    )
    accepted_df = records.filter_accepted(validated_df)
    source_df = merge.get_latest_per_key(
        accepted_df, _OBSERVATION_KEY, _OBSERVATION_VALUES, catalog.FEED_ORDER
    )
    merged_df, _ = run_concurrently(
        spark,
        lambda: table.replace(
            merge.upsert(target_df, source_df, _OBSERVATION_KEY, _OBSERVATION_VALUES)
        ),
        lambda: warehouse.versioned("quarantine/merged_heat").replace(
            records.filter_rejected(validated_df)
        ),
    )
    return merged_df
