"""Jobs that build, serve and maintain the concept return index."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import cache, partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from themeloom.defaults import FIRST_INDEX_BUILD, PERIOD_END, PERIOD_START
from themeloom.functions.parsing import timestamp_ntz_literal
from themeloom.operators import index, membership, performance, revisions
from themeloom.operators.calendars import Calendar
from themeloom.operators.index import Alignment, Holdings, Index
from themeloom.operators.returns import Market, between
from themeloom.plans.heat import concept_heat_index
from themeloom.plans.loading import (
    has_price_database,
    load_exposures,
    load_holdings,
    load_index,
    load_market,
    load_quotes,
)
from themeloom.plans.stages import store_return_index
from themeloom.plans.studies import query_stored_ranges
from themeloom.scaling.runtime import run_concurrently, materialize
from themeloom.schemas import (
    INPUT_TABLE_SCHEMAS,
    RETURN_INDEX_SCHEMA,
    REVISED_INDEX_SCHEMA,
)
from themeloom.sources import panels, typed_panels
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse

_DATE_BOUND_AGGREGATES = (("min", "start_date"), ("max", "end_date"))


def concept_return_index(
    spark: SparkSession,
    data_dir: str,
    *,
    concepts: Sequence[str] | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    alignment: Alignment = "anchored",
    output: str | None = None,
) -> DataFrame:
    """Write each concept's similarity-weighted return, in percent, for every trading day in a period.

    If `concepts` is set, only those are computed. The rows match a full run but are written to a separate table.
    """
    holdings = load_holdings(spark, data_dir, start, end, alignment)
    warehouse = Warehouse(spark, output)
    if concepts is None:
        return store_return_index(holdings, warehouse)
    selected_holdings = holdings.only(
        spark.createDataFrame([(name,) for name in concepts], "concept STRING")
    )
    return warehouse.versioned("selected_return_index", RETURN_INDEX_SCHEMA).replace(
        index.return_index(selected_holdings)
    )


def return_index_on_request(
    spark: SparkSession,
    data_dir: str,
    *,
    concepts: Sequence[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute the return index for each study period's concept and date range.

    If `concepts` is set, those are computed from `start` to `end` instead of using the stored study periods.
    Unknown concepts and reversed date ranges are written under `quarantine/`.
    """
    periods_df = _load_study_periods(spark, data_dir, concepts, start, end)
    bound_exprs = (
        f"IF(bool_or({column} IS NULL), NULL, {agg}({column}))"
        for agg, column in _DATE_BOUND_AGGREGATES
    )
    holdings = load_holdings(
        spark, data_dir, *periods_df.selectExpr(*bound_exprs).first(), "anchored"
    ).only(periods_df)
    invalid_df = performance.find_invalid_ranges(
        periods_df, holdings.exposures.concepts
    )
    Warehouse(spark, output).versioned("quarantine/index_requests").replace(invalid_df)
    return performance.compute_period_indexes(periods_df, holdings)


def stored_index_study(
    spark: SparkSession,
    data_dir: str,
    *,
    concepts: Sequence[str] | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    output: str | None = None,
) -> DataFrame:
    """Return the stored return index alongside the heat series for each study period.

    Tables missing from `output` are built there first, from `start` to `end`. Only rows for the requested concepts
    are read. If `concepts` is set, those are queried from `start` to `end` instead of using the stored study periods.
    """
    warehouse = Warehouse(spark, output)
    builders = {"return_index": concept_return_index, "heat_index": concept_heat_index}
    pending_builders = (
        builder
        for name, builder in builders.items()
        if not warehouse.versioned(name).exists()
    )
    options = {"start": start, "end": end, "output": warehouse.root}
    run_concurrently(
        spark,
        *(partial(builder, spark, data_dir, **options) for builder in pending_builders),
    )
    return query_stored_ranges(
        _load_study_periods(spark, data_dir, concepts, start, end), warehouse
    )


def concept_return_index_asof(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
) -> DataFrame:
    """Compute the as-of return index and the weight of priced members, applying each event from its event date."""
    index_df = index.return_index(load_holdings(spark, data_dir, start, end, "asof"))
    return index_df.select(
        "concept", "trade_date", "weighted_return", "priced_weight", "n_members"
    )


def min_constituents_index(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    more_than: int = 10,
    stored: str | None = None,
) -> DataFrame:
    """Filter the return index to days on which a concept's member count exceeds `more_than`.

    Set `stored` to a previous run's output path to read its index instead of building one.
    """
    filtered_df = index.filter_by_member_count(
        load_index(spark, data_dir, start, end, stored).rows, more_than
    )
    return filtered_df.select("concept", "trade_date", "weighted_return", "n_members")


def index_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    concepts: Sequence[str] | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    stored: str | None = None,
    wide: str | None = None,
) -> DataFrame:
    """Slice the return index for each study period's concept, from the period's start date onwards.

    If `concepts` is set, those are sliced from `start` instead. Only the requested series are built, or read from
    a previous run's output at `stored`. Set `wide` to read typed panels, or any wide Parquet table, instead.
    """
    periods_df = _load_study_periods(spark, data_dir, concepts, start, end)
    if wide is None:
        return performance.slices(
            periods_df, load_index(spark, data_dir, start, end, stored, only=periods_df)
        )
    long_df = between(typed_panels.read_typed_panels(spark, wide, concepts), start, end)
    return performance.slices(periods_df, Index.stored(long_df))


def index_panel_export(
    spark: SparkSession,
    data_dir: str,
    *,
    concepts: Sequence[str] | None = None,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    file_format: Literal["csv", "parquet"] = "csv",
    stored: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Export the return index as wide panels with one column per concept, and read them back in long format.

    CSV panels support any number of concepts. Parquet panels are typed and support column pruning, but are limited to
    10,000; use `concepts` to select a subset. Set `stored` to a previous run's output path to read its index.
    """
    periods_df = (
        None
        if concepts is None
        else _load_study_periods(spark, data_dir, concepts, start, end)
    )
    source_index = load_index(spark, data_dir, start, end, stored, only=periods_df)
    warehouse = Warehouse(spark, output)
    if file_format == "parquet":
        path = warehouse.export(
            "typed_index_panels",
            partial(typed_panels.write_typed_panels, source_index.rows),
        )
        return typed_panels.read_typed_panels(spark, path)
    writer = partial(
        panels.write_csv_panels,
        source_index.vectors(),
        source_index.calendar.days,
        source_index.concepts.count(),
    )
    long_df = panels.read_csv_panels(spark, warehouse.export("index_panels", writer))
    return long_df.toDF("concept", "trade_date", "weighted_return")


def index_input_panels(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    output: str | None = None,
) -> DataFrame:
    """Export the index's input returns and exposures as wide CSV panels, and return their monthly totals.

    Returns have one row per trading day and one column per stock. Exposures have one row per event date in the full
    log and one column per membership, with a JSON array of the concept and stock as its header. The files are
    gzip-compressed because most consecutive exposure rows are nearly identical.
    """
    warehouse = Warehouse(spark, output)

    def export_matrix(
        matrix_name: str,
        vectors_df: DataFrame,
        calendar: Calendar,
        n_series: int,
        key_expr: str,
    ) -> DataFrame:
        write_options = {
            "series_per_panel": panels.get_max_panel_width(len(calendar)),
            "compressed": True,
        }
        writer = partial(
            panels.write_csv_panels,
            vectors_df,
            calendar.days,
            n_series,
            **write_options,
        )
        panels_df = panels.read_csv_panels(
            spark, warehouse.export(f"{matrix_name}_panels", writer), wide=True
        )
        totals_df = panels.compute_monthly_totals(
            panels_df.withColumn("names", expr(f"transform(names, name -> {key_expr})"))
        )
        key_columns = (
            f"'{matrix_name}' AS matrix_name",
            "name[0] AS concept",
            "name[1] AS symbol",
        )
        return totals_df.selectExpr(*key_columns, *totals_df.columns[1:])

    def export_returns() -> DataFrame:
        market = load_market(spark, data_dir, start, end)
        vectors_df = materialize(market.vectors())
        return export_matrix(
            "returns",
            vectors_df,
            market.calendar,
            vectors_df.count(),
            "array('', name)",
        )

    def export_exposures() -> DataFrame:
        intervals_df = materialize(
            membership.build_exposure_intervals(
                read_table(spark, data_dir, "membership_log")
            )
        )
        calendar = Calendar.of(intervals_df, "valid_from")
        n_series = intervals_df.filter("valid_to IS NULL").count()
        vectors_df = index.build_exposure_vectors(intervals_df, calendar)
        vectors_df = vectors_df.selectExpr(
            "to_json(array(concept, symbol))", "exposures", "first_days"
        )
        return export_matrix(
            "exposures",
            vectors_df,
            calendar,
            n_series,
            "from_json(name, 'ARRAY<STRING>')",
        )

    return_totals_df, exposure_totals_df = run_concurrently(
        spark, export_returns, export_exposures
    )
    return return_totals_df.union(exposure_totals_df)


def index_incremental_update(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    first_build: datetime = FIRST_INDEX_BUILD,
    output: str | None = None,
) -> DataFrame:
    """Incrementally update the stored as-of index with newly loaded returns, flagging new and restated rows.

    If no index exists yet, one is built from the returns loaded before `first_build`. The table's metadata
    records each day's input row count and latest load time, and only days where these have changed are
    recomputed. This includes days added by extending the period.
    """
    if has_price_database(spark):
        raise ValueError(
            "an update needs the load time of every return, which a price database does not give"
        )
    get_exposures = cache(partial(load_exposures, spark, data_dir, end))
    quotes_df = load_quotes(spark, data_dir, start, end)
    table = Warehouse(spark, output).dated(
        "revised_index", REVISED_INDEX_SCHEMA, "trade_date"
    )
    if not table.exists():
        initial_quotes_df = quotes_df.filter(
            col("loaded_at") < timestamp_ntz_literal(first_build)
        )
        holdings = Holdings(
            *run_concurrently(
                spark, get_exposures, lambda: Market.of(initial_quotes_df)
            )
        )
        index_df = revisions.build_initial_index(holdings)
        table.replace_dates(
            index_df,
            holdings.calendar.days,
            built_from=revisions.compute_coverage(initial_quotes_df),
        )

    stored_coverage = table.note("built_from")
    current_coverage = revisions.compute_coverage(quotes_df)
    if changed_calendar := revisions.find_changed_days(
        stored_coverage, current_coverage, start, end
    ):
        trading_calendar = Calendar(
            day for day in changed_calendar.days if day.isoformat() in current_coverage
        )
        holdings = Holdings(
            *run_concurrently(
                spark, get_exposures, lambda: Market.on(trading_calendar, quotes_df)
            )
        )
        index_df = revisions.revise_index(
            table.read(),
            holdings,
            revisions.get_late_arrivals(holdings.market, stored_coverage),
        )
        out_of_range_coverage = {
            day: stats
            for day, stats in stored_coverage.items()
            if not start <= date.fromisoformat(day) <= end
        }
        table.replace_dates(
            index_df,
            changed_calendar.days,
            built_from=out_of_range_coverage | current_coverage,
        )
    return revisions.reset_stale_change_kinds(
        between(table.read(), start, end), Calendar(table.last_written_dates())
    )


def _load_study_periods(
    spark: SparkSession,
    data_dir: str,
    concepts: Sequence[str] | None,
    start: date | None,
    end: date | None,
) -> DataFrame:
    """Load the stored study periods, or build one per concept from `start` to `end` if `concepts` is set."""
    if concepts is None:
        return read_table(spark, data_dir, "date_ranges")
    requests = [
        (range_id, concept, start, end)
        for range_id, concept in enumerate(concepts, start=1)
    ]
    return spark.createDataFrame(requests, INPUT_TABLE_SCHEMAS["date_ranges"])
