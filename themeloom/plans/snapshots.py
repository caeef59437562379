"""Jobs that build the two point-in-time maps: concept to stocks, and stock to concepts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from themeloom.defaults import PERIOD_END, PERIOD_START, RUN_TIME, SNAPSHOT_DATE
from themeloom.functions.dates import snapshot_month_ends
from themeloom.operators import snapshots
from themeloom.operators.calendars import Calendar
from themeloom.plans.stages import append_snapshots, build_snapshot_maps
from themeloom.scaling.runtime import run_concurrently
from themeloom.schemas import MEMBERSHIP_MAP_SCHEMAS
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse

_DATES_PER_WRITE = 12


def month_end_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month-end snapshot dates for each study period."""
    date_ranges = read_table(spark, data_dir, "date_ranges")
    month_ends = snapshot_month_ends(col("start_date"), col("end_date"))
    return date_ranges.select("range_id", explode(month_ends).alias("month_end"))


def concept_stocks(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Map each concept to the stocks that were added and never removed as of the given date."""
    dates = Calendar([as_of])
    states = snapshots.get_states_on_dates(
        read_table(spark, data_dir, "membership_log"), dates
    )
    return snapshots.concept_stocks(states, dates).drop("record_date")


def stock_concepts(
    spark: SparkSession, data_dir: str, *, as_of: date = PERIOD_END
) -> DataFrame:
    """Map each stock to the concepts where its latest event as of the given date is an addition."""
    dates = Calendar([as_of])
    states = snapshots.get_states_on_dates(
        read_table(spark, data_dir, "membership_log"), dates
    )
    return snapshots.stock_concepts(states, dates).drop("record_date")


def membership_snapshots(
    spark: SparkSession,
    data_dir: str,
    *,
    record_date: date = SNAPSHOT_DATE,
    run_time: datetime = RUN_TIME,
    output: str | None = None,
) -> DataFrame:
    """Append both maps for one date to their tables, stamped with the date and the run time."""
    log = read_table(spark, data_dir, "membership_log")
    return snapshots.union_maps(
        append_snapshots(log, record_date, run_time, Warehouse(spark, output))
    )


def membership_snapshot_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = PERIOD_START,
    end: date = PERIOD_END,
    run_time: datetime = RUN_TIME,
    only_missing: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Backfill both maps for every month-end in a period, overwriting only those dates.

    Dates are written in one-year batches. To resume an interrupted run, `only_missing` skips dates in both tables.
    """
    log = read_table(spark, data_dir, "membership_log")
    warehouse = Warehouse(spark, output)
    tables = {
        name: warehouse.dated(f"{name}_by_date", schema, "record_date", divided=True)
        for name, schema in MEMBERSHIP_MAP_SCHEMAS.items()
    }
    completed_dates = (
        set.intersection(*(table.dates() for table in tables.values()))
        if only_missing
        else set()
    )
    pending_dates = [
        day
        for day in Calendar.month_ends(start, end).days
        if day not in completed_dates
    ]
    for offset in range(0, len(pending_dates), _DATES_PER_WRITE):
        batch_dates = Calendar(pending_dates[offset : offset + _DATES_PER_WRITE])
        maps = build_snapshot_maps(log, batch_dates, run_time)
        run_concurrently(
            spark,
            *(
                partial(tables[name].replace_dates, maps[name], batch_dates.days)
                for name in maps
            ),
        )
    stored_snapshots = snapshots.union_maps(
        {name: table.read() for name, table in tables.items()}
    )
    return stored_snapshots.filter(col("record_date").between(start, end)).drop(
        "updated_at"
    )
