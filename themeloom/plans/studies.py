"""Queries for analysts' study periods, served entirely from stored tables."""

from functools import partial

from pyspark.sql import DataFrame

from themeloom.operators import performance
from themeloom.plans.loading import heat_table, index_table
from themeloom.scaling.runtime import run_concurrently
from themeloom.sources.warehouse import Warehouse


def query_stored_ranges(date_ranges: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join each date range to its concept's stored index and heat, and quarantine invalid ranges."""
    tables = index_table(warehouse), heat_table(warehouse)
    index, heat = run_concurrently(
        warehouse.spark, *(partial(table.look_up, date_ranges) for table in tables)
    )
    invalid_ranges = performance.find_invalid_ranges(
        date_ranges, index.select("concept").union(heat.select("concept"))
    )
    warehouse.versioned("quarantine/study_periods").replace(invalid_ranges)
    return performance.join_index_and_heat(date_ranges, index, heat)
