"""Loaders for intermediate results shared across jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from themeloom.operators import catalog, heat, membership, returns
from themeloom.operators.catalog import Names
from themeloom.operators.heat import BollingerBand, HeatSeries
from themeloom.operators.index import Alignment, Exposures, Holdings, Index
from themeloom.operators.returns import Market
from themeloom.plans.prepared import PreparedInputs
from themeloom.scaling.runtime import run_concurrently, scratch_table
from themeloom.schemas import HEAT_INDEX_SCHEMA, RETURN_INDEX_SCHEMA
from themeloom.sources import jdbc
from themeloom.sources.clustered import ClusteredTable
from themeloom.sources.inputs import read_table
from themeloom.sources.warehouse import Warehouse

RETURNS_URL_SETTING = "spark.themeloom.returns.url"
RETURNS_TABLE_SETTING = "spark.themeloom.returns.table"


def load_members(spark: SparkSession, data_dir: str, as_of: date) -> DataFrame:
    """Load each concept's members as of a date, based on their latest membership event."""
    return membership.get_members(read_table(spark, data_dir, "membership_log"), as_of)


def load_returns(
    spark: SparkSession,
    data_dir: str,
    start: date | None,
    end: date | None,
    table_name: str = "stock_returns",
) -> DataFrame:
    """Load returns for a period, reading `stock_returns` over JDBC if a price database is configured.

    JDBC rows are staged once in shared storage, so every pass sees the same snapshot without re-querying the database.
    """
    if table_name == "stock_returns" and has_price_database(spark):
        jdbc_options = {"url": spark.conf.get(RETURNS_URL_SETTING)}
        jdbc_table = spark.conf.get(RETURNS_TABLE_SETTING, table_name)
        return scratch_table(
            jdbc.read_returns(spark, jdbc_options, jdbc_table, start, end)
        )
    return returns.between(read_table(spark, data_dir, table_name), start, end)


def has_price_database(spark: SparkSession) -> bool:
    """Return whether the session reads stock returns from a database instead of the data directory."""
    return bool(spark.conf.get(RETURNS_URL_SETTING, None))


def load_quotes(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Load the valid return rows for a period."""
    return returns.filter_valid_returns(load_returns(spark, data_dir, start, end))


def load_market(
    spark: SparkSession,
    data_dir: str,
    start: date,
    end: date,
    table_name: str = "stock_returns",
) -> Market:
    """Load the returns and trading calendar for a period."""
    return Market.of(load_returns(spark, data_dir, start, end, table_name))


def load_exposures(
    spark: SparkSession, data_dir: str, cutoff: date | None = None
) -> Exposures:
    """Load exposures up to `cutoff` from the membership log, or from prepared inputs if configured."""
    if prepared := PreparedInputs.of_session(spark, data_dir):
        return prepared.exposures(cutoff)
    return Exposures.of(read_table(spark, data_dir, "membership_log"), cutoff)


def load_holdings(
    spark: SparkSession, data_dir: str, start: date, end: date, alignment: Alignment
) -> Holdings:
    """Load each concept's holdings for the trading days in a period, using prepared inputs if configured."""
    if prepared := PreparedInputs.of_session(spark, data_dir):
        if has_price_database(spark):
            raise ValueError(
                "prepared inputs follow the files of a data folder, and cannot use a price database"
            )
        return prepared.holdings(start, end, alignment)
    events_df = read_table(spark, data_dir, "membership_log")
    return Holdings.of(
        events_df, load_returns(spark, data_dir, start, end), start, end, alignment
    )


def index_table(warehouse: Warehouse) -> ClusteredTable:
    """Get the return index table, clustered by concept."""
    return warehouse.clustered("return_index", RETURN_INDEX_SCHEMA, "concept")


def heat_table(warehouse: Warehouse) -> ClusteredTable:
    """Get the heat index table. It is marked as skewed because duplicate dates allow unbounded rows per concept."""
    return warehouse.clustered(
        "heat_index", HEAT_INDEX_SCHEMA, "concept", is_skewed=True
    )


def load_index(
    spark: SparkSession,
    data_dir: str,
    start: date,
    end: date,
    warehouse_path: str | None,
    only: DataFrame | None = None,
) -> Index:
    """Load the anchored index for a period from `warehouse_path`, or build it if no path is given.

    If `only` is set, only the series for the concepts it lists are read or built.
    """
    if warehouse_path is None:
        holdings = load_holdings(spark, data_dir, start, end, "anchored")
        return Index.built_from(holdings if only is None else holdings.only(only))
    table = index_table(Warehouse(spark, warehouse_path))
    if not table.exists():
        raise FileNotFoundError(f"{warehouse_path} holds no return index")
    return Index.stored(
        returns.between(
            table.read() if only is None else table.look_up(only), start, end
        )
    )


def load_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the concept name-to-ID mapping from the stored catalog."""
    return catalog.ids_by_name(read_table(spark, data_dir, "concept_catalog"))


def load_names(spark: SparkSession, data_dir: str) -> Names:
    """Load the same mapping as `load_ids`, as a lookup for labelling many rows per ID."""
    return Names.of(read_table(spark, data_dir, "concept_catalog")).resolved()


def load_heat(spark: SparkSession, data_dir: str) -> HeatSeries:
    """Load the full heat history."""
    return HeatSeries.of(read_table(spark, data_dir, "raw_heat"))


def load_holdings_and_heat(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> tuple[Holdings, HeatSeries]:
    """Load a period's as-of holdings and the full heat history concurrently."""
    return run_concurrently(
        spark,
        lambda: load_holdings(spark, data_dir, start, end, "asof"),
        lambda: load_heat(spark, data_dir),
    )


def load_signals(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    """Load each catalog concept's heat rows for a period, flagging breakouts above the default Bollinger band."""
    series, names = run_concurrently(
        spark, lambda: load_heat(spark, data_dir), lambda: load_names(spark, data_dir)
    )
    return names.label(
        heat.compute_signals(series.between(start, end), BollingerBand()),
        ["seq"],
        series.long,
    )


def load_holdings_and_signals(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> tuple[Holdings, DataFrame]:
    """Load a period's as-of holdings and heat signals concurrently."""
    return run_concurrently(
        spark,
        lambda: load_holdings(spark, data_dir, start, end, "asof"),
        lambda: load_signals(spark, data_dir, start, end),
    )
