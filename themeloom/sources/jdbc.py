"""Read and write database tables over JDBC. `connection` holds Spark's JDBC options, such as `url`."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row, SparkSession

from themeloom.schemas import LOG_COLUMN_WIDTHS


def read_returns(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    start: date | None,
    end: date | None,
    columns: tuple[str, str, str] = ("trade_date", "symbol", "pct_chg"),
    max_connections: int = 16,
) -> DataFrame:
    """Read a date range from a price table in parallel. `columns` names its date, symbol and return columns.

    If `start` or `end` is None, that side is unbounded and the table's min or max date is the partition bound.
    """
    min_date, max_date = (
        (start, end)
        if start and end
        else _query_date_bounds(spark, connection, table, columns[0])
    )
    opts = (
        _build_partition_options(
            columns[0], start or min_date, end or max_date, max_connections
        )
        if min_date
        else {}
    )
    prices_df = (
        spark.read.format("jdbc")
        .options(**{**connection, **opts, "dbtable": table})
        .load()
    )
    prices_df = prices_df.select(*columns).toDF("trade_date", "symbol", "pct_chg")
    # Filter before casting to allow predicate pushdown. The exclusive upper bound includes any time of day on `end`.
    prices_df = prices_df.filter(prices_df.trade_date >= start) if start else prices_df
    prices_df = (
        prices_df.filter(prices_df.trade_date < end + timedelta(days=1))
        if end
        else prices_df
    )
    return prices_df.selectExpr(
        "date(trade_date) AS trade_date", "symbol", "double(pct_chg) AS pct_chg"
    )


def append_rows(
    rows: DataFrame,
    connection: Mapping[str, str],
    table: str,
    max_connections: int = 16,
) -> None:
    """Append log or snapshot rows to a database table, creating it if it does not exist.

    Each task commits independently, so unlike the Parquet tables, a failure can lead to duplicate rows.
    """
    options = {
        **connection,
        **_build_column_type_options(rows),
        "numPartitions": str(max_connections),
    }
    rows.write.format("jdbc").options(**options, dbtable=table).mode("append").save()


def _query_date_bounds(
    spark: SparkSession, connection: Mapping[str, str], table: str, column: str
) -> Row:
    """Query the database for a table's min and max dates. Both are null if the table has no dates."""
    query = f"SELECT MIN({column}) AS first_day, MAX({column}) AS last_day FROM {table}"
    bounds_df = (
        spark.read.format("jdbc")
        .options(**connection, query=query)
        .load()
        .toDF("first", "last")
    )
    return bounds_df.selectExpr("date(first)", "date(last)").first()


def _build_partition_options(
    column: str, start: date, end: date, max_connections: int
) -> dict[str, str]:
    """Build JDBC options that partition a read by date to distribute it across connections."""
    return {
        "partitionColumn": column,
        "lowerBound": start.isoformat(),
        "upperBound": (end + timedelta(days=1)).isoformat(),
        "numPartitions": str(max(min(max_connections, (end - start).days + 1), 1)),
    }


def _build_column_type_options(rows: DataFrame) -> dict[str, str]:
    """Build JDBC options that apply the log's VARCHAR lengths when creating a table."""
    types = [
        f"{column} VARCHAR({width})"
        for column, width in LOG_COLUMN_WIDTHS.items()
        if column in rows.columns
    ]
    return {"createTableColumnTypes": ", ".join(types)} if types else {}
