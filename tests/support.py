"""Test helpers for building small input tables and comparing results. All rows are synthetic."""

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from themeloom.jobs import JOBS
from themeloom.plain_sql import plain_sql
from themeloom.scaling import runtime
from themeloom.scaling.skew import HOT_KEY_ROWS_SETTING
from themeloom.schemas import INPUT_TABLE_SCHEMAS
from themeloom.sources.folders import AtomicDirectory

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DOUBLE": pa.float64(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
LOADED_AT = datetime(2023, 9, 2, 8)


def day(text: str) -> date:
    """Parse an ISO date, defaulting to 2023 if the year is omitted."""
    return date.fromisoformat(text if len(text) > 5 else f"2023-{text}")


def make_event(
    concept, symbol, date_value, status="ADD", similarity=0.5, **overrides
) -> dict:
    """Build a membership log row."""
    row = {
        "concept": concept,
        "symbol": symbol,
        "status": status,
        "similarity": similarity,
    }
    return {
        **row,
        "event_date": day(date_value) if isinstance(date_value, str) else date_value,
        "updated_at": LOADED_AT,
        **overrides,
    }


def make_quote(date_value, symbol, pct_chg, loaded_at=LOADED_AT) -> dict:
    """Build a stock returns row."""
    trade_date = day(date_value) if isinstance(date_value, str) else date_value
    return {
        "trade_date": trade_date,
        "symbol": symbol,
        "pct_chg": pct_chg,
        "loaded_at": loaded_at,
    }


def make_response(endpoint, concept_id, data=None, batch_id=1, **overrides) -> dict:
    """Build a raw API response row, defaulting to a successful response."""
    row = {
        "endpoint": endpoint,
        "concept_id": concept_id,
        "batch_id": batch_id,
        "fetched_at": LOADED_AT,
    }
    return {
        **row,
        "http_status": 200,
        "body": json.dumps({"status_code": 0, "data": data}),
        **overrides,
    }


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow input table. Missing columns are null, and a missing id defaults to the 1-based row number."""
    columns = (column.split() for column in INPUT_TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema({column: _ARROW_TYPES[sql_type] for column, sql_type in columns})
    if schema.types[0] == pa.int64():
        rows = [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, start=1)
        ]
    return pa.Table.from_pylist(rows, schema)


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet and return the directory. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLE_SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_input_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_input_table(name, rows), INPUT_TABLE_SCHEMAS[name]
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def override_skew_threshold(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager[None]:
    """Temporarily set the hot key threshold so that small inputs exercise skew handling."""
    return settings(spark, {HOT_KEY_ROWS_SETTING: str(n_rows)})


@contextmanager
def crash_on_publish(target: str) -> Iterator[None]:
    """Inject a failure just before publishing a path containing `target`, and assert that the block raises it."""
    original_publish = AtomicDirectory.publish

    def publish_or_crash(directory: AtomicDirectory, staged: str, name: str) -> None:
        if target in directory.path_of(name):
            raise RuntimeError("simulated crash")
        original_publish(directory, staged, name)

    with patch.object(AtomicDirectory, "publish", publish_or_crash), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def failing_first_attempts() -> Iterator[None]:
    """Fail each scratch table write task once, after it emits its rows, to force a Spark retry."""
    original_scratch_table = runtime.scratch_table

    def fail_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise RuntimeError("simulated loss of a task")

    with patch.object(
        runtime,
        "scratch_table",
        lambda df: original_scratch_table(df.mapInArrow(fail_once, df.schema)),
    ):
        yield


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def run_jobs(
    spark: SparkSession, names: Iterable[str], data_dir: str
) -> dict[str, Future]:
    """Run jobs concurrently, since each is too small to use all cores. One future per job isolates failures."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in names
        }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(plain_sql(name)).to_arrow_table()


def parse_exactly(text: str) -> object:
    """Parse JSON, reading floats as Decimal to preserve precision."""
    return json.loads(text, parse_float=Decimal)


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query run in the block. The yielded list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            status_store.executionsList().last().executionId()
            if status_store.executionsCount()
            else -1
        )

    previous_id = get_last_execution_id()
    yield plans
    execution_ids = range(previous_id + 1, get_last_execution_id() + 1)
    plans += (
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    )


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the description of every Parquet scan run in the block. The yielded list is populated on exit."""
    scans = []
    with recorded_plans(spark) as plans:
        yield scans
    scans += re.findall(r"\) Scan parquet \S*\n.*?\n\n", "".join(plans), re.DOTALL)


def collect_scan_metrics(df: DataFrame) -> Counter:
    """Run a query and return the total decoded `rows` and input `files` across its file scans."""
    df.collect()
    totals = Counter()
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            n_rows, n_files = (
                node.metrics().apply(name).value()
                for name in ("numOutputRows", "numFiles")
            )
            totals.update(rows=n_rows, files=n_files)
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return totals


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error in doubles."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert len(actual) == len(expected)
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    exact_columns = [name for name in actual.column_names if name not in double_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + double_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        if name == "item_json":
            actual_items, expected_items = (
                [*map(parse_exactly, table[name].to_pylist())]
                for table in (actual, expected)
            )
            assert actual_items == expected_items
        elif actual[name] != expected[name]:
            pairs = zip(actual.to_pylist(), expected.to_pylist(), strict=True)
            raise AssertionError(
                next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )
    for name in double_columns:
        assert actual[name].is_null() == expected[name].is_null(), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-10, err_msg=name
        )


def assert_matches_sql(df: DataFrame, name: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the output of the named reference SQL query."""
    assert_same_rows(df.toArrow(), run_sql(name, data_dir))
