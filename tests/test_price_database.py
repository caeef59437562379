"""Test reading returns over JDBC, with a Parquet table as a stub for the price database."""

import pytest
from pyspark.sql import DataFrameReader

from tests.support import (
    assert_same_rows,
    day,
    make_event,
    make_quote,
    collect_sorted_rows,
    run_jobs,
    run_sql,
    settings,
    write_inputs,
)
from themeloom import cli
from themeloom.plans.index import concept_return_index, index_incremental_update
from themeloom.plans.loading import (
    RETURNS_TABLE_SETTING,
    RETURNS_URL_SETTING,
    load_returns,
)
from themeloom.plans.prepared import PREPARED_INPUTS_SETTING
from themeloom.schemas import INPUT_TABLE_SCHEMAS

# Dummy JDBC URL for testing.
URL = "jdbc:example:prices"


@pytest.fixture
def serve_prices(spark, monkeypatch, tmp_path_factory):
    """Yield a function that stubs JDBC reads with a data directory's returns and records each read's options."""

    def stub_jdbc_reads(data_dir):
        reads = []
        original_options = DataFrameReader.options

        def patched_options(reader, **options):
            if "url" not in options:
                return original_options(reader, **options)
            reads.append(options)
            path = f"{data_dir}/stock_returns.parquet"
            if "query" in options:
                result_df = spark.sql(
                    f"WITH prices AS (SELECT * FROM parquet.`{path}`) {options['query']}"
                )
                path = f"{tmp_path_factory.mktemp('answer')}/rows"
                result_df.write.parquet(path)
            return reader.format("parquet").option("path", path)

        monkeypatch.setattr(DataFrameReader, "options", patched_options)
        return reads

    with settings(spark, {RETURNS_URL_SETTING: URL, RETURNS_TABLE_SETTING: "prices"}):
        yield stub_jdbc_reads


def test_index_loads_requested_period_in_single_jdbc_read(
    spark, tmp_path, monkeypatch, serve_prices
):
    log = [
        make_event("AI", "A", "01-03", similarity=0.75),
        make_event("AI", "B", "01-03", similarity=0.25),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        membership_log=log,
        stock_returns=[make_quote("01-03", "A", 99.0)],
    )
    prices = [
        make_quote("01-03", "A", 4.0),
        make_quote("01-03", "B", -4.0),
        make_quote("01-04", "B", 2.0),
        make_quote("01-05", "A", 1.0),
    ]
    reads = serve_prices(write_inputs(tmp_path / "database", stock_returns=prices))
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    options = f"--start 2023-01-03 --end 2023-01-04 --returns-from {URL}/2 daily --result {tmp_path}/result"
    cli.main(["concept_return_index_asof", data_dir, *options.split()])
    result_df = spark.read.parquet(f"{tmp_path}/result")
    assert collect_sorted_rows(result_df, "trade_date", "weighted_return") == [
        (day("01-03"), 2.0),
        (day("01-04"), 0.5),
    ]
    assert [
        (read["url"], read["dbtable"], read["numPartitions"]) for read in reads
    ] == [(f"{URL}/2", "daily", "2")]


def test_jobs_match_sql_with_jdbc_source_and_no_returns_file(
    spark, awkward_dir, tmp_path, serve_prices
):
    for name in INPUT_TABLE_SCHEMAS.keys() - {"stock_returns"}:
        (tmp_path / f"{name}.parquet").symlink_to(f"{awkward_dir}/{name}.parquet")
    serve_prices(awkward_dir)
    jobs = (
        "returns_range_scan",
        "daily_returns",
        "return_gaps",
        "concept_return_index",
        "return_index_on_request",
    )
    for name, result in run_jobs(spark, jobs, str(tmp_path)).items():
        assert_same_rows(result.result(), run_sql(name, awkward_dir))


def test_open_ended_period_derives_partition_bounds_from_table(
    spark, tmp_path, serve_prices
):
    prices = [
        make_quote(trade_date, "A", 1.0)
        for trade_date in ("01-02", "01-04", "01-09", None)
    ]
    reads = serve_prices(write_inputs(tmp_path, stock_returns=prices))
    assert collect_sorted_rows(
        load_returns(spark, "", day("01-03"), None), "trade_date"
    ) == [(day("01-04"),), (day("01-09"),)]
    assert load_returns(spark, "", None, None).count() == 4
    bounds = [
        (read["lowerBound"], read["upperBound"]) for read in reads if "dbtable" in read
    ]
    assert bounds == [("2023-01-03", "2023-01-10"), ("2023-01-02", "2023-01-10")]
    write_inputs(tmp_path)
    assert load_returns(spark, "", None, None).isEmpty()


def test_loaded_returns_are_isolated_from_later_database_changes(
    spark, tmp_path, serve_prices
):
    serve_prices(write_inputs(tmp_path, stock_returns=[make_quote("01-03", "A", 1.0)]))
    returns_df = load_returns(spark, "", day("01-01"), day("01-31"))
    write_inputs(tmp_path, stock_returns=[make_quote("01-03", "A", 2.0)])
    assert collect_sorted_rows(returns_df) == [(day("01-03"), "A", 1.0)]


def test_incremental_update_and_prepared_inputs_reject_jdbc_source(
    spark, awkward_dir, tmp_path, serve_prices
):
    reads = serve_prices(awkward_dir)
    with pytest.raises(ValueError, match="load time"):
        index_incremental_update(spark, awkward_dir)
    with settings(spark, {PREPARED_INPUTS_SETTING: str(tmp_path)}), pytest.raises(
        ValueError, match="prepared"
    ):
        concept_return_index(spark, awkward_dir)
    assert reads == []
