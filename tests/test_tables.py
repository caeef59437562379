"""Read consistency of stored tables after repeated, partial and failed writes."""

import pytest
from pyspark.sql.functions import expr, lit

from tests.support import day, collect_sorted_rows
from themeloom.sources.tables import KeyedTable
from themeloom.sources.warehouse import Warehouse


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "with space"))


def make_failing_df(spark):
    return spark.range(0, 8, numPartitions=4).select(
        expr("IF(id = 7, raise_error('lost'), id) AS id")
    )


def test_append_is_idempotent_and_resolves_columns_by_name(spark, warehouse):
    table = warehouse.appendable("t", "id BIGINT, name STRING")
    assert collect_sorted_rows(table.read()) == []
    for _ in range(2):
        table.append(spark.sql("SELECT 1 AS id, 'a' AS name"), "first")
    table.append(spark.sql("SELECT 'b' AS name, 'ignored' AS extra, 2 AS id"), "second")
    table.append(spark.sql("SELECT 3 AS id, 'c' AS name LIMIT 0"), "empty")
    assert collect_sorted_rows(table.read()) == [(1, "a"), (2, "b")]
    assert collect_sorted_rows(table.read(without_load="first")) == [(2, "b")]


def test_failed_write_is_not_visible_even_to_plain_parquet_reader(spark, warehouse):
    append_table = warehouse.appendable("loads")
    versioned_table = warehouse.versioned("versions")
    append_table.append(spark.range(1), "first")
    versioned_table.replace(spark.range(1))
    for write in (
        lambda: append_table.append(make_failing_df(spark), "second"),
        lambda: versioned_table.replace(make_failing_df(spark)),
    ):
        with pytest.raises(Exception, match="lost"):
            write()
    assert collect_sorted_rows(spark.read.parquet(warehouse.path_of("loads"))) == [
        (0, "first")
    ]
    assert collect_sorted_rows(versioned_table.read()) == [(0,)]
    assert collect_sorted_rows(append_table.append(spark.range(5, 6), "second")) == [
        (5,)
    ]


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, warehouse):
    table = warehouse.versioned("t")
    with pytest.raises(FileNotFoundError):
        table.read()
    for _ in range(2):
        table.replace(table.read_or_create(spark.range(1)).selectExpr("id + 1 AS id"))
    assert collect_sorted_rows(warehouse.versioned("t").read()) == [(2,)]


@pytest.mark.parametrize("divided", [False, True])
def test_replace_dates_overwrites_exactly_the_given_dates(spark, warehouse, divided):
    schema = "value INT, on_date DATE"
    dates = [day("01-01"), day("01-02"), day("01-03")]
    table = warehouse.dated("t", schema, "on_date", divided)
    table.replace_dates(
        spark.createDataFrame([(1, on_date) for on_date in dates], schema),
        dates,
        source="first",
    )
    table.replace_dates(
        spark.createDataFrame([(2, dates[1])], schema), dates[1:], source="second"
    )
    assert collect_sorted_rows(table.read()) == [(1, dates[0]), (2, dates[1])]
    assert (table.dates(), table.note("source")) == (set(dates), "second")


def test_upserts_and_deletes_persist_across_replays_and_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "COMPACT_EVERY", 3)
    table = warehouse.keyed("t", "key STRING, value INT", ["key"])
    batches = {
        0: {"a": 1, "b": 1, "c": 1},
        1: {"a": 2},
        4: {"b": None},
        9: {"c": None, "d": 3},
        10: {"b": 4},
    }
    expected, state_before_batch = {}, {}
    for batch_id, changes in batches.items():
        state_before_batch[batch_id] = expected
        rows = [(key, value, value is None) for key, value in changes.items()]
        batch = spark.createDataFrame(rows, "key STRING, value INT, is_deleted BOOLEAN")
        table.upsert(batch, batch_id)
        table.upsert(batch.withColumn("value", lit(-1)), batch_id)
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(collect_sorted_rows(table.read())) == expected
    assert {
        batch_id: dict(collect_sorted_rows(table.read(before_batch=batch_id)))
        for batch_id in batches
    } == state_before_batch
