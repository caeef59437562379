"""Skew handling matches the results of plain Spark operations and spreads hot keys across partitions."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tests.support import (
    override_skew_threshold,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from themeloom.operators.catalog import Names
from themeloom.scaling.runtime import (
    run_concurrently,
    scratch_result,
    scratch_table,
    shared_folder,
)
from themeloom.scaling.series import SeriesScan
from themeloom.scaling.skew import (
    HotKeys,
    find_tiled_join_hot_keys,
    salt_and_repartition,
    lookup_join,
    salted_join,
    tiled_join,
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 900 rows, two thirds of which share one key, with a mostly null `level` column."""
    return spark.range(900).selectExpr(
        "id",
        "IF(id % 3 = 0, string(id % 30), 'hot') AS key",
        "id % 2 AS day",
        "IF(id IN (4, 6, 803), id, NULL) AS level",
    )


def test_only_keys_above_threshold_are_hot_and_salted_across_partitions(spark, skewed):
    assert not HotKeys.find(skewed, "key")
    with override_skew_threshold(spark, 30):
        hot_keys = HotKeys.find(skewed, "key")
    assert collect_sorted_rows(
        skewed.filter(hot_keys.contains()).select("key").distinct()
    ) == [("hot",)]
    partition_sizes = collect_sorted_rows(
        salt_and_repartition(skewed, hot_keys, by=["id"])
        .groupBy(spark_partition_id())
        .count(),
        "count",
    )
    assert max(partition_sizes)[0] < 450


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("3", 3), ("absent", 4)], "key STRING, value INT"
    )
    with override_skew_threshold(spark, 30):
        joined_df = salted_join(
            skewed, lookup_df, HotKeys.find(skewed, "key"), ["id"], how
        )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


def test_labelling_balances_partitions_with_different_hot_keys_on_each_side(spark):
    catalog_df = spark.range(900).selectExpr(
        "string(least(id, 500)) AS concept_id", "string(id) AS concept"
    )
    df = spark.range(60_000).selectExpr(
        "id", "string(IF(id % 3 = 0, 7, id % 499)) AS concept_id"
    )
    with override_skew_threshold(spark, 200), settings(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ):
        names = Names.of(catalog_df)
        partition_sizes = collect_sorted_rows(
            names.label(df, ["id"]).groupBy(spark_partition_id()).count(), "count"
        )
    assert names.crowded_ids and sum(size for (size,) in partition_sizes) == 60_000
    assert max(partition_sizes)[0] < 2 * 60_000 / 16


def test_tiled_join_emits_each_pair_once(spark, skewed):
    left_df, right_df = (
        skewed.filter("id < 150").selectExpr("key", f"id AS {side}") for side in "ab"
    )
    with override_skew_threshold(spark, 400):
        hot_keys = find_tiled_join_hot_keys(left_df, "key")
    assert hot_keys
    assert collect_sorted_rows(
        tiled_join(left_df, right_df, (hot_keys, hot_keys), (["a"], ["b"]))
    ) == collect_sorted_rows(left_df.join(right_df, "key"))


def test_lookup_join_allows_aqe_to_split_skewed_partition(spark):
    df = spark.range(0, 60_000, numPartitions=6).selectExpr(
        "id", "IF(id % 10 = 0, id, 1) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .sum("count", "id")
        )
        assert len(totals_df.collect()) == 6001
        assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("lookback", [1, 7, 200])
def test_range_partitioned_series_preserves_window_results(spark, skewed, lookback):
    def add_rolling_sum(df, window):
        return df.withColumn(
            "recent", F.sum("id").over(window.rowsBetween(-lookback, 0))
        )

    scan = SeriesScan(
        ["day", "id"],
        {"total": col("id")},
        {"level": col("level")},
        add_rolling_sum,
        lookback,
    )
    expected = collect_sorted_rows(scan.over(skewed, HotKeys.find(skewed, "key")))
    with override_skew_threshold(spark, 30):
        assert (
            collect_sorted_rows(scan.over(skewed, HotKeys.find(skewed, "key")))
            == expected
        )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert shared_folder(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_scratch_result_cleans_up_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "themeloom.scaling.runtime.shared_folder", lambda _: str(tmp_path)
    )

    def list_scratch_tables():
        return set(tmp_path.glob("scratch-*"))

    def write_doubled_ids():
        return scratch_table(source_df.selectExpr("2 * id AS id"))

    source_df = scratch_table(spark.range(3))
    tables_before = list_scratch_tables()
    result_df = scratch_result(
        lambda: scratch_result(write_doubled_ids).union(write_doubled_ids())
    )
    with pytest.raises(ZeroDivisionError):
        scratch_result(lambda: write_doubled_ids().limit(1 // 0))
    assert (
        len(list_scratch_tables() - tables_before) == 1
        and tables_before <= list_scratch_tables()
    )
    assert result_df.groupBy().sum().first() == (12,) and source_df.count() == 3


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(2).count) == (3, 2)
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
