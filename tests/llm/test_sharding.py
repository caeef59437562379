import json
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, spark_partition_id

from tests.llm.brute_force import (
    make_documents_df,
    exponential_draw,
    preserves_clashing_columns,
    with_clashing_columns,
)
from tests.support import settings
from themeloom.llm.jobs import read_corpus_table, shard_assignment, shard_export
from themeloom.llm.sharding import ShardTree, assign_shards, write_shards

N_KEYS = 40_000


def count_shard_moves(spark, before, after):
    grouped = spark.range(N_KEYS).groupBy(
        before.shard_of(col("id")).alias("a"), after.shard_of(col("id")).alias("b")
    )
    return {(src, dst): n for src, dst, n in grouped.count().collect()}


def reweight_tree(tree, weights):
    return ShardTree(
        [
            replace(shard, weight=weights.get(shard.number, shard.weight))
            for shard in tree.shards
        ]
    )


def has_contiguous_slots(rows):
    shard_sizes = Counter(row.shard for row in rows)
    return sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def reference_shard(tree, key):
    """Return the open shard with the smallest total gap to the minimum sibling draw at region, rack and shard level."""
    weights = Counter()
    for shard in tree.shards:
        weights.update({shard.path[:depth]: shard.weight for depth in (1, 2, 3)})
    draws = {
        node: exponential_draw(key, json.dumps(node).encode()) / weight
        for node, weight in (+weights).items()
    }
    gaps = {
        node: draws[node]
        - min(draws[sibling] for sibling in draws if sibling[:-1] == node[:-1])
        for node in draws
    }
    candidates = (shard for shard in tree.shards if shard.is_open and shard.weight)
    return min(
        candidates,
        key=lambda shard: sum(gaps[shard.path[:depth]] for depth in (1, 2, 3)),
    ).number


@pytest.mark.parametrize(
    "tree",
    [
        ShardTree.of(8),
        reweight_tree(ShardTree.of(7), {0: 4, 3: 0}),
        ShardTree.of(29, 4, 3),
    ],
)
def test_shard_of_matches_reference_implementation(spark, tree):
    assignments = (
        spark.range(-150, 150).select("id", tree.shard_of(col("id"))).collect()
    )
    assert assignments == [
        (key, reference_shard(tree, key)) for key in range(-150, 150)
    ]


def test_large_tree_fills_racks_and_regions_and_moves_keys_only_to_new_shard(spark):
    tree = ShardTree.of(1000, shards_per_rack=16, racks_per_region=8)
    assert [
        len({shard.path[:depth] for shard in tree.shards if shard.is_open})
        for depth in (1, 2, 3)
    ] == [8, 63, 1000]
    counts = count_shard_moves(spark, tree, ShardTree.of(1001, 16, 8))
    assert {dst for src, dst in counts if src != dst} == {1000} and {
        src for src, _ in counts
    } == set(range(1000))


def test_key_distribution_is_proportional_to_weights(spark):
    tree = reweight_tree(ShardTree.of(7), {0: 4, 3: 0, 6: 2})
    shares = {
        shard: n / N_KEYS
        for (shard, _), n in count_shard_moves(spark, tree, tree).items()
    }
    assert shares == pytest.approx(
        {0: 0.4, 1: 0.1, 2: 0.1, 4: 0.1, 5: 0.1, 6: 0.2}, abs=0.01
    )


@pytest.mark.parametrize("n_shards", range(1, 17))
def test_adding_shard_moves_only_its_share_of_keys(spark, n_shards):
    counts = count_shard_moves(
        spark, ShardTree.of(n_shards), ShardTree.of(n_shards + 1)
    )
    moved = {(src, dst): n for (src, dst), n in counts.items() if src != dst}
    assert {dst for _, dst in moved} == {n_shards}
    assert sum(moved.values()) / N_KEYS == pytest.approx(1 / (n_shards + 1), abs=0.01)


def test_rebalancing_is_limited_to_reweighted_subtrees(spark):
    tree = ShardTree.of(8)
    assert {
        (src, dst)
        for src, dst in count_shard_moves(
            spark, tree, reweight_tree(tree, {0: 1.5, 1: 0.5})
        )
        if src != dst
    } == {(1, 0)}
    moves = {
        (src, dst)
        for src, dst in count_shard_moves(spark, tree, reweight_tree(tree, {0: 3}))
        if src != dst
    }
    assert (
        all(dst < 4 for _, dst in moves)
        and all(dst < 2 for src, dst in moves if src < 4)
        and all(src for src, _ in moves)
    )


def test_edge_case_rows_get_contiguous_slots_and_are_written_in_order(spark, tmp_path):
    rows = [
        *((n, f"text {n}") for n in range(300)),
        *((None, f"{n}") for n in range(150)),
        *[(5, None)] * 20,
        (6, "x" * 10**6),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS slot", "'own' AS part"
    )
    assigned_df = assign_shards(docs_df, ShardTree.of(8))
    assignments = assigned_df.collect()
    assert (
        len(assignments) == len(rows)
        and has_contiguous_slots(assignments)
        and preserves_clashing_columns(assignments)
    )
    assert len({(row.doc_id, row.shard) for row in assignments}) == 301
    assert set(assign_shards(docs_df.repartition(7), ShardTree.of(8)).collect()) == set(
        assignments
    )
    assert assign_shards(make_documents_df(spark, []), ShardTree.of(8)).collect() == []

    write_shards(assigned_df, str(tmp_path / "shards"), rows_per_file=10)
    (file,) = tmp_path.glob("shards/shard=3/shard_part=1/*.parquet")
    assert pq.ParquetFile(file).read(["slot", "part"]).to_pydict() == {
        "slot": [*range(10, 20)],
        "part": ["own"] * 10,
    }


def test_slot_numbering_spreads_skewed_duplicates_across_tasks(spark):
    docs_df = spark.range(0, 6000, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS doc_id", "'same' AS text"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        rows = (
            assign_shards(docs_df, ShardTree.of(8))
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert has_contiguous_slots(rows) and len(rows) == 6000
    assert max(Counter(row.task for row in rows).values()) <= 1000


def test_shard_assignment_job_assigns_every_document(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.01", "documents").collect()
    rows = shard_assignment(spark, f"{data_root}/sf0.01").collect()
    assert {row[:3] for row in rows} == {
        (doc.doc_id, len(doc.text.encode()) + 1, zlib.crc32(doc.text.encode()))
        for doc in docs
    }
    assert {row.shard for row in rows} == set(range(8)) and has_contiguous_slots(rows)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)


@pytest.mark.parametrize("n_shards", [1, 5])
def test_grown_shard_matches_export_with_one_more_shard(
    spark, data_root, tmp_path, n_shards
):
    predicted_df = shard_assignment(
        spark, f"{data_root}/sf0.001", n_shards=n_shards
    ).select("doc_id", "grown_shard")
    sizes_df = shard_export(
        spark, f"{data_root}/sf0.001", n_shards=n_shards + 1, output=str(tmp_path)
    )
    exported = dict(
        spark.read.parquet(f"{tmp_path}/shards").select("doc_id", "shard").collect()
    )
    assert dict(predicted_df.collect()) == exported
    assert {row.shard: row.n_rows for row in sizes_df.collect()} == Counter(
        exported.values()
    )
