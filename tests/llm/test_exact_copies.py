import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.brute_force import (
    make_documents_df,
    preserves_clashing_columns,
    sha256,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    failing_first_attempts,
    override_skew_threshold,
    settings,
)
from themeloom.llm.digest_runs import ENTRY_DTYPE, merge_sorted_runs, sorted_run
from themeloom.llm.exact_copies import (
    EXACT_COPY_GROUPS_SQL,
    ExactDeduplicator,
    plan_exchange_rounds,
)
from themeloom.llm.jobs import exact_duplicates


def make_edge_case_corpus():
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "\n\t",
        "a b",
        "a\x0b\x0c\r b",
        "a\nb",
        " a b",
        "a b ",
        "A b",
        "a\xa0b",
        "a\x1fb",
        "a\x85b",
    ]
    texts += ["🙂 " * 400_000 + suffix for suffix in ("x", "x", "y")]
    texts += [
        rng.choice(" \t").join(["text", str(rng.randrange(60))]) for _ in range(300)
    ]
    ids = rng.sample(range(-200, 200), len(texts))
    boundary_docs = [(2**63 - 1, "last"), (None, "last"), (-(2**63), "a b")]
    return [
        *zip(ids, texts),
        *boundary_docs,
        *[(None, "no id")] * 2,
        *[(7, "twice")] * 2,
        (8, "twice"),
        (7, "same id"),
    ]


def expected_duplicate_groups(corpus):
    groups = defaultdict(list)
    for doc_id, text in sorted(corpus, key=lambda doc: (doc[0] is None, doc[0])):
        groups[sha256(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""))].append(
            (doc_id, text)
        )
    return groups


@pytest.mark.parametrize(
    ("finder", "n_partitions"),
    [
        (ExactDeduplicator(), 1),
        (ExactDeduplicator(), 19),
        (ExactDeduplicator(1, node_rows=50), 3),
        (ExactDeduplicator(2, key_bits=2), 9),
    ],
)
def test_groups_match_brute_force_despite_key_collisions(spark, finder, n_partitions):
    corpus = make_edge_case_corpus()
    expected = Counter(
        (doc_id, docs[0][0], len(docs), rank == 0, digest)
        for digest, docs in expected_duplicate_groups(corpus).items()
        for rank, (doc_id, _) in enumerate(docs)
    )
    docs = with_clashing_columns(make_documents_df(spark, corpus)).selectExpr(
        "*", "1 AS row_no", "2 AS kept"
    )
    assert (
        Counter(map(tuple, finder.groups(docs.repartition(n_partitions)).collect()))
        == expected
    )


@pytest.mark.parametrize("n_rows", [0, 200, None])
def test_deduplicate_keeps_one_unchanged_row_per_group(spark, n_rows):
    corpus = make_edge_case_corpus()[:n_rows]
    docs = with_clashing_columns(make_documents_df(spark, corpus))
    deduplicated = ExactDeduplicator().deduplicate(docs)
    rows = deduplicated.collect()
    assert Counter(row[:2] for row in rows) == Counter(
        group[0] for group in expected_duplicate_groups(corpus).values()
    )
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(rows)


def test_task_retries_do_not_double_count_rows(spark):
    docs = spark.range(0, 900, 1, 9).selectExpr(
        "id AS doc_id", "string(id % 300) AS text"
    )
    with failing_first_attempts():
        rows = ExactDeduplicator().groups(docs).collect()
    assert sorted(row[:4] for row in rows) == [
        (doc_id, doc_id % 300, 3, doc_id < 300) for doc_id in range(900)
    ]


def test_node_size_stays_bounded_with_many_nodes_and_a_hot_key():
    rng = np.random.default_rng(0)
    n_nodes = 128
    node_rows = 600
    entries = np.ones(n_nodes * node_rows, ENTRY_DTYPE)
    entries["key"] = rng.integers(2**64, size=len(entries), dtype=np.uint64) * (
        rng.random(len(entries)) > 1 / 3
    )
    entries["doc_id"] = entries["row_no"] = rng.permutation(len(entries))
    runs = dict(enumerate(map(sorted_run, np.split(entries, n_nodes))))
    for exchange in plan_exchange_rounds(n_nodes, 2):
        received = defaultdict(list)
        for node, run in runs.items():
            for receiver, chunk in exchange.slices(node, run):
                received[receiver].append(chunk)
        assert all(
            len(chunks) <= 4 and sum(map(len, chunks)) < node_rows
            for chunks in received.values()
        )
        runs = {node: merge_sorted_runs(chunks) for node, chunks in received.items()}
        assert all((run["key"][1:] > run["key"][:-1]).all() for run in runs.values())
    merged = np.concatenate(list(runs.values()))
    assert np.array_equal(merged[np.argsort(merged["key"])], sorted_run(entries))


def test_skewed_duplicate_group_is_spread_across_tasks(spark):
    docs = spark.range(0, 6000, 1, 6).selectExpr(
        "id AS doc_id", "IF(id % 2 = 1, 'same', string(id)) AS text"
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, shuffle_conf), override_skew_threshold(spark, 50):
        rows = (
            ExactDeduplicator()
            .groups(docs)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert Counter((row.keep_id, row.group_size) for row in rows)[1, 3000] == 3000
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_job_matches_reference_sql(spark, data_root):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{data_root}/sf0.01/documents.parquet'"
        )
        expected = conn.sql(EXACT_COPY_GROUPS_SQL).to_arrow_table()
    assert False in expected["kept"].to_pylist()
    assert_same_rows(exact_duplicates(spark, f"{data_root}/sf0.01").toArrow(), expected)
