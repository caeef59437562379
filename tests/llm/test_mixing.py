import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from tests.llm.brute_force import (
    make_documents_df,
    exponential_draw,
    preserves_clashing_columns,
    uses_python_udf,
    with_clashing_columns,
    split_words,
)
from tests.support import override_skew_threshold, get_physical_plan
from themeloom.llm.jobs import read_corpus_table, source_mix
from themeloom.llm.mixing import cyclic_weights, named_weights, plan_mix, replicate_rows


def expected_targets(sizes, weights, total):
    """Allocate the total by weight, cap each source at two epochs, and redistribute the excess."""
    targets = {
        source: total * weights[source] / sum(map(weights.get, sizes))
        for source in sizes
    }
    capped = {
        source: 2 * size for source, size in sizes.items() if targets[source] > 2 * size
    }
    uncapped = {source: size for source, size in sizes.items() if source not in capped}
    return (
        capped | expected_targets(uncapped, weights, total - sum(capped.values()))
        if capped
        else targets
    )


def assert_standard_mix(rows, docs):
    sizes = Counter()
    for doc in docs:
        sizes[doc.source] += len(split_words(doc.text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        1.5 * sizes.total(),
    )
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(
        (doc.doc_id, len(split_words(doc.text))) for doc in docs
    )
    for source, size in sizes.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == size and row.target == pytest.approx(targets[source])
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= max(row.size for row in source_rows) / 2
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= min(min(copies) + 1, 2)


def test_edge_case_sources_meet_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 9 + [None, "", "Z", "é", "\uffff", "🙂", "b"]
    rows = [
        (doc_id, " w" * rng.randrange(40), rng.choice(sources)) for doc_id in range(900)
    ]
    rows += [
        (None, None, "blank"),
        (None, "", "blank"),
        (1, "x " * 20_000, "long"),
        *[(7, "same row", "twins")] * 2000,
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'old' AS target"
    )
    plan = plan_mix(docs, cyclic_weights((5, 2, 1)), total_share=1.5)
    plan_rows = plan.collect()
    assert_standard_mix(plan_rows, docs.collect())
    assert preserves_clashing_columns(plan_rows) and not uses_python_udf(plan)
    assert replicate_rows(plan).count() == sum(row.copies for row in plan_rows)
    with override_skew_threshold(spark, 10):
        repartitioned_plan = plan_mix(
            docs.repartition(5), cyclic_weights((5, 2, 1)), total_share=1.5
        )
    assert Counter(repartitioned_plan.collect()) == Counter(plan_rows)


def test_documents_are_sampled_in_proportion_to_quality(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'w' AS text", "IF(id < 25000, 'web', 'unwanted') AS source"
    )
    quality = expr("array(3D, 1D, 0D, NULL, double('NaN'))[doc_id % 5]")
    sampled = replicate_rows(
        plan_mix(docs, named_weights({"web": 1}), total_share=0.02, quality=quality)
    ).collect()
    counts = Counter(row.doc_id % 5 for row in sampled)
    assert len(sampled) == 600 and {row.source for row in sampled} == {"web"}
    assert counts.keys() == {0, 1} and counts[0] / 600 == pytest.approx(0.75, abs=0.06)


@pytest.mark.parametrize("n_docs", [0, 400])
def test_sample_matches_sort_based_reference(spark, n_docs):
    rows = [
        (doc_id, "w " * (1 + doc_id % 17), "ab"[doc_id % 2]) for doc_id in range(n_docs)
    ]
    target = 1.3 * sum(len(split_words(text)) for _, text, _ in rows) / 2
    expected = {}
    for source in "ab":
        sort_keys = {
            i: exponential_draw(i, text.encode(), bytes(4)) / (1 + i % 3)
            for i, text, doc_source in rows
            if doc_source == source
        }
        budget = target - sum(1 + doc_id % 17 for doc_id in sort_keys)
        for doc_id in sorted(sort_keys, key=sort_keys.get):
            expected[doc_id], budget = (
                1 + (budget > (1 + doc_id % 17) / 2),
                budget - 1 - doc_id % 17,
            )
    plan = plan_mix(
        make_documents_df(spark, rows),
        named_weights({}, 1),
        total_share=1.3,
        quality=expr("1 + doc_id % 3"),
    )
    assert dict(plan.select("doc_id", "copies").collect()) == expected


def test_sampling_avoids_window_sort(spark):
    docs = spark.range(500).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    assert "Window" not in get_physical_plan(
        plan_mix(docs, named_weights({"web": 1}), total_share=0.5)
    )


def test_sample_cutoff_can_split_duplicate_rows(spark):
    docs = spark.range(0, 9000, numPartitions=6).selectExpr(
        "1L AS doc_id", "'a b' AS text", "string(NULL) AS source"
    )
    plan = plan_mix(docs, named_weights({None: 1}), total_share=1.25)
    assert dict(plan.groupBy("copies").count().collect()) == {1: 6750, 2: 2250}


def test_copies_are_capped_at_max_epochs(spark):
    docs = make_documents_df(spark, [(1, "a b", "x"), (2, "c", None)])
    assert [
        row.copies
        for row in plan_mix(
            docs, named_weights({}, 1), total_share=9, max_epochs=3
        ).collect()
    ] == [3, 3]


def test_job_mixes_every_document(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_standard_mix(
        source_mix(spark, data_dir).collect(),
        read_corpus_table(spark, data_dir, "documents").collect(),
    )
