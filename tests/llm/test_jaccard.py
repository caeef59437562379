import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.brute_force import (
    make_documents_df,
    replace_random_words,
    preserves_clashing_columns,
    summarize_links,
    random_text,
    shingles_of,
    with_clashing_columns,
)
from tests.support import override_skew_threshold, settings
from themeloom.llm import set_relations, set_tiles, shingle_counts
from themeloom.llm.arrays import counts_to_offsets
from themeloom.llm.frames import stored
from themeloom.llm.jaccard import JaccardJoin
from themeloom.llm.jobs import near_duplicate_groups, read_corpus_table


def expected_links(sets, threshold):
    pairs = combinations(enumerate(sets), 2)
    return [
        (a, b)
        for (a, left), (b, right) in pairs
        if left and len(left & right) >= threshold * len(left | right)
    ]


def make_edge_case_corpus():
    rng = random.Random(3)
    base = random_text(rng, 150)
    boilerplate = random_text(rng, 40)
    chain_words = random_text(rng, 400).split()
    words = [f"w{i}" for i in range(20)]
    texts = [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "É",
        "é",
        "a b",
        "a b",
        "a\x0bb",
        "a a a a a a a",
    ]
    texts += [
        "a a a a a",
        " ".join(words[:8]),
        " ".join(words[:7]),
        " ".join(words[9:]),
        " ".join(words[11:]),
    ]
    texts += [replace_random_words(rng, base, rng.randrange(6)) for _ in range(70)]
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(1, 25))}" for _ in range(40)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        f"{prefix} {i}" for prefix in (boilerplate, "a b c d e f g h") for i in range(4)
    ]
    long_text = random_text(rng, 20_000)
    ids = rng.sample(range(1000), len(texts))
    return [
        *zip(ids, texts),
        (None, base),
        (None, "alone"),
        (2000, long_text),
        *[(2001, long_text + " more")] * 2,
    ]


def as_sets(sets):
    sizes = np.array([len(tokens) for tokens in sets])
    return set_relations.TokenSets(
        sizes,
        counts_to_offsets(sizes),
        np.concatenate([sorted(tokens) for tokens in sets]),
    )


def count_blocks_and_tiles(spark, texts, merge_variants):
    docs = make_documents_df(spark, enumerate(texts))
    join = JaccardJoin(block_shingles=4000)
    tiles = join._tiling.tiles(join._sets(docs, docs.doc_id, merge_variants)[2])
    return tiles.selectExpr("count_if(right IS NULL)", "count(*)").first()


@pytest.mark.parametrize("threshold", ["1/5", "1/2", "3/4", "9/10", "1"])
@pytest.mark.parametrize("first_indexed", [0, 30])
def test_similar_pairs_in_tile_match_brute_force(threshold, first_indexed):
    for rng in map(random.Random, range(15)):
        bases = [set(rng.sample(range(60), rng.randint(4, 40))) for _ in range(3)]
        sets = [
            bases[i // 10 % 3] ^ set(rng.sample(range(60), rng.randrange(4)))
            for i in range(60)
        ]
        matches = set_relations.find_similar_sets(
            as_sets(sets), first_indexed or 60, first_indexed, Fraction(threshold)
        )
        links = [
            (a, b)
            for a, b in expected_links(sets, Fraction(threshold))
            if not first_indexed or a < 30 <= b
        ]
        expected = [(a, b, len(sets[a] & sets[b])) for a, b in links]
        assert [
            (a, *match)
            for a, neighbors, overlaps in matches
            for match in zip(neighbors, overlaps)
        ] == expected


def test_related_sets_skip_index_probes(monkeypatch):
    probes = []
    original_candidates = set_relations._SkipIndex.candidates
    monkeypatch.setattr(
        set_relations._SkipIndex,
        "candidates",
        lambda *args: probes.append(1) or original_candidates(*args),
    )
    sets = [set(range(100)) - {missing} for missing in range(50)]
    matches = set_relations.find_similar_sets(as_sets(sets), 50, 0, Fraction(3, 4))
    assert sum(len(neighbors) for _, neighbors, _ in matches) == 50 * 49 // 2
    assert len(probes) == 1


@pytest.mark.parametrize(
    "join", [JaccardJoin(), JaccardJoin(block_shingles=700), JaccardJoin(0.5, 3, 2000)]
)
def test_groups_match_brute_force(spark, join):
    ids, texts = zip(*make_edge_case_corpus())
    sets = [shingles_of(text, join.width) for text in texts]
    rows = join.groups(
        with_clashing_columns(make_documents_df(spark, zip(ids, texts)))
    ).collect()
    assert Counter((row.doc_id, row.n_shingles) for row in rows) == Counter(
        zip(ids, map(len, sets))
    )
    expected = summarize_links(ids, expected_links(sets, join.threshold))
    assert (
        Counter((row.doc_id, row.n_links, row.component_id) for row in rows) == expected
    )


def test_pairs_use_lowest_doc_id_of_each_distinct_set(spark):
    corpus = sorted(doc for doc in make_edge_case_corpus() if None not in doc)
    min_id_by_set = {
        frozenset(shingles_of(text)): doc_id for doc_id, text in reversed(corpus)
    }
    sets = list(min_id_by_set)
    ids = list(min_id_by_set.values())
    expected = [
        (*sorted((ids[a], ids[b])), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in expected_links(sets, 0.75)
    ]
    assert sorted(
        JaccardJoin(block_shingles=700)
        .pairs(make_documents_df(spark, corpus))
        .collect()
    ) == sorted(expected)


def test_shared_boilerplate_does_not_pair_all_blocks(spark):
    rng = random.Random(5)
    boilerplate = random_text(rng, 120)
    texts = [
        f"{prefix} {boilerplate} {suffix}"
        for prefix in (random_text(rng, 60) for _ in range(300))
        for suffix in "ab"
    ]
    n_blocks, n_tiles = count_blocks_and_tiles(spark, texts, merge_variants=False)
    assert n_blocks > 20 and n_tiles < 2 * n_blocks


def test_template_variants_merge_into_one_tile(spark):
    template = random_text(random.Random(6), 100)
    texts = [f"{template} page {i}" for i in range(3000)]
    assert count_blocks_and_tiles(spark, texts, merge_variants=True) == (1, 1)


def test_components_with_dense_clusters_match_brute_force(spark):
    rng = random.Random(7)
    words = random_text(rng, 300).split()
    # Three large near-duplicate clusters. A chain of sliding-window texts connects only the first two.
    originals = [" ".join(words[start : start + 100]) for start in (0, 60, 78)]
    texts = [
        replace_random_words(rng, text, rng.randrange(5))
        for text in originals
        for _ in range(120)
    ]
    texts += [" ".join(words[start : start + 100]) for start in range(10, 60, 10)]
    join = JaccardJoin(block_shingles=400)
    docs = make_documents_df(spark, enumerate(texts))
    expected = summarize_links(
        range(len(texts)), expected_links([*map(shingles_of, texts)], 0.75)
    )
    rows = join.groups(docs, count_links=False).collect()
    assert sorted((doc_id, component_id) for doc_id, _, component_id in rows) == sorted(
        (row[0], row[2]) for row in expected
    )


def test_dense_cluster_blocks_are_not_compared_pairwise(spark):
    rng = random.Random(8)
    original = random_text(rng, 150)
    docs = make_documents_df(
        spark,
        enumerate(
            replace_random_words(rng, original, rng.randrange(5)) for _ in range(3000)
        ),
    )
    join = JaccardJoin(block_shingles=3000)
    sets = join._sets(docs, docs.doc_id, merge_variants=True)[2]
    n_blocks = sets.groupBy().sum("n_shared").first()[0] // 3000
    assert (
        n_blocks > 80
        and join._tiling.tiles(sets, join._tiling.crowds(sets)).count() < 3 * n_blocks
    )


def test_self_join_on_hot_token_is_spread_across_tasks(spark):
    postings = spark.range(200).selectExpr(
        "7L AS token", "id AS block", "IF(id < 50, X'01', X'')", "10L", "20L"
    )
    with override_skew_threshold(spark, 100), settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        rows = (
            set_tiles._self_join_on_token(stored(postings))
            .selectExpr("a", "b", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row[:2] for row in rows) == [
        (a, b) for a in range(200) for b in range(200) if max(a, b) >= 50
    ]
    assert max(Counter(row.task for row in rows).values()) < 0.4 * len(rows)


def test_groups_match_brute_force_when_every_shared_token_is_hot(spark):
    ids, texts = zip(*make_edge_case_corpus())
    with override_skew_threshold(spark, 1):
        rows = (
            JaccardJoin(block_shingles=700)
            .groups(make_documents_df(spark, zip(ids, texts)))
            .collect()
        )
    expected = summarize_links(ids, expected_links([*map(shingles_of, texts)], 0.75))
    assert (
        Counter((row.doc_id, row.n_links, row.component_id) for row in rows) == expected
    )


@pytest.mark.parametrize("most_receivers", [64, 7, 3])
def test_shingle_counts_are_independent_of_aggregation_depth(
    spark, monkeypatch, most_receivers
):
    monkeypatch.setattr(shingle_counts, "_BYTES_PER_PACK", 1000)
    monkeypatch.setattr(shingle_counts, "_MOST_RECEIVERS", most_receivers)
    rng = random.Random(5)
    boilerplate = random_text(rng, 9)
    originals = [random_text(rng, 30) for _ in range(8)]
    texts = {
        f"{replace_random_words(rng, rng.choice(originals), 3)} {boilerplate}"
        for _ in range(100)
    } | {"", "all alone"}
    doc_freqs = Counter(shingle for text in texts for shingle in shingles_of(text))
    expected = Counter()
    for shingles in map(shingles_of, texts):
        shared_freqs = [
            doc_freqs[shingle] for shingle in shingles if doc_freqs[shingle] > 1
        ]
        expected[len(shingles), len(shared_freqs), sum(shared_freqs)] += 1
    rows = shingle_counts.find_shared_shingles(
        make_documents_df(spark, enumerate(texts)), 25_000, 5, Fraction(0)
    ).collect()
    assert (
        Counter(
            (row.size, len(row.tokens), round(row.commonness * row.size))
            for row in rows
        )
        == expected
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_groups(spark, count_links):
    assert (
        JaccardJoin().groups(make_documents_df(spark, []), count_links).collect() == []
    )


def test_deduplicate_keeps_one_row_per_group(spark):
    text = random_text(random.Random(4), 200)
    corpus = [
        (5, text),
        (3, text + " end", "b"),
        (3, text + " end", "a"),
        (None, text),
        (None, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = with_clashing_columns(make_documents_df(spark, corpus))
    deduplicated = JaccardJoin().deduplicate(docs)
    rows = deduplicated.collect()
    assert Counter((row.doc_id, row.source) for row in rows) == Counter(
        [(3, "a"), (None, "web"), (8, "web"), (9, "web")]
    )
    assert deduplicated.columns == docs.columns and preserves_clashing_columns(rows)


def test_job_groups_every_document(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect()
    expected = summarize_links(
        [doc.doc_id for doc in docs],
        expected_links([shingles_of(doc.text) for doc in docs], 0.75),
    )
    rows = near_duplicate_groups(
        spark, f"{data_root}/sf0.001", count_links=True
    ).collect()
    assert (
        Counter((row.doc_id, row.n_links, row.component_id) for row in rows) == expected
    )
    assert Counter(
        near_duplicate_groups(spark, f"{data_root}/sf0.001").collect()
    ) == Counter(row[:3] for row in rows)


def test_partitions_are_sized_by_bytes_and_balanced(spark, monkeypatch):
    monkeypatch.setattr(shingle_counts, "_BYTES_PER_PACK", 100)
    texts = [f"text {i}" for i in range(4000)] + ["a flood of copies"] * 2000
    shared_shingles = shingle_counts.find_shared_shingles(
        make_documents_df(spark, enumerate(texts)), 9599, 5, Fraction(0)
    )
    assert (
        shared_shingles._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange")
        == 2
    )
    rows_per_task = Counter(
        row.task
        for row in shared_shingles.selectExpr("spark_partition_id() AS task").collect()
    )
    assert (
        len(rows_per_task) == 6
        and rows_per_task.total() == 4001
        and max(rows_per_task.values()) < 1.2 * min(rows_per_task.values())
    )
