import random

import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from tests.llm.brute_force import (
    make_documents_df,
    preserves_clashing_columns,
    random_text,
    shingles_of,
    table,
    with_clashing_columns,
)
from themeloom.llm.fingerprints import (
    sketch_to_hex,
    compare_texts,
    containment,
    normalized_text_hash,
    merge_sketches,
    downsample_sketch,
    estimate_jaccard,
    with_corpus_containment,
    with_sketch,
)
from themeloom.llm.jobs import benchmark_containment

RNG = random.Random(0)
BOOK = random_text(RNG, 60_000).split()
OTHER = random_text(RNG, 2000).split()


def compute_sketches(spark, scale=8, **texts):
    df = table(
        spark,
        [tuple(map(" ".join, texts.values()))],
        ", ".join(f"{name} STRING" for name in texts),
    )
    for name in texts:
        df = with_sketch(df, name, into=name, scale=scale)
    return df


def test_estimates_are_exact_at_scale_one(spark):
    left, right = BOOK[:300], BOOK[100:500] + BOOK[:7]
    a = shingles_of(" ".join(left))
    b = shingles_of(" ".join(right))
    estimates = estimate_jaccard(col("a"), col("b")), containment(col("a"), col("b"))
    assert compute_sketches(spark, 1, a=left, b=right).select(*estimates).first() == (
        len(a & b) / len(a | b),
        len(a & b) / len(a),
    )


def reference_sketch(words, scale):
    def mix64(value):
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            value = (value ^ value >> shift) * factor % 2**64
        return value

    def hash_shingle(shingle):
        total = sum(
            xxh3_64_intdigest(word.encode()) * (mix64(pos) | 1)
            for pos, word in enumerate(shingle, 1)
        )
        return (mix64(total % 2**64) ^ 2**63) >> 1

    return {
        value
        for value in map(hash_shingle, shingles_of(" ".join(words)))
        if value < 2**63 / scale
    }


@pytest.mark.parametrize("scale", [3, 8, 100])
def test_sketches_and_similarity_scores_match_reference(spark, scale):
    part = BOOK[:1500] + OTHER[:500]
    whole = BOOK[:9000]
    texts = table(
        spark,
        [(" ".join(part), " ".join(whole), None)],
        "part STRING, whole STRING, absent STRING",
    )
    row = compare_texts(texts, "part", ["whole", "absent"], scale).first()
    a = reference_sketch(part, scale)
    b = reference_sketch(whole, scale)
    assert (row.part_sketch, row.whole_sketch) == (sorted(a), sorted(b))
    assert (row.near_whole, row.within_whole) == (
        len(a & b) / len(a | b),
        len(a & b) / len(a),
    )
    assert (row.near_absent, row.within_absent) == (0, 0)


def test_benchmark_containment_detects_leaked_item(spark, tmp_path):
    make_documents_df(spark, [(1, " ".join(BOOK[:3000])), (2, None)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    items = [(1, " ".join(BOOK[700:800])), (2, " ".join(OTHER[:100])), (3, None)]
    table(spark, items, "item_id BIGINT, text STRING").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert dict(benchmark_containment(spark, str(tmp_path)).collect()) == {
        1: 1,
        2: 0,
        3: None,
    }


def test_containment_detects_excerpt_of_long_text(spark):
    sketches = compute_sketches(
        spark, book=BOOK, quote=BOOK[900:1100], half=BOOK[:2000] + OTHER, other=OTHER
    )
    quote, half, other = sketches.select(
        *(containment(col(name), col("book")) for name in sketches.columns[1:])
    ).first()
    assert quote == 1 and half == pytest.approx(0.5, abs=0.08) and other < 0.02


def test_merge_and_downsample_sketches(spark):
    sketches = compute_sketches(
        spark, a=BOOK[:1004], b=BOOK[1000:3000], both=BOOK[:3000]
    )
    merged, both, downsampled = sketches.select(
        merge_sketches(col("a"), col("b")), "both", downsample_sketch(col("both"), 32)
    ).first()
    assert merged == both and len(both) == pytest.approx(3000 / 8, rel=0.2)
    assert downsampled == compute_sketches(spark, 32, both=BOOK[:3000]).first().both


def test_corpus_containment(spark):
    corpus = with_sketch(
        make_documents_df(
            spark,
            [
                (start, " ".join(BOOK[start : start + 104]))
                for start in range(0, 3000, 100)
            ],
        )
    )
    docs = make_documents_df(
        spark,
        [(1, " ".join(BOOK[50:950])), (2, " ".join(OTHER[:500])), (3, None), (3, None)],
    )
    rows = (
        with_corpus_containment(with_sketch(with_clashing_columns(docs)), corpus)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.containment for row in rows] == [
        1,
        0,
        None,
        None,
    ] and preserves_clashing_columns(rows)


def test_sketch_handles_null_empty_and_short_inputs(spark):
    docs = with_sketch(
        make_documents_df(
            spark, enumerate([None, "", " \n", "Two words", "two\tWORDS "])
        ),
        scale=1,
    )
    rows = docs.select(
        sketch_to_hex(col("sketch")), estimate_jaccard(col("sketch"), col("sketch"))
    ).collect()
    assert rows[:3] == [("", 1)] * 3 and rows[3] == rows[4] and len(rows[3][0]) == 16
    assert with_sketch(make_documents_df(spark, [])).collect() == []


def test_empty_sketches_match_only_when_normalized_texts_are_equal(spark):
    texts = [
        ("two words", "other words"),
        ("two words", None),
        ("two words", " Two\tWORDS\n"),
        (None, " "),
    ]
    pairs = table(spark, texts, "a STRING, b STRING")
    pairs = with_sketch(
        with_sketch(pairs, "a", "left", scale=2**40), "b", "right", scale=2**40
    )
    score = estimate_jaccard(
        col("left"),
        col("right"),
        (normalized_text_hash(col("a")), normalized_text_hash(col("b"))),
    )
    scores = {
        row[:2]: row[2:]
        for row in pairs.select("a", "b", "left", "right", score).collect()
    }
    assert [scores[pair] for pair in texts] == [
        ([], [], expected) for expected in (0, 0, 1, 1)
    ]
