import hashlib
import random
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from tests.llm.brute_force import (
    make_documents_df,
    replace_random_words,
    preserves_clashing_columns,
    random_text,
    repeated_spans,
    with_clashing_columns,
)
from themeloom.llm.collection_bwt import END_MARKER, build_suffix_array
from themeloom.llm.jobs import read_corpus_table, repeated_passages
from themeloom.llm.repeats import RepeatFinder
from themeloom.llm.segments import split_into_segments


def make_edge_case_corpus(window):
    rng = random.Random(window)
    passage = random_text(rng, window // 2)
    base = random_text(rng, window)
    full_window = rng.randbytes(window).hex()[:window]
    too_short = rng.randbytes(window).hex()[: window - 1]
    texts = [
        None,
        "",
        "tiny",
        "tiny",
        f"<{full_window}>",
        f"[{full_window}]",
        f"<{too_short}>",
        f"[{too_short}]",
    ]
    texts += [
        "x" * window,
        "y" * (window + 1),
        "ab\0" * window,
        "\0" * (window - 1),
        f"é{full_window[::-1]}é",
        f"ĩ{full_window[::-1]}è",
    ]
    texts += [
        base[: window // 2],
        base[window // 2 : window],
        random_text(rng, 12_000) + passage,
    ]
    texts += [
        f"{random_text(rng, rng.randrange(30))} {passage} {random_text(rng, rng.randrange(30))}"
        for _ in range(15)
    ]
    texts += [replace_random_words(rng, base, 6) for _ in range(8)]
    self_repeat = random_text(rng, window)
    return [
        *enumerate(texts),
        (None, self_repeat + self_repeat),
        (7, random_text(rng, window)),
        *[(900, random_text(rng, window))] * 2,
    ]


@pytest.mark.parametrize("seed", range(12))
def test_suffix_array_and_lcp_match_naive_sort(tmp_path, seed):
    rng = random.Random(seed)
    strings = [
        rng.choices(range(1, 2 + seed % 4), k=rng.randrange(25))
        for _ in range(rng.randint(1, 12))
    ]
    symbols = np.array(
        [symbol for string in strings for symbol in (*string, END_MARKER)], np.int32
    )
    suffixes = [
        [*string[offset:], i - 99]
        for i, string in enumerate(strings)
        for offset in range(len(string) + 1)
    ]
    order = sorted(range(len(suffixes)), key=suffixes.__getitem__)

    suffix_array, lcp = build_suffix_array(
        symbols, str(tmp_path), block_rows=rng.choice((1, 7, 1000))
    )
    assert suffix_array.tolist() == order
    assert lcp.tolist() == [
        0,
        *(
            len(commonprefix([suffixes[a], suffixes[b]]))
            for a, b in zip(order, order[1:])
        ),
    ]
    assert not list(tmp_path.iterdir())


def test_each_window_belongs_to_exactly_one_segment():
    text = (random_text(random.Random(0), 12_000) + "ha " * 2000).encode()
    texts = [text[:399], text, b"", text[:400], text[5:900]]
    segments = [
        segment
        for batch in split_into_segments(texts, 400, 266)
        for segment in batch.to_pylist()
    ]
    windows = [
        (segment["row"], start + offset)
        for segment in segments
        for start in segment["starts"]
        for offset in range(segment["length"] - 399)
    ]
    assert sorted(windows) == [
        (row, start)
        for row, content in enumerate(texts)
        for start in range(len(content) - 399)
    ]
    assert len(segments) < len(text) / 100


@pytest.mark.parametrize(
    "finder",
    [
        RepeatFinder(),
        RepeatFinder(crowd=3, collection_bytes=50_000),
        RepeatFinder(window=37, crowd=5),
    ],
)
def test_spans_match_brute_force(spark, finder):
    corpus = make_edge_case_corpus(finder.window)
    expected = repeated_spans([text for _, text in corpus], finder.window)
    rows = finder.mark(
        with_clashing_columns(make_documents_df(spark, corpus))
    ).collect()
    actual = Counter(
        (row.doc_id, row.text, *map(tuple, row.repeated_spans)) for row in rows
    )
    assert actual == Counter((*doc, *spans) for doc, spans in zip(corpus, expected))
    assert preserves_clashing_columns(rows)


@pytest.mark.parametrize(
    ("finder", "longer"),
    [(RepeatFinder(250), 400), (RepeatFinder(window=24, crowd=4), 37)],
)
def test_mark_finds_spans_for_two_window_sizes_in_one_call(spark, finder, longer):
    corpus = [*make_edge_case_corpus(finder.window), *make_edge_case_corpus(longer)]
    expected = [
        repeated_spans([text for _, text in corpus], window)
        for window in (finder.window, longer)
    ]
    rows = finder.mark(
        make_documents_df(spark, corpus), into="short", longer={"long": longer}
    ).collect()
    for column, spans_by_doc in zip(("short", "long"), expected):
        actual = Counter(
            (row.doc_id, row.text, *map(tuple, row[column])) for row in rows
        )
        assert actual == Counter(
            (*doc, *spans) for doc, spans in zip(corpus, spans_by_doc)
        )
    assert expected[0] != expected[1]


def test_empty_input_returns_no_rows(spark):
    assert (
        RepeatFinder()
        .mark(make_documents_df(spark, []), longer={"long": 500})
        .collect()
        == []
    )


def test_remove_drops_partial_utf8_characters_and_documents_left_blank(spark):
    passage = "0123456789abcdefghij"
    corpus = [
        (1, f"aé{passage}éb"),
        (2, f"cĩ{passage}èd"),
        (3, f" {passage}"),
        (4, None),
        (5, ""),
        (6, "clean"),
    ]
    rows = (
        RepeatFinder(window=20)
        .remove(with_clashing_columns(make_documents_df(spark, corpus)))
        .collect()
    )
    assert {row.doc_id: row.text for row in rows} == {
        1: "ab",
        2: "cd",
        4: None,
        5: "",
        6: "clean",
    }
    assert preserves_clashing_columns(rows)


def test_job_reports_every_document(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect()
    texts = [doc.text for doc in docs]
    expected = set()
    for doc, spans, passages in zip(
        docs, repeated_spans(texts, 400), repeated_spans(texts, 250)
    ):
        content, span_offsets = doc.text.encode(), {
            offset for span in spans for offset in range(*span)
        }
        retained_bytes = bytes(
            byte for offset, byte in enumerate(content) if offset not in span_offsets
        )
        report = (
            doc.doc_id,
            len(content),
            len(span_offsets),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        passage_offsets = {offset for span in passages for offset in range(*span)}
        cleaned_text = bytes(
            0xFF if offset in passage_offsets else byte
            for offset, byte in enumerate(content)
        ).decode(errors="ignore")
        expected.add((*report, len(passage_offsets), len(passages), cleaned_text))
    assert set(repeated_passages(spark, f"{data_root}/sf0.001").collect()) == expected
