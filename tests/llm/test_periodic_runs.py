import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.brute_force import (
    collapse_runs,
    make_documents_df,
    preserves_clashing_columns,
    expected_periodic_runs,
    random_text,
    summarize_runs,
    with_clashing_columns,
    split_words,
)
from tests.support import get_physical_plan
from themeloom.llm import periods
from themeloom.llm.jobs import periodic_runs, read_corpus_table
from themeloom.llm.periodic_runs import RunFinder

# Sequences of nested repeats over a small alphabet, truncated at arbitrary positions.
NESTED_SEQUENCES = st.recursive(
    st.lists(st.integers(0, 2), min_size=1, max_size=9),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map(lambda parts: sum(parts, [])),
        st.builds(
            lambda unit, repeats: (unit * 5)[: min(int(len(unit) * repeats), 700)],
            inner,
            st.floats(1, 5),
        ),
    ),
    max_leaves=8,
)


def collect_runs(sequences, min_words=24, min_repeats=3, direct_lags=10):
    codes = np.array(
        [symbol for sequence in sequences for symbol in sequence], np.int32
    )
    runs = periods.find_runs(
        codes, np.array([*map(len, sequences)]), min_words, min_repeats, direct_lags
    )
    runs_by_sequence = [[] for _ in sequences]
    for sequence_idx, *run in zip(*(field.tolist() for field in runs)):
        runs_by_sequence[sequence_idx].append(tuple(run))
    return runs_by_sequence


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(NESTED_SEQUENCES, min_size=1, max_size=4),
    st.sampled_from([1, 24]),
    st.integers(3, 4),
    st.integers(1, 12),
)
def test_runs_in_nested_repeats_match_brute_force(
    sequences, min_words, min_repeats, direct_lags
):
    expected = [
        expected_periodic_runs(sequence, min_words, min_repeats)
        for sequence in sequences
    ]
    assert collect_runs(sequences, min_words, min_repeats, direct_lags) == expected


@pytest.mark.parametrize("margin", [0, 7])
def test_detection_requires_three_full_repeats_for_every_period(margin):
    for period in (*range(8, 200), 1000, 4321):
        for unit in (list(range(period)), [0] * (period - 1) + [1]):
            padded_run = [*[period] * margin, *unit * 3]
            sequences = [
                padded_run + [period] * margin,
                padded_run[:-1] + [period] * margin,
            ]
            actual = [
                [run for run in runs if run[2] > 1] for runs in collect_runs(sequences)
            ]
            assert actual == [[(margin, 3 * period, period)], []]


def test_runs_in_adversarial_sequences_match_brute_force():
    thue_morse = [i.bit_count() % 2 for i in range(2048)]
    sequences = [fibonacci_word(3000), thue_morse * 3, [], ([0] * 30 + [1]) * 40]
    assert collect_runs(sequences) == [
        expected_periodic_runs(sequence) for sequence in sequences
    ]


def test_long_run_is_extended_from_few_seeds(monkeypatch):
    original_extend, seed_counts = periods._extend, []
    monkeypatch.setattr(
        periods,
        "_extend",
        lambda *args: seed_counts.append(len(args[1])) or original_extend(*args),
    )
    assert collect_runs([list(range(37)) * 30_000, [5] * 10**6]) == [
        [(0, 1_110_000, 37)],
        [(0, 10**6, 1)],
    ]
    assert 1 <= sum(seed_counts) <= 3


def test_edge_case_documents_are_marked_and_collapsed(spark):
    rng = random.Random(0)
    # Synthetic runs: nested, overlapping, with varied whitespace, and one that would cross a document boundary.
    unit = random_text(rng, 17)
    long_unit = random_text(rng, 1500)
    texts = [
        None,
        "",
        " \t\n",
        "ha " * 23,
        "ha\x0b" * 24,
        "ha Ha " * 12,
        "🙂\xa0🙂 é\r\n" * 13,
    ]
    texts += [
        f"{random_text(rng, 9)} {f'{unit} ' * 4}{random_text(rng, 9)}",
        f"{'no ' * 25}yes " * 3,
        "a " * 24 + "a b " * 12,
    ]
    texts += [
        f"{unit} {unit}",
        f"{unit} {unit}",
        f"{long_unit}\n" * 3,
        f"  {random_text(rng, 99)}\n",
    ]
    corpus = [*enumerate(texts), (None, texts[4]), (4, texts[4])]
    docs = with_clashing_columns(make_documents_df(spark, corpus)).selectExpr(
        "*", "'old' AS runs"
    )

    marked = RunFinder().mark(docs).collect()
    expected_marked = Counter()
    expected_collapsed = Counter()
    for doc_id, text in corpus:
        runs = expected_periodic_runs(split_words(text))
        expected_marked[doc_id, collapse_runs(split_words(text), runs), *runs] += 1
        expected_collapsed[
            doc_id, collapse_runs(split_words(text), runs) if runs else text, "old"
        ] += 1
    assert (
        Counter((row.doc_id, row.collapsed, *map(tuple, row.runs)) for row in marked)
        == expected_marked
    )
    collapsed = RunFinder().collapse(docs).collect()
    assert (
        Counter((row.doc_id, row.text, row.runs) for row in collapsed)
        == expected_collapsed
    )
    assert preserves_clashing_columns([*marked, *collapsed])
    expected_report = Counter(
        (doc_id, *summarize_runs(split_words(text))) for doc_id, text in corpus
    )
    assert Counter(map(tuple, RunFinder().report(docs).collect())) == expected_report


def test_report_picks_first_run_when_repeat_counts_tie(spark):
    (row,) = (
        RunFinder()
        .report(make_documents_df(spark, [(1, "x " + "a b c " * 12 + "d e " * 12)]))
        .collect()
    )
    assert row[1:6] == (2, 1, 36, 3, 12_000)


def test_empty_input_returns_no_rows(spark):
    assert RunFinder().report(make_documents_df(spark, [])).collect() == []


def test_job_reports_every_document_without_shuffle(spark, data_root):
    docs = read_corpus_table(spark, f"{data_root}/sf0.001", "documents").collect()
    report = periodic_runs(spark, f"{data_root}/sf0.001")
    assert set(map(tuple, report.collect())) == {
        (doc.doc_id, *summarize_runs(split_words(doc.text))) for doc in docs
    }
    assert (
        "Exchange" not in get_physical_plan(report)
        and get_physical_plan(report).count(") ArrowEvalPython") == 1
    )
