"""Tests for membership rules and the return index against hand-computed results."""

import pytest

from tests.support import (
    day,
    make_event,
    make_input_df,
    make_quote,
    collect_sorted_rows,
)
from themeloom.operators import constituents, index, membership, snapshots
from themeloom.operators.calendars import Calendar
from themeloom.operators.index import Holdings
from themeloom.scaling.skew import HotKeys

LOG = [
    make_event("AI", "A", "01-02", "ADD", 0.6),
    make_event("AI", "B", "01-02", "纳入", 0.2),
    make_event("AI", "B", "01-04", "剔除", 0.2),
    make_event("AI", "B", "01-06", "ADD", 0.4),
    make_event("AI", "C", "01-07", "ADD", 1.0),
    make_event("EV", "A", "01-02", "ADD", 0.5),
    make_event("EV", "A", "01-03", "ADD", 0.5),
    make_event("EV", "A", "01-04", "REMOVE", 0.3),
    make_event("PV", "D", "01-10", "REMOVE", 0.9),
]
RETURNS = [
    *(make_quote("01-03", "A", 1.0), make_quote("01-03", "B", 3.0)),
    *(make_quote("01-04", "A", 2.0), make_quote("01-04", "B", 5.0)),
    *(make_quote("01-05", "A", -1.0), make_quote("01-05", "A", -3.0)),
    *(make_quote("01-06", "A", 1.0), make_quote("01-06", "B", None)),
    *(
        make_quote(trade_date, symbol, pct_chg)
        for trade_date in ("01-09", "01-10")
        for symbol, pct_chg in zip("ABC", (1.0, 2.0, 4.0))
    ),
    make_quote("01-11", "A", None),
]


@pytest.fixture(scope="module")
def log(spark):
    return make_input_df(spark, "membership_log", LOG)


def build_holdings(log, start="01-03", alignment="anchored"):
    return Holdings.of(
        log,
        make_input_df(log.sparkSession, "stock_returns", RETURNS),
        day(start),
        day("01-11"),
        alignment,
    )


def collect_index_vectors(holdings):
    return dict(collect_sorted_rows(index.build_index_vectors(holdings)))


def test_concept_stocks_and_stock_concepts_use_different_membership_rules(log):
    calendar = Calendar([day("01-03"), day("01-10")])
    maps = snapshots.build_membership_maps(
        snapshots.get_states_on_dates(log, calendar), calendar
    )
    assert [row[1:] for row in collect_sorted_rows(maps["concept_stocks"])] == [
        *[("AI", "A,B", 2), ("EV", "A", 1)],
        *[("AI", "A,C", 2), ("EV", "", 0), ("PV", "", 0)],
    ]
    assert [row[1:] for row in collect_sorted_rows(maps["stock_concepts"])] == [
        *[("A", "AI,EV", 2), ("B", "AI", 1)],
        *[("A", "AI", 1), ("B", "AI", 1), ("C", "AI", 1)],
    ]


def test_stock_stays_in_index_after_two_additions_and_one_removal(log):
    open_intervals_df = membership.build_exposure_intervals(log).filter(
        "valid_to IS NULL"
    )
    assert collect_sorted_rows(open_intervals_df, "concept", "symbol", "exposure") == [
        ("AI", "A", 0.6),
        ("AI", "B", 0.4),
        ("AI", "C", 1.0),
        ("EV", "A", 0.3),
        ("PV", "D", 0.0),
    ]


def test_arrival_order_breaks_same_day_ties(spark):
    add_event = make_event("AI", "out", "01-02", "ADD", 0.2)
    remove_event = make_event("AI", "out", "01-02", "REMOVE", 0.6)
    log_df = make_input_df(
        spark,
        "membership_log",
        [
            add_event,
            remove_event,
            remove_event | {"symbol": "in"},
            add_event | {"symbol": "in"},
        ],
    )
    assert collect_sorted_rows(
        membership.get_latest_events(log_df), "symbol", "is_member"
    ) == [("in", True), ("out", False)]
    assert collect_sorted_rows(
        membership.aggregate_daily_events(log_df), "delta", "mean_similarity"
    ) == [(0, 0.4), (0, 0.4)]


@pytest.mark.parametrize(
    ("start", "alignment", "ai", "ev"),
    [
        ("01-03", "anchored", [1.5, 2, -2, 0.6, 1.4, 2.7], [1, 2, -2, 1, 1, 1]),
        ("01-03", "asof", [1.5, 2, -2, 0.6, 2.7, 2.7], [1, 2, -2, 1, 1, 1]),
        ("01-05", "anchored", [0, 0.6, 1.4, 2.7], [0, 1, 1, 1]),
        ("01-05", "asof", [-2, 0.6, 2.7, 2.7], [-2, 1, 1, 1]),
    ],
)
def test_only_anchored_alignment_defers_weekend_and_pre_start_events(
    log, start, alignment, ai, ev
):
    series = collect_index_vectors(build_holdings(log, start, alignment))
    assert series == {
        "AI": pytest.approx(ai),
        "EV": pytest.approx(ev),
        "PV": [0.0] * len(ai),
    }


def test_index_is_invariant_to_similarity_scale_and_partitioning(log):
    scaled_df = log.withColumn("similarity", 2 * log.similarity).repartition(5)
    assert collect_index_vectors(build_holdings(scaled_df))["AI"] == pytest.approx(
        [1.5, 2, -2, 0.6, 1.4, 2.7]
    )


def test_weights_sum_to_one_and_contributions_sum_to_index_return(log):
    weights_df = constituents.compute_daily_weights(build_holdings(log)).filter(
        "concept = 'AI'"
    )
    _, weight_sums, contribution_sums = zip(
        *collect_sorted_rows(
            weights_df.groupBy("trade_date").sum("weight", "contribution")
        )
    )
    assert weight_sums == pytest.approx([1] * 6)
    assert contribution_sums == pytest.approx([1.5, 2, -2, 0.6, 1.4, 2.7])


def test_rejects_unknown_alignment(log):
    with pytest.raises(ValueError, match="nearest"):
        build_holdings(log, alignment="nearest")


def test_capping_one_stock_can_push_the_next_over_the_cap(spark):
    exposures = {
        "cascade": [1e15, 3.0, *[1.0] * 10],
        "even": [1.0] * 11,
        "too few": [1.0] * 10,
    }
    rows = [
        (name, day("01-31"), f"{n:02d}", exposure)
        for name in exposures
        for n, exposure in enumerate(exposures[name])
    ]
    exposures_df = spark.createDataFrame(
        rows, "concept STRING, month_end DATE, symbol STRING, exposure DOUBLE"
    )
    capped_df = constituents.cap_weights(
        exposures_df, HotKeys.find(exposures_df, "concept")
    )
    assert [row[-1] for row in collect_sorted_rows(capped_df)] == pytest.approx(
        [0.1, 0.1, *[0.08] * 10, *[1 / 11] * 11]
    )
