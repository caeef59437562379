"""Edge-case tests for report jobs, using small synthetic inputs and hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    LOADED_AT,
    day,
    make_event,
    make_quote,
    make_response,
    collect_sorted_rows,
    write_inputs,
)
from themeloom.jobs import JOBS

CATALOG = [{"concept_id": "1", "concept": "AI"}]


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a job on the given tables and checks its sorted rows. Dates use the `day` format."""

    def format_value(value):
        return str(value).removeprefix("2023-") if isinstance(value, date) else value

    def assert_job_output(name, expected, options=None, **tables):
        rows = collect_sorted_rows(
            JOBS[name](spark, write_inputs(tmp_path, **tables), **(options or {}))
        )
        assert [tuple(map(format_value, row)) for row in rows] == [
            pytest.approx(row, abs=1e-9) for row in expected
        ]

    return assert_job_output


def quotes(symbol, start, *returns):
    """Build stock return rows for consecutive days from `start`. A None value skips that day."""
    return [
        make_quote(day(start) + timedelta(n), symbol, float(value))
        for n, value in enumerate(returns)
        if value is not None
    ]


def make_period(concept, start=None, end=None):
    return {
        "concept": concept,
        "start_date": start and day(start),
        "end_date": end and day(end),
    }


def make_heat_rows(start, values, levels=None, concept_id="1"):
    """Build heat observations for consecutive days from `start`."""
    return [
        {
            "concept_id": concept_id,
            "obs_date": str(day(start) + timedelta(n)),
            "val1": str(value),
            "val2": str(level),
        }
        for n, (value, level) in enumerate(zip(values, levels or [""] * len(values)))
    ]


def make_january_21_breakout(concept_id="1"):
    return make_heat_rows("01-01", [10, 11] * 10 + [50], concept_id=concept_id)


def test_index_slice_filters_by_start_date_and_ignores_end_date(check):
    ranges = [
        make_period("AI"),
        make_period("AI", "01-03", "01-01"),
        make_period("AI", "01-04"),
        make_period("ai"),
        make_period(None),
    ]
    expected = [(1, "AI", "01-02", 1), (1, "AI", "01-03", 2), (2, "AI", "01-03", 2)]
    log = [make_event("AI", "A", "01-02")]
    returns = quotes("A", "01-02", 1, 2)
    check(
        "index_slice",
        expected,
        membership_log=log,
        stock_returns=returns,
        date_ranges=ranges,
    )


def test_index_study_compounds_from_range_start_and_uses_latest_heat_row_per_day(check):
    tables = {
        "membership_log": [make_event("AI", "A", "01-02")],
        "stock_returns": quotes("A", "01-02", 50, 10, None, 20, -150),
        "raw_heat": [
            *make_heat_rows("01-01", [1, 2, 3, 4], ["", 900, "", ""]),
            *make_heat_rows("01-03", [7]),
        ],
        "date_ranges": [
            make_period("AI", "01-03"),
            make_period("AI", None, "01-02"),
            make_period("AI", "01-03", "01-02"),
        ],
    }
    expected = [
        (1, "01-03", 10, 10, 900, 7, 0),
        (1, "01-04", None, 10, 900, 4, 0),
        (1, "01-05", 20, 32, None, None, None),
        (1, "01-06", -150, -100, None, None, None),
        (2, "01-01", None, None, None, 1, 0),
        (2, "01-02", 50, 50, 900, 2, 0),
    ]
    check("stored_index_study", expected, concept_catalog=CATALOG, **tables)


def test_input_panels_distinguish_missing_values_from_zero(check):
    log = [
        make_event("AI", "A", "01-02"),
        make_event("AI", "B", "01-20", similarity=0.25),
        make_event("AI", "A", "02-01", "REMOVE"),
    ]
    returns = [
        *quotes("A", "01-30", 1, 2, 4),
        *quotes("B", "01-30", None, 0),
        *quotes("A", "01-30", 3),
    ]
    expected = [
        ("exposures", "AI", "A", "01-31", 2, 0, 1),
        ("exposures", "AI", "A", "02-28", 1, 0, 0),
        ("exposures", "AI", "B", "01-31", 1, 1, 0.25),
        ("exposures", "AI", "B", "02-28", 1, 0, 0.25),
        ("returns", "", "A", "01-31", 2, 0, 4),
        ("returns", "", "A", "02-28", 1, 0, 4),
        ("returns", "", "B", "01-31", 1, 1, 0),
    ]
    check("index_input_panels", expected, membership_log=log, stock_returns=returns)


def test_index_excludes_concept_at_ten_members_and_resumes_above_ten(check):
    log = [make_event("AI", f"S{n}", "01-02") for n in range(11)]
    log += [make_event("AI", "S1", "01-03", "REMOVE"), make_event("AI", "S1", "01-04")]
    expected = [("AI", "01-02", 1, 11), ("AI", "01-04", 3, 11)]
    check(
        "min_constituents_index",
        expected,
        membership_log=log,
        stock_returns=quotes("S0", "01-02", 11, 22, 33),
    )


def test_filtered_concepts_use_anchor_dates_from_full_log(check):
    log = [make_event("AI", "A", "01-01"), make_event("EV", "B", "01-03")]
    returns = quotes("A", "01-02", 1, 2, 3)
    rows = [("AI", "01-02", 0, 0), ("AI", "01-03", 2, 1), ("AI", "01-04", 3, 1)]
    check(
        "concept_return_index",
        rows,
        {"concepts": ["AI", "unknown"]},
        membership_log=log,
        stock_returns=returns,
    )
    ranges = [
        make_period("AI"),
        make_period("AI", "01-04"),
        make_period("AI", "01-04", "01-02"),
        make_period(None),
    ]
    expected = [*((1, *row) for row in rows), (2, "AI", "01-04", 0, 0)]
    check(
        "return_index_on_request",
        expected,
        membership_log=log,
        stock_returns=returns,
        date_ranges=ranges,
    )


def test_concept_id_lookup_uses_latest_catalog_entry(check):
    entries = [
        {"concept_id": i, "concept": name}
        for i, name in [("1", "AI"), ("01", "AI"), ("01", "AGI"), ("1", "ai")]
    ]
    expected = [("AGI", "01", 1, "AGI"), ("AI", "01", 2, "AGI"), ("ai", "1", 1, "ai")]
    check("concept_id_lookup", expected, concept_catalog=entries)


def test_universe_includes_undated_and_uncataloged_concepts(check):
    log = [
        *[make_event("AI", "A", "01-02")] * 2,
        make_event("AI", "a", "03-04", "other"),
        make_event("EV", "A", None),
    ]
    expected = [("AI", "1", 3, 2, "01-02", "03-04"), ("EV", None, 1, 1, None, None)]
    check(
        "concept_universe",
        expected,
        membership_log=log,
        concept_catalog=[*CATALOG, {"concept_id": "2", "concept": "5G"}],
    )


def test_overlap_and_association_rules_count_members_regardless_of_similarity(check):
    members = {"a": "123456", "b": "1234567", "c": "1238", "d": "9"}
    log = [
        make_event(concept, symbol, "01-02", similarity=0.0)
        for concept in members
        for symbol in members[concept]
    ]
    overlaps = [
        ("a", "b", 6, 6 / 7, 1),
        ("a", "c", 3, 3 / 7, 3 / 4),
        ("b", "c", 3, 3 / 8, 3 / 4),
    ]
    check("concept_overlap", overlaps, membership_log=log)
    rules = [
        ("a", "b", "c", 6, 3, 0.5, 0.5 * 9 / 4),
        ("a", "c", "b", 3, 3, 1, 9 / 7),
        ("b", "c", "a", 3, 3, 1, 9 / 6),
    ]
    check("concept_association_rules", rules, membership_log=log)


def test_turnover_ignores_member_added_and_removed_in_same_month(check):
    log = [
        make_event("AI", "A", "10-31"),
        make_event("AI", "B", "11-02"),
        make_event("AI", "B", "11-29", "REMOVE"),
    ]
    expected = [
        ("AI", "10-31", 0, 1, 1, 0, 1),
        ("AI", "11-30", 1, 1, 0, 0, 0),
        ("AI", "12-31", 1, 0, 0, 1, 1),
    ]
    check(
        "concept_turnover",
        expected,
        membership_log=[*log, make_event("AI", "A", "12-31", "剔除")],
    )


def test_spells_ignore_repeated_events_and_use_latest_event_per_day(check):
    events = [
        ("01-01", "REMOVE"),
        ("01-02", "ADD"),
        ("01-03", "ADD"),
        ("01-05", "ADD"),
        ("01-05", "?"),
        ("01-09", "纳入"),
    ]
    log = [
        make_event("AI", "A", event_date, status, i / 10)
        for i, (event_date, status) in enumerate(events)
    ]
    expected = [
        ("AI", "A", 1, "01-02", "01-05", 0.1, 3),
        ("AI", "A", 2, "01-09", None, 0.5, None),
    ]
    check("membership_spells", expected, membership_log=log)


def test_backdated_removal_restates_month_ends_before_its_arrival(check):
    log = [
        make_event("AI", "A", "01-02"),
        make_event("AI", "A", "08-01", "REMOVE", updated_at=datetime(2023, 11, 30, 23)),
    ]
    expected = [("09-30", "AI", "A", True, False), ("10-31", "AI", "A", True, False)]
    check("membership_restatements", expected, membership_log=log)


def test_audit_treats_english_and_chinese_status_as_same_event(check):
    first_load = [make_event("AI", "A", None), make_event("EV", "A", "01-02", "add")]
    second_load = [
        make_event("AI", symbol, None, "纳入", updated_at=datetime(2023, 9, 9, hour))
        for hour, symbol in enumerate("ABB")
    ]
    check(
        "log_refresh_audit",
        [("09-02", 2, 2, 0, 2, 1, 1), ("09-09", 3, 1, 1, 1, 3, 0)],
        membership_log=first_load + second_load,
    )


def test_log_rebuild_merges_renamed_concepts_and_drops_withdrawn_events(check):
    old_events = [
        make_event("AI", "A", "01-02"),
        make_event("AI", "A", "02-02", "REMOVE"),
        make_event("AI", "B", "01-02"),
    ]
    new_events = [
        make_event("AGI", "A", "01-02", "纳入", updated_at=datetime(2023, 9, 9, hour))
        for hour in (1, 2)
    ]
    catalog = [*CATALOG, {"concept_id": "1", "concept": "AGI"}]
    check(
        "membership_log_rebuild",
        [("AGI", 2, "09-09", 2, 3, 2, 1, 1)],
        membership_log=old_events + new_events,
        concept_catalog=catalog,
    )


def test_retry_list_skips_requests_with_successful_response_in_latest_batch(check):
    responses = [
        make_response("catalog", None, [{"id": 1, "name": "AI"}], batch_id=2),
        *(
            make_response("constituents", "1", batch_id=2, http_status=status)
            for status in (200, 500)
        ),
        make_response("heat", "1"),
        make_response("heat", "1", batch_id=2, http_status=500),
        make_response("heat", "1", batch_id=2, body=""),
    ]
    expected = [
        ("1", "heat", "malformed", 2, f"{LOADED_AT:%m-%d %T}"),
        ("1", "news", "not_fetched", 0, None),
    ]
    check("feed_retry_list", expected, feed_responses=responses)


def test_batch_diff_compares_sets_of_raw_text_values(check):
    old_records = [
        {"code": "same", "name": "x"},
        {"code": "text", "conceptSimilarity": "0.5"},
        {"code": "gone"},
    ]
    new_records = [
        {"code": "new"},
        {"code": "text", "conceptSimilarity": "0.50"},
        *[{"code": "same"}] * 2,
        {"code": ""},
    ]
    responses = [
        make_response("constituents", "1", {"symbols": records}, batch_id)
        for batch_id, records in enumerate([[], old_records, new_records])
    ]
    expected = [
        ("1", "gone", "vanished", 1, 0),
        ("1", "new", "appeared", 0, 1),
        ("1", "text", "changed", 1, 1),
    ]
    check(
        "constituent_batch_diff",
        expected,
        feed_responses=[
            *responses,
            make_response("constituents", "1", batch_id=9, body=""),
        ],
    )


def test_return_gaps_count_trading_days_between_returns(check):
    returns = quotes("A", "01-02", 1, 1, 1, None, 1, 1, 1) + quotes(
        "B", "01-03", 1, math.nan, None, None, 7
    )
    check("return_gaps", [("B", "01-04", "01-06", 2, 7)], stock_returns=returns)


def test_attribution_ranks_by_absolute_contribution_then_symbol(check):
    return_by_symbol = {"A": 6, "B": -6, "C": -12, "D": 0, "F": 3}
    returns = [
        row
        for symbol in return_by_symbol
        for row in quotes(symbol, "01-02", return_by_symbol[symbol])
    ]
    ranked = [("C", -2), ("A", 1), ("B", -1), ("F", 0.5), ("D", 0)]
    expected = [
        ("AI", "01-31", rank, *entry, 1) for rank, entry in enumerate(ranked, start=1)
    ]
    check(
        "return_attribution",
        expected,
        membership_log=[make_event("AI", s, "01-02") for s in "ABCDEF"],
        stock_returns=returns,
    )


def test_beta_requires_twenty_days_and_non_constant_returns(check):
    returns = (
        quotes("A", "01-02", *range(20))
        + quotes("B", "01-02", *[0] * 19)
        + quotes("C", "01-02", *[4] * 20)
    )
    expected = [
        ("AI", "A", 0.5, 20, 4, 1),
        *(("AI", s, 0.5, n, None, None) for s, n in zip("BCD", (19, 20, 0))),
    ]
    check(
        "stock_concept_beta",
        expected,
        membership_log=[make_event("AI", s, "01-02") for s in "ABCD"],
        stock_returns=returns,
    )


def test_compounded_loss_is_capped_at_100_percent(check):
    tables = {
        "membership_log": [make_event("AI", "A", "01-02")],
        "stock_returns": quotes("A", "01-30", -10, 50, -150, 20),
    }
    levels = [
        ("01-30", 900, 1000, 0.1),
        ("01-31", 1350, 1350, 0),
        ("02-01", 0, 1350, 1),
        ("02-02", 0, 1350, 1),
    ]
    check("concept_index_levels", [("AI", *level) for level in levels], **tables)
    check("monthly_return_table", [("AI", 35, -100, *[None] * 10, -100)], **tables)
    ranges = [
        make_period("AI", None, "01-31"),
        make_period("AI", "02-01", "02-01"),
        make_period("AI", "02-02", "02-01"),
        make_period(None),
    ]
    expected = [
        (1, 2, 35, math.sqrt(1800), 0.1),
        (2, 1, -100, None, 1),
        *((n, 0, None, None, None) for n in (3, 4)),
    ]
    check("range_performance", expected, date_ranges=ranges, **tables)


def test_leaderboard_breaks_ties_by_name_and_resets_streaks(check):
    log = [
        make_event(concept, f"S{n}", "01-02")
        for concept in ("AI", "EV")
        for n in range(11)
    ]
    log += [make_event("AI", "S1", "01-03", "REMOVE"), make_event("AI", "S1", "01-04")]
    rankings = {
        "01-02": [("AI", 1), ("EV", 1)],
        "01-03": [("EV", 2)],
        "01-04": [("AI", 1), ("EV", 3)],
    }
    expected = [
        (trade_date, side, rank, concept, 1, streak)
        for trade_date in rankings
        for side in ("best", "worst")
        for rank, (concept, streak) in enumerate(rankings[trade_date], start=1)
    ]
    check(
        "concept_leaderboard",
        expected,
        membership_log=log,
        stock_returns=quotes("S0", "01-02", 11, 11, 11),
    )


def test_index_tracking_skips_days_adjacent_to_missing_level(check):
    tables = {
        "membership_log": [make_event("AI", "A", "01-02")],
        "stock_returns": quotes("A", "01-02", 0, 11, 5, 5, -53),
    }
    observations = make_heat_rows("01-02", [1] * 5, [100, 110, "", 200, 100])
    check(
        "index_tracking",
        [("AI", 2, -1, 3, math.sqrt(8))],
        raw_heat=observations,
        concept_catalog=CATALOG,
        **tables,
    )


def test_event_on_non_trading_day_counts_once_from_next_trading_day(check):
    log = [
        make_event("AI", "A", "01-03"),
        make_event("EV", "A", "01-03", "纳入"),
        make_event("AI", "B", "01-05", "REMOVE"),
    ]
    returns = quotes("A", "01-02", 4, None, 9) + quotes("B", "01-02", 2, None, 1)
    check(
        "membership_event_study",
        [("ADD", -1, 1, 1), ("ADD", 0, 1, 4)],
        membership_log=log,
        stock_returns=returns,
    )


def test_factors_are_exposure_weighted_and_tied_scores_share_rank(check):
    memberships = [
        ("AI", "A", 0.75),
        ("EV", "A", 0.25),
        ("EV", "B", 0.25),
        ("EV", "C", 0.5),
    ]
    log = [
        make_event(c, s, event_date, status, similarity)
        for c, s, similarity in memberships
        for event_date, status in (("01-02", "ADD"), ("02-02", "REMOVE"))
    ]
    returns = (
        quotes("A", "01-31", 8, 3)
        + quotes("B", "01-31", 0, 1)
        + quotes("C", "01-31", 0, 2)
    )
    tables = {
        "membership_log": log,
        "stock_returns": returns,
        "raw_heat": make_january_21_breakout(),
        "concept_catalog": CATALOG,
    }
    scores = [
        ("01-31", "A", 2, 0.75 * 8 + 0.25 * 2, 0.75),
        ("01-31", "B", 1, 2, 0),
        ("01-31", "C", 1, 2, 0),
    ]
    check("stock_factor_scores", scores, **tables)
    check(
        "factor_rank_correlation",
        [("01-31", name, 3, math.sqrt(3) / 2) for name in ("attention", "momentum")],
        **tables,
    )
    check(
        "factor_quintile_returns",
        [("01-31", 1, 1, 1, 1), ("01-31", 2, 1, 1, 2), ("01-31", 4, 1, 1, 3)],
        **tables,
    )


def test_forward_returns_start_day_after_breakout(check):
    returns = quotes("A", "01-21", 99, 10, -300, 5, 5, 5) + quotes(
        "B", "01-22", 30, 300, -5, -5, -5
    )
    tables = {
        "membership_log": [make_event("AI", "A", "01-02")],
        "raw_heat": make_january_21_breakout(),
        "concept_catalog": CATALOG,
    }
    expected = [("AI", "01-21", 1, 10, 20), ("AI", "01-21", 5, -100, 20)]
    check("signal_forward_returns", expected, stock_returns=returns, **tables)


def test_backtest_holds_previous_day_members_while_count_exceeds_ten(check):
    log = [
        *(make_event("AI", f"S{n}", "01-02") for n in range(11)),
        make_event("AI", "S1", "01-23", "REMOVE"),
    ]
    tables = {
        "membership_log": log,
        "raw_heat": make_january_21_breakout(),
        "concept_catalog": CATALOG,
    }
    expected = [
        ("01-21", 0, 0, 0, 0, 1000),
        ("01-22", 1, 11, 10, 1, 1100),
        ("01-23", 1, 11, -10, 0, 990),
    ]
    returns = quotes("S0", "01-21", 5, 110, -110, 5)
    check(
        "breakout_strategy_backtest",
        [*expected, ("01-24", 0, 0, 0, 1, 990)],
        stock_returns=returns,
        **tables,
    )


def test_alerts_use_membership_as_of_signal_date(check):
    log = [
        make_event("AI", "A", "01-21"),
        make_event("EV", "A", "01-02"),
        make_event("AI", "B", "01-22"),
    ]
    log += [
        make_event("EV", "C", "01-02"),
        make_event("EV", "C", "01-21", "REMOVE"),
        make_event("EV", "D", "01-02", similarity=0.0),
    ]
    tables = {
        "raw_heat": make_january_21_breakout(),
        "concept_catalog": [*CATALOG, {"concept_id": "1", "concept": "EV"}],
    }
    check(
        "signal_stock_alerts",
        [("01-21", "A", 2, 1, "AI")],
        membership_log=log,
        **tables,
    )


def test_breakout_matches_distinct_stories_in_three_day_window(check):
    stories = [
        (18, "early"),
        (19, "x"),
        (20, "b"),
        (20, "b"),
        (20, "B"),
        (21, 7),
        (22, "late"),
    ]
    responses = [
        make_response(
            "news",
            "1",
            [
                {"date": f"2023-1-{day_of_month}", "title": title}
                for day_of_month, title in stories
            ],
        )
    ]
    tables = {"raw_heat": make_january_21_breakout(), "concept_catalog": CATALOG}
    check(
        "signal_news_match",
        [("AI", "01-21", 3, "01-20", "B")],
        feed_responses=responses,
        **tables,
    )


def test_lead_lag_correlation_requires_twenty_pairs(check):
    changes = [n * n % 7 - 3 for n in range(20)]
    observations = make_heat_rows("01-02", [2.0 ** sum(changes[:n]) for n in range(21)])
    tables = {
        "membership_log": [make_event("AI", "A", "01-04")],
        "stock_returns": quotes("A", "01-02", 0, 0, *changes),
    }
    check(
        "heat_return_lead_lag",
        [("AI", 1, 20, 1)],
        raw_heat=observations,
        concept_catalog=CATALOG,
        **tables,
    )
