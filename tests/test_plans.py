"""Check physical plans for performance problems that small test datasets would not expose."""

import re

import pytest

from tests.support import (
    get_physical_plan,
    recorded_scans,
    make_response,
    settings,
    write_inputs,
)
from themeloom.jobs import JOBS

# Jobs whose result is not materialized, so its physical plan shows the computation.
LAZY_JOBS = [
    "constituent_ingest",
    "active_similarity",
    "concept_turnover",
    "membership_restatements",
    "min_constituents_index",
    "constituent_weights",
    "range_performance",
    "stock_factor_scores",
    "heat_range_filter",
    "signal_forward_returns",
    "signal_stock_alerts",
    "membership_event_study",
]


@pytest.fixture
def plan(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield lambda name: get_physical_plan(JOBS[name](spark, awkward_dir))


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_nested_loop_join_single_partition_or_python_udf(plan, name):
    assert (
        re.findall(
            "NestedLoop|CartesianProduct|SinglePartition|Python|InArrow|InPandas",
            plan(name),
        )
        == []
    )


def test_index_plan_has_no_broadcast_or_daily_exposure_shuffle(plan):
    plan_text = plan("concept_return_index_asof")
    assert "Broadcast" not in plan_text
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan_text)
    [daily_shuffle_input] = [
        columns for columns in shuffle_inputs if "day_no" in columns
    ]
    assert re.findall(r"(\w+)#", daily_shuffle_input) == ["symbol", "pct_chg", "day_no"]


@pytest.mark.parametrize("name", ["concept_return_index", "constituent_weights"])
def test_scans_log_once_and_returns_twice_with_date_pushdown_and_column_pruning(
    spark, awkward_dir, name
):
    with recorded_scans(spark) as scans:
        JOBS[name](spark, awkward_dir).collect()
    log_scans, returns_scans = (
        [scan for scan in scans if table in scan]
        for table in ("membership_log", "stock_returns")
    )
    assert (len(log_scans), len(returns_scans)) == (1, 2)
    assert all(
        "GreaterThanOrEqual(trade_date,2023-01-01)" in scan for scan in returns_scans
    )
    assert not re.search("symbol_name|updated_at|loaded_at", "".join(scans))


@pytest.mark.parametrize("name", ["refresh_membership_log", "refresh_heat_from_feed"])
def test_refresh_scans_response_bodies_once_for_latest_batch_only(
    spark, tmp_path, name
):
    endpoints = {"catalog": None, "constituents": "1", "heat": "1"}
    responses = [
        make_response(*request, batch_id=batch)
        for batch in (1, 2, 3)
        for request in endpoints.items()
    ]
    with recorded_scans(spark) as scans:
        JOBS[name](spark, write_inputs(tmp_path, feed_responses=responses))
    (body_scan,) = (
        scan
        for scan in scans
        if "feed_responses" in scan and "body" in scan.partition("ReadSchema")[2]
    )
    assert "EqualTo(batch_id,3)" in body_scan


def test_ranking_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), \d+, Partial", plan("concept_leaderboard"))


def test_each_heat_field_is_parsed_once(plan):
    assert plan("heat_rolling_band").count("RLIKE") == 3
