"""Tests for sequence numbering and replace-mode loads in the membership log."""

from datetime import datetime
from random import Random

import pytest

from tests.support import (
    LOADED_AT,
    crash_on_publish,
    make_event,
    override_skew_threshold,
    make_quote,
    make_response,
    collect_sorted_rows,
    settings,
    write_inputs,
)
from themeloom.operators.event_log import EVENT_COLUMNS, as_log_rows
from themeloom.plans.event_log import membership_log_append
from themeloom.plans.refresh import full_refresh_run, refresh_membership_log
from themeloom.sources.warehouse import Warehouse

CATALOG = [{"id": 1, "name": "AI"}, {"id": 2, "name": "EV"}]
ADDITION = {"isvalid": 1, "addDate": "2023-01-03", "conceptSimilarity": 1}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_feed_batch(batch_id, **codes_by_concept):
    """Build a synthetic feed batch that adds the given stocks to each concept; omitted concepts get an HTTP 502."""

    def make_constituents_response(entry):
        if entry["name"] not in codes_by_concept:
            return make_response(
                "constituents", str(entry["id"]), None, batch_id, http_status=502
            )
        records = [
            {"code": code, **ADDITION} for code in codes_by_concept[entry["name"]]
        ]
        return make_response(
            "constituents", str(entry["id"]), {"symbols": records}, batch_id
        )

    return [
        make_response("catalog", None, CATALOG, batch_id),
        *map(make_constituents_response, CATALOG),
    ]


def read_membership_log(spark, output, *columns):
    return collect_sorted_rows(
        Warehouse(spark, str(output)).appendable("membership_log").read(), *columns
    )


@pytest.mark.parametrize("job", [refresh_membership_log, membership_log_append])
def test_sequence_numbers_are_independent_of_partitioning(
    spark, awkward_dir, tmp_path, job
):
    def run_and_read_log(n_partitions, skew_threshold):
        with settings(
            spark, {"spark.sql.shuffle.partitions": n_partitions, **NO_COALESCE_CONF}
        ), override_skew_threshold(spark, skew_threshold):
            job(spark, awkward_dir, output=f"{tmp_path}/{n_partitions}")
        return read_membership_log(spark, tmp_path / n_partitions)

    assert run_and_read_log("4", 100_000) == run_and_read_log("16", 3)


def test_sparse_positions_get_ordered_compact_sequence_numbers(spark):
    positions = [-(2**63), -1, 0, 1, 3, 4095, 4096, 10**12, 2**63 - 1]
    sort_keys = [(source, position) for source in (1, 2) for position in positions]
    rows = [(*sort_key, f"{i:02d}") for i, sort_key in enumerate(sort_keys)]
    events_df = spark.createDataFrame(
        Random(1).sample(rows, len(rows)), "source INT, position BIGINT, symbol STRING"
    )
    events_df = events_df.selectExpr(
        "*", *(f"NULL AS {column}" for column in EVENT_COLUMNS if column != "symbol")
    )
    log_rows = collect_sorted_rows(
        as_log_rows(events_df, ["source", "position"], 100, LOADED_AT), "symbol", "seq"
    )
    # Gaps remain only among the positions from 0 to 4095, which share an offset.
    relative_seqs = [0, 1, 2, 3, 5, 4097, 4098, 4099, 4100]
    assert [seq for _, seq in log_rows] == [
        base + relative_seq for base in (100, 4201) for relative_seq in relative_seqs
    ]


def test_replace_mode_leaves_no_duplicates_and_keeps_old_log_on_crash(spark, tmp_path):
    def refresh(week, responses, mode="replace"):
        data_dir = write_inputs(tmp_path / "data", feed_responses=responses)
        run_time = datetime(2024, 1, week)
        added_df = refresh_membership_log(
            spark, data_dir, run_time=run_time, mode=mode, output=str(tmp_path)
        )
        return collect_sorted_rows(added_df, "symbol")

    def read_log_symbols():
        return "".join(
            symbol
            for _, symbol in read_membership_log(spark, tmp_path, "seq", "symbol")
        )

    for week in (1, 2):
        refresh(week, make_feed_batch(week, AI="AB", EV="X"), "append")
    with crash_on_publish("membership_log/load="):
        refresh(3, make_feed_batch(3, AI="AC", EV="XY"))
    assert read_log_symbols() == "ABXABX"
    refresh(3, make_feed_batch(3, AI="AC", EV="XY"))
    assert read_log_symbols() == "ACXY"

    # A failed concept keeps its history, a failed catalog deletes nothing, and replaying a superseded run is a no-op.
    assert refresh(4, make_feed_batch(4, AI="D")) == [("D",)]
    assert refresh(5, make_feed_batch(5, AI="E", EV="Z")[1:]) == []
    refresh(2, make_feed_batch(2, AI="AB", EV="X"), "append")
    assert read_log_symbols() == "XYD"


def test_replace_mode_reconciliation_counts_are_unchanged_on_rerun(spark, tmp_path):
    tables = {
        "membership_log": [
            make_event("AI", "A", "01-02"),
            make_event("AI", "A", "01-02"),
            make_event("EV", "X", "01-02"),
        ],
        "concept_catalog": [{"concept_id": "1", "concept": "AI"}],
        "raw_constituents": [
            {"concept_id": "1", "code": "A", "isvalid": "1", "add_date": "2023-01-02"}
        ],
    }
    data_dir = write_inputs(tmp_path / "data", **tables)
    for _ in range(2):
        counts_df = membership_log_append(
            spark, data_dir, mode="replace", output=str(tmp_path)
        )
        assert collect_sorted_rows(counts_df) == [
            ("AI", 2, 1, 0, 1),
            ("EV", 1, 0, 0, 1),
        ]


def test_replace_mode_removes_retracted_events_from_index(spark, tmp_path):
    tables = {
        "membership_log": [
            make_event("AI", symbol, "01-03", similarity=1.0) for symbol in "ABAB"
        ],
        "stock_returns": [
            make_quote("01-03", "A", 2.0),
            make_quote("01-03", "B", 10.0),
        ],
        "feed_responses": make_feed_batch(1, AI="A"),
    }
    assert collect_sorted_rows(
        full_refresh_run(spark, write_inputs(tmp_path, **tables), mode="replace")
    ) == [("AI", 1, 1, 0, 2.0)]
