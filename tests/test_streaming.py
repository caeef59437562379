"""Streaming output is unaffected by batch boundaries, restarts and mid-batch failures."""

import os
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    crash_on_publish,
    make_event,
    make_input_table,
    make_quote,
    make_response,
    collect_sorted_rows,
)
from themeloom.jobs import JOBS
from themeloom.sources.warehouse import Warehouse
from themeloom.streaming.heat import stream_heat_signals
from themeloom.streaming.membership import stream_membership_state, stream_new_events

# (job name, input table, output table whose write fails once). Other writes in the batch may already have succeeded.
STREAMS = [
    ("stream_feed_health", "feed_responses", "feed_health/"),
    ("stream_membership_ingest", "feed_responses", "streamed_events/"),
    ("stream_new_events", "membership_log", "announced_events/"),
    ("stream_membership_state", "membership_log", "live_stock_concepts/"),
    ("stream_weekly_heat", "raw_heat", "weekly_heat/"),
    ("stream_heat_signals", "raw_heat", "streamed_heat_signals/"),
    ("stream_concept_returns", "stock_returns", "live_return_index/"),
]


def append_input_file(data_dir, table, rows):
    """Append a Parquet file to an input table, with a later modification time than the existing files."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    file = table_dir / f"part-{file_index}.parquet"
    pq.write_table(make_input_table(table, rows), file)
    os.utime(file, (1_700_000_000 + file_index,) * 2)


@pytest.mark.parametrize(("name", "table", "failing_table"), STREAMS)
def test_three_batches_with_crash_match_single_batch_result(
    spark, awkward_dir, tmp_path, name, table, failing_table
):
    def run_stream():
        return JOBS[name](
            spark, str(tmp_path), files_per_batch=1, output=f"{tmp_path}/output"
        )

    tables = generate_edge_case_tables()
    rows = make_input_table(table, tables[table]).to_pylist()
    if name != "stream_heat_signals":
        Random(3).shuffle(rows)
    if table == "stock_returns":
        append_input_file(tmp_path, "membership_log", tables["membership_log"])
    first_split = len(rows) // 8
    second_split = len(rows) // 2

    append_input_file(tmp_path, table, rows[:first_split])
    run_stream()
    append_input_file(tmp_path, table, rows[first_split:second_split])
    append_input_file(tmp_path, table, rows[second_split:])
    with crash_on_publish(failing_table):
        run_stream()
    assert_matches_sql(run_stream(), name, awkward_dir)


@pytest.mark.parametrize(
    ("name", "table", "history"),
    [
        ("stream_membership_state", "membership_log", "live_memberships"),
        ("stream_concept_returns", "stock_returns", "streamed_returns"),
        ("stream_membership_ingest", "feed_responses", "streamed_landings"),
    ],
)
def test_single_row_batch_prunes_other_history_partitions(
    spark, tmp_path, name, table, history
):
    rows = {
        "membership_log": [make_event("AI", f"S{n}", "01-02") for n in range(20)],
        "stock_returns": [make_quote(f"01-{n + 10}", "S0", 1.0) for n in range(9)],
        "feed_responses": [
            make_response("constituents", "1", batch_id=n) for n in range(9)
        ],
    }

    def process_batch(new_rows):
        append_input_file(tmp_path, table, new_rows)
        JOBS[name](spark, str(tmp_path), output=f"{tmp_path}/output")
        return set(tmp_path.glob(f"output/{history}/*/*/*.parquet"))

    append_input_file(tmp_path, "membership_log", rows["membership_log"][:1])
    (target_file,) = process_batch(rows[table][:1])
    other_files = [
        file
        for file in process_batch(rows[table])
        if file.parent.name != target_file.parent.name
    ]
    for file in other_files:
        file.write_text("Corrupted for the test, so that opening it fails.")
    assert other_files and process_batch(rows[table][:1])


def test_batch_writes_about_one_file_per_bucket(spark, tmp_path):
    append_input_file(
        tmp_path,
        "membership_log",
        [make_event(f"c{n % 7}", f"S{n // 7}", "01-02") for n in range(2100)],
    )
    assert (
        stream_membership_state(
            spark, str(tmp_path), output=f"{tmp_path}/output"
        ).count()
        == 300
    )
    files = list(tmp_path.glob("output/live_memberships/*/*/*.parquet"))
    assert len(files) < len({file.parent for file in files}) + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_large_batch_does_not_read_previously_announced_events(spark, tmp_path):
    def process_batch(symbol_ids):
        append_input_file(
            tmp_path,
            "membership_log",
            [make_event(f"c{n % 50}", f"S{n}", "01-02") for n in symbol_ids],
        )
        stream_new_events(spark, str(tmp_path), output=f"{tmp_path}/output")
        return max(tmp_path.glob("output/announced_events/load=*"))

    for file in process_batch(range(10_000)).glob("*.parquet"):
        file.write_text("Corrupted for the test, so that opening it fails.")
    second_load = pq.read_table(
        process_batch([*range(5_000, 15_000), *[14_999] * 5_000])
    )
    assert sorted(second_load["symbol"].to_pylist()) == [
        f"S{n}" for n in range(10_000, 15_000)
    ]


def test_state_deletes_stock_without_concepts_and_ignores_backdated_event(
    spark, tmp_path
):
    append_input_file(
        tmp_path,
        "membership_log",
        [make_event("AI", "A", "01-05", seq=1), make_event("AI", "B", "01-05", seq=2)],
    )
    removals = [
        make_event("AI", "A", "01-06", "剔除", seq=3),
        make_event("AI", "B", "01-04", "REMOVE", seq=4),
    ]
    append_input_file(tmp_path, "membership_log", removals)
    assert collect_sorted_rows(
        stream_membership_state(spark, str(tmp_path), files_per_batch=1)
    ) == [("B", "AI", 1)]


def test_detects_breakout_at_batch_boundary_and_quarantines_late_rows(spark, tmp_path):
    def make_observation(seq, day_of_month, heat, level=""):
        return {
            "seq": seq,
            "concept_id": "1",
            "obs_date": f"2023-1-{day_of_month}",
            "val1": heat,
            "val2": level,
        }

    append_input_file(
        tmp_path,
        "raw_heat",
        [make_observation(n, n, str(10 + n % 2), "7" * (n == 1)) for n in range(1, 26)],
    )
    append_input_file(
        tmp_path,
        "raw_heat",
        [
            make_observation(26, 25, "99"),
            make_observation(27, 28, "junk"),
            make_observation(28, 26, "30"),
        ],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/output")
    signals = stream_heat_signals(
        spark, str(tmp_path), files_per_batch=1, output=warehouse.root
    )
    assert collect_sorted_rows(
        signals.filter("signal = 1"), "hot_index", "concept_index"
    ) == [(30.0, 7.0)]
    quarantined = warehouse.appendable("quarantine/streamed_heat").read()
    assert collect_sorted_rows(quarantined, "seq", "reject_reason") == [
        (26, "late"),
        (27, "bad_val1"),
    ]
