"""Jobs that write tables can be interrupted and rerun without losing or duplicating data."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    crash_on_publish,
    day,
    make_event,
    make_quote,
    collect_sorted_rows,
    run_sql,
    write_inputs,
)
from themeloom.jobs import JOBS
from themeloom.plans.event_log import membership_log_append
from themeloom.plans.index import concept_return_index, index_incremental_update
from themeloom.plans.refresh import full_refresh_run, refresh_membership_log
from themeloom.plans.snapshots import membership_snapshot_backfill, membership_snapshots
from themeloom.sources.warehouse import Warehouse


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


def list_versions(output, table):
    return sorted(Path(output, table).glob("version=*"))


def read_written_dates(output, table):
    return [
        json.loads((version / "_notes.json").read_text())["dates"]
        for version in list_versions(output, table)
    ]


def test_full_refresh_recovers_from_repeated_crashes(spark, awkward_dir, output):
    for crash_path in ("/log.json", "stock_concepts/load="):
        with crash_on_publish(crash_path):
            full_refresh_run(spark, awkward_dir, output=output)
    assert_matches_sql(
        full_refresh_run(spark, awkward_dir, output=output),
        "full_refresh_run",
        awkward_dir,
    )

    assert (
        len(list_versions(output, "feed_heat"))
        == len(list_versions(output, "return_index"))
        == 1
    )
    stage_row_counts = {
        file.stem: json.loads(file.read_text())["row_counts"]
        for file in Path(output).glob("runs/*/*.json")
    }
    assert sorted(stage_row_counts) == ["heat", "index", "log", "snapshots"]
    assert stage_row_counts["log"] == {
        "membership_log": len(run_sql("refresh_membership_log", awkward_dir))
    }


def test_each_refresh_appends_once_in_arrival_order_and_quarantines_failures(
    spark, awkward_dir, output
):
    for run_time in (
        datetime(2024, 1, 20),
        datetime(2024, 1, 20),
        datetime(2024, 1, 27),
    ):
        refresh_membership_log(spark, awkward_dir, run_time=run_time, output=output)
    warehouse = Warehouse(spark, output)
    columns = ["concept", "symbol", "event_date", "status"]
    log = warehouse.appendable("membership_log").read().orderBy("seq").toArrow()
    expected = (
        run_sql("feed_events", awkward_dir)
        .sort_by("arrival")
        .select(columns)
        .to_pylist()
    )
    assert log.select(columns).to_pylist() == expected * 2
    assert len(log["seq"].unique()) == len(log)

    reject_reasons = collect_sorted_rows(
        warehouse.appendable("quarantine/fetched_constituents").read(), "reject_reason"
    )
    assert set(reject_reasons) == {
        ("missing_code",),
        ("bad_date",),
        ("unknown_concept",),
    }
    failed_concepts_df = warehouse.appendable(
        "quarantine/constituents_failed_concepts"
    ).read()
    failures = dict(collect_sorted_rows(failed_concepts_df, "concept_id", "outcome"))
    quarantined_ids = collect_sorted_rows(
        warehouse.appendable("quarantine/constituents_responses").read(), "response_id"
    )
    assert len(quarantined_ids) == len(set(quarantined_ids)) > 0
    assert failures["02"] == "not_fetched"
    assert not failures.keys() & set(
        run_sql("constituent_ingest", awkward_dir)["concept_id"].to_pylist()
    )


def test_history_is_preserved_when_refresh_writes_to_log_first(
    spark, awkward_dir, output
):
    refresh_membership_log(spark, awkward_dir, output=output)
    assert_matches_sql(
        full_refresh_run(spark, awkward_dir, output=output),
        "full_refresh_run",
        awkward_dir,
    )
    counts_df = membership_log_append(spark, awkward_dir, output=output)
    assert sum(
        n_before for (n_before,) in collect_sorted_rows(counts_df, "n_before")
    ) == len(run_sql("refreshed_log", awkward_dir))

    concept_return_index(spark, awkward_dir, end=day("03-31"), output=output)
    assert_matches_sql(
        full_refresh_run(spark, awkward_dir, output=output),
        "full_refresh_run",
        awkward_dir,
    )


def test_interrupted_append_resumes_without_duplicates(spark, awkward_dir, output):
    with crash_on_publish("quarantine/deliveries"):
        membership_log_append(spark, awkward_dir, output=output)
    counts_df = membership_log_append(spark, awkward_dir, output=output)
    assert_matches_sql(counts_df, "membership_log_append", awkward_dir)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("membership_log_merge", "membership_events"),
        ("heat_upsert", "heat_history"),
        ("catalog_upsert", "catalog"),
    ],
)
def test_merge_recovers_from_crash_and_is_idempotent(
    spark, awkward_dir, output, name, table
):
    with crash_on_publish(f"output/{table}/version=000002"):
        JOBS[name](spark, awkward_dir, output=output)
    first_df, second_df = (
        JOBS[name](spark, awkward_dir, output=output) for _ in range(2)
    )
    assert_matches_sql(first_df, name, awkward_dir)
    audit_columns = ("change_kind", "previous_name")
    assert collect_sorted_rows(second_df.drop(*audit_columns)) == collect_sorted_rows(
        first_df.drop(*audit_columns)
    )
    assert set(collect_sorted_rows(second_df, "change_kind")) <= {
        ("unchanged",),
        ("retained",),
        ("missing",),
    }


def test_snapshots_are_appended_once_per_record_date(spark, tmp_path, output):
    data_dir = write_inputs(
        tmp_path,
        membership_log=[make_event("AI", "A", "01-05"), make_event("AI", "B", "02-05")],
    )
    for record_date in ("01-31", "02-28", "02-28"):
        membership_snapshots(
            spark, data_dir, record_date=day(record_date), output=output
        )
    snapshots_df = Warehouse(spark, output).appendable("concept_stocks").read()
    assert collect_sorted_rows(snapshots_df, "record_date", "stocks") == [
        (day("01-31"), "A"),
        (day("02-28"), "A,B"),
    ]


def test_backfill_resumes_missing_dates_and_rerun_overwrites_only_its_period(
    spark, tmp_path, output
):
    def run_backfill(**options):
        snapshots_df = membership_snapshot_backfill(
            spark, str(tmp_path), output=output, **options
        )
        return [
            row[1]
            for row in collect_sorted_rows(
                snapshots_df.filter("map_key = 'AI'"), "record_date", "members"
            )
        ]

    period = {"start": day("2022-01-01"), "end": day("02-28")}
    log = [make_event("AI", "A", "2021-05-05")]
    write_inputs(tmp_path, membership_log=log)
    with crash_on_publish("stock_concepts_by_date/version=000002"):
        run_backfill(**period)
    assert run_backfill(**period, only_missing=True) == ["A"] * 14
    assert [
        len(dates) for dates in read_written_dates(output, "stock_concepts_by_date")
    ] == [12, 2]

    write_inputs(tmp_path, membership_log=[*log, make_event("AI", "B", "2021-05-05")])
    run_backfill(start=day("01-01"), end=day("01-31"))
    assert run_backfill(**period, only_missing=True) == [*["A"] * 12, "A,B", "A"]


def test_incremental_update_rewrites_only_affected_dates(spark, tmp_path, output):
    def run_update(returns):
        log = [make_event("AI", "A", "01-02"), make_event("EV", "B", "01-02")]
        data_dir = write_inputs(tmp_path, membership_log=log, stock_returns=returns)
        return [
            row[2:]
            for row in collect_sorted_rows(
                index_incremental_update(spark, data_dir, output=output)
            )
        ]

    returns = [
        make_quote("01-03", "A", 1.0),
        make_quote("01-04", "A", 2.0),
        make_quote("01-04", "A", 4.0, datetime(2023, 12, 1)),
    ]
    with crash_on_publish("version=000002"):
        run_update(returns)
    unchanged_row = (0.0, 0.0, "kept")
    assert (
        run_update(returns)
        == run_update(returns)
        == [(1.0, 1.0, "kept"), (3.0, 2.0, "restated"), unchanged_row, unchanged_row]
    )
    updated_rows = run_update(
        [*returns, make_quote("01-05", "B", 5.0, datetime(2023, 12, 2))]
    )
    assert updated_rows[:3] == [
        (1.0, 1.0, "kept"),
        (3.0, 3.0, "kept"),
        (0.0, None, "new"),
    ]
    assert updated_rows[3:] == [unchanged_row, unchanged_row, (5.0, None, "new")]
    assert read_written_dates(output, "revised_index") == [
        ["2023-01-03", "2023-01-04"],
        ["2023-01-04"],
        ["2023-01-05"],
    ]


def test_incremental_update_backfills_extended_period(spark, awkward_dir, output):
    index_incremental_update(
        spark, awkward_dir, start=day("03-01"), end=day("06-30"), output=output
    )
    columns = ["concept", "trade_date", "weighted_return"]
    extended_df = index_incremental_update(spark, awkward_dir, output=output).select(
        columns
    )
    assert_same_rows(
        extended_df.toArrow(),
        run_sql("concept_return_index_asof", awkward_dir).select(columns),
    )


def test_late_arriving_row_at_high_watermark_restates_its_date(spark, tmp_path, output):
    def run_update(*pct_changes):
        returns = [
            make_quote("01-03", "A", pct_chg, datetime(2023, 12, 5))
            for pct_chg in pct_changes
        ]
        data_dir = write_inputs(
            tmp_path,
            membership_log=[make_event("AI", "A", "01-02")],
            stock_returns=returns,
        )
        return [
            row[2:]
            for row in collect_sorted_rows(
                index_incremental_update(spark, data_dir, output=output)
            )
        ]

    assert run_update(1.0) == [(1.0, None, "new")]
    assert run_update(1.0, 11.0) == [(6.0, 1.0, "restated")]
    assert run_update() == []


def test_stored_index_is_served_without_raw_data(spark, awkward_dir, tmp_path, output):
    JOBS["stored_index_study"](spark, awkward_dir, output=output)
    requests_only_dir = write_inputs(
        tmp_path / "requests", date_ranges=generate_edge_case_tables()["date_ranges"]
    )
    assert_matches_sql(
        JOBS["stored_index_study"](spark, requests_only_dir, output=output),
        "stored_index_study",
        awkward_dir,
    )
    for name in ("index_slice", "min_constituents_index", "index_panel_export"):
        assert_matches_sql(
            JOBS[name](spark, requests_only_dir, stored=output), name, awkward_dir
        )
