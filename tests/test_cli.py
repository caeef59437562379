from datetime import date

import pytest

from tests.support import make_event, collect_sorted_rows, write_inputs
from themeloom import cli
from themeloom.jobs import JOBS


def test_keyword_arguments_become_typed_options():
    parse = cli.build_parser().parse_args
    options = parse(
        "concept_heat_index data --concepts AI EV --start 2023-02-01 --band-width 1.5".split()
    )
    assert (options.concepts, options.start, options.band_width) == (
        ["AI", "EV"],
        date(2023, 2, 1),
        1.5,
    )
    assert parse(
        "membership_snapshot_backfill data --only-missing".split()
    ).only_missing
    with pytest.raises(SystemExit):
        parse("concept_return_index data --alignment nearest".split())


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert [name for name in JOBS if name not in help_text] == []


def test_runs_job_and_writes_result_to_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = write_inputs(
        tmp_path,
        membership_log=[make_event("AI", "A", "01-05"), make_event("AI", "B", "03-05")],
    )
    cli.main(
        [
            "concept_stocks",
            data_dir,
            "--as-of",
            "2023-01-31",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("AI", "A", 1)
    ]


def test_appends_result_to_jdbc_table(spark, tmp_path, monkeypatch):
    append_calls = []
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(
        cli.jdbc,
        "append_rows",
        lambda df, *target: append_calls.append((collect_sorted_rows(df), *target)),
    )
    data_dir = write_inputs(tmp_path, membership_log=[make_event("AI", "A", "01-05")])
    # The JDBC URL is a placeholder.
    cli.main(["concept_stocks", data_dir, "--append-to", "jdbc:example:themes", "maps"])
    assert append_calls == [([("AI", "A", 1)], {"url": "jdbc:example:themes"}, "maps")]
