import pytest

from themeloom import cli
from themeloom.llm.__main__ import JOBS
from themeloom.llm.jobs import read_corpus_table


@pytest.mark.parametrize(
    ("command", "table", "condition"),
    [
        ("chat_examples --train-turn-end", "conversations", "role = 'assistant'"),
        ("document_sketches --scale 4", "documents", "true"),
    ],
)
def test_job_accepts_cli_options_and_writes_output(
    spark, data_root, tmp_path, monkeypatch, command, table, condition
):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    data_dir = f"{data_root}/sf0.001"
    out_dir = f"{tmp_path}/result"
    cli.main(
        [*command.split(), data_dir, "--result", out_dir],
        {job.__name__: job for job in JOBS},
    )
    assert (
        spark.read.parquet(out_dir).count()
        == read_corpus_table(spark, data_dir, table).filter(condition).count()
    )
