"""Command-line job runner. Each job's keyword-only parameters are exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, Literal, get_args, get_origin

from themeloom.jobs import JOBS
from themeloom.plans.loading import RETURNS_TABLE_SETTING, RETURNS_URL_SETTING
from themeloom.plans.prepared import PREPARED_INPUTS_SETTING
from themeloom.session import build_session
from themeloom.sources import jdbc

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="themeloom", description="Run a Spark job on a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--result", help="write the result to this new folder instead of showing it"
        )
        subparser.add_argument(
            "--append-to",
            nargs=2,
            metavar=("JDBC_URL", "TABLE"),
            help="append the result to a database table instead",
        )
        subparser.add_argument(
            "--returns-from",
            nargs=2,
            metavar=("JDBC_URL", "TABLE"),
            help="read stock returns from a database table",
        )
        subparser.add_argument(
            "--prepared",
            help="keep the reduced log and returns in this folder, for later jobs too",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    default=parameter.default,
                    help=f"default: {parameter.default}",
                    **_get_argument_options(parameter.annotation),
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, result_path, jdbc_target, prepared_dir = map(
        options.pop, ("job", "result", "append_to", "prepared")
    )
    spark = build_session(f"themeloom {job_name}")
    if prepared_dir:
        spark.conf.set(PREPARED_INPUTS_SETTING, prepared_dir)
    for setting, value in zip(
        (RETURNS_URL_SETTING, RETURNS_TABLE_SETTING), options.pop("returns_from") or ()
    ):
        spark.conf.set(setting, value)
    result = jobs[job_name](spark, **options)
    if result_path:
        result.write.parquet(result_path)
    elif jdbc_target:
        jdbc.append_rows(result, {"url": jdbc_target[0]}, jdbc_target[1])
    else:
        result.show(truncate=40)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(type_args[0])
    if origin is Literal:
        return {"choices": type_args}
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_options(type_args[0])}
    if annotation is bool:
        return {"action": "store_true"}
    return {"type": _TYPE_PARSERS.get(annotation, annotation)}
