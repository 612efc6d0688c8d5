"""Command-line interface: one subcommand per job, with its keyword arguments as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reelmart.plans import (
    csv,
    daily,
    history,
    ingest,
    layers,
    learning,
    marts,
    quality,
    reports,
    streams,
    warehouse,
)
from reelmart.quality.casts import StrictCastError
from reelmart.quality.report import FailedChecksError
from reelmart.quality.suite import SUITE, Check, checks_from_json
from reelmart.session import build_session
from reelmart.sources.inputs import LayoutError
from reelmart.sources.tables import MissingTableError, Store
from reelmart.sources.versions import list_superseded_versions
from reelmart.warehouse.catalog import TARGETS, Warehouse

Job = Callable[..., DataFrame]

JOB_MODULES = (
    daily,
    warehouse,
    ingest,
    csv,
    layers,
    marts,
    quality,
    history,
    reports,
    streams,
    learning,
)
# Data errors are reported with a message and exit status 1 instead of a traceback.
DATA_ERRORS = (FailedChecksError, StrictCastError, LayoutError, MissingTableError)


def discover_jobs() -> dict[str, Job]:
    """Return the public job functions defined in `JOB_MODULES`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="reelmart", description="Video-channel analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
        )
        job_parser.set_defaults(run=partial(_run_job, job))
        job_parser.add_argument(
            "--input", dest="data_dir", required=True, help="folder of input tables"
        )
        job_parser.add_argument(
            "--output", help="folder to write to; without it nothing is kept"
        )
        job_parser.add_argument(
            "--show", type=int, default=25, help="rows of the result to print"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            if parameter.name != "output":
                job_parser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    **_build_option_kwargs(parameter),
                )

    sql_parser = subparsers.add_parser(
        "sql", help="Query the published relations as <target>_<name>."
    )
    sql_parser.set_defaults(run=_run_sql)
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--output", required=True, help="folder of the warehouse")
    sql_parser.add_argument("--target", choices=TARGETS, default="dev")
    sql_parser.add_argument(
        "--show", type=int, default=25, help="rows of the result to print"
    )

    superseded_parser = subparsers.add_parser(
        "superseded", help="List the old versions that may be deleted."
    )
    superseded_parser.set_defaults(run=_list_superseded)
    superseded_parser.add_argument(
        "--output", required=True, help="folder that jobs have written to"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    options = vars(build_parser().parse_args(argv))
    handler = options.pop("run")
    try:
        handler(SparkSession.getActiveSession() or build_session(), **options)
    except DATA_ERRORS as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_option_kwargs(parameter: inspect.Parameter) -> dict:
    default = parameter.default
    if parameter.name == "checks":
        return {
            "type": _with_suite,
            "default": default,
            "help": "JSON file of further checks",
        }
    if parameter.name == "target":
        return {"choices": TARGETS, "default": default}
    if isinstance(default, datetime):
        return {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "ISO date or time, UTC",
        }
    default_kwargs = {"default": default, "help": "default: %(default)s"}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction, **default_kwargs}
    return {"type": int if isinstance(default, int) else str, **default_kwargs}


def _with_suite(path: str) -> tuple[Check, ...]:
    return (*SUITE, *checks_from_json(Path(path).read_text(encoding="utf-8")))


def _run_job(
    job: Job, spark: SparkSession, output: str | None, show: int, **options
) -> None:
    if "output" in inspect.signature(job).parameters:
        result = job(spark, output=output, **options)
    else:
        result = job(spark, **options)
        if output:
            result = Store(spark, output).publish(job.__name__, result)
    result.show(show, truncate=40)


def _run_sql(
    spark: SparkSession, statement: str, output: str, target: str, show: int
) -> None:
    Warehouse(spark, output, target).register_views()
    spark.sql(statement).show(show, truncate=40)


def _list_superseded(spark: SparkSession, output: str) -> None:
    for version_dir in list_superseded_versions(spark, output):
        print(version_dir)
