"""Command-line interface: ``python -m orgpulse JOB --source FOLDER``, or via ``spark-submit``."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from orgpulse.catalog import Job, discover_jobs, get_job_specific_parameters
from orgpulse.periods import DEFAULT_HISTORY_START
from orgpulse.session import cluster_session, local_session
from orgpulse.sinks.warehouse import Warehouse
from orgpulse.streaming.runner import TriggerConfig

_UNUSED_FOLDERS = "unused_folders"
_ARGUMENT_PARSERS = {int: int, date: date.fromisoformat}
# Maps each check result column to the SQL predicate that indicates a failure.
_FAILURE_CONDITIONS = {
    "passed": "not passed",
    "failed_checks": "failed_checks > 0",
    "is_fresh": "not is_fresh",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and show or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orgpulse").setLevel(logging.INFO)
    spark = local_session(args.cores) if args.cores else cluster_session()
    if args.job == _UNUSED_FOLDERS:
        for folder in Warehouse(spark, args.target).unused_folders():
            print(folder)
    else:
        _run(spark, discover_jobs()[args.job], args)


def _run(spark: SparkSession, job: Job, args: argparse.Namespace) -> None:
    def resolve_argument(parameter: inspect.Parameter) -> object:
        if parameter.annotation is TriggerConfig:
            return TriggerConfig(args.files_per_batch, args.every)
        return getattr(args, parameter.name)

    result = job(
        spark,
        args.source,
        target_dir=args.target,
        today=args.today,
        history_start=args.history_start,
        **{
            parameter.name: resolve_argument(parameter)
            for parameter in get_job_specific_parameters(job)
        },
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)
    if args.strict and _has_failed_checks(result):
        raise SystemExit(f"{args.job} reports failed checks")


def _has_failed_checks(result: DataFrame) -> bool:
    conditions = [
        expr for column, expr in _FAILURE_CONDITIONS.items() if column in result.columns
    ]
    return any(not result.filter(condition).isEmpty() for condition in conditions)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orgpulse", description="Product-usage analytics."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--cores", type=int, help="run on this machine, with so many cores"
        )
        return subparser

    for name, job in discover_jobs().items():
        _add_job_arguments(add_command(name, inspect.getdoc(job)), job)
    folders_parser = add_command(
        _UNUSED_FOLDERS, "Between runs, list the folders that no table uses."
    )
    folders_parser.add_argument(
        "--target", required=True, help="folder of the stored tables"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    add = parser.add_argument
    add("--source", required=True, help="folder of the source tables")
    add("--target", help="folder of the stored tables; by default a new scratch folder")
    add(
        "--output",
        help="new folder for the result as Parquet; by default its start is shown",
    )
    add(
        "--strict",
        action="store_true",
        help="exit with an error if the result has failed checks",
    )
    add(
        "--today",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        help="date of the run; by default the current UTC date",
    )
    add(
        "--history-start",
        type=date.fromisoformat,
        default=DEFAULT_HISTORY_START,
        help="first date with complete event data",
    )
    for parameter in get_job_specific_parameters(job):
        if parameter.annotation is TriggerConfig:
            add(
                "--every",
                help='keep running, with a batch at this interval, such as "5 minutes"',
            )
            add(
                "--files-per-batch", type=int, default=parameter.default.files_per_batch
            )
        else:
            add(
                f"--{parameter.name.replace('_', '-')}",
                type=_ARGUMENT_PARSERS[parameter.annotation],
                default=parameter.default,
                required=parameter.default is parameter.empty,
            )
