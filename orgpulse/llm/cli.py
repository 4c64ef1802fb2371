"""Command-line interface for running corpus jobs."""

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orgpulse.llm import queries
from orgpulse.session import cluster_session, local_session


def add_options(
    parser: argparse.ArgumentParser, job: Callable[[SparkSession, str], DataFrame]
) -> None:
    parser.add_argument("--source", required=True, help="folder of the source tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    parser.set_defaults(job=job)


def write_result(args: argparse.Namespace) -> None:
    spark = local_session(args.cores) if args.cores else cluster_session()
    args.job(spark, args.source).write.parquet(args.output)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="orgpulse.llm", description="Training-data operators."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in queries.QUERIES:
        summary = inspect.getdoc(query).splitlines()[0]
        add_options(
            subparsers.add_parser(query.__name__, help=summary, description=summary),
            query,
        )
    write_result(parser.parse_args(argv))
