"""Command-line interface for running batch jobs on stored tables and streaming services on topics."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from facetloom.cli import jobs, services
from facetloom.cli.arguments import setting
from facetloom.session import build_session
from facetloom.sources.workspace import temporary_scratch


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="facetloom",
        description="Turns change feeds of user data into query-ready tables.",
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one that spark-submit names"
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    jobs.add_commands(
        subparsers.add_parser("run", help="run a job over a folder of input tables")
    )
    services.add_commands(
        subparsers.add_parser("serve", help="run a streaming service on a topic")
    )
    services.add_read_command(
        subparsers.add_parser(
            "read", help="show or export a table that a service keeps"
        )
    )
    services.add_sql_command(
        subparsers.add_parser(
            "sql", help="query the event tables and mirrored tables by name"
        )
    )
    jobs.add_import_command(
        subparsers.add_parser(
            "import-addresses", help="turn GeoJSON files into an input table"
        )
    )
    return parser


def execute(spark: SparkSession, arguments: Namespace) -> None:
    """Run a parsed command and clean up its intermediate results."""
    with temporary_scratch(spark):
        arguments.execute(spark, arguments)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = build_parser().parse_args(argv)
    execute(build_session(arguments.master, dict(arguments.conf)), arguments)
