"""Batch commands: ``facetloom run <job>`` for each job in ``facetloom.plans``, and ``import-addresses``."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import SparkSession

from facetloom.cli.arguments import (
    add_keyword_options,
    add_result_options,
    get_command_help,
    save_or_show,
    get_keyword_args,
)
from facetloom.plans import get_jobs
from facetloom.sources.geojson import read_feature_collections, read_feature_lines
from facetloom.sources.inputs import table_path

_ADDRESS_READERS = {
    "address_lines": read_feature_lines,
    "address_collections": read_feature_collections,
}


def add_commands(parser: ArgumentParser) -> None:
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in get_jobs().items():
        subparser = subparsers.add_parser(name, **get_command_help(job))
        subparser.add_argument(
            "--data",
            required=True,
            metavar="FOLDER",
            help="holds <table>.parquet for each input",
        )
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output",
                required=True,
                metavar="FOLDER",
                help="gets the job's tables",
            )
        add_keyword_options(subparser, job)
        add_result_options(subparser)
        subparser.set_defaults(execute=_run_job, job=job)


def add_import_command(parser: ArgumentParser) -> None:
    parser.add_argument("table", choices=_ADDRESS_READERS)
    parser.add_argument(
        "--source",
        required=True,
        help="a file with one feature per line, or whole documents",
    )
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="gets the table, which must not exist yet",
    )
    parser.set_defaults(execute=_import_addresses)


def _import_addresses(spark: SparkSession, arguments: Namespace) -> None:
    addresses_df = _ADDRESS_READERS[arguments.table](spark, arguments.source)
    addresses_df.write.parquet(table_path(arguments.data, arguments.table))


def _run_job(spark: SparkSession, arguments: Namespace) -> None:
    paths = (
        [arguments.data, arguments.output]
        if "output" in arguments
        else [arguments.data]
    )
    save_or_show(
        arguments.job(spark, *paths, **get_keyword_args(arguments, arguments.job)),
        arguments,
    )
