"""Command-line options, derived from the keyword-only parameters of jobs and services."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame


def setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def moment(text: str) -> datetime:
    """Parse an ISO date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_READERS = {
    str: str,
    int: int,
    float: float,
    datetime: moment,
    date: date.fromisoformat,
}


def get_command_help(target: Callable) -> dict[str, str]:
    """Build a command's help and description from the docstring of ``target``."""
    docstring = inspect.getdoc(target).replace("``", "")
    return {"help": docstring.splitlines()[0], "description": docstring}


def add_keyword_options(parser: ArgumentParser, target: Callable) -> None:
    """Add an option for each keyword-only parameter of a supported type, e.g. --max-distance for ``max_distance``."""
    for parameter in _get_keyword_parameters(target):
        flag = f"--{parameter.name.replace('_', '-')}"
        annotation = parameter.annotation
        item_type, *_ = get_args(annotation) or (annotation,)
        if item_type is bool:
            parser.add_argument(flag, action="store_true")
        elif item_type in _READERS:
            nargs = "+" if get_origin(annotation) is Sequence else None
            display_default = (
                " ".join(map(str, parameter.default)) if nargs else parameter.default
            )
            help_text = (
                None if display_default is None else f"default: {display_default}"
            )
            parser.add_argument(
                flag,
                type=_READERS[item_type],
                nargs=nargs,
                default=parameter.default,
                help=help_text,
            )


def get_keyword_args(arguments: Namespace, target: Callable) -> dict[str, Any]:
    """Return the parsed values of the options that ``add_keyword_options`` added for ``target``."""
    names = (parameter.name for parameter in _get_keyword_parameters(target))
    return {name: getattr(arguments, name) for name in names if name in arguments}


def add_result_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --save",
    )


def save_or_show(df: DataFrame, arguments: Namespace) -> None:
    """Write the DataFrame as Parquet or print it, according to the options from ``add_result_options``."""
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show, truncate=60)


def _get_keyword_parameters(target: Callable) -> list[inspect.Parameter]:
    parameters = inspect.signature(target, eval_str=True).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]
