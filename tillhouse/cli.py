"""The ``tillhouse`` CLI, with one subcommand per job and ``query`` for predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame

from tillhouse.analytics.slicers import Slicers
from tillhouse.commands import JOBS
from tillhouse.queries import catalogue
from tillhouse.session import get_session
from tillhouse.sources.csv_files import write_csv


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    option = f"--{name.replace('_', '-')}"
    option_kwargs = {"default": default, "help": "default: %(default)r"}
    if default is inspect.Parameter.empty:
        parser.add_argument(name)
    elif isinstance(default, Slicers):
        parser.set_defaults(slicers=default)
        for slicer, selection in asdict(default).items():
            _add_option(parser, slicer, "" if selection is None else selection)
    elif isinstance(default, bool):
        parser.add_argument(
            option, action=argparse.BooleanOptionalAction, **option_kwargs
        )
    elif isinstance(default, tuple):
        parser.add_argument(option, nargs="*", **option_kwargs)
    else:
        parser.add_argument(option, type=type(default), **option_kwargs)


def _add_command(subparsers, function: Callable[..., DataFrame]) -> None:
    summary = inspect.getdoc(function).splitlines()[0]
    parser = subparsers.add_parser(
        function.__name__.replace("_", "-"), help=summary, description=summary
    )
    parser.set_defaults(function=function)
    for name, parameter in list(inspect.signature(function).parameters.items())[1:]:
        _add_option(parser, name, parameter.default)
    parser.add_argument(
        "--show", type=int, default=40, help="rows to print; default: 40"
    )
    parser.add_argument(
        "--save", metavar="DIR", help="write all rows to DIR/result.csv instead"
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job and query signatures."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in JOBS:
        _add_command(subparsers, job)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a data folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for query in catalogue().values():
        _add_command(query_subparsers, query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    args = vars(parser.parse_args(argv))
    function, num_rows, save_dir = (
        args.pop(name) for name in ("function", "show", "save")
    )
    if "slicers" in args:
        args["slicers"] = Slicers(
            **{name: args.pop(name) for name in asdict(Slicers())}
        )

    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        result_df = function(get_session(f"tillhouse {function.__name__}"), **args)
    except (ValueError, FileNotFoundError) as error:
        parser.exit(1, f"tillhouse: {error}\n")
    if save_dir:
        write_csv(result_df, save_dir, "result")
    else:
        result_df.show(num_rows, truncate=40)
