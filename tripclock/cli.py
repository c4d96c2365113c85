"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import json
import logging
import sys
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripclock.catalog import JOBS, QUERIES
from tripclock.errors import TripclockError
from tripclock.session import build_session
from tripclock.sources.tables import Table


def query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    *,
    output: str | None = None,
    rows: int = 20,
) -> None:
    """Run a query over the raw tables in a folder; show its first rows or store all of them."""
    if name not in QUERIES:
        raise TripclockError(f"There is no query {name}; see 'tripclock query --help'")
    result = QUERIES[name](spark, data_dir)
    if output:
        Table(spark, output).replace(result)
    else:
        result.show(rows)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace holds the ``job`` and its arguments."""
    parser = argparse.ArgumentParser(
        "tripclock", description="Trip-duration analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    query_help = "\n".join(
        f"  {name}\n      {_docstring_summary(fn)}" for name, fn in QUERIES.items()
    )
    for job in (*JOBS, query):
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_docstring_summary(job).replace("%", "%%"),
            description=inspect.getdoc(job),
            epilog=f"queries:\n{query_help}" if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and print its report as JSON. The exit status is 1 if the job fails."""
    arguments = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("tripclock").setLevel(logging.INFO)
    try:
        result = arguments.pop("job")(build_session(), **arguments)
        if isinstance(result, StreamingQuery):
            result.awaitTermination()
        elif result is not None:
            print(json.dumps(result, indent=2, default=str))
    except TripclockError as error:
        print(f"tripclock: {error}", file=sys.stderr)
        return 1
    return 0


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as an option if it is keyword-only, else as a positional argument."""
    value_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if parameter.kind is not parameter.KEYWORD_ONLY:
        is_list = typing.get_origin(parameter.annotation) is list
        parser.add_argument(
            parameter.name, type=value_type, nargs="+" if is_list else None
        )
        return
    kwargs = (
        {"action": argparse.BooleanOptionalAction}
        if value_type is bool
        else {"type": value_type}
    )
    option = "--" + parameter.name.replace("_", "-")
    parser.add_argument(
        option, default=parameter.default, help="default: %(default)s", **kwargs
    )
