"""Command-line interface: ``python -m tallyhouse <command> --option value ...``.

Each public function in a jobs module, such as :mod:`tallyhouse.commands`, becomes a subcommand, and its parameters
become the options.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType, NoneType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import commands
from tallyhouse.errors import TallyhouseError
from tallyhouse.session import build_session
from tallyhouse.sources.addresses import resolve_writable_table

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def _argument_options(parameter: inspect.Parameter) -> dict:
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    options = {"required": True} if required else {"default": parameter.default}
    if NoneType in typing.get_args(param_type):
        param_type = typing.get_args(param_type)[0]
    if typing.get_origin(param_type) is Sequence:
        options["nargs"], (param_type,) = "+", typing.get_args(param_type)
    if typing.get_origin(param_type) is typing.Literal:
        return {**options, "choices": typing.get_args(param_type)}
    if param_type is bool:
        return {**options, "action": argparse.BooleanOptionalAction}
    return {**options, "type": _PARSERS.get(param_type, param_type)}


def _add_command(subparsers, job: Callable) -> None:
    doc = inspect.getdoc(job)
    signature = inspect.signature(job)
    parser = subparsers.add_parser(
        job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
    )
    for parameter in list(signature.parameters.values())[1:]:
        parser.add_argument(
            "--" + parameter.name.replace("_", "-"), **_argument_options(parameter)
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="the table that takes the result; without it the first rows are shown",
        )
    parser.set_defaults(job=job)


def build_parser(jobs: ModuleType = commands) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        jobs.__package__,
        description=jobs.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in vars(jobs).items():
        if (
            inspect.isfunction(job)
            and job.__module__ == jobs.__name__
            and not name.startswith("_")
        ):
            _add_command(subparsers, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: ModuleType = commands) -> int:
    """Run a command and return its exit code: 0 on success, or 1 if the job raises a ``TallyhouseError``."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output", None)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"tallyhouse {job.__name__}"
    )
    try:
        result = job(spark, **options)
        if output:
            print(
                f"{resolve_writable_table(spark, output).recreate(result)} rows written"
            )
        elif isinstance(result, DataFrame):
            result.show(truncate=80)
        elif result is not None:
            print(result)
    except TallyhouseError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1
    return 0
