"""CLI that exposes each public function in the plan modules as a command of the same name."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxforge.plans import (
    batch,
    campaigns,
    dashboards,
    demand,
    ingestion,
    merges,
    prescribers,
    quality,
    releases,
    reps,
    sales,
    streams,
    territories,
    warehouse,
)
from rxforge.session import build_session, checkpoint
from rxforge.sources.folders import READ_OPTIONS, Folder, output_folder

_MODULES = (
    batch,
    quality,
    sales,
    territories,
    reps,
    campaigns,
    prescribers,
    demand,
    dashboards,
    releases,
    ingestion,
    merges,
    warehouse,
    streams,
)

Commands = Mapping[str, Callable[..., DataFrame]]

COMMANDS: Commands = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_CHOICES = {"file_format": {"choices": list(READ_OPTIONS)}}


def main(argv: Sequence[str] | None = None, commands: Commands = COMMANDS) -> None:
    """Run one command, and print or save its result."""
    options = build_parser(commands).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rxforge").setLevel(logging.INFO)

    spark = build_session()
    command = commands[options.command]
    kwargs = {
        param.name: getattr(options, param.name)
        for param in _get_command_parameters(command)
    }
    try:
        target = (
            _resolve_output_folder(spark, options.save_to, kwargs)
            if options.save_to
            else None
        )
        result = command(spark, **kwargs)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"rxforge: {error}") from error
    if options.require:
        result = checkpoint(result)
    if options.sort:
        result = result.orderBy(*map(_sort_order, options.sort))
    if target:
        target.export(options.command, result, options.save_as)
    else:
        result.show(options.show, truncate=False)
    if (
        options.require
        and not result.where(~F.col(options.require).eqNullSafe(True)).isEmpty()
    ):
        raise SystemExit(f"rxforge: {options.require} is not true in every row")


def build_parser(commands: Commands = COMMANDS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "rxforge", description="Run a report or a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in commands.items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for param in _get_command_parameters(function):
            _add_argument(subparser, param)
        group = subparser.add_argument_group("result")
        group.add_argument(
            "--sort", nargs="+", metavar="COLUMN[:desc]", help="order of the rows"
        )
        group.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        group.add_argument("--save-to", metavar="FOLDER", help="store all rows instead")
        group.add_argument("--save-as", choices=list(READ_OPTIONS), default="csv")
        group.add_argument(
            "--require", metavar="COLUMN", help="fail unless it is always true"
        )
    return parser


def _get_command_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return a command's parameters, excluding the leading SparkSession."""
    return list(inspect.signature(function).parameters.values())[1:]


def _add_argument(parser: argparse.ArgumentParser, param: inspect.Parameter) -> None:
    if param.default is param.empty:
        parser.add_argument(param.name)
        return
    options_by_type = {
        bool: {"action": "store_true"},
        int: {"type": int},
        date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
        Sequence: {"nargs": "*", "metavar": "NAME"},
        Mapping: {"type": json.loads, "metavar": "JSON"},
    }
    param_type = typing.get_origin(param.annotation) or param.annotation
    if type(None) in typing.get_args(param.annotation):
        param_type = typing.get_origin(typing.get_args(param.annotation)[0])
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        default=param.default,
        help="default: %(default)s",
        **options_by_type.get(param_type, {}),
        **_CHOICES.get(param.name, {}),
    )


def _resolve_output_folder(
    spark: SparkSession, save_to: str, arguments: Mapping[str, object]
) -> Folder:
    """Return the output folder, rejecting any the command uses to avoid overwriting its input."""
    used_dirs = [
        path for name, path in arguments.items() if name.endswith("_dir") and path
    ]
    if any(
        Folder(spark, path).is_same_as(Folder(spark, save_to)) for path in used_dirs
    ):
        raise FileExistsError(
            f"{save_to} is in use by this command; save to another folder"
        )
    return output_folder(spark, save_to)


def _sort_order(spec: str) -> Column:
    name = spec.removesuffix(":desc")
    return F.asc_nulls_last(name) if name == spec else F.desc_nulls_last(name)
