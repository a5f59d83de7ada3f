"""CLI that exposes each job and named query as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from importlib import import_module
from pkgutil import iter_modules
from types import ModuleType
from typing import Literal, get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

from gleanery import plans, streaming
from gleanery.streaming.runner import AVAILABLE_NOW, Schedule

JOB_PACKAGES = (plans, streaming)
MAX_DISPLAY_ROWS = 50


def discover_commands(
    packages: Sequence[ModuleType],
) -> Iterator[tuple[str, Callable[..., DataFrame]]]:
    """Yield the command name and function of each ``run_*`` job and each ``data_dir`` query."""
    for package in packages:
        for module_info in iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in vars(import_module(module_info.name)).items():
                is_local = (
                    inspect.isfunction(function)
                    and function.__module__ == module_info.name
                )
                if is_local and (name.startswith("run_") or _is_query(function)):
                    yield name.replace("_", "-"), function


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters) == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
        and not function.__name__.startswith("_")
    )


def build_parser(
    packages: Sequence[ModuleType] = JOB_PACKAGES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and query, using docstrings as help text."""
    parser = argparse.ArgumentParser(prog="gleanery")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands(packages):
        description = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(function=function, save=None)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(subparser, parameter)
        if _is_query(function):
            subparser.add_argument(
                "--save", metavar="PATH", help="write the result as Parquet"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = parameter.annotation
    if arg_type is Schedule:
        parser.add_argument(
            "--every", help="keep watching at an interval such as '1 minute'"
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=AVAILABLE_NOW.files_per_batch
        )
    elif arg_type is bool:
        parser.add_argument(flag, action="store_true")
    elif get_origin(arg_type) is dict:
        parser.add_argument(
            flag, nargs=2, metavar=("KIND", "PATH"), required=True, action=_Entry
        )
    elif get_origin(arg_type) is Literal:
        parser.add_argument(flag, choices=get_args(arg_type), default=parameter.default)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=arg_type, required=True)
    else:
        parser.add_argument(
            flag, type=arg_type, default=parameter.default, help="default %(default)r"
        )


class _Entry(argparse.Action):
    """Collect repeated ``--option KEY VALUE`` arguments into a dictionary."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        key, value = values
        setattr(
            namespace, self.dest, {**(getattr(namespace, self.dest) or {}), key: value}
        )


def main(
    argv: Sequence[str] | None = None, packages: Sequence[ModuleType] = JOB_PACKAGES
) -> None:
    """Run one command, then save its result or show its first rows."""
    options = vars(build_parser(packages).parse_args(argv))
    function = options.pop("function")
    output_path = options.pop("save")
    if "every" in options:
        options["schedule"] = Schedule(
            options.pop("every"), options.pop("files_per_batch")
        )
    result = function(SparkSession.builder.appName("gleanery").getOrCreate(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=60)
