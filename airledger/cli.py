"""Command-line interface. Each query in `airledger.plans` is a subcommand, with its parameters as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from airledger.plans import (
    areas,
    estimates,
    extracts,
    limits,
    loads,
    models,
    portal,
    quality,
    series,
    streams,
    studies,
    summaries,
    weather,
    workbooks,
)
from airledger.plans.inputs import Scope
from airledger.session import build_session
from airledger.sources.store import Table

_MODULES = (
    studies,
    summaries,
    limits,
    weather,
    series,
    extracts,
    quality,
    areas,
    estimates,
    models,
    portal,
    workbooks,
    loads,
    streams,
)


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """Return a query's parameters after the session and data directory, expanding ``scope`` into its fields."""
    query_params = dict(inspect.signature(query).parameters)
    scope_params = (
        inspect.signature(Scope).parameters if query_params.pop("scope", None) else {}
    )
    return [
        *list(query_params.values())[2:],
        *(field for name, field in scope_params.items() if name not in query_params),
    ]


def _argparse_options(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` options for a parameter from its type annotation."""
    if parameter.annotation is bool:
        return {"action": "store_true"}
    defaults = {
        "default": parameter.default,
        "help": f"default: {parameter.default}" if parameter.default else None,
    }
    if typing.get_origin(parameter.annotation) is Sequence:
        return {
            "nargs": "*",
            "type": typing.get_args(parameter.annotation)[0],
            **defaults,
        }
    return {"type": int if parameter.annotation is int else str, **defaults}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "airledger", description="Air-quality and weather reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in get_commands().items():
        description = inspect.getdoc(query)
        command = subparsers.add_parser(name, help=description, description=description)
        command.set_defaults(query=query)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        for parameter in _parameters(query):
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_argparse_options(parameter)
            )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="store the result as a table instead of previewing it",
        )
        command.add_argument(
            "--format",
            choices=["parquet", "csv"],
            default="parquet",
            help="of the saved table",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and preview or save its result."""
    options = vars(_build_parser().parse_args(argv))
    query = options.pop("query")
    path = options.pop("save")
    file_format = options.pop("format")
    spark = build_session()
    result = query(spark, **options)
    if path:
        table = Table(spark, path, file_format=file_format)
        table.replace(result)
        print(*table.locations())
    else:
        result.show(truncate=False)
