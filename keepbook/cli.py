"""Command-line interface with one subcommand per job and options derived from its signature."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from keepbook import plans, streaming
from keepbook.operators.worklists import MAX_PAGE_SIZE
from keepbook.plans.accounts import NotScored
from keepbook.session import build_session

Job = Callable[..., DataFrame]

# Argument converters by type. Parameters of other types can only be set from Python.
_CONVERTERS = {
    str: str,
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
}


def discover_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions that take ``spark`` and ``data_dir`` first."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                is_public_definition = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                parameters = list(inspect.signature(function).parameters)
                if is_public_definition and parameters[:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="keepbook", description="Run a churn analytics job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of source tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        for parameter in [*inspect.signature(job).parameters.values()][2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and save its result as Parquet or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("keepbook").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", "WARN"))
    try:
        result_df = job(spark, **options)
    except NotScored as error:
        raise SystemExit(str(error)) from None
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(MAX_PAGE_SIZE if "limit" in options else 20, truncate=40)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    annotation = parameter.annotation
    value_type = (get_args(annotation) or [annotation])[0]
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name, type=_CONVERTERS[value_type])
    elif value_type in _CONVERTERS and not hasattr(parameter.default, "keys"):
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_CONVERTERS[value_type],
            nargs="+" if get_origin(annotation) is Sequence else None,
            default=parameter.default,
            help=_format_default_help(parameter.default),
        )


def _format_default_help(default: object) -> str | None:
    values = default if isinstance(default, tuple) else [default]
    return (
        f"default: {' '.join(map(str, values))}" if default not in (None, ()) else None
    )
