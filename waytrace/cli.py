"""Command-line interface: ``python -m waytrace <job> <source> [options]``.

Every function in ``waytrace.plans`` that takes ``(spark, source, ...)`` is exposed as a
subcommand, with its remaining parameters as options.
"""

from __future__ import annotations

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

import waytrace
from waytrace.plans import (
    learning,
    live,
    loading,
    maintenance,
    maps,
    networks,
    questions,
    raw_files,
    tracks,
    trips,
)
from waytrace.session import build_session

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    loading,
    questions,
    raw_files,
    maintenance,
    tracks,
    trips,
    maps,
    networks,
    learning,
    live,
)


def discover_jobs(modules: Sequence[ModuleType] = _JOB_MODULES) -> dict[str, Job]:
    """Return the jobs defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def build_parser(
    package: ModuleType, jobs: Mapping[str, Job]
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "source", help="folder of the store, delivery or arriving files"
        )
        _add_options(subparser, job)
        subparser.add_argument(
            "--show", type=int, default=20, help="number of result rows to print"
        )
        subparser.add_argument(
            "--save", help="new folder that takes the result, instead of printing"
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    package: ModuleType = waytrace,
    modules: Sequence[ModuleType] = _JOB_MODULES,
) -> None:
    jobs = discover_jobs(modules)
    options = vars(build_parser(package, jobs).parse_args(argv))
    job_name, n_rows, output_path = (
        options.pop(key) for key in ("job", "show", "save")
    )
    result_df = jobs[job_name](build_session(f"waytrace {job_name}"), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(n_rows, truncate=False)


def _add_options(parser: argparse.ArgumentParser, job: Job) -> None:
    type_hints = typing.get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        arg_type = next(
            iter(typing.get_args(type_hints[parameter.name])),
            type_hints[parameter.name],
        )
        kwargs = (
            {"action": argparse.BooleanOptionalAction}
            if arg_type is bool
            else {"type": arg_type}
        )
        if parameter.default is parameter.empty:
            kwargs["required"] = True
        elif parameter.default is not None:
            kwargs.update(default=parameter.default, help="default: %(default)s")
        parser.add_argument(f"--{parameter.name.replace('_', '-')}", **kwargs)
