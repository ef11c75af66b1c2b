"""Command-line interface: ``python -m ludolens JOB --data DIR [--output DIR] [--set NAME=VALUE ...]``."""

import argparse
import dataclasses
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from ludolens.jobs import discover_jobs
from ludolens.session import build_session
from ludolens.sources.warehouse import Warehouse, Write

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def _build_parser(jobs: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ludolens", description="Run a job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        params = [
            key
            for key in inspect.signature(job).parameters
            if key not in ("spark", "data_dir", "output_dir")
        ]
        subparser.add_argument(
            "--data", required=True, help="the folder of input tables, or a warehouse"
        )
        subparser.add_argument(
            "--output",
            help="the warehouse for the job's tables and its result, <job>_result",
        )
        subparser.add_argument(
            "--set",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help=f"a parameter, as JSON, plain text or @file: {', '.join(params) or 'this job has none'}",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="how many result rows to print",
        )
    return parser


def _parse_parameter_value(raw_value: str, annotation: type) -> typing.Any:
    """Parse a parameter value. ``@path`` reads it from a file, which keeps passwords off the command line."""
    if raw_value.startswith("@"):
        raw_value = Path(raw_value[1:]).read_text("utf-8")
    if annotation is str:
        return raw_value
    try:
        value = json.loads(raw_value)
    except json.JSONDecodeError:
        value = raw_value
    dataclass_types = [
        hint
        for hint in (annotation, *typing.get_args(annotation))
        if dataclasses.is_dataclass(hint)
    ]
    return dataclass_types[0](**value) if dataclass_types else value


def _parse_job_parameters(
    job: Callable[..., DataFrame], settings: Sequence[str]
) -> dict:
    """Parse settings into job keyword arguments. Dataclass parameters, such as ``pace``, take a JSON object."""
    type_hints = typing.get_type_hints(job)
    kwargs = {}
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name not in type_hints:
            raise ValueError(f"{job.__name__} has no parameter {name!r}")
        kwargs[name] = _parse_parameter_value(raw_value, type_hints[name])
    # Binding fails if a required parameter is missing.
    inspect.signature(job).bind(spark=None, data_dir=None, **kwargs)
    return kwargs


def main(argv: Sequence[str] | None = None, jobs: JobRegistry | None = None) -> None:
    """Run one job, save its result if an output location is given, and print the first rows."""
    jobs = jobs or discover_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    job = jobs[args.job]
    try:
        job_kwargs = _parse_job_parameters(job, args.set)
    except (OSError, TypeError, ValueError) as error:
        parser.error(str(error))
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = args.output

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ludolens").setLevel(logging.INFO)
    spark = build_session()
    result_df = job(spark, args.data, **job_kwargs)
    if args.output:
        result_write = Write(f"{args.job}_result", result_df)
        result_df = Warehouse(spark, args.output).save(result_write)[result_write.table]
    result_df.show(args.show, truncate=60)
