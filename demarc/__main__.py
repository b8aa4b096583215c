"""Command-line entry point: ``python -m demarc JOB DATA_DIR OUTPUT_DIR [options]``."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

import demarc
from demarc.catalog import JOBS
from demarc.session import session_builder
from demarc.sinks.store import Store

Jobs = Mapping[str, Callable[..., DataFrame]]


def build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its arguments from the job's signature."""
    parser = argparse.ArgumentParser(prog="demarc", description=demarc.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        _, *params = inspect.signature(job).parameters.values()
        for input_param in params:
            if input_param.default is input_param.empty:
                subparser.add_argument(input_param.name, help="where the input lies")
        subparser.add_argument("output_dir", help="folder for the result tables")
        for param in params:
            if param.default is not param.empty and param.name != "output_dir":
                flag = "--" + param.name.replace("_", "-")
                default = param.default
                subparser.add_argument(
                    flag,
                    default=default,
                    help="default: %(default)s",
                    **_infer_argument_options(param),
                )
    return parser


def _infer_argument_options(param: inspect.Parameter) -> dict:
    default = param.default
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if dataclasses.is_dataclass(default):
        return {
            "type": lambda text: dataclasses.replace(default, **json.loads(text)),
            "metavar": "JSON",
        }
    if default is None:
        return {"type": int if param.annotation.startswith("int") else str}
    return {"type": type(default)}


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the selected job. If it takes no ``output_dir``, write its result to a table named after the job."""
    job_args = vars(build_parser(jobs).parse_args(argv))
    name = job_args.pop("job")
    output_dir = job_args.pop("output_dir")
    spark = session_builder(name).getOrCreate()
    if "output_dir" in inspect.signature(jobs[name]).parameters:
        jobs[name](spark, output_dir=output_dir, **job_args)
    else:
        Store(spark, output_dir).write(name, jobs[name](spark, **job_args))


if __name__ == "__main__":
    main()
