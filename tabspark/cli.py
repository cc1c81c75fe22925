"""Command-line interface for running jobs: ``python -m tabspark JOB --data FOLDER [--output FOLDER]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tabspark import plans, streaming
from tabspark.session import build_session
from tabspark.sources.deliveries import import_files
from tabspark.sources.outputs import JobOutput
from tabspark.sources.tables import HOUSES, PASSENGERS

_JOB_ARGUMENTS = ["spark", "data_dir"]
_IMPORT = "import"
_DATASETS = {dataset.name: dataset for dataset in (PASSENGERS, HOUSES)}


def find_jobs(
    modules: Sequence[ModuleType] | None = None,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public ``(spark, data_dir, ...) -> DataFrame`` functions, keyed by name."""
    modules = modules or [
        importlib.import_module(f"{package.__name__}.{module_info.name}")
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(package.__path__)
        if module_info.name != "inputs"
    ]
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == _JOB_ARGUMENTS
        and inspect.signature(func, eval_str=True).return_annotation is DataFrame
    }


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument(
        "--output",
        help="the folder for the job's output; its result goes to 'result' there",
    )
    for param in inspect.signature(job).parameters.values():
        if param.name not in (*_JOB_ARGUMENTS, "output_dir"):
            is_string = param.annotation in ("str", "str | None")
            parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=str if is_string else json.loads,
                default=argparse.SUPPRESS,
                required=param.default is param.empty,
                metavar="TEXT" if is_string else "JSON",
            )


def _parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the folder of input tables")
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )

    parser = argparse.ArgumentParser(
        prog="tabspark", description="Run one job on a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    import_parser = subparsers.add_parser(
        _IMPORT, parents=[common], help="Make a dataset's input tables from CSV files."
    )
    import_parser.add_argument("dataset", choices=_DATASETS)
    import_parser.add_argument(
        "--train", required=True, help="the CSV file, or folder of files, with labels"
    )
    import_parser.add_argument(
        "--test", required=True, help="the CSV file, or folder of files, without labels"
    )
    for name, job in sorted(jobs.items()):
        doc = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, parents=[common], help=doc.splitlines()[0], description=doc
        )
        _add_job_options(job_parser, job)
    return parser


def _run_job(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    data: str,
    output: str | None,
    **options: Any,
) -> None:
    if "output_dir" in inspect.signature(job).parameters:
        options["output_dir"] = output
    result = job(spark, data, **options)
    if output:
        result = JobOutput(spark, job.__name__, output).table("result", result)
    result.show()


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] | None = None
) -> None:
    """Run the named job, write its result if an output directory is given, and show the first rows."""
    jobs = find_jobs(modules)
    options = vars(_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tabspark").setLevel(logging.INFO)
    name = options.pop("job")
    spark = build_session(options.pop("master"))
    if name == _IMPORT:
        import_files(
            spark,
            _DATASETS[options["dataset"]],
            options["train"],
            options["test"],
            options["data"],
        )
    else:
        _run_job(spark, jobs[name], **options)
