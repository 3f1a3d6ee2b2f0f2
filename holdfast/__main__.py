"""Run a built-in job: ``python -m holdfast <job> <data_dir> [options]``."""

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

from holdfast import plans, streaming

JobRegistry = dict[str, Callable[..., DataFrame]]

# These parameters take Python objects, so they are not exposed as CLI options.
_PYTHON_ONLY_PARAMS = ("models", "settings")


def find_module_jobs(module: ModuleType) -> JobRegistry:
    """Return the module's public functions whose first two parameters are ``spark`` and ``data_dir``."""
    return {
        name: job
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
        if list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def discover_jobs() -> JobRegistry:
    """Return all jobs defined in the ``plans`` and ``streaming`` packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            jobs |= find_module_jobs(importlib.import_module(module_info.name))
    return jobs


def _option_value(text: str) -> Any:
    """Parse an option value as JSON (e.g. numbers, lists and scenarios), falling back to the raw string."""
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _build_parser(offered: JobRegistry) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="holdfast", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in offered.items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        command.add_argument(
            "--save-to",
            help="write the result as a new Parquet table instead of showing some rows",
        )
        for option in list(inspect.signature(job).parameters)[2:]:
            if option not in _PYTHON_ONLY_PARAMS:
                arg_type = str if option.endswith("_dir") else _option_value
                command.add_argument(
                    f"--{option.replace('_', '-')}",
                    type=arg_type,
                    default=argparse.SUPPRESS,
                )
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Parse the command line and run the job. Cluster settings come from ``spark-submit`` or Spark's defaults."""
    options = vars(_build_parser(offered or discover_jobs()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("holdfast").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"holdfast {job.__name__}").config(
        "spark.ui.enabled", "false"
    )
    result_df = job(SparkSession.getActiveSession() or builder.getOrCreate(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
