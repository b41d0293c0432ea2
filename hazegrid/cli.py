"""Command-line interface: ``python -m hazegrid JOB --input FOLDER --output FOLDER``."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Iterable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from hazegrid import plans, streaming
from hazegrid.ml.presets import MODEL_SIZES, ModelSize
from hazegrid.session import get_cluster_session, local_session
from hazegrid.storage.workspace import Workspace
from hazegrid.streaming.runner import Pace

Job = Callable[..., DataFrame]


def _model_size(name: str) -> ModelSize:
    if name not in MODEL_SIZES:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(MODEL_SIZES)}")
    return MODEL_SIZES[name]


# Job parameters that can be set from the command line. Each job exposes only those in its signature.
_OPTIONS = {
    "split_date": {"type": date.fromisoformat, "help": "first test day, as yyyy-mm-dd"},
    "size": {
        "type": _model_size,
        "metavar": "|".join(MODEL_SIZES),
        "help": "size of the tree models (full)",
    },
    "bundle_dir": {"metavar": "FOLDER", "help": "a saved bundle to score with"},
    "max_rounds": {"type": int, "help": "most trees to boost"},
    "excluded_stations": {
        "nargs": "*",
        "metavar": "NAME",
        "help": "stations to leave out",
    },
    "features": {"nargs": "*", "metavar": "COLUMN", "help": "a feature list to check"},
    "method": {"choices": ["triangular", "bilinear"], "help": "how to interpolate"},
    "town": {"help": "text in the names of the town's stations"},
    "n_stations": {"type": int, "help": "stations to list"},
    "n_rows": {"type": int, "help": "rows to draw"},
    "pace": {
        "type": lambda interval: Pace(interval=interval),
        "metavar": "INTERVAL",
        "help": "keep running and look for new files this often, such as '10 minutes'",
    },
}


def find_job_modules() -> list[ModuleType]:
    """Import and return the modules in the job packages, excluding ``*_sql`` and ``trials`` modules."""
    module_names = (
        module.name
        for package in (plans, streaming)
        for module in _iter_package_modules(package)
    )
    return [
        importlib.import_module(name)
        for name in module_names
        if not name.endswith(("_sql", ".trials"))
    ]


def _iter_package_modules(package: ModuleType) -> Iterable[pkgutil.ModuleInfo]:
    return pkgutil.iter_modules(package.__path__, f"{package.__name__}.")


def find_jobs(modules: Sequence[ModuleType] = ()) -> dict[str, Job]:
    """Return the jobs defined in ``modules`` (all job modules by default), keyed by name.

    A job is a public function whose first parameters are ``(spark, input_dir)`` and whose return type is DataFrame.
    """
    jobs = {}
    for module in modules or find_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            has_job_params = list(signature.parameters)[:2] == ["spark", "input_dir"]
            if (
                is_local_public
                and has_job_params
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return jobs


def build_parser(modules: Sequence[ModuleType] = ()) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hazegrid", description="Estimate PM2.5 from satellite and weather data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = subparsers.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        command.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="folder with the input tables",
        )
        command.add_argument(
            "--output",
            required=True,
            metavar="FOLDER",
            help="folder for tables, models and reports",
        )
        for option in filter(_OPTIONS.get, inspect.signature(job).parameters):
            command.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **_OPTIONS[option],
            )
    return parser


def main(argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = ()) -> None:
    """Run a job and show its first rows. If it has no ``output_dir`` parameter, write the result under the job name."""
    options = vars(build_parser(modules).parse_args(argv))
    job, input_dir, output_dir = (
        options.pop(name) for name in ("job", "input", "output")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    # spark-submit starts the JVM first and passes the Py4J gateway port to Python.
    spark = (
        get_cluster_session()
        if "PYSPARK_GATEWAY_PORT" in os.environ
        else local_session()
    )
    if "output_dir" in inspect.signature(job).parameters:
        result = job(spark, input_dir, output_dir, **options)
    else:
        result = Workspace(spark, output_dir).write(
            job.__name__, job(spark, input_dir, **options)
        )
    result.show()
