"""Command-line interface: ``python -m clickweave JOB --input FOLDER [--output FOLDER] [--settings FILE]``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import sys
import tomllib
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickweave.session import build_session
from clickweave.settings import SettingsError
from clickweave.sources.schemas import SchemaError
from clickweave.sources.tables import write_table

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "events",
    "sessions",
    "clients",
    "pages",
    "commerce",
    "attribution",
    "ads",
    "streaming",
    "estimates",
    "learning",
)


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from all packages, keyed by name."""
    modules = [
        importlib.import_module(f"clickweave.{package}.jobs") for package in _PACKAGES
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a ``jobs`` module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def run_job(
    spark: SparkSession,
    job: Job,
    data_dir: str,
    output_dir: str | None,
    options: Mapping[str, Any],
) -> DataFrame:
    """Run a job with ``options`` overriding its default settings.

    If the job does not write its own output, write its result under ``output_dir`` when one is given.
    """
    parameters = inspect.signature(job).parameters
    job_kwargs = (
        {"settings": parameters["settings"].default.updated(options)}
        if "settings" in parameters
        else {}
    )
    if "output_dir" in parameters:
        return job(spark, data_dir, output_dir=output_dir, **job_kwargs)
    result = job(spark, data_dir, **job_kwargs)
    return write_table(result, f"{output_dir}/{job.__name__}") if output_dir else result


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job and return the exit status."""
    jobs = jobs or discover_jobs()
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickweave").setLevel(logging.INFO)
    try:
        options = _read_options(args.settings) if args.settings else {}
        spark = build_session(args.cores)
        result = run_job(spark, jobs[args.job], args.input, args.output, options)
    except (SettingsError, SchemaError) as error:
        print(f"clickweave: {error}", file=sys.stderr)
        return 2
    if args.show or not args.output:
        result.show(truncate=40)
    return 0


def _read_options(path: Path) -> dict[str, Any]:
    try:
        return tomllib.loads(path.read_text())
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise SettingsError(f"cannot read {path}: {error}") from error


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="clickweave",
        epilog=f"jobs:\n{summaries}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument(
        "--input",
        required=True,
        metavar="FOLDER",
        help="the folder of the input tables",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="where to store tables; without it nothing is kept",
    )
    parser.add_argument(
        "--settings",
        type=Path,
        metavar="FILE",
        help="a TOML file that overrides the job's settings",
    )
    parser.add_argument(
        "--show",
        action="store_true",
        help="print the first rows, as a run without --output does",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on so many local cores instead of spark-submit's cluster",
    )
    return parser
