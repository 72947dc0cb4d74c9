"""Run one job or query by name."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

from offerloom import plans, streaming
from offerloom.config import ConfigError, load_config
from offerloom.functions.lineage import scratch_space
from offerloom.operators.holdout import HoldoutError
from offerloom.plans.run import build_dry_run_config
from offerloom.session import build_session
from offerloom.sources.schemas import SchemaError


def available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the functions in `plans` and `streaming` whose first parameters are `spark` and `source`, by name."""
    modules = (
        import_module(module.name)
        for package in (plans, streaming)
        for module in iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, run the job, and write or show its result."""
    jobs = available_jobs()
    parser = _build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("offerloom").setLevel(logging.INFO)
    try:
        config = (
            load_config(args.config)
            if args.config
            else build_dry_run_config(args.tables)
        )
        if args.run_time:
            config = replace(config, run_time=args.run_time)
        logging.getLogger(__name__).info(
            "%s with --run-time %s", args.job, config.run_time.isoformat()
        )
        spark = build_session(f"offerloom {args.job}")
        with scratch_space(spark):
            result_df = jobs[args.job](spark, config)
            if args.output:
                result_df.write.parquet(args.output)
            else:
                result_df.show()
    except (ConfigError, HoldoutError, SchemaError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    summaries = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in jobs.items()
    )
    parser = argparse.ArgumentParser(
        prog="offerloom",
        description=__doc__,
        epilog=f"jobs:\n{summaries}".replace("%", "%%"),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs listed below"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--config",
        metavar="FILE",
        help="TOML file naming the sources, serving table and settings",
    )
    source_group.add_argument(
        "--tables", metavar="FOLDER", help="folder of Parquet tables, for a trial run"
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="new folder for the result; by default a sample is shown",
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="give the same time again to restart a run",
    )
    return parser
