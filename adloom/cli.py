"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from adloom.days import DayRange, parse_day, parse_days
from adloom.plans import (
    attribution,
    counters,
    embeddings,
    linear_models,
    metrics,
    network_models,
    profile_features,
    profile_store,
    sample_files,
    samples,
    scoring,
    serving,
    signatures,
    vocabulary,
)
from adloom.session import build_session
from adloom.streaming import logs, model

_JOB_MODULES = (
    samples,
    attribution,
    profile_store,
    profile_features,
    counters,
    sample_files,
    signatures,
    serving,
    vocabulary,
    embeddings,
    linear_models,
    network_models,
    scoring,
    metrics,
    logs,
    model,
)
# argparse settings for each parameter type. Rules and training plans can only be set from Python.
_OPTIONS = {
    bool: {"action": "store_true"},
    Sequence[str]: {"nargs": "+"},
    Sequence[int]: {"nargs": "+", "type": int},
    DayRange: {"type": parse_days, "metavar": "FIRST[:LAST]"},
    date: {"type": parse_day, "metavar": "DAY"},
    int: {"type": int},
    str: {},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules that return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and get_type_hints(function)["return"] is DataFrame
    }


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--local-cores",
        type=int,
        help="run on this machine instead of the submitted cluster",
    )
    common.add_argument(
        "--result-dir", help="also write the job's result to this new Parquet folder"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        help="how many result rows to print (default: 20)",
    )
    parser = argparse.ArgumentParser(
        prog="adloom", description="Spark jobs for ad samples, features and models."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        job_doc = inspect.getdoc(job).replace("``", "")
        command = commands.add_parser(
            name, parents=[common], help=job_doc.splitlines()[0], description=job_doc
        )
        type_hints = get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            candidate_types = (
                type_hints[parameter.name],
                *get_args(type_hints[parameter.name]),
            )
            if option_specs := [
                _OPTIONS[param_type]
                for param_type in candidate_types
                if param_type in _OPTIONS
            ]:
                flag = "--" + parameter.name.replace("_", "-")
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag,
                    required=required,
                    default=argparse.SUPPRESS,
                    **option_specs[0],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    name, cores, result_dir, show_limit = (
        options.pop(key) for key in ("job", "local_cores", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("adloom").setLevel(logging.INFO)
    spark = build_session(f"adloom {name}", cores)
    result_df = discover_jobs()[name](spark, **options)
    if result_dir:
        result_df.write.parquet(result_dir)
        result_df = spark.read.parquet(result_dir)
    if show_limit:
        result_df.show(show_limit)
