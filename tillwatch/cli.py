"""Command-line interface: ``tillwatch JOB DATA_DIR [options]``.

Each job's options are generated from its keyword-only parameters, and its help text from its
docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date
from enum import EnumMeta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.dates import utc_today
from tillwatch.jobs import (
    coverage,
    estimates,
    faults,
    keys,
    logs,
    profiles,
    rows,
    runs,
    settings,
    streams,
    trends,
    upkeep,
)
from tillwatch.runtime import build_session

Job = Callable[..., DataFrame]

_SUITE_MODULES = (runs, logs, settings)
_CHECK_MODULES = (rows, keys, coverage, trends, faults, profiles, estimates)
_STORAGE_MODULES = (upkeep, streams)


def all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in _SUITE_MODULES + _CHECK_MODULES + _STORAGE_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillwatch", description="Check point-of-sale feeds."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in all_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=docstring.splitlines()[0],
            description=docstring,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", type=int, default=40, metavar="ROWS", help="rows to print"
        )
        type_hints = typing.get_type_hints(job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, kind: type
) -> None:
    # Scheduled runs need the current date, not the fixed one that keeps library calls reproducible.
    default = utc_today() if parameter.name == "today" else parameter.default
    if kind is date:
        kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    elif kind is bool:
        kwargs = {"action": "store_true"}
    elif isinstance(kind, EnumMeta):
        kwargs = {"type": kind, "metavar": "|".join(member.value for member in kind)}
    elif typing.get_origin(kind) is Sequence:
        kwargs = {"nargs": "+", "metavar": "NAME"}
    else:
        kwargs = {"type": kind if kind in (int, float) else str}
    flag = "--" + parameter.name.replace("_", "-")
    parser.add_argument(flag, default=default, help="default: %(default)s", **kwargs)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then write its result as Parquet or print the first rows."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    job = options.pop("job")
    save_path = options.pop("save")
    num_rows = options.pop("show")
    result_df = job(SparkSession.getActiveSession() or build_session(), **options)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(num_rows, truncate=False)
