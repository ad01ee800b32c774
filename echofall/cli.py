"""Command-line interface: ``echofall <job> --data <folder> [--output <folder>] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame

from echofall.jobs import FOLDER_JOBS, JOBS
from echofall.session import build_session
from echofall.sinks.parquet import write_table
from echofall.sources.selection import Selection, TableSource

_COMMANDS = {**FOLDER_JOBS, **JOBS}

# Job parameters whose CLI option cannot be inferred from their default value.
_OPTIONS = {
    "data_dir": ("--data", {"help": "folder of the input tables"}),
    "input_dir": ("--input", {"help": "folder with one subfolder of files per radar"}),
    "list_path": (
        "--list",
        {"help": "text file with the path of a raw file on each line"},
    ),
    "sites_path": ("--sites", {"help": "Parquet table of radar sites"}),
    "volume_date": (
        "--volume-date",
        {"type": date.fromisoformat, "help": "only this day"},
    ),
    "levels_km": ("--levels-km", {"type": int, "nargs": "+"}),
    "interval": (
        "--interval",
        {"help": 'keep running, with a batch every e.g. "1 minute"'},
    ),
    "horizon": (
        "--horizon",
        {"help": 'ignore files older than the newest by e.g. "30 days"'},
    ),
    "recent_days": (
        "--recent-days",
        {"type": int, "help": "list only the newest day folders"},
    ),
}

# CLI options used to build a ``Selection``, keyed by field name.
_SELECTION_OPTIONS = {
    "sites": ("--site", {"nargs": "+", "default": (), "help": "only these radars"}),
    "days": (
        "--day",
        {"nargs": "+", "default": (), "type": date.fromisoformat, "help": "UTC"},
    ),
    "start": (
        "--start",
        {"type": datetime.fromisoformat, "help": "time of the first scan, UTC"},
    ),
    "end": (
        "--end",
        {"type": datetime.fromisoformat, "help": "time of the last scan, UTC"},
    ),
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _add_option_with_default(
    parser: argparse.ArgumentParser, name: str, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    kwargs = {"action": "store_true"} if default is False else {"type": type(default)}
    parser.add_argument(flag, default=default, help="default: %(default)r", **kwargs)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per job parameter or setting."""
    parser = argparse.ArgumentParser(
        "echofall", description="Weather-radar rainfall on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0]
        command = subparsers.add_parser(name, help=summary, description=job.__doc__)
        for parameter in _get_job_parameters(job):
            required = parameter.default is parameter.empty
            if parameter.name in _OPTIONS:
                flag, kwargs = _OPTIONS[parameter.name]
                command.add_argument(
                    flag,
                    dest=parameter.name,
                    required=required,
                    default=parameter.default,
                    **kwargs,
                )
            elif is_dataclass(parameter.default):
                for field in fields(parameter.default):
                    _add_option_with_default(
                        command, field.name, getattr(parameter.default, field.name)
                    )
            elif parameter.name != "output_dir":
                _add_option_with_default(command, parameter.name, parameter.default)
            if parameter.annotation == TableSource:
                for field_name, (flag, kwargs) in _SELECTION_OPTIONS.items():
                    command.add_argument(flag, dest=field_name, **kwargs)
        command.add_argument(
            "--output",
            dest="output_dir",
            required=name in FOLDER_JOBS,
            help="folder to write to",
        )
    return parser


def _run_job(options: dict) -> DataFrame:
    job, job_kwargs = _COMMANDS[options["job"]], {}
    for parameter in _get_job_parameters(job):
        if is_dataclass(parameter.default):
            overrides = {
                field.name: options[field.name] for field in fields(parameter.default)
            }
            job_kwargs[parameter.name] = replace(parameter.default, **overrides)
        elif parameter.annotation == TableSource:
            overrides = {
                field_name: options[field_name] for field_name in _SELECTION_OPTIONS
            }
            job_kwargs[parameter.name] = Selection(options[parameter.name], **overrides)
        else:
            job_kwargs[parameter.name] = options[parameter.name]
    result_df = job(build_session(), **job_kwargs)
    if options["output_dir"] and "output_dir" not in job_kwargs:
        return write_table(
            result_df, f"{options['output_dir']}/{options['job']}.parquet"
        )
    return result_df


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and show the first rows of its result.

    If ``--output`` is given and the job writes no files itself, the result is saved as Parquet.
    """
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("echofall").setLevel(logging.INFO)
    try:
        result_df = _run_job(vars(options))
    except FileNotFoundError as error:
        print(error, file=sys.stderr)
        return 1
    result_df.show()
    return 0
