"""Helpers for declaring subcommands, and shared CLI options."""

import time
from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from typing import Any

from pyspark.sql import SparkSession

from knockwatch.plans.result import JobResult
from knockwatch.settings import DEFAULT_RULE, MIN_FAILED
from knockwatch.sources.text_files import CLOCKS

Option = tuple[str, dict[str, Any]]
Job = Callable[[SparkSession, Namespace], JobResult]


class UsageError(Exception):
    """Raised for an invalid combination of options."""


@dataclass(frozen=True)
class Command:
    """A subcommand's job function and options."""

    job: Job
    options: tuple[Option, ...]

    @property
    def name(self) -> str:
        return self.job.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Job], Command]:
    """Decorate a function as a subcommand named after it, with its docstring as the help text."""
    return lambda job: Command(job, options)


def option(name: str, description: str, **kwargs: Any) -> Option:
    default_suffix = (
        " (default: %(default)s)" if kwargs.get("default") is not None else ""
    )
    return name, {"help": description + default_suffix, **kwargs}


def number(name: str, description: str, default: int | None = None) -> Option:
    return option(name, description, type=int, default=default)


def clock(default: str) -> Option:
    description = (
        "time of a line in a log file: of this run, of its file, or its own stamp"
    )
    return option("--clock", description, choices=CLOCKS, default=default)


def resolve_now(args: Namespace) -> int:
    """Return `--now` in epoch seconds, defaulting to the current time."""
    return int(time.time()) if args.now is None else args.now


LOGS = option(
    "logs", "log file or folder tree, plain or gzip, or a Parquet table of lines"
)
ZONE = option(
    "zone", "landing zone, a folder in one, or a Parquet table of landed lines"
)
RECORDS = option(
    "records", "landing zone, compacted zone, or a Parquet table of records"
)
VIEW = option("view", "folder of the batch view")
STATE = option(
    "state", "folder of a consumer or of backfilled alerts, or a Parquet store export"
)
OUTPUT = option("output", "folder to write to")
DAY = option("--day", "only this day's folders, as yyyy-mm-dd", type=date.fromisoformat)
REQUIRED_DAY = option("day", "the day, as yyyy-mm-dd", type=date.fromisoformat)
NOW = number("--now", "epoch second to take for the present, if not the clock's")
MIN_FAILED_OPTION = number(
    "--min-failed", "failures that make a repeat offender", MIN_FAILED
)
THRESHOLD = number(
    "--threshold", "failures per window that alert", DEFAULT_RULE.threshold
)
TOP = number("--top", "rows to report", 20)
YEAR = number(
    "--year", "year of the stamps under --clock log, if not told from the file's time"
)
