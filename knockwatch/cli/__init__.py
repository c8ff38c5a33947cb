"""Command-line interface with one subcommand per job.

Exits with status 1 if a check fails and 2 if the arguments are invalid.
"""

import argparse
import logging
from collections.abc import Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from knockwatch.cli import analysis, batch, live
from knockwatch.cli.options import Command, UsageError
from knockwatch.session import build_session
from knockwatch.sources.landing import LandingError
from knockwatch.sources.outputs import PathOverlapError
from knockwatch.sources.tables import FormatError

COMMANDS = [
    member
    for module in (batch, live, analysis)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "knockwatch", description="Threat analytics for SSH logins."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = command.job.__doc__
        subparser = subparsers.add_parser(
            command.name, help=summary, description=summary
        )
        subparser.set_defaults(job=command.job)
        for flag, kwargs in command.options:
            subparser.add_argument(flag, **kwargs)
    return parser


def format_report(report: dict[str, Any]) -> str:
    """Format a report as one `name: value` line per metric and one indented line per list row.

    Row values come from the logs and are attacker-controlled, so they are quoted and escaped.
    """
    lines = []
    for name, value in report.items():
        if isinstance(value, list):
            lines.append(f"{name}:")
            lines += [
                "".join(f"  {key}={cell!r}" for key, cell in row.items())
                for row in value
            ]
        else:
            lines.append(f"{name}: {value}")
    return "\n".join(lines)


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("knockwatch.streaming").setLevel(logging.INFO)
    try:
        result = args.job(SparkSession.getActiveSession() or build_session(), args)
        report, passed = result.report, result.passed
    except LandingError as error:
        report, passed = {"error": error}, False
    except (
        UsageError,
        PathOverlapError,
        FormatError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(str(error))
    print(format_report({**report, "result": "passed" if passed else "FAILED"}))
    return 0 if passed else 1
