"""Command-line interface, intended to be called by a scheduler.

Each command's options are derived from its function signature in ``commands``. This is the only
place where the run date and poll time default to the current time.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from pulsemart.commands import COMMANDS, LIVE_TABLES
from pulsemart.operators.bands import BANDS, Band
from pulsemart.queries.catalog import QUERIES
from pulsemart.session import build_session
from pulsemart.sources.database import DatabaseLogs
from pulsemart.sources.logs import LogPaths, LogSource

MAX_DISPLAY_ROWS = 50


def _log_source(text: str) -> LogSource:
    return DatabaseLogs() if text == "jdbc:" else LogPaths.under(text)


def _band(text: str) -> tuple[str, Band]:
    metric, a, n = text.split(":")
    if metric not in BANDS:
        raise argparse.ArgumentTypeError(f"the metrics are {', '.join(BANDS)}")
    return metric, Band(float(a), int(n))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


_OPTIONS = {
    "logs": {
        "type": _log_source,
        "help": "folder that holds both logs, or 'jdbc:' for a database",
    },
    "live_logs": {
        "type": LogPaths.under,
        "help": "folder in which files of both logs land",
    },
    "landed": {"type": LogPaths.under, "help": "folder that land-logs has filled"},
    "dumps": {
        "help": "folder with text files under service=feed and service=messenger"
    },
    "data": {"help": "folder that holds the tables"},
    "mart": {"help": "folder of the mart table"},
    "out": {"help": "folder for the results"},
    "outbox": {"help": "folder of the outbox"},
    "receipts": {"help": "table of the notices that were delivered"},
    "profiles": {"help": "folder for profile snapshots; inside the mart by default"},
    "first_seen": {
        "help": "folder for users' first days; under the results by default"
    },
    "settings": {"help": "JSON file that names the source, the logs and the mart"},
    "table": {"help": "name of the table in the database or catalog"},
    "chat": {"help": "chat to which notices are addressed"},
    "link": {"help": "dashboard that alerts point to"},
    "run_date": {
        "type": date.fromisoformat,
        "help": "day of the run; today in UTC by default",
    },
    "first_day": {"type": date.fromisoformat, "help": "the logs' first day by default"},
    "last_day": {"type": date.fromisoformat, "help": "the logs' last day by default"},
    "poll_time": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the poll; now by default",
    },
    "loaded_since": {
        "type": datetime.fromisoformat,
        "help": "UTC time of the last refresh",
    },
    "legacy": {"action": "store_true", "help": "count as the legacy system did"},
    "approximate": {"action": "store_true", "help": "estimate the user counts"},
    "fill_gaps": {"action": "store_true", "help": "count silent quarter-hours as zero"},
    "bands": {
        "type": _band,
        "nargs": "+",
        "metavar": "METRIC:A:N",
        "help": "changed settings",
    },
    "every": {
        "help": "trigger interval such as '1 minute'; without it, catch up and end"
    },
    "max_files": {"type": int, "help": "most files of each source in one batch"},
    "slack": {
        "type": _seconds,
        "help": "seconds by which rows may be out of arrival order",
    },
    "keep": {"choices": list(LIVE_TABLES), "help": "the table to keep current"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the ``command`` to call and its keyword arguments."""
    now = datetime.now(UTC)
    time_defaults = {"run_date": now.date(), "poll_time": now}
    parser = argparse.ArgumentParser(
        prog="pulsemart", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command_name = command.__name__.replace("_", "-")
        doc = command.__doc__
        subparser = subparsers.add_parser(
            command_name, help=doc, description=doc, allow_abbrev=False
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            default = time_defaults.get(name, parameter.default)
            kwargs = (
                {"required": True}
                if default is parameter.empty
                else {"default": default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **_OPTIONS[name], **kwargs
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command and show the first rows of its result."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    spark = SparkSession.getActiveSession() or build_session(
        f"pulsemart {command.__name__}"
    )
    command(spark, **options).show(MAX_DISPLAY_ROWS, truncate=120)
