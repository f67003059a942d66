"""Job that writes the user sessions table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from pulsemart.operators.sessions import SESSION_GAP, sessionize
from pulsemart.sinks.table import ShuffleStrategy, Table
from pulsemart.sources.logs import Logs


def write_sessions(
    logs: Logs, path: str, session_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize the logs, overwrite the partition for ``session_gap`` and return the sessions.

    A late-arriving event can merge two sessions on any date, so all sessions are rewritten.
    """
    gap_seconds = int(session_gap.total_seconds())
    sessions = sessionize(logs, session_gap).withColumn(
        "pause_seconds", lit(gap_seconds)
    )
    table = Table(
        sessions.sparkSession,
        path,
        sessions.schema,
        ("pause_seconds",),
        ShuffleStrategy.NONE,
    )
    table.replace_partitions(sessions)
    return table.read().where(col("pause_seconds") == gap_seconds).drop("pause_seconds")
