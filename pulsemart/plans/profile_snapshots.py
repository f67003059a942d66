"""Daily snapshots of each user's latest profile, so that mart loads avoid a full history scan.

A snapshot covers log rows whose event time and load time both precede the snapshot date. Every
other row is newer on at least one of those columns, so Parquet statistics let scans skip the
covered data. A snapshot plus the newer rows gives exact results, however late a row arrives.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from pulsemart.operators.activity import PROFILE_COLUMNS, profiles_last_seen
from pulsemart.periods import before
from pulsemart.schemas import BIGINT, DATE, INT, STRING, TIMESTAMP, make_schema
from pulsemart.sinks.table import ShuffleStrategy, Table
from pulsemart.sources.logs import Logs

SNAPSHOTS_SCHEMA = make_schema(
    user_id=BIGINT, gender=INT, age=INT, os=STRING, time=TIMESTAMP, snapshot_date=DATE
)


def _covered_by_snapshot(snapshot_date: date) -> Column:
    return before(snapshot_date).holds("time") & before(snapshot_date).holds(
        "loaded_at"
    )


def _union_with_snapshot(
    snapshots: Table, snapshot_date: date | None, logs: Logs
) -> DataFrame:
    """Union the snapshot, if any, with profile observations from the log rows it does not cover."""
    if snapshot_date is None:
        return profiles_last_seen(logs)
    snapshot = (
        snapshots.read()
        .where(col("snapshot_date") == snapshot_date)
        .drop("snapshot_date")
    )
    return snapshot.unionByName(
        profiles_last_seen(logs.where(~_covered_by_snapshot(snapshot_date)))
    )


def _snapshot_table(logs: Logs, path: str) -> Table:
    return Table(
        logs.feed.sparkSession,
        path,
        SNAPSHOTS_SCHEMA,
        ("snapshot_date",),
        ShuffleStrategy.NONE,
    )


def _latest_snapshot_date(snapshots: Table, as_of: date) -> date | None:
    snapshot_dates = map(date.fromisoformat, snapshots.partition_values())
    return max((day for day in snapshot_dates if day <= as_of), default=None)


def read_observations_before(logs: Logs, path: str, day: date) -> DataFrame | None:
    """Return profile observations before ``day``, using the latest snapshot as of that date.

    Returns ``None`` if there is no snapshot on or before ``day``.
    """
    snapshots = _snapshot_table(logs, path)
    snapshot_date = _latest_snapshot_date(snapshots, day)
    return (
        _union_with_snapshot(snapshots, snapshot_date, logs.during(before(day)))
        if snapshot_date
        else None
    )


def advance_snapshot(logs: Logs, path: str, day: date) -> DataFrame:
    """Incrementally write the snapshot for a past ``day`` and return the observations before it.

    The result includes the latest profile of every user active before ``day``. The next run needs
    only the latest snapshot, so a storage lifecycle policy can safely expire older ones.
    """
    snapshots = _snapshot_table(logs, path)
    previous_date = _latest_snapshot_date(snapshots, day)
    if previous_date != day:
        snapshots.replace_partitions(
            _union_with_snapshot(
                snapshots, previous_date, logs.where(_covered_by_snapshot(day))
            )
            .groupBy("user_id")
            .agg(F.max(struct("time", *PROFILE_COLUMNS)).alias("latest"))
            .select("user_id", "latest.*", lit(day).alias("snapshot_date"))
        )
    return _union_with_snapshot(snapshots, day, logs.during(before(day)))
