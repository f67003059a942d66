"""Load and maintenance jobs for the mart table, which is partitioned by ``event_date``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pulsemart.operators import activity
from pulsemart.operators.mart import deduplicate_loads, reconcile, slice_activity
from pulsemart.periods import Period, yesterday
from pulsemart.plans.profile_snapshots import advance_snapshot, read_observations_before
from pulsemart.schemas import MART_SCHEMA
from pulsemart.session import materialize
from pulsemart.sinks.table import Table
from pulsemart.sources.logs import LogSource


def open_mart(spark: SparkSession, path: str) -> Table:
    """Open the mart at ``path``, creating it if missing and completing any interrupted rewrite."""
    mart = Table(spark, path, MART_SCHEMA)
    mart.create_if_absent()
    mart.recover()
    return mart


def _resolve_profiles_path(mart_path: str, profiles_path: str | None) -> str:
    return profiles_path or f"{mart_path}/_state/profiles"


def load_day(
    spark: SparkSession,
    source: LogSource,
    mart_path: str,
    run_date: date,
    profiles_path: str | None = None,
) -> DataFrame:
    """Load the day before ``run_date``, overwriting its partition, and return its rows.

    A receiver's profile comes from their own latest event, regardless of its age. Profiles are
    snapshotted under the mart or at ``profiles_path``, so only the first run scans all history.
    """
    period = yesterday(run_date)
    logs = source.read(spark)
    profiles = advance_snapshot(
        logs, _resolve_profiles_path(mart_path, profiles_path), period.first_day
    )
    mart = open_mart(spark, mart_path)
    mart.replace_partitions(
        slice_activity(activity.activity_during(logs, period, profiles))
    )
    return mart.read().where(period.touches("event_date"))


def append_legacy_day(
    spark: SparkSession, source: LogSource, mart_path: str, run_date: date
) -> DataFrame:
    """Append the legacy metrics for the day before ``run_date`` and return the appended rows.

    Like the legacy job, this is append-only and not idempotent: a rerun duplicates the day's rows.
    """
    logs = source.read(spark).during(yesterday(run_date))
    metrics = materialize(slice_activity(activity.legacy_user_activity(logs)))
    open_mart(spark, mart_path).append(metrics)
    return metrics


def backfill(
    spark: SparkSession,
    source: LogSource,
    mart_path: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Rebuild a date range (all dates by default) in one pass over the logs and return its rows."""
    period = Period.of_days(first_day, last_day)
    logs = source.read(spark)
    mart = open_mart(spark, mart_path)
    mart.replace_partitions(slice_activity(activity.activity_during(logs, period)))
    return mart.read().where(period.touches("event_date"))


def refresh_late_days(
    spark: SparkSession,
    source: LogSource,
    mart_path: str,
    loaded_since: datetime,
    profiles_path: str | None = None,
) -> DataFrame:
    """Rebuild the partitions with events loaded since ``loaded_since`` and return the full mart.

    Reuses the profile snapshots written by ``load_day`` to avoid scanning earlier history.
    """
    logs = source.read(spark)
    new_events = activity.filter_mart_events(
        logs.where(Period(start=loaded_since).holds("loaded_at"))
    ).events()
    affected_days = [
        day for (day,) in new_events.select("event_date").distinct().collect()
    ]
    mart = open_mart(spark, mart_path)
    if affected_days:
        prior_profiles = read_observations_before(
            logs, _resolve_profiles_path(mart_path, profiles_path), min(affected_days)
        )
        mart.replace_partitions(
            slice_activity(activity.activity_on(logs, affected_days, prior_profiles))
        )
    return mart.read()


def find_mismatched_days(
    spark: SparkSession, source: LogSource, mart_path: str
) -> DataFrame:
    """Return log dates that are missing, duplicated or mismatched in the mart, in date order."""
    reconciliation = reconcile(open_mart(spark, mart_path).read(), source.read(spark))
    return reconciliation.where(col("status") != "sound").orderBy("event_date")


def deduplicate_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """Deduplicate the mart to one row per day and slice.

    Only partitions with duplicates are rewritten. Returns the deduplicated rows, each with its
    original row count in ``copies``.
    """
    mart = open_mart(spark, mart_path)
    deduplicated = materialize(deduplicate_loads(mart.read()))
    max_copies = F.max("copies").over(Window.partitionBy("event_date"))
    rows_to_rewrite = deduplicated.withColumn("most_copies", max_copies).where(
        col("most_copies") > 1
    )
    mart.rewrite(lambda: rows_to_rewrite)
    return deduplicated
