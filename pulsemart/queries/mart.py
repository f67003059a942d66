"""Queries for the daily mart, its intermediate tables, and its load and maintenance jobs."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators import activity
from pulsemart.operators.cube import feed_cube
from pulsemart.operators.mart import reconcile, slice_activity
from pulsemart.periods import DAY, midnight
from pulsemart.plans import daily_mart
from pulsemart.queries import inputs
from pulsemart.queries.inputs import RUN_DATE, YESTERDAY
from pulsemart.session import new_scratch_path
from pulsemart.sources.logs import LogPaths, in_period


def _yesterday_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.activity_during(inputs.logs(spark, data_dir), YESTERDAY)


def _seed_mart(spark: SparkSession, data_dir: str) -> str:
    """Create a scratch mart table seeded with the mart history and return its path."""
    mart = daily_mart.open_mart(spark, new_scratch_path(spark))
    mart.append(inputs.mart_history(spark, data_dir))
    return mart.path


def user_feed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's views and likes per user and profile."""
    return activity.user_feed(inputs.feed(spark, data_dir).where(in_period(YESTERDAY)))


def user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six mart measures per day, user and profile."""
    return activity.user_activity(inputs.logs(spark, data_dir))


def legacy_user_message_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's message counts per sender and profile, using the legacy logic."""
    messages = inputs.messages(spark, data_dir)
    return activity.legacy_user_messages(messages.where(in_period(YESTERDAY)))


def legacy_user_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's mart measures per user and profile, using the legacy logic."""
    return activity.legacy_user_activity(inputs.logs(spark, data_dir).during(YESTERDAY))


def daily_dimension_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yesterday's mart rows without writing them."""
    return slice_activity(_yesterday_activity(spark, data_dir))


def legacy_daily_dimension_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yesterday's legacy mart rows without writing them."""
    return slice_activity(legacy_user_activity_daily(spark, data_dir))


def slice_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's activity by gender."""
    return slice_activity(_yesterday_activity(spark, data_dir), ["gender"])


def slice_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's activity by age group."""
    return slice_activity(_yesterday_activity(spark, data_dir), ["age"])


def slice_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's activity by operating system."""
    return slice_activity(_yesterday_activity(spark, data_dir), ["os"])


def legacy_slice_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's legacy measures by gender."""
    return slice_activity(legacy_user_activity_daily(spark, data_dir), ["gender"])


def legacy_slice_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's legacy measures by age group."""
    return slice_activity(legacy_user_activity_daily(spark, data_dir), ["age"])


def legacy_slice_os(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yesterday's legacy measures by operating system."""
    return slice_activity(legacy_user_activity_daily(spark, data_dir), ["os"])


def feed_dimension_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed metrics for every combination of gender, age group, OS and source."""
    return feed_cube(inputs.feed(spark, data_dir))


def daily_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load yesterday's data into a mart table and return the stored rows."""
    return daily_mart.load_day(
        spark, LogPaths.under(data_dir), new_scratch_path(spark), RUN_DATE
    )


def legacy_daily_mart_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yesterday's legacy measures to a mart table."""
    log_paths = LogPaths.under(data_dir)
    return daily_mart.append_legacy_day(
        spark, log_paths, new_scratch_path(spark), RUN_DATE
    )


def daily_mart_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after two daily loads; the second reads a snapshot instead of history."""
    log_paths = LogPaths.under(data_dir)
    output_dir = new_scratch_path(spark)
    for run_date in (RUN_DATE - DAY, RUN_DATE):
        daily_mart.load_day(
            spark, log_paths, f"{output_dir}/mart", run_date, f"{output_dir}/profiles"
        )
    return daily_mart.open_mart(spark, f"{output_dir}/mart").read()


def daily_mart_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the mart for every day in the logs."""
    return daily_mart.backfill(spark, LogPaths.under(data_dir), new_scratch_path(spark))


def daily_mart_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing mart after rebuilding the days that received rows on the run date."""
    mart_path = _seed_mart(spark, data_dir)
    return daily_mart.refresh_late_days(
        spark, LogPaths.under(data_dir), mart_path, midnight(RUN_DATE)
    )


def mart_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the duplicate rows that repeated loads left in the existing mart."""
    return daily_mart.deduplicate_mart(spark, _seed_mart(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the mart against each logged day, flagging duplicate, missing or stale rows."""
    return reconcile(inputs.mart_history(spark, data_dir), inputs.logs(spark, data_dir))
