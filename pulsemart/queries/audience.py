"""Exact and approximate queries for audience size and composition."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.models.clusters import activity_clusters
from pulsemart.operators import audience, profiles, sketches
from pulsemart.plans import audience_sketches
from pulsemart.plans.sessions import write_sessions
from pulsemart.queries import inputs
from pulsemart.session import new_scratch_path
from pulsemart.sources.logs import LogPaths


def dau_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users for the feed, the messenger and both services."""
    return audience.dau_by_service(inputs.logs(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact DAU and rolling WAU and MAU for each day."""
    return audience.rolling_active_users(inputs.logs(spark, data_dir))


def top_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by event count per service and day."""
    return audience.top_users(inputs.logs(spark, data_dir))


def both_audience_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily activity and receiver counts for feed users who messaged in the past week."""
    return audience.shared_audience(inputs.logs(spark, data_dir))


def weekly_user_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly counts of new, retained, reactivated and churned users."""
    return audience.weekly_growth_accounting(inputs.logs(spark, data_dir))


def messenger_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return messenger adoption counts and time to adoption for each feed cohort."""
    return audience.messenger_adoption(inputs.logs(spark, data_dir))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each user's gender, age, OS and source."""
    return profiles.profile_history(inputs.logs(spark, data_dir))


def user_activity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five activity clusters."""
    return activity_clusters(inputs.logs(spark, data_dir))


def approx_users_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per service and 15-minute bucket."""
    return sketches.approx_bucket_users(inputs.logs(spark, data_dir))


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate DAU, WAU and MAU."""
    return audience_sketches.update(
        spark, LogPaths.under(data_dir), new_scratch_path(spark)
    )


def approx_return_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the overlap in feed users for each pair of days."""
    return sketches.approx_day_overlap(inputs.feed(spark, data_dir))


def approx_events_per_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of events per user, by service and day."""
    return sketches.events_per_user_quantiles(inputs.logs(spark, data_dir))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return user sessions with their feed and messenger event counts."""
    return write_sessions(inputs.logs(spark, data_dir), new_scratch_path(spark))
