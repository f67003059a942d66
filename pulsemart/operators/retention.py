"""Cohort retention analysis, with cohorts defined by each user's first active day."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    datediff,
    exp,
    explode,
    first,
    lag,
    lit,
    log,
    regr_intercept,
    regr_slope,
    row_number,
    sequence,
    when,
)

from pulsemart.functions.measures import count_measures, sum_columns
from pulsemart.functions.numbers import ratio
from pulsemart.periods import DAY, Period, before
from pulsemart.sources.logs import Logs, filter_valid_events

# Acquisition sources included in retention reports: paid and organic.
SOURCES = ("ads", "organic")

_USER_KEY = ["service", "user_id"]
_COHORT_KEYS = ["service", "source", "start_date"]


def first_seen(logs: Logs) -> DataFrame:
    """Return first and last active dates, event count and latest load time per service and user."""
    return (
        filter_valid_events(logs.events())
        .groupBy(*_USER_KEY)
        .agg(
            F.min("event_date").alias("start_date"),
            F.max("event_date").alias("last_date"),
            *count_measures("events"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def merge_first_seen(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge two ``first_seen`` tables computed from disjoint sets of log rows."""
    return (
        existing.unionByName(incoming)
        .groupBy(*_USER_KEY)
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("last_date").alias("last_date"),
            *sum_columns("events"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )


def _user_visits(logs: Logs, period: Period) -> DataFrame:
    """Return each user's distinct date-source pairs and first active date within ``period``."""
    return (
        filter_valid_events(logs.during(period).events())
        .select(*_USER_KEY, "event_date", "source")
        .distinct()
        .withColumn(
            "start_date", F.min("event_date").over(Window.partitionBy(*_USER_KEY))
        )
    )


def _count_cohort_users(visits: DataFrame) -> DataFrame:
    group_keys = ["service", "event_date", "start_date", "source"]
    return visits.groupBy(*group_keys).agg(count("*").alias("users"))


def cohort_counts(
    logs: Logs, period: Period, start_dates: DataFrame | None = None
) -> DataFrame:
    """Count users first seen in ``period`` by service, activity date, start date and source.

    Excluding existing users requires a scan of all earlier history, unless a maintained
    ``first_seen`` table is passed as ``start_dates``.
    """
    if start_dates is None:
        prior_events = filter_valid_events(
            logs.during(before(period.first_day)).events()
        )
        prior_users = prior_events.select(*_USER_KEY).distinct()
    else:
        prior_users = start_dates.where(col("start_date") < period.first_day)
    return _count_cohort_users(
        _user_visits(logs, period).join(prior_users, _USER_KEY, "left_anti")
    )


def legacy_cohort_counts(logs: Logs, period: Period) -> DataFrame:
    """Compute the legacy report's ``cohort_counts``, treating every user in the period as new."""
    return _count_cohort_users(_user_visits(logs, period))


def retention_rates(cohorts: DataFrame) -> DataFrame:
    """Compute each cohort's daily active users as a share of those on its first reported day.

    The source comes from each day's activity, so a rate can exceed 1 if users change source.
    """
    cohort_window = Window.partitionBy(*_COHORT_KEYS).orderBy("event_date")
    return (
        cohorts.where(col("source").isin(*SOURCES))
        .select(
            *_COHORT_KEYS,
            "event_date",
            datediff("event_date", "start_date").alias("day"),
            (row_number().over(cohort_window) - 1).alias("row_index"),
            "users",
            first("users").over(cohort_window).alias("cohort_size"),
        )
        .withColumn("rate", ratio("users", "cohort_size"))
    )


def retention_matrix(cohorts: DataFrame, period: Period) -> DataFrame:
    """Pivot to one heatmap row per cohort, with ``rate_1``, ``rate_2``... for the period's days."""
    rate_cols = [
        F.max(when(col("event_date") == day, col("rate"))).alias(f"rate_{day_number}")
        for day_number, day in enumerate(period.days(), start=1)
    ]
    return (
        retention_rates(cohorts).groupBy(*_COHORT_KEYS, "cohort_size").agg(*rate_cols)
    )


def retention_curve(logs: Logs, run_date: date) -> DataFrame:
    """Compute day-N retention across all cohorts, by service and first-touch source.

    Users are ``eligible`` for day N only if that day ended before ``run_date``.
    """
    user_window = Window.partitionBy(*_USER_KEY).orderBy(
        "first_time", asc_nulls_last("source")
    )
    start_date = first("event_date").over(user_window)
    cohorts = (
        filter_valid_events(logs.during(before(run_date)).events())
        .groupBy(*_USER_KEY, "event_date", "source")
        .agg(F.min("time").alias("first_time"))
        .select(
            "service",
            first("source").over(user_window).alias("source"),
            start_date.alias("start_date"),
            datediff("event_date", start_date).alias("active_on"),
            lag("event_date")
            .over(user_window)
            .eqNullSafe(col("event_date"))
            .alias("same_day"),
        )
        .where(col("source").isin(*SOURCES) & ~col("same_day"))
        .groupBy(*_COHORT_KEYS, "active_on")
        .agg(count("*").alias("users"))
    )

    # Day 0 includes the whole cohort, so it provides the eligible count for every later day.
    active_on = col("active_on")
    users = col("users")
    is_day_zero = active_on == 0
    last_day = when(is_day_zero, datediff(lit(run_date - DAY), "start_date"))
    return (
        cohorts.withColumn(
            "day", explode(sequence(active_on, last_day.otherwise(active_on)))
        )
        .groupBy("service", "source", "day")
        .agg(
            F.sum(when(is_day_zero, users)).alias("eligible"),
            F.sum(when(active_on == col("day"), users).otherwise(0)).alias("retained"),
        )
        .withColumn("rate", ratio("retained", "eligible"))
    )


def fit_retention_decay(curve: DataFrame, horizon: int = 60) -> DataFrame:
    """Fit ``rate = exp(intercept) * day ** slope`` to a ``retention_curve`` and extrapolate it."""
    log_rate, log_day = log("rate"), log("day")
    return (
        curve.where((col("day") >= 1) & (col("rate") > 0))
        .groupBy("service", "source")
        .agg(
            count("*").alias("points"),
            regr_intercept(log_rate, log_day).alias("intercept"),
            regr_slope(log_rate, log_day).alias("slope"),
        )
        .where(col("points") >= 2)
        .withColumn(
            f"day_{horizon}_rate", exp("intercept") * F.pow(lit(horizon), "slope")
        )
    )
