"""The six monitored metrics, aggregated into 15-minute buckets.

A day has 96 buckets regardless of log volume, so downstream data size is bounded by the length of
the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lead,
    lit,
    unix_seconds,
    when,
)

from pulsemart.functions.clock import (
    floor_time,
    hour_minute,
    shift_timestamp,
    timestamp_sequence,
    utc_date,
)
from pulsemart.functions.frames import union_by_name
from pulsemart.functions.measures import (
    count_measures,
    measure_condition,
    approx_distinct_users,
    explode_service_and_app,
    sum_columns,
)
from pulsemart.functions.numbers import ratio
from pulsemart.periods import QUARTER_HOUR, Period
from pulsemart.schemas import APP, FEED, MESSENGER
from pulsemart.session import materialize
from pulsemart.sources.logs import Logs, filter_valid_events

FEED_METRICS = ("users_action", "views", "likes", "ctr")
MESSAGE_METRICS = ("users_mess", "messages")
METRICS = (*FEED_METRICS, *MESSAGE_METRICS)

BUCKET_CTR_PLACES = 2


def with_time_bucket(log: DataFrame) -> DataFrame:
    """Filter to valid events and add ``part_time``, the start of each event's 15-minute bucket."""
    return filter_valid_events(log).withColumn("part_time", floor_time("time"))


def with_ctr(buckets: DataFrame) -> DataFrame:
    """Add the click-through rate, rounded to two decimal places for monitoring."""
    return buckets.withColumn("ctr", ratio("likes", "views", BUCKET_CTR_PLACES))


def measure(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the six metrics by ``keys`` from the unioned logs, in batch or streaming mode.

    Both distinct counts share a single shuffle on the grouping keys and user.
    """
    totals = (
        events.groupBy(*keys, "user_id")
        .agg(*count_measures("feed_events", "views", "likes", "messages"))
        .groupBy(*keys)
        .agg(
            count_if(col("feed_events") > 0).alias("users_action"),
            count_if(col("messages") > 0).alias("users_mess"),
            *sum_columns("views", "likes", "messages"),
        )
    )
    return with_ctr(totals).select(*keys, *METRICS)


def estimate(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ``measure``, using sketches for both user counts to avoid a shuffle by user."""
    user = col("user_id")
    totals = events.groupBy(*keys).agg(
        approx_distinct_users(when(measure_condition("feed_events"), user)).alias(
            "users_action"
        ),
        approx_distinct_users(when(measure_condition("messages"), user)).alias(
            "users_mess"
        ),
        *count_measures("views", "likes", "messages"),
    )
    return with_ctr(totals).select(*keys, *METRICS)


def append_new_user_markers(events: DataFrame, new_users: DataFrame) -> DataFrame:
    """Union the events with one marker row, flagged ``is_newcomer``, per user to be counted."""
    return union_by_name(
        events.withColumn("is_newcomer", lit(False)),
        new_users.withColumn("is_newcomer", lit(True)),
    )


def aggregate_marked_events(marked_events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``append_new_user_markers`` output into the five counts, in additive form."""
    is_new_user = col("is_newcomer")
    is_message = measure_condition("messages")
    return marked_events.groupBy(*keys).agg(
        count_if(is_new_user & ~is_message).alias("users_action"),
        count_if(is_new_user & is_message).alias("users_mess"),
        count_if(~is_new_user & is_message).alias("messages"),
        *count_measures("views", "likes"),
    )


def filter_both_services_active(buckets: DataFrame) -> DataFrame:
    """Keep buckets with activity in both services. By default only these are monitored."""
    return buckets.where((col("users_action") > 0) & (col("users_mess") > 0))


def app_metrics(logs: Logs, by: Sequence[str] = ()) -> DataFrame:
    """Compute the six metrics per monitored bucket, optionally grouped by the ``by`` columns."""
    return filter_both_services_active(
        measure(with_time_bucket(logs.events()), [*by, "part_time"])
    )


def all_buckets(spark: SparkSession, period: Period) -> DataFrame:
    """Generate a time spine with one ``part_time`` per 15-minute bucket of a bounded period."""
    timestamps = timestamp_sequence(lit(period.start), lit(period.end - QUARTER_HOUR))
    return spark.tvf.explode(timestamps).toDF("part_time")


def fill_missing_buckets(time_spine: DataFrame, buckets: DataFrame) -> DataFrame:
    """Left-join metrics onto ``time_spine``. Missing buckets get zero counts and a null CTR."""
    count_cols = [name for name in METRICS if name in buckets.columns and name != "ctr"]
    return time_spine.join(buckets, "part_time", "left").fillna(0, count_cols)


def metrics_during(
    logs: Logs, period: Period, approximate: bool = False, fill_gaps: bool = False
) -> DataFrame:
    """Compute ``app_metrics`` over a bounded period for a single poll.

    ``approximate`` estimates the user counts. ``fill_gaps`` includes every bucket, even those in
    which one or both services had no activity.
    """
    aggregate = estimate if approximate else measure
    buckets = aggregate(with_time_bucket(logs.during(period).events()), ["part_time"])
    if fill_gaps:
        return fill_missing_buckets(all_buckets(buckets.sparkSession, period), buckets)
    return filter_both_services_active(buckets)


def feed_metrics(feed: DataFrame) -> DataFrame:
    """Compute the four feed metrics for each bucket with feed activity."""
    users = count_distinct("user_id").alias("users_action")
    return with_ctr(
        with_time_bucket(feed)
        .groupBy("part_time")
        .agg(users, *count_measures("views", "likes"))
    )


def message_metrics(messages: DataFrame) -> DataFrame:
    """Compute the two messenger metrics for each bucket with messenger activity."""
    users = count_distinct("user_id").alias("users_mess")
    return (
        with_time_bucket(messages)
        .groupBy("part_time")
        .agg(users, count("*").alias("messages"))
    )


def format_time_buckets(buckets: DataFrame) -> DataFrame:
    """Return bucket metrics sorted by time, with ``date`` and time-of-day (``hm``) columns."""
    return buckets.select(
        "part_time",
        utc_date("part_time").alias("date"),
        hour_minute("part_time").alias("hm"),
        *[metric for metric in METRICS if metric in buckets.columns],
    ).orderBy("part_time")


def unpivot_metrics(wide: DataFrame, metrics: Sequence[str] = METRICS) -> DataFrame:
    """Unpivot metric columns into ``metric`` and ``value`` rows, keeping other columns as keys."""
    keys = [column for column in wide.columns if column not in metrics]
    return wide.unpivot(keys, list(metrics), "metric", "value")


def outages(logs: Logs) -> DataFrame:
    """Find runs of consecutive buckets with no events in the feed, messenger or whole app."""
    active_buckets = materialize(
        logs.events()
        .where(col("time").isNotNull())
        .select("service", floor_time("time").alias("part_time"))
        .distinct()
        .withColumn("service", explode_service_and_app())
    )
    # Add sentinel buckets just outside the time range to detect leading and trailing gaps.
    sentinel_times = array(
        shift_timestamp(F.min("part_time"), -QUARTER_HOUR),
        shift_timestamp(F.max("part_time"), QUARTER_HOUR),
    )
    sentinels = (
        active_buckets.agg(sentinel_times.alias("outside"))
        .select(explode("outside").alias("part_time"))
        .withColumn("service", explode(lit([FEED, MESSENGER, APP])))
    )
    next_active = lead("part_time").over(
        Window.partitionBy("service").orderBy("part_time")
    )
    gap_seconds = unix_seconds("end_time") - unix_seconds("start_time")
    return (
        active_buckets.unionByName(sentinels)
        .select(
            "service",
            shift_timestamp("part_time", QUARTER_HOUR).alias("start_time"),
            next_active.alias("end_time"),
        )
        .withColumn(
            "buckets", (gap_seconds / QUARTER_HOUR.total_seconds()).cast("bigint")
        )
        .where(col("buckets") > 0)
    )
