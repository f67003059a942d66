"""App-wide sessionization: split each user's events into sessions at inactivity gaps."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lag, when

from pulsemart.functions.clock import floor_time, shift_timestamp
from pulsemart.functions.measures import count_measures, measure_condition, sum_columns
from pulsemart.schemas import FEED, MESSENGER
from pulsemart.sources.logs import Logs, filter_valid_events

SESSION_GAP = timedelta(minutes=30)

_COUNT_COLUMNS = ("feed_events", "views", "likes", "messages")


def sessionize(logs: Logs, max_gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's start, end, event counts and first service (the feed on a tie).

    A user's events in one time bucket of length ``max_gap`` always belong to the same session. They
    are pre-aggregated, so with the default gap the per-user window processes at most two rows per
    hour, regardless of event volume.
    """
    buckets = (
        filter_valid_events(logs.events())
        .groupBy("user_id", floor_time("time", max_gap))
        .agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.min(when(measure_condition("feed_events"), col("time"))).alias(
                "first_in_feed"
            ),
            *count_measures(*_COUNT_COLUMNS),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_new_session = col("first") > shift_timestamp(
        lag("last").over(user_window), max_gap
    )
    started_in_feed = F.min("first_in_feed") == F.min("first")
    return (
        buckets.withColumn("after_pause", is_new_session)
        .withColumn("visit", count_if("after_pause").over(user_window))
        .groupBy("user_id", "visit")
        .agg(
            F.min("first").alias("session_start"),
            F.max("last").alias("session_end"),
            *sum_columns(*_COUNT_COLUMNS),
            when(started_in_feed, FEED).otherwise(MESSENGER).alias("first_service"),
        )
        .drop("visit")
    )
