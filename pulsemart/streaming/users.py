"""Streaming detection of users who are active in both services on the same day."""

from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, when

from pulsemart.functions.clock import day_start, shift_timestamp
from pulsemart.periods import DAY
from pulsemart.schemas import FEED, MESSENGER
from pulsemart.sources.logs import Logs
from pulsemart.streaming.runtime import LiveTable, append_batches
from pulsemart.streaming.state import (
    MAX_LATENESS,
    arrived_within,
    is_new,
    with_arrival_watermark,
    with_batch_time,
    filter_before_deadline,
)


def keep_users_of_both(
    logs: Logs, path: str, every: str | None = None, slack: timedelta = timedelta(0)
) -> LiveTable:
    """Append one row per user and day, as soon as the user has used both services that day.

    ``known_at`` is the arrival time of the first row from the second service. Rows over 48 hours
    late are dropped, so a day's state is evicted once both logs are that far past its end. A
    stream-stream join would pair all of a user's events, so this uses a union and an aggregation.
    """
    watermarked_df = logs.each(lambda log: with_arrival_watermark(log, slack)).events()
    is_valid = col("user_id").isNotNull() & arrived_within(MAX_LATENESS)
    deadline = when(
        is_valid, shift_timestamp(day_start("event_date"), DAY + MAX_LATENESS)
    )
    is_feed = col("service") == FEED
    new_matches_df = (
        with_batch_time(filter_before_deadline(watermarked_df, deadline))
        .groupBy("deadline", "event_date", "user_id")
        .agg(
            F.min(when(is_feed, col("loaded_at"))).alias(FEED),
            F.min(when(~is_feed, col("loaded_at"))).alias(MESSENGER),
            (is_new(is_feed) | is_new(~is_feed)).alias("in_new_service"),
        )
        .where(col("in_new_service") & isnotnull(FEED) & isnotnull(MESSENGER))
        .select("event_date", "user_id", greatest(FEED, MESSENGER).alias("known_at"))
    )
    return append_batches(new_matches_df, path, every)
