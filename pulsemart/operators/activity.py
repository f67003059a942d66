"""Daily feed and messenger counts per user: the base table aggregated into the mart.

A profile is a user's gender, age and os as recorded on a log row. A user's own events are
attributed to the profile on the event. Messages carry no receiver attributes, so received messages
are attributed to the profile on the receiver's latest event as of the end of that day.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from pulsemart.functions.frames import union_by_name
from pulsemart.functions.labels import age_group
from pulsemart.functions.measures import count_measures, sum_columns
from pulsemart.operators.messaging import user_messages
from pulsemart.operators.skew import fits_broadcast
from pulsemart.periods import Period, before, date_literal
from pulsemart.schemas import MART_MEASURES
from pulsemart.session import materialize_as_table
from pulsemart.sources.logs import Logs, filter_valid_messages, filter_valid_events

PROFILE_COLUMNS = ("gender", "age", "os")
GRAIN = ("event_date", "user_id", *PROFILE_COLUMNS)


def filter_mart_events(logs: Logs) -> Logs:
    """Filter the logs to the valid rows included in the mart."""
    return Logs(filter_valid_events(logs.feed), filter_valid_messages(logs.messages))


def profiles_last_seen(logs: Logs, *group_cols: Column) -> DataFrame:
    """Return the latest event ``time`` for each user and profile."""
    return (
        filter_mart_events(logs)
        .events()
        .groupBy(*group_cols, "user_id", *PROFILE_COLUMNS)
        .agg(F.max("time").alias("time"))
    )


def forward_fill_profiles(timeline: DataFrame, *partition_cols: str) -> DataFrame:
    """Fill rows that have a null ``time`` with the user's latest profile on or before that day."""
    has_time = col("time").isNotNull()
    as_of_window = Window.partitionBy("user_id", *partition_cols).orderBy(
        asc_nulls_first("event_date")
    )
    latest_profile = F.max(when(has_time, struct("time", *PROFILE_COLUMNS))).over(
        as_of_window
    )
    filled_cols = {
        name: when(has_time, col(name)).otherwise(col("last")[name])
        for name in PROFILE_COLUMNS
    }
    return (
        timeline.withColumn("last", latest_profile)
        .withColumns(filled_cols)
        .drop("last")
    )


def _aggregate_to_grain(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(*GRAIN)
        .agg(*sum_columns(*MART_MEASURES))
        .select(*GRAIN, age_group(col("age")).alias("age_group"), *MART_MEASURES)
    )


def contributions(logs: Logs, profile_history: DataFrame | None = None) -> DataFrame:
    """Return each user's full-day feed, sent and received counts as separate rows with a profile.

    ``profile_history`` supplies profiles from other days: ``user_id``, the profile columns,
    ``time`` and ``event_date``. The date may be omitted for records that precede all of ``logs``.

    Events are aggregated to user-days before windowing, so high-volume users do not cause skew.
    """
    valid_logs = filter_mart_events(logs)
    last_seen = F.max("time").alias("time")
    feed_counts = valid_logs.feed.groupBy(*GRAIN).agg(
        *count_measures("views", "likes"), last_seen
    )
    sent_counts = valid_logs.messages.groupBy(*GRAIN).agg(
        count("*").alias("messages_sent"),
        count_distinct("receiver_id").alias("users_sent"),
        last_seen,
    )
    received_counts = (
        valid_logs.messages.groupBy("event_date", "receiver_id")
        .agg(
            count("*").alias("messages_received"),
            count_distinct("user_id").alias("users_received"),
        )
        .withColumnRenamed("receiver_id", "user_id")
    )
    timeline = union_by_name(feed_counts, sent_counts, received_counts)
    if profile_history is not None:
        timeline = union_by_name(timeline, profile_history)
    return (
        forward_fill_profiles(timeline)
        .where(coalesce(*MART_MEASURES).isNotNull())
        .select(*GRAIN, age_group(col("age")).alias("age_group"), *MART_MEASURES)
    )


def user_activity(logs: Logs) -> DataFrame:
    """Aggregate the six mart measures to one row per day, user and profile."""
    return _aggregate_to_grain(contributions(logs))


def _receiver_only_history(history: Logs, target_logs: Logs) -> Logs:
    """Filter ``history`` to users who only received messages on some day in ``target_logs``.

    Only these users need an earlier profile. If there are too many to broadcast, the history is
    returned unfiltered, because partial aggregation before the shuffle is then cheaper than a join.
    """
    valid_logs = filter_mart_events(target_logs)
    receivers = valid_logs.messages.select(
        "event_date", col("receiver_id").alias("user_id")
    )
    inactive_receivers = materialize_as_table(
        union_by_name(
            valid_logs.events().select(
                "event_date", "user_id", lit(True).alias("acted")
            ),
            receivers,
        )
        .groupBy("event_date", "user_id")
        .agg(F.max("acted").alias("acted"))
        .where(col("acted").isNull())
        .select("user_id")
    )
    if not fits_broadcast(inactive_receivers):
        return history
    return history.each(
        lambda log: log.join(broadcast(inactive_receivers), "user_id", "semi")
    )


def activity_during(
    logs: Logs, period: Period, profile_history: DataFrame | None = None
) -> DataFrame:
    """Compute ``contributions`` for a period of full days.

    If ``profile_history`` is not provided, the required profiles are looked up in the logs
    preceding the period.
    """
    period_logs = logs.during(period)
    if profile_history is None and period.start:
        prior_logs = logs.during(before(period.first_day))
        profile_history = profiles_last_seen(
            _receiver_only_history(prior_logs, period_logs)
        )
    return contributions(period_logs, profile_history)


def activity_on(
    logs: Logs, days: Collection[date], prior_profiles: DataFrame | None = None
) -> DataFrame:
    """Compute ``contributions`` for any set of ``days``, using ``prior_profiles`` if provided."""
    event_date = col("event_date")
    first_day = min(days)
    last_day = max(days)
    is_target_day = event_date.isin(*map(date_literal, days))
    target_logs = logs.during(Period.of_days(first_day, last_day)).where(is_target_day)
    other_logs = logs.during(
        Period.of_days(None if prior_profiles is None else first_day, last_day)
    ).where(~is_target_day)
    date_if_in_range = when(event_date > date_literal(first_day), event_date).alias(
        "event_date"
    )
    profile_history = profiles_last_seen(
        _receiver_only_history(other_logs, target_logs), date_if_in_range
    )
    return contributions(
        target_logs,
        (
            profile_history
            if prior_profiles is None
            else union_by_name(profile_history, prior_profiles)
        ),
    )


def user_feed(feed: DataFrame) -> DataFrame:
    """Count views and likes per day, user and profile."""
    return (
        filter_valid_events(feed)
        .groupBy("event_date", "user_id", "os", "gender", "age")
        .agg(*count_measures("views", "likes"))
    )


def legacy_user_messages(messages: DataFrame) -> DataFrame:
    """Count messages per day, sender and profile, matching the legacy mart.

    Sent and received are swapped, and each sender's messages are deduplicated by day, profile and
    receiver. A sender's daily totals are repeated for each of their profiles. User 0 and users who
    only receive messages are excluded.
    """
    contacts = filter_valid_messages(messages).select(*GRAIN, "receiver_id").distinct()
    swapped_counts = user_messages(contacts).select(
        "event_date",
        "user_id",
        col("messages_sent").alias("messages_received"),
        col("messages_received").alias("messages_sent"),
        col("users_sent").alias("users_received"),
        col("users_received").alias("users_sent"),
    )
    senders = contacts.where(col("user_id") != 0).select(*GRAIN).distinct()
    return senders.join(swapped_counts, ["event_date", "user_id"])


def legacy_user_activity(logs: Logs) -> DataFrame:
    """Compute ``user_activity`` with legacy message counts and null profile values set to zero."""
    combined_counts = union_by_name(
        user_feed(logs.feed), legacy_user_messages(logs.messages)
    )
    return _aggregate_to_grain(
        combined_counts.fillna({"gender": 0, "age": 0, "os": "0"})
    )
