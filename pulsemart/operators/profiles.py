"""User profile history and point-in-time attribute lookups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from pulsemart.functions.labels import age_group, or_unknown
from pulsemart.operators import timelines
from pulsemart.sources.logs import Logs, filter_valid_messages, filter_valid_events


def profile_history(logs: Logs) -> DataFrame:
    """Build a gap-free SCD Type 2 history of each user's gender, age, os and source.

    Timestamp ties resolve to the profile that sorts highest. Current rows have a null ``valid_to``.
    """
    return timelines.build_state_history(
        filter_valid_events(logs.events()), ["gender", "age", "os", "source"]
    )


def flows_by_age(logs: Logs) -> DataFrame:
    """Count messages and distinct user pairs by sender and receiver age group.

    Messages only record the sender's age, so an as-of join looks up the receiver's latest age in
    either log at send time.
    """
    incoming = filter_valid_messages(logs.messages).select(
        col("receiver_id").alias("user_id"),
        "time",
        col("user_id").alias("sender_id"),
        col("age").alias("sender_age"),
    )
    return (
        timelines.as_of_join(incoming, filter_valid_events(logs.events()), "age")
        .groupBy(
            or_unknown(age_group(col("sender_age"))).alias("sender_group"),
            or_unknown(age_group(col("age"))).alias("receiver_group"),
        )
        .agg(
            F.sum("copies").alias("messages"),
            count_distinct("sender_id", "user_id").alias("pairs"),
        )
    )
