"""Messenger reply rates and response times."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    percentile,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from pulsemart.functions.numbers import ratio
from pulsemart.operators import timelines
from pulsemart.periods import DAY
from pulsemart.sources.logs import filter_valid_messages


def _direction(sender_col: str, receiver_col: str) -> Column:
    return struct(col(sender_col).alias("sender"), col(receiver_col).alias("receiver"))


def reply_times(messages: DataFrame, max_wait: timedelta = DAY) -> DataFrame:
    """Compute daily message counts, reply rates within ``max_wait`` and response time quantiles.

    A reply is the next message in the opposite direction. Timestamps are negated so that a backward
    as-of join finds it, which scales even to pairs of accounts with very high message volume.
    """
    sent = filter_valid_messages(messages).where("user_id <> receiver_id")
    micros = unix_micros("time")
    originals = sent.select(
        _direction("receiver_id", "user_id").alias("user_id"),
        timestamp_micros(-micros - 1).alias("time"),
        "event_date",
        micros.alias("sent_at"),
    )
    replies = sent.select(
        _direction("user_id", "receiver_id").alias("user_id"),
        timestamp_micros(-micros).alias("time"),
        micros.alias("replied_at"),
    )
    seconds = (col("replied_at") - col("sent_at")) / 1e6
    answered = zeroifnull(F.sum(when(isnotnull("wait"), col("copies"))))
    quantiles = percentile("wait", [0.5, 0.9], col("copies"))
    return (
        timelines.as_of_join(originals, replies, "replied_at")
        .groupBy(
            "event_date",
            when(seconds <= max_wait.total_seconds(), seconds).alias("wait"),
        )
        .agg(F.sum("copies").alias("copies"))
        .groupBy("event_date")
        .agg(
            F.sum("copies").alias("messages"),
            answered.alias("answered"),
            ratio(answered, F.sum("copies")).alias("reply_rate"),
            quantiles[0].alias("wait_p50"),
            quantiles[1].alias("wait_p90"),
        )
    )
