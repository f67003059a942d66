"""Daily message counts per user and per sender-receiver pair."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from pulsemart.functions.numbers import ratio
from pulsemart.operators.skew import Salting
from pulsemart.session import materialize
from pulsemart.sources.logs import filter_valid_messages


def daily_pairs(messages: DataFrame) -> DataFrame:
    """Count daily ``messages`` from each ``user_id`` to each ``receiver_id``."""
    return (
        filter_valid_messages(messages)
        .groupBy("event_date", "user_id", "receiver_id")
        .agg(count("*").alias("messages"))
    )


def user_messages(messages: DataFrame) -> DataFrame:
    """Count each user's daily messages and distinct contacts, both incoming and outgoing."""
    outgoing = col("outgoing")
    return (
        daily_pairs(messages)
        .withColumn("outgoing", explode(lit([True, False])))
        .withColumn(
            "user_id", when(outgoing, col("user_id")).otherwise(col("receiver_id"))
        )
        .groupBy("event_date", "user_id")
        .agg(
            F.sum(when(outgoing, 0).otherwise(col("messages"))).alias(
                "messages_received"
            ),
            F.sum(when(outgoing, col("messages")).otherwise(0)).alias("messages_sent"),
            count_if(~outgoing).alias("users_received"),
            count_if(outgoing).alias("users_sent"),
        )
    )


def legacy_gap(messages: DataFrame) -> DataFrame:
    """Measure the legacy mart's daily undercount of repeat messages and receive-only users."""
    is_receive_only = col("messages_sent") == 0
    receive_only_messages = when(is_receive_only, col("messages_received")).otherwise(0)
    return (
        user_messages(messages)
        .groupBy("event_date")
        .agg(
            F.sum("messages_sent").alias("messages"),
            F.sum("users_sent").alias("pairs"),
            F.sum(col("messages_sent") - col("users_sent")).alias("uncounted_repeats"),
            count_if(is_receive_only).alias("receive_only_users"),
            F.sum(receive_only_messages).alias("receive_only_messages"),
        )
        .withColumn("receive_only_share", ratio("receive_only_messages", "messages"))
    )


def _pairs_with_reciprocity(messages: DataFrame) -> DataFrame:
    """Return daily pairs with ``is_mutual``, grouping by unordered pair to avoid a self-join."""
    conversations = (
        filter_valid_messages(messages)
        .groupBy(
            "event_date",
            least("user_id", "receiver_id").alias("lower"),
            greatest("user_id", "receiver_id").alias("upper"),
        )
        .agg(
            count_if(col("user_id") <= col("receiver_id")).alias("upward"),
            count_if(col("user_id") > col("receiver_id")).alias("downward"),
        )
    )

    def make_edge(sender_col: str, receiver_col: str, count_col: str) -> Column:
        return struct(
            col(sender_col).alias("user_id"),
            col(receiver_col).alias("receiver_id"),
            col(count_col).alias("messages"),
        )

    edges = array(
        make_edge("lower", "upper", "upward"), make_edge("upper", "lower", "downward")
    )
    is_mutual = (least("upward", "downward") > 0) | (col("lower") == col("upper"))
    return conversations.select(
        "event_date", inline(edges), is_mutual.cast("int").alias("is_mutual")
    ).where(col("messages") > 0)


def pair_traffic(messages: DataFrame) -> DataFrame:
    """Return daily pairs enriched with the sender's and receiver's daily totals."""
    pairs = materialize(_pairs_with_reciprocity(messages))
    enriched = pairs
    for role, id_col in (("sender", "user_id"), ("receiver", "receiver_id")):
        totals = pairs.groupBy("event_date", id_col).agg(
            F.sum("messages").alias(f"{role}_messages"),
            count("*").alias(f"{role}_contacts"),
        )
        enriched = Salting.measure(pairs, ["event_date", id_col]).join(enriched, totals)
    return enriched.select(
        "event_date",
        "user_id",
        "receiver_id",
        "messages",
        "sender_messages",
        "sender_contacts",
        "receiver_messages",
        "receiver_contacts",
        "is_mutual",
    )
