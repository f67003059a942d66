"""Queries for message traffic, reply times and the sender-receiver graph."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators import graph, messaging, profiles, replies
from pulsemart.queries import inputs


def user_message_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming and outgoing message and contact counts per user and day."""
    return messaging.user_messages(inputs.messages(spark, data_dir))


def message_pair_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily message counts per sender-receiver pair, with sender and receiver totals."""
    return messaging.pair_traffic(inputs.messages(spark, data_dir))


def mart_legacy_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the legacy mart undercounts messaging activity each day."""
    return messaging.legacy_gap(inputs.messages(spark, data_dir))


def message_flows_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message traffic by sender and receiver age group."""
    return profiles.flows_by_age(inputs.logs(spark, data_dir))


def message_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the message graph."""
    return graph.user_components(inputs.messages(spark, data_dir))


def message_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the message graph."""
    return graph.pagerank(inputs.messages(spark, data_dir))


def message_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reply rates and reply time percentiles, counting replies within 24 hours."""
    return replies.reply_times(inputs.messages(spark, data_dir))
