"""The two event logs: views and likes in the feed, and messages between users."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from pulsemart.functions.clock import utc_date
from pulsemart.functions.frames import union_by_name
from pulsemart.periods import Period
from pulsemart.schemas import (
    DATE,
    FEED,
    FEED_LOG_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    MESSENGER,
    make_schema,
)
from pulsemart.sources.parquet import read_table, stream_table

_PARTITION_SCHEMA = make_schema(event_date=DATE)


def with_event_date(df: DataFrame) -> DataFrame:
    """Add the UTC ``event_date``. An existing column is kept to preserve partition pruning."""
    return (
        df
        if "event_date" in df.columns
        else df.withColumn("event_date", utc_date("time"))
    )


def in_period(period: Period) -> Column:
    """Build a filter for events in ``period`` that prunes both row groups and date partitions."""
    return period.holds("time") & period.touches("event_date")


def filter_valid_events(df: DataFrame) -> DataFrame:
    """Keep events with a non-null user ID and timestamp."""
    return df.where("user_id IS NOT NULL AND time IS NOT NULL")


def filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep messages with a non-null sender, receiver and timestamp."""
    return filter_valid_events(messages).where("receiver_id IS NOT NULL")


@dataclass(frozen=True)
class Logs:
    """The feed and message logs, batch or streaming, each with an ``event_date`` column."""

    feed: DataFrame
    messages: DataFrame

    @classmethod
    def of(cls, feed: DataFrame, messages: DataFrame) -> "Logs":
        """Wrap DataFrames from other sources, such as catalog tables or Kafka."""
        return cls(with_event_date(feed), with_event_date(messages))

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Logs":
        """Apply the same transformation to both logs."""
        return Logs(transform(self.feed), transform(self.messages))

    def where(self, condition: Column) -> "Logs":
        """Filter both logs by ``condition``."""
        return self.each(lambda df: df.where(condition))

    def during(self, period: Period) -> "Logs":
        """Filter both logs to events in ``period``."""
        return self.where(in_period(period))

    def events(self) -> DataFrame:
        """Union both logs, adding a ``service`` column that identifies the source."""
        feed = self.feed.withColumn("service", lit(FEED))
        messages = self.messages.withColumn("service", lit(MESSENGER))
        return union_by_name(feed, messages)


class LogSource(Protocol):
    """A batch source for the logs that validates each against its declared schema."""

    def read_feed(self, spark: SparkSession) -> DataFrame:
        """Read the feed log, including ``event_date``."""

    def read_messages(self, spark: SparkSession) -> DataFrame:
        """Read the message log, including ``event_date``."""

    def read(self, spark: SparkSession) -> Logs:
        """Read the current contents of both logs."""
        return Logs(self.read_feed(spark), self.read_messages(spark))

    def read_feed_during(self, spark: SparkSession, period: Period) -> DataFrame:
        """Read the feed events in ``period``."""
        return self.read_feed(spark).where(in_period(period))


@dataclass(frozen=True)
class LogPaths(LogSource):
    """Log source backed by Parquet. Streams read at most ``max_files`` files per log per batch."""

    feed: str
    messages: str

    @classmethod
    def under(cls, base_dir: str) -> "LogPaths":
        """Return the default log paths under ``base_dir``."""
        return cls(
            f"{base_dir}/feed_actions.parquet", f"{base_dir}/message_actions.parquet"
        )

    def read_feed(self, spark: SparkSession) -> DataFrame:
        return with_event_date(
            read_table(spark, self.feed, FEED_LOG_SCHEMA, _PARTITION_SCHEMA)
        )

    def read_messages(self, spark: SparkSession) -> DataFrame:
        return with_event_date(
            read_table(spark, self.messages, MESSAGE_LOG_SCHEMA, _PARTITION_SCHEMA)
        )

    def stream_feed(
        self, spark: SparkSession, max_files: int | None = None
    ) -> DataFrame:
        """Read the feed log as a stream."""
        return with_event_date(
            stream_table(spark, self.feed, FEED_LOG_SCHEMA, max_files)
        )

    def stream_messages(
        self, spark: SparkSession, max_files: int | None = None
    ) -> DataFrame:
        """Read the message log as a stream."""
        return with_event_date(
            stream_table(spark, self.messages, MESSAGE_LOG_SCHEMA, max_files)
        )

    def stream(self, spark: SparkSession, max_files: int | None = None) -> Logs:
        """Read both logs as streams."""
        return Logs(
            self.stream_feed(spark, max_files), self.stream_messages(spark, max_files)
        )
