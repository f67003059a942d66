"""Input table readers and shared settings for the named queries."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from pulsemart.periods import last_week, poll_window, yesterday
from pulsemart.schemas import (
    BAND_CANDIDATES_SCHEMA,
    DUMP_LINES_SCHEMA,
    MART_SCHEMA,
    RECEIPTS_SCHEMA,
)
from pulsemart.session import new_scratch_path
from pulsemart.sinks.outbox import Outbox
from pulsemart.sources.logs import LogPaths, Logs
from pulsemart.sources.parquet import read_table, stream_table

RUN_DATE = date(2024, 1, 9)
POLL_TIME = datetime(2024, 1, 9, 16, 52, tzinfo=UTC)
YESTERDAY = yesterday(RUN_DATE)
LAST_WEEK = last_week(RUN_DATE)
POLL_WINDOW = poll_window(POLL_TIME)

REPORT_CHAT = "morning-reports"
ALERT_CHAT = "on-call"
DASHBOARD = "https://bi.example/alerts"


def logs(spark: SparkSession, data_dir: str) -> Logs:
    """Read the feed and message logs."""
    return LogPaths.under(data_dir).read(spark)


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log."""
    return LogPaths.under(data_dir).read_feed(spark)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log."""
    return LogPaths.under(data_dir).read_messages(spark)


def mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mart rows written by previous loads."""
    return read_table(spark, f"{data_dir}/mart_history.parquet", MART_SCHEMA)


def read_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivery receipts for chat notifications."""
    return read_table(spark, f"{data_dir}/sent_notices.parquet", RECEIPTS_SCHEMA)


def band_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the candidate alert band settings proposed by analysts."""
    return read_table(
        spark, f"{data_dir}/band_candidates.parquet", BAND_CANDIDATES_SCHEMA
    )


def read_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text dump lines."""
    return read_table(spark, f"{data_dir}/export_lines.parquet", DUMP_LINES_SCHEMA)


def stream_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw text dump lines as a stream."""
    return stream_table(spark, f"{data_dir}/export_lines.parquet", DUMP_LINES_SCHEMA)


def create_outbox(spark: SparkSession, chat: str) -> Outbox:
    """Create an empty outbox for ``chat``."""
    return Outbox(new_scratch_path(spark), chat)
