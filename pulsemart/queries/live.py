"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.queries import inputs
from pulsemart.queries.inputs import ALERT_CHAT, DASHBOARD
from pulsemart.session import new_scratch_path
from pulsemart.sources.logs import LogPaths, Logs
from pulsemart.streaming import cohorts, metrics, users
from pulsemart.streaming.alerts import maintain_evaluations
from pulsemart.streaming.dumps import DumpStore
from pulsemart.streaming.mart import keep_mart
from pulsemart.streaming.messages import start_message_dedup_stream


def _stream_logs(spark: SparkSession, data_dir: str) -> Logs:
    return LogPaths.under(data_dir).stream(spark)


def _stream_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return LogPaths.under(data_dir).stream_feed(spark)


def stream_feed_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily KPIs from the feed stream."""
    job = metrics.start_feed_kpi_stream(
        _stream_feed(spark, data_dir), new_scratch_path(spark)
    )
    return job.result().drop("month")


def stream_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six metrics per 15-minute bucket from the log streams."""
    job = metrics.keep_metrics(_stream_logs(spark, data_dir), new_scratch_path(spark))
    return job.result().drop("month")


def stream_approx_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per service over a one-hour sliding window."""
    job = metrics.keep_hourly_users(
        _stream_logs(spark, data_dir), new_scratch_path(spark)
    )
    return job.result().drop("month")


def stream_closed_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final metrics for each closed 15-minute bucket."""
    buckets = metrics.aggregate_closed_buckets(spark, LogPaths.under(data_dir))
    return (
        metrics.start_closed_buckets_stream(buckets, new_scratch_path(spark))
        .result()
        .drop("month")
    )


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly evaluations for each closed 15-minute bucket."""
    buckets = metrics.aggregate_closed_buckets(spark, LogPaths.under(data_dir))
    outbox = inputs.create_outbox(spark, ALERT_CHAT)
    return (
        maintain_evaluations(buckets, new_scratch_path(spark), outbox, DASHBOARD)
        .result()
        .drop("month")
    )


def stream_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily mart from the log streams."""
    return keep_mart(_stream_logs(spark, data_dir), new_scratch_path(spark)).result()


def stream_cohort_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort user counts from the feed stream."""
    return (
        cohorts.start_cohorts_stream(
            _stream_feed(spark, data_dir), new_scratch_path(spark)
        )
        .result()
        .drop("month")
    )


def stream_both_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's cross-service users and the load time at which each was first detected."""
    job = users.keep_users_of_both(
        _stream_logs(spark, data_dir), new_scratch_path(spark)
    )
    return job.result().drop("batch_id")


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages that arrived within the allowed lateness."""
    messages = LogPaths.under(data_dir).stream_messages(spark)
    return (
        start_message_dedup_stream(messages, new_scratch_path(spark))
        .result()
        .drop("batch_id")
    )


def stream_ingest_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump lines and return accepted and rejected line counts per file."""
    store = DumpStore(spark, new_scratch_path(spark))
    store.load(inputs.stream_dump_lines(spark, data_dir)).query.awaitTermination()
    return store.ledger()
