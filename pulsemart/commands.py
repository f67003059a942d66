"""CLI commands. Each takes paths and settings, and runs one job."""

import json
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulsemart import storage
from pulsemart.operators.bands import BANDS, Band
from pulsemart.operators.quality import inventory
from pulsemart.periods import yesterday
from pulsemart.plans import (
    alerts,
    app_report,
    audience_sketches,
    daily_mart,
    feed_report,
    landing,
    morning,
    store_import,
    warehouse,
)
from pulsemart.plans.sessions import write_sessions
from pulsemart.queries.catalog import QUERIES
from pulsemart.schemas import RECEIPTS_SCHEMA
from pulsemart.sinks.outbox import Outbox
from pulsemart.sinks.table import ShuffleStrategy, Table
from pulsemart.sources.database import Database
from pulsemart.sources.dumps import read_dump_files, stream_dump_files
from pulsemart.sources.logs import LogPaths, LogSource
from pulsemart.sources.parquet import read_table
from pulsemart.streaming import cohorts, metrics, users
from pulsemart.streaming.alerts import maintain_evaluations
from pulsemart.streaming.dumps import DumpStore
from pulsemart.streaming.mart import keep_mart
from pulsemart.streaming.messages import start_message_dedup_stream

LIVE_TABLES = {
    "mart": keep_mart,
    "metrics": metrics.keep_metrics,
    "hourly-users": metrics.keep_hourly_users,
    "both-services": users.keep_users_of_both,
    "feed-kpi": lambda logs, *args: metrics.start_feed_kpi_stream(logs.feed, *args),
    "cohorts": lambda logs, *args: cohorts.start_cohorts_stream(logs.feed, *args),
    "unique-messages": lambda logs, *args: start_message_dedup_stream(
        logs.messages, *args
    ),
}


def land_logs(spark: SparkSession, logs: LogSource, out: str) -> DataFrame:
    """Ingest new files from both logs, partitioned by event date."""
    return inventory(landing.land_logs(spark, logs, LogPaths.under(out)))


def load_dumps(
    spark: SparkSession,
    dumps: str,
    out: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Load new text dumps into typed tables, quarantining invalid records."""
    store = DumpStore(spark, out)
    store.load(
        stream_dump_files(spark, dumps, max_files=max_files), every
    ).query.awaitTermination()
    return store.ledger()


def merge_dumps(spark: SparkSession, dumps: str, landed: LogPaths) -> DataFrame:
    """Merge missing events from the dumps into the landed feed log."""
    return landing.merge_dumps(read_dump_files(spark, dumps), landed.feed)


def clean_feed(spark: SparkSession, logs: LogSource, out: str) -> DataFrame:
    """Write a copy of the feed log with redelivered events deduplicated."""
    return landing.write_deduplicated_feed(logs.read_feed(spark), out)


def import_store(spark: SparkSession, settings: str) -> DataFrame:
    """Import a legacy store's logs and mart, and report control totals."""
    config = json.loads(storage.read_text(spark, settings))
    source = store_import.LegacyStore(**config["source"])
    mart = store_import.MartTable(**config["mart"])
    return store_import.import_store(
        spark, source, LogPaths.under(config["logs"]), mart
    )


def build_sessions(spark: SparkSession, logs: LogSource, out: str) -> DataFrame:
    """Sessionize app events and write the sessions table."""
    return write_sessions(logs.read(spark), out)


def update_sketches(
    spark: SparkSession,
    logs: LogSource,
    out: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Update the audience sketches for a date range, and estimate DAU, WAU and MAU."""
    return audience_sketches.update(spark, logs, out, first_day, last_day)


def extract_feed(
    spark: SparkSession, table: str, out: str, run_date: date
) -> DataFrame:
    """Extract and write yesterday's views and likes per user from a feed log in a SQL database."""
    df = warehouse.extract_user_feed(
        spark, Database.from_settings(spark), table, run_date
    )
    extracts = Table(spark, out, df.schema, shuffle=ShuffleStrategy.NONE)
    extracts.replace_partitions(df)
    return extracts.read().where(yesterday(run_date).touches("event_date"))


def load_mart(
    spark: SparkSession,
    logs: LogSource,
    mart: str,
    run_date: date,
    profiles: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Load yesterday's data into the mart."""
    if legacy:
        return daily_mart.append_legacy_day(spark, logs, mart, run_date)
    return daily_mart.load_day(spark, logs, mart, run_date, profiles)


def backfill_mart(
    spark: SparkSession,
    logs: LogSource,
    mart: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the mart for a date range."""
    return daily_mart.backfill(spark, logs, mart, first_day, last_day)


def refresh_mart(
    spark: SparkSession,
    logs: LogSource,
    mart: str,
    loaded_since: datetime,
    profiles: str | None = None,
) -> DataFrame:
    """Rebuild the mart partitions affected by late-arriving rows."""
    return daily_mart.refresh_late_days(spark, logs, mart, loaded_since, profiles)


def check_mart(spark: SparkSession, logs: LogSource, mart: str) -> DataFrame:
    """Reconcile the mart against the logs and list the mismatched days."""
    return daily_mart.find_mismatched_days(spark, logs, mart)


def repair_mart(spark: SparkSession, mart: str) -> DataFrame:
    """Remove duplicate mart rows left by repeated loads."""
    return daily_mart.deduplicate_mart(spark, mart)


def publish_mart(
    spark: SparkSession, mart: str, table: str, run_date: date
) -> DataFrame:
    """Publish yesterday's mart rows to a SQL table, replacing any existing rows for that day."""
    df = (
        daily_mart.open_mart(spark, mart)
        .read()
        .where(yesterday(run_date).touches("event_date"))
    )
    warehouse.publish_mart(df, Database.from_settings(spark), table, replace_days=True)
    return df


def register_mart(spark: SparkSession, mart: str, table: str) -> DataFrame:
    """Register the mart and its current partitions in the session catalog."""
    daily_mart.open_mart(spark, mart).register(table)
    return spark.table(table)


def report_feed(
    spark: SparkSession,
    logs: LogSource,
    out: str,
    outbox: str,
    chat: str,
    run_date: date,
) -> DataFrame:
    """Generate the morning report for the feed."""
    return feed_report.run(spark, logs, out, Outbox(outbox, chat), run_date)


def report_app(
    spark: SparkSession,
    logs: LogSource,
    out: str,
    outbox: str,
    chat: str,
    run_date: date,
    legacy: bool = False,
    first_seen: str | None = None,
) -> DataFrame:
    """Generate the morning report for the whole app."""
    return app_report.run(
        spark, logs, out, Outbox(outbox, chat), run_date, legacy, first_seen
    )


def run_morning(
    spark: SparkSession,
    logs: LogSource,
    out: str,
    outbox: str,
    chat: str,
    run_date: date,
) -> DataFrame:
    """Load the mart and generate both reports, skipping completed steps."""
    return morning.run(spark, logs, out, Outbox(outbox, chat), run_date)


def poll_alerts(
    spark: SparkSession,
    logs: LogSource,
    out: str,
    outbox: str,
    chat: str,
    link: str,
    poll_time: datetime,
    bands: Sequence[tuple[str, Band]] = (),
    approximate: bool = False,
    fill_gaps: bool = False,
) -> DataFrame:
    """Evaluate the latest complete 15-minute window and enqueue its alerts."""
    band_config = BANDS | dict(bands)
    sink = Outbox(outbox, chat)
    return alerts.poll(
        spark, logs, out, sink, poll_time, link, band_config, approximate, fill_gaps
    )


def stream_alerts(
    spark: SparkSession,
    live_logs: LogPaths,
    out: str,
    outbox: str,
    chat: str,
    link: str,
    bands: Sequence[tuple[str, Band]] = (),
    every: str | None = None,
    slack: timedelta = timedelta(0),
) -> DataFrame:
    """Evaluate each 15-minute window of the live logs as it closes and enqueue its alerts."""
    buckets = metrics.aggregate_closed_buckets(spark, live_logs, slack)
    band_config = BANDS | dict(bands)
    sink = Outbox(outbox, chat)
    return maintain_evaluations(buckets, out, sink, link, every, band_config).result()


def stream_table(
    spark: SparkSession,
    keep: str,
    live_logs: LogPaths,
    out: str,
    every: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Incrementally update a table from the live logs."""
    return LIVE_TABLES[keep](live_logs.stream(spark, max_files), out, every).result()


def queue_missed_summaries(
    spark: SparkSession,
    logs: LogSource,
    receipts: str,
    outbox: str,
    chat: str,
    run_date: date,
) -> DataFrame:
    """Enqueue the feed summary for every past day that has no delivery receipt."""
    receipts_df = read_table(spark, receipts, RECEIPTS_SCHEMA)
    sink = Outbox(outbox, chat)
    return feed_report.enqueue_missed_summaries(
        logs.read_feed(spark), receipts_df, sink, run_date
    )


def queue_missed_alerts(
    spark: SparkSession,
    logs: LogSource,
    receipts: str,
    outbox: str,
    chat: str,
    link: str,
) -> DataFrame:
    """Enqueue every historical alert that has no delivery receipt."""
    receipts_df = read_table(spark, receipts, RECEIPTS_SCHEMA)
    return alerts.enqueue_unsent_alerts(
        logs.read(spark), receipts_df, Outbox(outbox, chat), link
    )


def chart_past_alerts(
    spark: SparkSession, logs: LogSource, out: str, outbox: str, chat: str, link: str
) -> DataFrame:
    """Enqueue the alerts for all past polls, each with its chart."""
    return alerts.enqueue_historical_alerts(
        logs.read(spark), out, Outbox(outbox, chat), link
    )


def list_pending(
    spark: SparkSession, outbox: str, chat: str, receipts: str
) -> DataFrame:
    """List a chat's queued notifications that have no delivery receipt yet."""
    return Outbox(outbox, chat).pending(read_table(spark, receipts, RECEIPTS_SCHEMA))


def query(
    spark: SparkSession, name: str, data: str, out: str | None = None
) -> DataFrame:
    """Run a named query, optionally writing its result to a new directory."""
    result = QUERIES[name](spark, data)
    if out is None:
        return result
    result.write.parquet(out)
    return spark.read.parquet(out)


COMMANDS: Sequence[Callable[..., DataFrame]] = (
    run_morning,
    report_feed,
    report_app,
    poll_alerts,
    stream_alerts,
    queue_missed_summaries,
    queue_missed_alerts,
    chart_past_alerts,
    list_pending,
    load_mart,
    backfill_mart,
    refresh_mart,
    check_mart,
    repair_mart,
    publish_mart,
    register_mart,
    land_logs,
    load_dumps,
    merge_dumps,
    clean_feed,
    extract_feed,
    import_store,
    build_sessions,
    update_sketches,
    stream_table,
    query,
)
