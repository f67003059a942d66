"""Queries that read, ingest, validate and repair the raw logs."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.operators import quality
from pulsemart.plans import landing
from pulsemart.queries import inputs
from pulsemart.schemas import FEED_LOG_SCHEMA
from pulsemart.session import new_scratch_path
from pulsemart.sources.logs import LogPaths


def scan_feed_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed log, validate its schema and add the UTC event date."""
    return inputs.feed(spark, data_dir)


def scan_message_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log, validate its schema and add the UTC event date."""
    return inputs.messages(spark, data_dir)


def land_logs_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both logs partitioned by event date and return per-partition statistics."""
    source = LogPaths.under(data_dir)
    target = LogPaths.under(new_scratch_path(spark))
    return quality.inventory(landing.land_logs(spark, source, target))


def feed_redelivery_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed log with redelivered events deduplicated."""
    return landing.write_deduplicated_feed(
        inputs.feed(spark, data_dir), new_scratch_path(spark)
    )


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per service and load date."""
    return quality.audit(inputs.logs(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingestion delay statistics and counts of rows that missed a poll or report cutoff."""
    return quality.lateness(inputs.logs(spark, data_dir))


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each invalid dump line with its rejection reason."""
    return landing.quarantine(
        inputs.read_dump_lines(spark, data_dir), new_scratch_path(spark)
    )


def merge_exports_into_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed log and backfill missing events from the dumps."""
    target = new_scratch_path(spark)
    landing.land_log(inputs.feed(spark, data_dir), FEED_LOG_SCHEMA, target)
    return landing.merge_dumps(inputs.read_dump_lines(spark, data_dir), target)
