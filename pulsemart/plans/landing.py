"""Jobs that ingest logs into date-partitioned tables, clean them and backfill missing events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp
from pyspark.sql.types import DataType, StructType

from pulsemart import storage
from pulsemart.operators.quality import collapse_redeliveries, missing_events
from pulsemart.schemas import (
    BIGINT,
    DATE,
    FEED,
    FEED_EVENT_SCHEMA,
    FEED_LOG_SCHEMA,
    MESSAGE_LOG_SCHEMA,
    extend_schema,
)
from pulsemart.session import materialize, small_tasks
from pulsemart.sinks.table import ShuffleStrategy, Table
from pulsemart.sources.arrivals import ManifestStore
from pulsemart.sources.dumps import validate_lines, invalid_lines, valid_events
from pulsemart.sources.logs import LogPaths, Logs, LogSource, with_event_date


def _date_partitioned_table(
    spark: SparkSession, path: str, schema: StructType, **extra: DataType
) -> Table:
    return Table(
        spark,
        path,
        extend_schema(schema, **extra, event_date=DATE),
        shuffle=ShuffleStrategy.BALANCE,
    )


def land_log(log: DataFrame, schema: StructType, path: str) -> None:
    """Write a full log partitioned by event date, overwriting the matching partitions.

    Rows with a null event time go to a separate partition.
    """
    _date_partitioned_table(log.sparkSession, path, schema).replace_partitions(log)


def land_logs(spark: SparkSession, source: LogSource, target: LogPaths) -> Logs:
    """Write both logs to ``target``, partitioned by event date to enable partition pruning.

    File sources are ingested incrementally and append-only, which preserves repairs to the landed
    logs and lets streaming readers see each row once. Database sources have no files to track, so
    their partitions are overwritten. Returns the logs read back from ``target``.
    """
    logs = source.read(spark)
    if isinstance(source, LogPaths):
        _land_new_files(spark, logs, target)
    else:
        land_log(logs.feed, FEED_LOG_SCHEMA, target.feed)
        land_log(logs.messages, MESSAGE_LOG_SCHEMA, target.messages)
    return target.read(spark)


def _land_new_files(spark: SparkSession, logs: Logs, target: LogPaths) -> None:
    """Write new rows to a hidden staging directory, record the manifest, and only then publish."""
    manifests = ManifestStore(spark, f"{target.feed}/_arrivals")
    storage.make_dirs(spark, target.feed)
    storage.make_dirs(spark, target.messages)
    for last_increment_id in manifests.increments()[-1:]:
        _publish_staged_files(spark, target, last_increment_id)
    increment_id = manifests.next_name()
    new_files = manifests.unread(logs)
    if any(new_files.values()):
        new_logs = manifests.read(new_files)
        for log, path in (
            (new_logs.feed, target.feed),
            (new_logs.messages, target.messages),
        ):
            # Each input file spans few dates, so tasks write their partitions without a shuffle.
            # Each task sorts by date first, so its input must be small enough to fit in memory.
            with small_tasks(spark):
                log.write.partitionBy("event_date").parquet(
                    f"{path}/_staged/{increment_id}"
                )
        manifests.record(increment_id, new_files)
        _publish_staged_files(spark, target, increment_id)


def _publish_staged_files(
    spark: SparkSession, target: LogPaths, increment: str
) -> None:
    for path in (target.feed, target.messages):
        staging_dir = f"{path}/_staged/{increment}"
        partitions = (
            name
            for name in storage.list_dir(spark, staging_dir)
            if name.startswith("event_date=")
        )
        for partition in partitions:
            for file in storage.list_dir(spark, f"{staging_dir}/{partition}"):
                storage.move(
                    spark,
                    f"{staging_dir}/{partition}/{file}",
                    f"{path}/{partition}/{file}",
                )


def write_deduplicated_feed(feed: DataFrame, path: str) -> DataFrame:
    """Write a copy of the feed log with redelivered events deduplicated, and read it back."""
    table = _date_partitioned_table(
        feed.sparkSession, path, FEED_LOG_SCHEMA, copies=BIGINT
    )
    # Most events are unique, so the aggregation holds nearly all rows on both sides of the shuffle.
    with small_tasks(feed.sparkSession, grouped_rows=feed.count()):
        table.replace_partitions(collapse_redeliveries(feed))
    return table.read().drop("event_date")


def quarantine(lines: DataFrame, path: str) -> DataFrame:
    """Quarantine invalid dump lines, once per ``line_id``, and return the full quarantine table."""
    rejected_lines = invalid_lines(validate_lines(lines)).select(
        "line_id", "file_name", "line", "reason"
    )
    table = Table(
        lines.sparkSession,
        path,
        rejected_lines.schema,
        ("reason",),
        ShuffleStrategy.NONE,
    )
    table.append_new(rejected_lines, ["line_id"])
    return table.read()


def merge_dumps(lines: DataFrame, feed_path: str) -> DataFrame:
    """Append the dump events that are missing from the landed feed log, and return them.

    Appended rows get the current time as ``loaded_at``. Only partitions for dates in the dumps
    are read, and existing files are never rewritten.
    """
    spark = lines.sparkSession
    target = _date_partitioned_table(spark, feed_path, FEED_LOG_SCHEMA)
    with small_tasks(spark):
        dump_events = materialize(
            with_event_date(valid_events(validate_lines(lines), FEED))
        )
    existing_events = target.read_partitions_of(dump_events)
    # If the dumps overlap most of the log, the aggregation holds nearly every row for those dates.
    with small_tasks(spark, grouped_rows=dump_events.count() + existing_events.count()):
        new_events = materialize(missing_events(dump_events, existing_events))
    target.append(new_events.withColumn("loaded_at", current_timestamp()))
    return new_events.select(*FEED_EVENT_SCHEMA.names)
