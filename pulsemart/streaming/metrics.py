"""Streaming tables of daily and 15-minute metrics.

Each job takes streaming logs and an output table path. ``every`` is a trigger interval such as
``"1 minute"``. If it is omitted, the query processes all available data and then stops.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, trunc, when, window

from pulsemart.functions.clock import floor_time, month_start, shift_timestamp
from pulsemart.functions.measures import count_measures, approx_distinct_users
from pulsemart.functions.numbers import ratio
from pulsemart.operators.kpi import CTR_PLACES
from pulsemart.operators.metrics import (
    BUCKET_CTR_PLACES,
    METRICS,
    with_time_bucket,
    aggregate_marked_events,
    filter_both_services_active,
    measure,
)
from pulsemart.periods import QUARTER_HOUR
from pulsemart.schemas import BIGINT, DATE, DOUBLE, TIMESTAMP, make_schema
from pulsemart.sinks.table import Table
from pulsemart.sources.logs import LogPaths, Logs, filter_valid_events
from pulsemart.streaming.runtime import LiveTable, start_file_sink, start_foreach_batch
from pulsemart.streaming.state import (
    with_arrival_watermark,
    filter_before_deadline,
    add_new_user_markers,
)

# Time from a bucket's start to its close: 15 minutes, plus a 15-minute grace period for late rows.
BUCKET_CLOSE_DELAY = 2 * QUARTER_HOUR

DAILY_KPI_SCHEMA = make_schema(
    event_date=DATE, dau=BIGINT, views=BIGINT, likes=BIGINT, ctr=DOUBLE, month=DATE
)
BUCKET_METRICS_SCHEMA = make_schema(
    part_time=TIMESTAMP, **{**dict.fromkeys(METRICS, BIGINT), "ctr": DOUBLE}, month=DATE
)


def _merge_batch_counts(
    table: Table, counts: DataFrame, batch_id: int, ctr_places: int
) -> None:
    """Add a batch's counts to the stored totals and recompute the CTR."""
    measures = [field.name for field in table.schema if field.dataType == BIGINT]
    ctr = ratio("likes", "views", ctr_places)
    table.accumulate(counts, measures, f"batch-{batch_id}", ctr=ctr)


def start_feed_kpi_stream(
    feed: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Maintain exact DAU, views, likes and CTR per day, accepting arbitrarily late events."""
    table = Table(feed.sparkSession, path, DAILY_KPI_SCHEMA, ("month",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        daily_counts = (
            batch_df.groupBy("event_date")
            .agg(
                count_if("is_newcomer").alias("dau"), *count_measures("views", "likes")
            )
            .withColumn("month", trunc("event_date", "month"))
        )
        _merge_batch_counts(table, daily_counts, batch_id, CTR_PLACES)

    return start_foreach_batch(
        add_new_user_markers(filter_valid_events(feed), "event_date"),
        table,
        process_batch,
        every,
    )


def keep_metrics(logs: Logs, path: str, every: str | None = None) -> LiveTable:
    """Maintain the six exact metrics per bucket, accepting arbitrarily late events."""
    table = Table(logs.feed.sparkSession, path, BUCKET_METRICS_SCHEMA, ("month",))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets = aggregate_marked_events(batch_df, ["part_time"]).withColumn(
            "month", month_start("part_time")
        )
        _merge_batch_counts(table, buckets, batch_id, BUCKET_CTR_PLACES)

    marked_events = add_new_user_markers(
        with_time_bucket(logs.events()), "part_time", "service"
    )
    return start_foreach_batch(marked_events, table, process_batch, every)


def keep_hourly_users(logs: Logs, path: str, every: str | None = None) -> LiveTable:
    """Maintain event counts and approximate distinct users per service over 1-hour windows.

    Windows slide every 15 minutes. State is one sketch per service and window, regardless of the
    number of users.
    """
    hourly_counts = (
        filter_valid_events(logs.events())
        .groupBy("service", window("time", "1 hour", "15 minutes"))
        .agg(*count_measures("events"), approx_distinct_users().alias("users"))
        .select("service", col("window.start").alias("hour_start"), "events", "users")
        .withColumn("month", month_start("hour_start"))
    )
    table = Table(hourly_counts.sparkSession, path, hourly_counts.schema, ("month",))
    key_cols = ["service", "hour_start"]
    return start_foreach_batch(
        hourly_counts,
        table,
        lambda batch_df, _: table.upsert(batch_df, key_cols),
        every,
    )


def aggregate_closed_buckets(
    spark: SparkSession, logs: LogPaths, watermark_delay: timedelta = timedelta(0)
) -> DataFrame:
    """Stream each monitored bucket's final metrics, computed from rows loaded before it closed.

    Every batch reads all available files from both logs before closing the buckets whose deadline
    is ``watermark_delay`` behind the latest arrival. A bucket therefore never closes while a file
    with its rows is pending, however a backlog is split into files. ``watermark_delay`` allows for
    late-arriving files.
    """
    watermarked_df = with_arrival_watermark(
        logs.stream(spark).events(), watermark_delay
    )
    deadline = when(
        col("user_id").isNotNull(),
        shift_timestamp(floor_time("time"), BUCKET_CLOSE_DELAY),
    )
    return (
        filter_both_services_active(
            measure(filter_before_deadline(watermarked_df, deadline), ["deadline"])
        )
        .select(
            shift_timestamp("deadline", -BUCKET_CLOSE_DELAY).alias("part_time"),
            *METRICS,
        )
        .withColumn("month", month_start("part_time"))
    )


def start_closed_buckets_stream(
    buckets: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Write the output of ``aggregate_closed_buckets`` to an append-only table, exactly once."""
    return start_file_sink(
        buckets, Table(buckets.sparkSession, path, buckets.schema, ("month",)), every
    )
