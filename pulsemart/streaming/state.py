"""Helpers for exact, skew-resistant stateful streaming with watermark-based state eviction."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when

from pulsemart.functions.clock import shift_timestamp
from pulsemart.operators.metrics import append_new_user_markers

# Streams with bounded state drop rows that arrive more than this long after their event time.
MAX_LATENESS = timedelta(hours=48)


def with_batch_time(stream: DataFrame) -> DataFrame:
    """Add a ``batch_time`` column that is constant within a micro-batch and stable on replay."""
    return stream.withColumn("batch_time", current_timestamp())


def is_new(condition: Column | None = None) -> Column:
    """Return an aggregate that checks whether all of a group's rows arrived in the current batch.

    Requires the column added by ``with_batch_time``. If ``condition`` is given, only matching rows
    are considered.
    """
    batch_time = (
        col("batch_time") if condition is None else when(condition, col("batch_time"))
    )
    return (F.min(batch_time) == F.max(batch_time)) & (
        F.max(batch_time) == current_timestamp()
    )


def deduplicate_stream(stream: DataFrame, *columns: str) -> DataFrame:
    """Emit each combination of ``columns`` once, in the batch where it first appears (update mode).

    Uses an aggregation because streaming ``dropDuplicates`` has no map-side combine and would
    shuffle every row of a hot key to one task.
    """
    keys_df = with_batch_time(stream).groupBy(*columns).agg(is_new().alias("is_new"))
    return keys_df.where("is_new").drop("is_new")


def add_new_user_markers(events: DataFrame, *group_cols: str) -> DataFrame:
    """Append a marker row flagged ``is_newcomer`` for each user's first event in each group.

    Streams don't support distinct counts, but counting the markers is equivalent. State is one
    small entry per group and user, so no task has to hold all of a group's users.
    """
    return append_new_user_markers(
        events, deduplicate_stream(events, *group_cols, "user_id")
    )


def arrived_within(max_lateness: timedelta) -> Column:
    """Check whether a log row was loaded at most ``max_lateness`` after its event time."""
    return col("loaded_at") <= shift_timestamp("time", max_lateness)


def with_arrival_watermark(stream: DataFrame, delay: timedelta) -> DataFrame:
    """Set a watermark on ``loaded_at`` that trails the latest arrival time by ``delay``.

    Event times come from device clocks. A clock set to next year would advance an event-time
    watermark that far, and all subsequent valid rows would be dropped as late.
    """
    return stream.withWatermark("loaded_at", f"{int(delay.total_seconds())} seconds")


def filter_before_deadline(watermarked_df: DataFrame, deadline: Column) -> DataFrame:
    """Keep rows that arrive before their ``deadline``, and make it the event-time column.

    State keyed by ``deadline`` is emitted and evicted when the arrival watermark reaches it, after
    which no row can affect the result. Rows with a null deadline only advance the watermark.
    """
    watermark_metadata = watermarked_df.schema["loaded_at"].metadata
    return (
        watermarked_df.withColumn("deadline", deadline)
        .where(col("loaded_at") < col("deadline"))
        .withMetadata("deadline", watermark_metadata)
        .withMetadata("loaded_at", {})
    )
