"""Deduplicate messages from a stream with at-least-once delivery."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import when

from pulsemart.functions.clock import shift_timestamp
from pulsemart.schemas import MESSAGE_EVENT_SCHEMA
from pulsemart.streaming.runtime import LiveTable, append_batches
from pulsemart.streaming.state import (
    MAX_LATENESS,
    arrived_within,
    deduplicate_stream,
    with_arrival_watermark,
    filter_before_deadline,
)


def start_message_dedup_stream(
    messages: DataFrame,
    path: str,
    every: str | None = None,
    watermark_delay: timedelta = timedelta(0),
) -> LiveTable:
    """Append each distinct message to a table, in the batch where it first arrives.

    Rows that have no timestamp or arrive over 48 hours late are dropped. A message is kept in
    state only as long as a duplicate could still be accepted.
    """
    expires_at = shift_timestamp("time", MAX_LATENESS + timedelta(seconds=1))
    deadline = when(arrived_within(MAX_LATENESS), expires_at)
    on_time_df = filter_before_deadline(
        with_arrival_watermark(messages, watermark_delay), deadline
    )
    deduped_df = deduplicate_stream(
        on_time_df, *MESSAGE_EVENT_SCHEMA.names, "deadline"
    ).drop("deadline")
    return append_batches(deduped_df, path, every)
