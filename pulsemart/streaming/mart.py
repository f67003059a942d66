"""Incrementally update the daily mart, including the current day, from the streaming logs.

Days are never recomputed from the logs. Each batch produces deltas to aggregate cells keyed by
date, gender, age group and OS, and the mart is rolled up from those cells. Streaming state
deduplicates sender-receiver pairs. Each user's counts per date and profile are stored in a ledger
table, because a late event can become their latest profile for many days, which reattributes the
messages they received on all of those days.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, trunc

from pulsemart.functions.frames import union_by_name
from pulsemart.functions.labels import age_group
from pulsemart.functions.measures import measure_condition, sum_columns
from pulsemart.operators.activity import (
    GRAIN,
    filter_mart_events,
    forward_fill_profiles,
)
from pulsemart.operators.mart import slice_activity
from pulsemart.operators.skew import broadcast_if_small
from pulsemart.plans.daily_mart import open_mart
from pulsemart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    INT,
    MART_MEASURES,
    STRING,
    TIMESTAMP,
    make_schema,
)
from pulsemart.sinks.table import Table
from pulsemart.sources.logs import Logs
from pulsemart.streaming.ledger import Ledger
from pulsemart.streaming.runtime import LiveTable, start_foreach_batch
from pulsemart.streaming.state import deduplicate_stream

# Count all events so that a cell with activity but no views, likes or messages isn't dropped.
_MEASURES = (*MART_MEASURES, "events")
_SHARED_COLUMN_TYPES = {
    "event_date": DATE,
    "gender": INT,
    "os": STRING,
    **dict.fromkeys(_MEASURES, BIGINT),
}
_LEDGER_SCHEMA = make_schema(
    user_id=BIGINT, time=TIMESTAMP, age=INT, incoming=BOOLEAN, **_SHARED_COLUMN_TYPES
)
_CELLS_SCHEMA = make_schema(age_group=STRING, **_SHARED_COLUMN_TYPES, month=DATE)


def _tallies(logs: Logs) -> DataFrame:
    """Build a stream of count increments: one row per event, received message and new contact."""
    one = lit(1)
    actions = logs.events().select(
        *GRAIN,
        "time",
        *[
            measure_condition(name).cast("int").alias(name)
            for name in ("events", "views", "likes")
        ],
        measure_condition("messages").cast("int").alias("messages_sent"),
    )
    new_receivers = deduplicate_stream(logs.messages, *GRAIN, "receiver_id")
    new_senders = deduplicate_stream(
        logs.messages, "event_date", "user_id", "receiver_id"
    )
    receiver_cols = [
        "event_date",
        col("receiver_id").alias("user_id"),
        lit(True).alias("incoming"),
    ]
    return union_by_name(
        actions,
        new_receivers.select(*GRAIN, one.alias("users_sent")),
        logs.messages.select(*receiver_cols, one.alias("messages_received")),
        new_senders.select(*receiver_cols, one.alias("users_received")),
    )


def _build_ledger_entries(tallies: DataFrame) -> DataFrame:
    """Aggregate counts per user, date and profile, with a separate row for incoming messages."""
    return tallies.groupBy(*GRAIN, "incoming").agg(
        F.max("time").alias("time"), *sum_columns(*_MEASURES)
    )


def _compute_cell_deltas(entries: DataFrame, batch_id: int) -> DataFrame:
    """Compute cell deltas for a batch's users: their contribution after the batch minus before."""
    new_entries = entries.where(col("batch_id") == batch_id)
    batch_users = broadcast_if_small(new_entries.select("user_id"))
    history = entries.where(col("batch_id") < batch_id).join(
        batch_users, "user_id", "left_semi"
    )
    signed_entries = union_by_name(
        history.withColumn("sign", explode(lit([1, -1]))),
        new_entries.withColumn("sign", lit(1)),
    )
    return forward_fill_profiles(signed_entries, "sign").withColumns(
        {
            **{name: col(name) * col("sign") for name in _MEASURES},
            "age_group": age_group(col("age")),
            "month": trunc("event_date", "month"),
        }
    )


def keep_mart(logs: Logs, mart_path: str, every: str | None = None) -> LiveTable:
    """Maintain the mart so that it matches a full backfill, accepting arbitrarily late events."""
    spark = logs.feed.sparkSession
    mart = open_mart(spark, mart_path)
    ledger = Ledger(
        spark, f"{mart_path}/_state/ledger", _LEDGER_SCHEMA, _build_ledger_entries
    )
    cells_table = Table(spark, f"{mart_path}/_state/cells", _CELLS_SCHEMA, ("month",))

    def process_batch(tallies: DataFrame, batch_id: int) -> None:
        deltas = _compute_cell_deltas(
            ledger.enter(_build_ledger_entries(tallies), batch_id), batch_id
        )
        changed_cells = cells_table.accumulate(deltas, _MEASURES, f"batch-{batch_id}")
        affected_days_df = cells_table.read_partitions_of(changed_cells).join(
            changed_cells, "event_date", "left_semi"
        )
        mart.replace_partitions(slice_activity(affected_days_df))

    return start_foreach_batch(
        _tallies(filter_mart_events(logs)), mart, process_batch, every
    )
