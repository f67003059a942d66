"""Incrementally update the cohort table from the feed stream.

Streaming state tracks each user's start date and deduplicates visits by user, date and source.
Visits are also stored in a ledger table, whose history is read only when a late event moves an
existing user to an earlier cohort.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc

from pulsemart.functions.frames import union_by_name
from pulsemart.operators.skew import broadcast_if_small
from pulsemart.periods import date_literal
from pulsemart.schemas import BIGINT, BOOLEAN, DATE, STRING, make_schema
from pulsemart.sinks.table import Table
from pulsemart.sources.logs import filter_valid_events
from pulsemart.streaming.ledger import Ledger
from pulsemart.streaming.runtime import LiveTable, start_foreach_batch
from pulsemart.streaming.state import deduplicate_stream, is_new, with_batch_time

_VISIT_KEY = ("user_id", "event_date", "source")
_COHORT_COLUMNS = {"start_date": DATE, "event_date": DATE, "source": STRING}
_VISIT_LOG_SCHEMA = make_schema(user_id=BIGINT, **_COHORT_COLUMNS, is_new_user=BOOLEAN)

COHORTS_SCHEMA = make_schema(**_COHORT_COLUMNS, users=BIGINT, month=DATE)


def _build_cohort_updates(feed: DataFrame) -> DataFrame:
    """Build a stream of new visits plus the current start date of every user in the batch."""
    events = filter_valid_events(feed)
    start_dates = (
        with_batch_time(events)
        .groupBy("user_id")
        .agg(F.min("event_date").alias("start_date"), is_new().alias("is_new_user"))
    )
    return union_by_name(deduplicate_stream(events, *_VISIT_KEY), start_dates)


def _attach_cohort_starts(updates: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id")
    user_cols = {
        name: F.max(name).over(user_window) for name in ("start_date", "is_new_user")
    }
    return updates.withColumns(user_cols).where(col("event_date").isNotNull())


def _compute_cohort_deltas(visits: DataFrame, batch_id: int) -> DataFrame:
    """Compute a batch's ``users`` deltas: +1 for entering a cohort cell and -1 for leaving it."""
    new_visits = visits.where(col("batch_id") == batch_id).withColumn("users", lit(1))
    reassigned_users = new_visits.where("event_date = start_date AND NOT is_new_user")
    min_start_date = reassigned_users.agg(F.min("start_date")).first()[0]
    if min_start_date is None:
        return new_visits
    reassigned_visits = (
        visits.where(col("batch_id") < batch_id)
        .where(col("event_date") >= date_literal(min_start_date))
        .select(*_VISIT_KEY)
        .join(
            broadcast_if_small(
                reassigned_users.select("user_id", "start_date").distinct()
            ),
            "user_id",
        )
    )
    previous_start_date = F.min("event_date").over(Window.partitionBy("user_id"))
    return union_by_name(
        new_visits,
        reassigned_visits.withColumn("users", lit(1)),
        reassigned_visits.withColumns(
            {"users": lit(-1), "start_date": previous_start_date}
        ),
    )


def start_cohorts_stream(
    feed: DataFrame, path: str, every: str | None = None
) -> LiveTable:
    """Maintain feed user counts by cohort start date, activity date and source.

    Arbitrarily late events can move a user to an earlier cohort. Rows with no users are deleted.
    """
    cohorts_table = Table(feed.sparkSession, path, COHORTS_SCHEMA, ("month",))
    ledger = Ledger(
        feed.sparkSession,
        f"{path}/_state/ledger",
        _VISIT_LOG_SCHEMA,
        lambda visits: visits,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        visits = ledger.enter(_attach_cohort_starts(batch_df), batch_id)
        deltas = _compute_cohort_deltas(visits, batch_id).withColumn(
            "month", trunc("event_date", "month")
        )
        cohorts_table.accumulate(deltas, ["users"], f"batch-{batch_id}")

    return start_foreach_batch(
        _build_cohort_updates(feed), cohorts_table, process_batch, every
    )
