"""Replay historical alert polls using only the rows that had arrived by each poll time.

Running each poll separately would read each row up to 192 times. Instead, the logs are aggregated
into per-bucket metric deltas between polls, and only that summary is replicated per poll.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lead,
    least,
    row_number,
)

from pulsemart.functions.clock import (
    ceil_time,
    floor_time,
    shift_timestamp,
    timestamp_sequence,
)
from pulsemart.functions.frames import union_by_name
from pulsemart.operators.alerts import lookback
from pulsemart.operators.bands import BANDS, Band, judge
from pulsemart.operators.metrics import (
    METRICS,
    unpivot_metrics,
    with_time_bucket,
    aggregate_marked_events,
    filter_both_services_active,
    append_new_user_markers,
    with_ctr,
)
from pulsemart.periods import DAY, QUARTER_HOUR
from pulsemart.sources.logs import Logs


def _bucket_versions(logs: Logs) -> DataFrame:
    """Return versioned bucket metrics, valid from poll ``seen_from`` until poll ``revised_at``."""
    first_poll = greatest(
        ceil_time("loaded_at"), shift_timestamp("part_time", QUARTER_HOUR)
    )
    events = with_time_bucket(logs.events()).withColumn("seen_from", first_poll)
    new_users = events.groupBy("part_time", "service", "user_id").agg(
        F.min("seen_from").alias("seen_from")
    )
    deltas = aggregate_marked_events(
        append_new_user_markers(events, new_users), ["part_time", "seen_from"]
    )
    bucket_window = Window.partitionBy("part_time").orderBy("seen_from")
    running_totals = {
        name: F.sum(name).over(bucket_window)
        for name in METRICS
        if name in deltas.columns
    }
    revised_at = lead("seen_from").over(bucket_window)
    return with_ctr(deltas.withColumns({**running_totals, "revised_at": revised_at}))


def replay_polls(logs: Logs, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Evaluate alerts at every 15-minute boundary between the first and last load times."""
    last_loaded_at = logs.events().agg(F.max("loaded_at")).scalar()

    # A bucket stays in the polling window until the end of the following day.
    expires_at = shift_timestamp(floor_time("part_time", DAY), 2 * DAY)
    last_poll = least(
        shift_timestamp(least("revised_at", expires_at), -QUARTER_HOUR), last_loaded_at
    )
    recency_window = Window.partitionBy("poll_time").orderBy(desc("part_time"))
    visible_buckets = (
        filter_both_services_active(_bucket_versions(logs))
        .withColumn("last_poll", last_poll)
        .withColumn("poll_time", explode(timestamp_sequence("seen_from", "last_poll")))
        .withColumn("recency", row_number().over(recency_window))
        .where(col("recency") <= lookback(bands) + 1)
        .select("poll_time", "part_time", *METRICS)
    )
    return (
        judge(unpivot_metrics(visible_buckets), bands, by=["poll_time"])
        .where("is_latest")
        .select("poll_time", "metric", "part_time", "value", "is_alert")
    )


def compare_with_final_verdicts(
    poll_results: DataFrame, final_results: DataFrame
) -> DataFrame:
    """Compare ``replay_polls`` alerts with those computed from the complete logs, per metric.

    Each bucket counts once, regardless of how many polls evaluated it. A high number of false
    alarms means that polls should wait longer for late-arriving rows.
    """
    raised = col("raised").eqNullSafe(1)
    expected = col("deserved").eqNullSafe(1)
    return (
        union_by_name(
            poll_results.select("metric", "part_time", col("is_alert").alias("raised")),
            final_results.select(
                "metric", "part_time", col("is_alert").alias("deserved")
            ),
        )
        .groupBy("metric", "part_time")
        .agg(F.max("raised").alias("raised"), F.max("deserved").alias("deserved"))
        .groupBy("metric")
        .agg(
            count("*").alias("buckets"),
            count_if(raised & expected).alias("confirmed"),
            count_if(raised & ~expected).alias("false_alarms"),
            count_if(~raised & expected).alias("missed"),
        )
    )
