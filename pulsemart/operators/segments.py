"""App report tables: one week of activity by day, operating system and source.

The report covers three audiences: feed users, messenger users, and ``both``, the feed users who
also sent a message during the period. Daily metrics are summed over segments, so a user who
appears in two segments is counted twice. See ``operators.audience`` for distinct user counts.

The legacy report counted every event once for each event of the same user in the other service.
Those counts are preserved in the ``legacy_`` columns. They are computed as weighted sums, because
joining the events would produce a quadratic number of rows for high-volume accounts.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from pulsemart.functions.frames import union_by_name
from pulsemart.functions.measures import count_measures, sum_columns
from pulsemart.functions.numbers import ratio
from pulsemart.operators import bitsets
from pulsemart.operators.kpi import CTR_PLACES
from pulsemart.operators.skew import fits_broadcast, lookup_join, salted_join
from pulsemart.schemas import FEED, MESSENGER
from pulsemart.session import materialize, materialize_as_table
from pulsemart.sources.logs import Logs

BOTH = "both"
SEGMENT_KEYS = ("event_date", "os", "source")
RATIO_DECIMALS = 2

# Operating systems to pivot into columns, keyed by column prefix.
OS_LABELS = {"android": "Android", "ios": "iOS"}

_COUNT_COLUMNS = ("views", "likes", "events")
_LEGACY_COUNT_COLUMNS = tuple(f"legacy_{name}" for name in _COUNT_COLUMNS)
_FEED_METRICS = ("dau", "events", "views", "likes")
_MESSENGER_METRICS = ("dau", "events", "receivers")


def _user_segments(
    logs: Logs, *services: str, n_events: Column | None = None
) -> DataFrame:
    """Aggregate ``services`` by segment and user, adding the user's event count in the other service.

    Only user ids are read for a service that isn't requested. For pre-aggregated input,
    ``n_events`` gives the number of events each row represents.
    """
    event_count = count("*") if n_events is None else F.sum(n_events)
    is_requested = col("service").isin(*services)
    is_feed = col("service") == FEED
    user_window = Window.partitionBy("user_id")
    feed_events = F.sum(when(is_feed, col("events")).otherwise(0)).over(user_window)
    messages = F.sum(when(is_feed, 0).otherwise(col("events"))).over(user_window)
    other_service_events = (
        when(col("user_id").isNull(), 0).when(is_feed, messages).otherwise(feed_events)
    )
    return (
        logs.events()
        .withColumns(
            {name: when(is_requested, col(name)) for name in (*SEGMENT_KEYS, "action")}
        )
        .groupBy("service", *SEGMENT_KEYS, "user_id")
        .agg(*count_measures("views", "likes"), event_count.alias("events"))
        .withColumn("elsewhere", other_service_events)
        .where(is_requested)
    )


def _segment_totals(users: DataFrame) -> DataFrame:
    weight = greatest("elsewhere", lit(1))
    weighted = [
        F.sum(col(name) * weight).alias(f"legacy_{name}") for name in _COUNT_COLUMNS
    ]
    return users.groupBy(*SEGMENT_KEYS).agg(
        count("user_id").alias("dau"), *sum_columns(*_COUNT_COLUMNS), *weighted
    )


def _sender_totals(senders: DataFrame, messages: DataFrame) -> DataFrame:
    """Return segment totals with ``receivers``, using a union because a join would not match null keys."""
    receivers = messages.groupBy(*SEGMENT_KEYS).agg(
        count_distinct("receiver_id").alias("receivers")
    )
    return (
        union_by_name(_segment_totals(senders), receivers)
        .groupBy(*SEGMENT_KEYS)
        .agg(*sum_columns("dau", "receivers", "events", "legacy_events"))
    )


def _cross_service_totals(feed_users: DataFrame, messages: DataFrame) -> DataFrame:
    """Return segment totals and distinct ``receivers`` for feed users who also sent messages.

    A shared account appears in every segment and messages every user, so joining its segments to
    its contacts would explode the row count. Instead, segments are numbered by descending size and
    each user's segments are encoded as a bitset before the join, which is one row for most users.
    """
    cross_users = feed_users.where(col("elsewhere") > 0)
    sorted_totals = _segment_totals(cross_users).orderBy(desc("dau"))
    totals = materialize(
        sorted_totals.withColumn("number", monotonically_increasing_id())
    )

    segment = struct(*SEGMENT_KEYS).alias("segment")
    segment_ids = totals.select(segment, "number")
    members = lookup_join(
        cross_users.select(segment, "user_id"),
        segment_ids,
        "segment",
        fits_broadcast(segment_ids),
    )
    contacts = materialize(
        messages.select("user_id", "receiver_id").dropna().distinct()
    )
    receiver_bitsets = salted_join(
        contacts,
        bitsets.build_bitsets(members, ["user_id"], col("number")),
        ["user_id"],
    )
    return totals.join(
        bitsets.count_owners(receiver_bitsets, "receiver_id"), "number", "left"
    ).select(
        *SEGMENT_KEYS,
        "dau",
        "views",
        "likes",
        col("dau").alias("senders"),
        coalesce("count", lit(0)).alias("receivers"),
        "events",
        *_LEGACY_COUNT_COLUMNS,
    )


def feed_segments(logs: Logs) -> DataFrame:
    """Count feed users, views, likes and events per segment, including the legacy counts."""
    return _segment_totals(_user_segments(logs, FEED))


def message_segments(logs: Logs) -> DataFrame:
    """Count messenger senders (``dau``), receivers and messages (``events``) per segment."""
    return _sender_totals(_user_segments(logs, MESSENGER), logs.messages)


def both_segments(logs: Logs) -> DataFrame:
    """Aggregate feed activity per segment for users who also sent a message.

    ``receivers`` counts the distinct recipients messaged by a segment's users over the whole period.
    """
    return _cross_service_totals(materialize(_user_segments(logs, FEED)), logs.messages)


def all_segments(logs: Logs) -> DataFrame:
    """Return the segments of every ``audience`` in one DataFrame, scanning each log once."""
    contacts = materialize_as_table(
        logs.messages.groupBy(*SEGMENT_KEYS, "user_id", "receiver_id").agg(
            count("*").alias("sent")
        )
    )
    n_events = coalesce("sent", lit(1))
    aggregated_logs = Logs(logs.feed, contacts)
    users = materialize(
        _user_segments(aggregated_logs, FEED, MESSENGER, n_events=n_events)
    )
    feed_users, senders = (
        users.where(col("service") == name) for name in (FEED, MESSENGER)
    )
    feed = _segment_totals(feed_users).withColumn("audience", lit(FEED))
    messenger = _sender_totals(senders, contacts).withColumn("audience", lit(MESSENGER))
    both = _cross_service_totals(feed_users, contacts).withColumn("audience", lit(BOTH))
    return union_by_name(both, feed, messenger)


def feed_segments_without_legacy(feed: DataFrame) -> DataFrame:
    """Compute ``feed_segments`` without the legacy counts, which avoids reading the message log."""
    return feed.groupBy(*SEGMENT_KEYS).agg(
        count_distinct("user_id").alias("dau"), *count_measures(*_COUNT_COLUMNS)
    )


def use_legacy_counts(segments: DataFrame) -> DataFrame:
    """Replace the actual counts with the legacy counts and drop the ``legacy_`` columns."""
    count_columns = [name for name in _COUNT_COLUMNS if name in segments.columns]
    legacy_df = segments.withColumns(
        {name: col(f"legacy_{name}") for name in count_columns}
    )
    return legacy_df.drop(*_LEGACY_COUNT_COLUMNS)


def feed_rollup(segments: DataFrame) -> DataFrame:
    """Sum feed segments by day and add CTR and events per user."""
    return (
        segments.groupBy("event_date")
        .agg(*sum_columns(*_FEED_METRICS))
        .withColumn("ctr", ratio("likes", "views", CTR_PLACES))
        .withColumn("events_per_user", ratio("events", "dau", RATIO_DECIMALS))
    )


def message_rollup(segments: DataFrame) -> DataFrame:
    """Sum messenger segments by day and add messages and receivers per sender."""
    return (
        segments.groupBy("event_date")
        .agg(*sum_columns(*_MESSENGER_METRICS))
        .withColumn("messages_per_user", ratio("events", "dau", RATIO_DECIMALS))
        .withColumn("receivers_per_user", ratio("receivers", "dau", RATIO_DECIMALS))
    )


def both_rollup(segments: DataFrame) -> DataFrame:
    """Sum the cross-service audience's segments by day."""
    return segments.groupBy("event_date").agg(*sum_columns(*_FEED_METRICS, "receivers"))


def daily_overview(segments: DataFrame) -> DataFrame:
    """Pivot ``all_segments`` to one row per day with the metrics of all three audiences.

    Metrics are aligned by date, so a day with no events in one service does not shift other days.
    """

    def sum_metric(audience: str, metric: str) -> Column:
        return F.sum(when(col("audience") == audience, col(metric)).otherwise(0))

    dau, events, views, likes = (sum_metric(FEED, name) for name in _FEED_METRICS)
    senders, messages, receivers = (
        sum_metric(MESSENGER, name) for name in _MESSENGER_METRICS
    )
    return segments.groupBy("event_date").agg(
        dau.alias("feed_dau"),
        events.alias("feed_events"),
        views.alias("views"),
        likes.alias("likes"),
        ratio(likes, views, CTR_PLACES).alias("ctr"),
        ratio(events, dau, RATIO_DECIMALS).alias("events_per_user"),
        senders.alias("message_dau"),
        messages.alias("messages"),
        receivers.alias("receivers"),
        ratio(messages, senders, RATIO_DECIMALS).alias("messages_per_user"),
        ratio(receivers, senders, RATIO_DECIMALS).alias("receivers_per_user"),
        *[
            sum_metric(BOTH, name).alias(f"both_{name}")
            for name in (*_FEED_METRICS, "receivers")
        ],
    )


def os_breakdown(segments: DataFrame) -> DataFrame:
    """Sum feed segments by day and non-null OS, adding each OS's share of daily events and CTR."""
    return (
        segments.where(col("os").isNotNull())
        .groupBy("event_date", "os")
        .agg(*sum_columns(*_FEED_METRICS))
        .withColumn(
            "total_events", F.sum("events").over(Window.partitionBy("event_date"))
        )
        .withColumn("events_pct", ratio("events", "total_events", RATIO_DECIMALS))
        .withColumn("ctr", ratio("likes", "views", CTR_PLACES))
    )


def os_pivot(
    breakdown: DataFrame, os_labels: Mapping[str, str] = OS_LABELS
) -> DataFrame:
    """Pivot ``os_breakdown`` to one row per day, with share, DAU and CTR columns for each OS."""
    pivot_columns = [
        F.max(when(col("os") == os_name, col(metric))).alias(f"{prefix}_{suffix}")
        for prefix, os_name in os_labels.items()
        for suffix, metric in (("share", "events_pct"), ("dau", "dau"), ("ctr", "ctr"))
    ]
    return breakdown.groupBy("event_date").agg(*pivot_columns)
