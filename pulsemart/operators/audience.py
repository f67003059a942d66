"""Active user metrics, with users deduplicated across operating systems and sources."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    desc,
    explode,
    lag,
    lead,
    least,
    lit,
    median,
    row_number,
    sequence,
    unix_date,
    when,
)

from pulsemart.functions.clock import week_start
from pulsemart.functions.measures import count_measures, sum_columns
from pulsemart.functions.numbers import ratio
from pulsemart.operators import bitsets
from pulsemart.operators.skew import salted_join
from pulsemart.schemas import APP, FEED, MESSENGER
from pulsemart.session import materialize
from pulsemart.sources.logs import Logs, filter_valid_messages, filter_valid_events

# Rolling window length, in calendar days, for each active user metric.
WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def user_days(logs: Logs) -> DataFrame:
    """Count ``feed_events``, ``views``, ``likes`` and sent ``messages`` per day and active user."""
    return (
        filter_valid_events(logs.events())
        .groupBy("event_date", "user_id")
        .agg(*count_measures("feed_events", "views", "likes", "messages"))
    )


def service_user_days(logs: Logs) -> DataFrame:
    """Count ``events`` per service, day and active user."""
    return (
        filter_valid_events(logs.events())
        .groupBy("service", "event_date", "user_id")
        .agg(*count_measures("events"))
    )


def dau_by_service(logs: Logs) -> DataFrame:
    """Count daily active users, broken down by the services they used."""
    in_feed = col("feed_events") > 0
    in_messenger = col("messages") > 0
    return (
        user_days(logs)
        .groupBy("event_date")
        .agg(
            count_if(in_feed).alias("feed_dau"),
            count_if(in_messenger).alias("message_dau"),
            count_if(~in_messenger).alias("feed_only"),
            count_if(~in_feed).alias("messenger_only"),
            count_if(in_feed & in_messenger).alias("both_services"),
            count("*").alias("app_dau"),
        )
    )


def rolling_active_users(logs: Logs) -> DataFrame:
    """Compute exact DAU, WAU and MAU for each service and the whole app on every active day.

    Each user-day is valid until the user's next active day, so on any date a recent user is counted
    exactly once. User-days are aggregated by date and gap to the next active day, and only that
    small aggregate is exploded over the following month. This avoids a 30x fan-out of user-days.
    """
    user_window = Window.partitionBy("user_id").orderBy(desc("event_date"))
    later_days_window = user_window.rowsBetween(Window.unboundedPreceding, -1)

    def get_capped_gap(is_active: Column) -> Column:
        active_date = when(is_active, col("event_date"))
        days_until_next = datediff(
            F.min(active_date).over(later_days_window), active_date
        )
        return when(is_active, least(days_until_next, lit(max(WINDOW_DAYS.values()))))

    activity_flags = {
        FEED: col("feed_events") > 0,
        MESSENGER: col("messages") > 0,
        APP: lit(True),
    }
    users_by_gap = (
        user_days(logs)
        .withColumns(
            {
                service: get_capped_gap(is_active)
                for service, is_active in activity_flags.items()
            }
        )
        .unpivot("event_date", list(activity_flags), "service", "gap")
        .where(col("gap").isNotNull())
        .groupBy("service", "event_date", "gap")
        .agg(count("*").alias("users"))
    )
    agg_exprs = [
        F.sum(when(col("days_since") < window_days, col("users"))).alias(name)
        for name, window_days in WINDOW_DAYS.items()
    ]
    return (
        users_by_gap.withColumn("days_since", explode(sequence(lit(0), col("gap") - 1)))
        .groupBy("service", date_add("event_date", "days_since").alias("event_date"))
        .agg(*agg_exprs)
        .where(col("dau").isNotNull())
        .withColumn("stickiness", ratio("dau", "mau"))
    )


def top_users(logs: Logs, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` users by event count per service and day, with their share of events."""
    group_cols = ["service", "event_date"]
    user_counts = service_user_days(logs)
    # Filtering directly on the rank lets each task keep only its local top N before the shuffle.
    rank = row_number().over(
        Window.partitionBy(*group_cols).orderBy(desc("events"), "user_id")
    )
    top_ranked = user_counts.withColumn("place", rank).where(col("place") <= top_n)
    totals = user_counts.groupBy(*group_cols).agg(F.sum("events").alias("total"))
    return top_ranked.join(totals, group_cols).select(
        *group_cols,
        "place",
        "user_id",
        "events",
        ratio("events", "total").alias("share")
    )


def _daily_reach(logs: Logs, active_users: DataFrame, window_days: int) -> DataFrame:
    """Count distinct receivers messaged by each day's ``active_users`` in the last ``window_days``.

    Each sender-receiver pair's recent-contact days are intersected with the sender's active days as
    bitsets, so a pair is shuffled once per 64 days rather than once per day.
    """
    epoch_day = unix_date("event_date")
    pair_bitsets = bitsets.build_bitsets(
        filter_valid_messages(logs.messages),
        ["user_id", "receiver_id"],
        epoch_day,
        window_days,
    )
    sender_bitsets = bitsets.build_bitsets(
        active_users, ["user_id"], epoch_day
    ).withColumnRenamed("mask", "active")
    reach_bitsets = salted_join(
        materialize(pair_bitsets), sender_bitsets, ["user_id", "word"]
    ).withColumn("mask", col("mask").bitwiseAND(col("active")))
    return bitsets.count_owners(reach_bitsets, "receiver_id").select(
        date_from_unix_date("number").alias("event_date"),
        col("count").alias("receivers"),
    )


def shared_audience(logs: Logs, window_days: int = 7) -> DataFrame:
    """Compute daily activity and reach of feed users who messaged in the last ``window_days``."""
    trailing_window = (
        Window.partitionBy("user_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - window_days, 0)
    )
    shared_users = materialize(
        user_days(logs)
        .withColumn("wrote_lately", bool_or(col("messages") > 0).over(trailing_window))
        .where("wrote_lately AND feed_events > 0")
        .select(
            "event_date",
            "user_id",
            "views",
            "likes",
            col("feed_events").alias("events"),
        )
    )
    return (
        shared_users.groupBy("event_date")
        .agg(count("*").alias("dau"), *sum_columns("views", "likes", "events"))
        .join(_daily_reach(logs, shared_users, window_days), "event_date", "left")
        .fillna({"receivers": 0})
    )


def weekly_growth_accounting(logs: Logs) -> DataFrame:
    """Count new, retained, returned and churned users per service and week."""
    user_window = Window.partitionBy("service", "user_id").orderBy("week_start")
    days_away = col("days_away")
    active_weeks = (
        filter_valid_events(logs.events())
        .select("service", "user_id", week_start("event_date").alias("week_start"))
        .distinct()
        .withColumn(
            "days_away", datediff("week_start", lag("week_start").over(user_window))
        )
        .groupBy("service", "week_start")
        .agg(
            count("*").alias("active_users"),
            count_if(days_away.isNull()).alias("new_users"),
            count_if(days_away == 7).alias("retained_users"),
            count_if(days_away > 7).alias("returned_users"),
        )
    )

    # Fill the gaps between active weeks with zero-count rows.
    service_window = Window.partitionBy("service").orderBy("week_start")
    days_until_next = coalesce(
        datediff(lead("week_start").over(service_window), "week_start"), lit(7)
    )
    count_cols = [
        when(col("offset") == 0, col(name)).otherwise(0).alias(name)
        for name in active_weeks.columns[2:]
    ]
    return (
        active_weeks.withColumn("until_next", days_until_next)
        .withColumn("offset", explode(sequence(lit(0), col("until_next") - 7, lit(7))))
        .select(
            "service", date_add("week_start", "offset").alias("week_start"), *count_cols
        )
        .withColumn(
            "gone_users",
            lag("active_users", 1, 0).over(service_window) - col("retained_users"),
        )
    )


def messenger_adoption(logs: Logs) -> DataFrame:
    """Compute messenger adoption and time to adopt for each daily cohort of feed users."""

    def get_first_active_date(service: str) -> Column:
        return F.min(when(col("service") == service, col("event_date")))

    days_to_adopt = col("gap")
    return (
        filter_valid_events(logs.events())
        .groupBy("user_id")
        .agg(
            get_first_active_date(FEED).alias("start_date"),
            datediff(
                get_first_active_date(MESSENGER), get_first_active_date(FEED)
            ).alias("gap"),
        )
        .where(col("start_date").isNotNull())
        .groupBy("start_date")
        .agg(
            count("*").alias("users"),
            count_if(days_to_adopt < 0).alias("messenger_first"),
            count_if(days_to_adopt >= 0).alias("adopters"),
            count_if(days_to_adopt.between(0, 6)).alias("first_week_adopters"),
            # The median keeps a count per distinct gap, so its state is bounded by the date range.
            median(when(days_to_adopt >= 0, days_to_adopt)).alias("median_days"),
        )
    )
