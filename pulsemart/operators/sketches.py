"""Approximate audience metrics that shuffle fixed-size sketches instead of user ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    date_add,
    datediff,
    explode,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)

from pulsemart.functions.measures import (
    LOG2_SKETCH_ENTRIES,
    count_measures,
    approx_distinct_users,
    explode_service_and_app,
    user_sketch,
    sketch_estimate,
)
from pulsemart.operators.audience import WINDOW_DAYS, service_user_days
from pulsemart.operators.metrics import with_time_bucket
from pulsemart.session import materialize
from pulsemart.sources.logs import Logs, filter_valid_events

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75, "q99": 0.99}


def approx_bucket_users(logs: Logs) -> DataFrame:
    """Return exact event counts and approximate user counts per service and 15-minute bucket."""
    return (
        with_time_bucket(logs.events())
        .groupBy("service", "part_time")
        .agg(*count_measures("events"), approx_distinct_users().alias("users"))
    )


def segment_sketches(logs: Logs) -> DataFrame:
    """Build one HLL ``sketch`` of users per service, day, OS and source."""
    return (
        filter_valid_events(logs.events())
        .groupBy("service", "event_date", "os", "source")
        .agg(user_sketch().alias("sketch"))
    )


def approx_rolling_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users from any subset of ``segment_sketches``."""
    estimates = [
        sketch_estimate(
            hll_union_agg(when(col("days_since") < window_days, col("sketch")))
        ).alias(name)
        for name, window_days in WINDOW_DAYS.items()
    ]
    return (
        sketches.withColumn("service", explode_service_and_app())
        .groupBy("service", "event_date")
        .agg(hll_union_agg("sketch").alias("sketch"))
        .withColumn(
            "days_since", explode(sequence(lit(0), lit(max(WINDOW_DAYS.values()) - 1)))
        )
        .groupBy("service", date_add("event_date", "days_since").alias("event_date"))
        .agg(*estimates)
        .where(col("dau") > 0)
    )


def approx_day_overlap(feed: DataFrame) -> DataFrame:
    """For each pair of active days, estimate the number of users active on both.

    Builds one theta sketch per day and intersects the sketches. The join is on days rather than
    users, so its cost doesn't grow with audience size.
    """
    daily_sketches = materialize(
        filter_valid_events(feed)
        .groupBy("event_date")
        .agg(theta_sketch_agg("user_id", LOG2_SKETCH_ENTRIES).alias("sketch"))
    )
    date_pairs = (
        daily_sketches.select(col("event_date").alias("first_date"))
        .withColumn("calendar", daily_sketches.agg(collect_set("event_date")).scalar())
        .withColumn("second_date", explode("calendar"))
        .where(col("second_date") > col("first_date"))
    )
    return (
        date_pairs.join(daily_sketches.toDF("second_date", "second"), "second_date")
        .join(daily_sketches.toDF("first_date", "first"), "first_date")
        .select(
            "first_date",
            "second_date",
            datediff("second_date", "first_date").alias("days_apart"),
            theta_sketch_estimate("first").alias("first_users"),
            theta_sketch_estimate(theta_intersection("first", "second")).alias(
                "shared_users"
            ),
        )
    )


def events_per_user_quantiles(logs: Logs) -> DataFrame:
    """Return the exact mean and approximate quantiles of events per user, by service and day."""
    estimates = percentile_approx("events", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        service_user_days(logs)
        .groupBy("service", "event_date")
        .agg(
            count("*").alias("users"),
            avg("events").alias("mean_events"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
