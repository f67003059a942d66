"""Daily feed KPIs: active users, views, likes and click-through rate."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    unix_date,
    when,
)

from pulsemart.functions import text
from pulsemart.functions.clock import day_start, shift_timestamp
from pulsemart.functions.measures import count_measures, measure_condition, sum_columns
from pulsemart.functions.numbers import relative_change, ratio
from pulsemart.periods import REPORT_DELAY
from pulsemart.schemas import BIGINT, DATE, DOUBLE, INT, make_schema
from pulsemart.sources.logs import filter_valid_events

CTR_PLACES = 4

_TRIMMED_KPI_SCHEMA = make_schema(
    event_date=DATE,
    rounds=INT,
    removed_users=BIGINT,
    fence=DOUBLE,
    dau=BIGINT,
    views=BIGINT,
    likes=BIGINT,
)


def feed_kpi(feed: DataFrame, ctr_places: int | None = None) -> DataFrame:
    """Compute ``dau``, ``views``, ``likes`` and ``ctr`` for each day with feed events."""
    return (
        filter_valid_events(feed)
        .groupBy("event_date")
        .agg(count_distinct("user_id").alias("dau"), *count_measures("views", "likes"))
        .withColumn("ctr", ratio("likes", "views", ctr_places))
    )


def summary_line(template: str = text.FEED_SUMMARY) -> Column:
    """Render a ``feed_kpi`` row as a chat message."""
    return text.render_template(
        template,
        date=col("event_date"),
        dau=col("dau"),
        views=col("views"),
        likes=col("likes"),
        ctr=text.format_trimmed_decimals(ratio("likes", "views"), CTR_PLACES),
    )


def peak_day(feed: DataFrame) -> DataFrame:
    """Return the KPIs for the day with the highest DAU, breaking ties by earliest date."""
    return feed_kpi(feed, CTR_PLACES).orderBy(desc("dau"), "event_date").limit(1)


def kpi_trend(feed: DataFrame) -> DataFrame:
    """Return each daily KPI with its relative day-over-day and week-over-week change."""
    metric_window = Window.partitionBy("metric").orderBy(unix_date("event_date"))

    def change_over(days: int) -> Column:
        return relative_change(
            "value", F.max("value").over(metric_window.rangeBetween(-days, -days))
        )

    return (
        feed_kpi(feed)
        .unpivot("event_date", ["dau", "views", "likes", "ctr"], "metric", "value")
        .withColumns({"day_change": change_over(1), "week_change": change_over(7)})
    )


def decompose_ctr_change(feed: DataFrame) -> DataFrame:
    """Decompose the day-over-day CTR change into rate and mix effects by os and source.

    ``rate_effect`` is the contribution from the change in a segment's own CTR. ``mix_effect`` is
    the contribution from the change in its share of views, given its CTR relative to the average.
    The effects sum to the day's total CTR change. Both that day and the previous one must have
    views.
    """

    def sum_at_lag(days_ago: int, measure: str) -> Column:
        return F.sum(when(col("days_ago") == days_ago, col(measure)).otherwise(0))

    def daily_total(column: str) -> Column:
        return F.sum(column).over(Window.partitionBy("event_date"))

    segments = (
        filter_valid_events(feed)
        .groupBy("event_date", "os", "source")
        .agg(*count_measures("views", "likes"))
        .withColumn("days_ago", explode(lit([0, 1])))
        .groupBy(date_add("event_date", "days_ago").alias("event_date"), "os", "source")
        .agg(
            *[sum_at_lag(0, name).alias(name) for name in ("views", "likes")],
            *[
                sum_at_lag(1, name).alias(f"previous_{name}")
                for name in ("views", "likes")
            ],
        )
    )
    previous_ctr = ratio(daily_total("previous_likes"), daily_total("previous_views"))

    def excess_ctr(likes: str, views: str) -> Column:
        return ratio(col(likes) - previous_ctr * col(views), daily_total(views))

    total_effect = excess_ctr("likes", "views") - excess_ctr(
        "previous_likes", "previous_views"
    )
    ctr_change = ratio("likes", "views") - ratio("previous_likes", "previous_views")
    previous_share = ratio("previous_views", daily_total("previous_views"))
    return (
        segments.withColumn(
            "rate_effect", coalesce(previous_share * ctr_change, lit(0.0))
        )
        .withColumn("mix_effect", total_effect - col("rate_effect"))
        .where(col("mix_effect").isNotNull())
    )


def kpi_restatement(feed: DataFrame) -> DataFrame:
    """Compare each day's final KPIs with their values as of the morning report cutoff."""
    is_on_time = col("loaded_at") <= shift_timestamp(
        day_start("event_date"), REPORT_DELAY
    )
    per_user = (
        filter_valid_events(feed)
        .groupBy("event_date", "user_id")
        .agg(
            *count_measures("views", "likes"),
            bool_or(is_on_time).alias("reported"),
            count_if(is_on_time & measure_condition("views")).alias("reported_views"),
            count_if(is_on_time & measure_condition("likes")).alias("reported_likes"),
        )
    )
    final_kpis = array("dau", "views", "likes")
    reported_kpis = array("reported_dau", "reported_views", "reported_likes")
    return (
        per_user.groupBy("event_date")
        .agg(
            count("*").alias("dau"),
            *sum_columns("views", "likes"),
            count_if("reported").alias("reported_dau"),
            *sum_columns("reported_views", "reported_likes"),
        )
        .withColumn("is_restated", (final_kpis != reported_kpis).cast("int"))
    )


def trimmed_kpi(feed: DataFrame, iqr_multiplier: float = 4.0) -> DataFrame:
    """Compute daily KPIs excluding users with outlier event counts.

    Users above the upper fence, ``q75 + iqr_multiplier * (q75 - q25)``, are removed and the
    quartiles recomputed until no outliers remain. Users with equal counts are kept or removed
    together, so the loop runs on each day's histogram of event counts. The histogram is small:
    N events produce at most sqrt(2N) distinct counts.
    """
    histogram = (
        filter_valid_events(feed)
        .groupBy("event_date", "user_id")
        .agg(*count_measures("events", "views", "likes"))
        .groupBy("event_date", "events")
        .agg(count("*").alias("users"), *sum_columns("views", "likes"))
    )

    def trim_outliers(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("events")
        events = pdf["events"].to_numpy()
        cumulative_users = pdf["users"].cumsum().to_numpy()
        n_bins, rounds = len(pdf), 0
        while True:
            position = (cumulative_users[n_bins - 1] - 1) * np.array([0.25, 0.75])
            lower = events[cumulative_users.searchsorted(np.floor(position), "right")]
            upper = events[cumulative_users.searchsorted(np.ceil(position), "right")]
            q25, q75 = lower + (upper - lower) * (position % 1)
            fence = q75 + iqr_multiplier * (q75 - q25)
            if events[n_bins - 1] <= fence:
                break
            n_bins = events.searchsorted(fence, "right")
            rounds = rounds + 1
        dau, views, likes = pdf[["users", "views", "likes"]].iloc[:n_bins].sum()
        return pd.DataFrame(
            [(*key, rounds, cumulative_users[-1] - dau, fence, dau, views, likes)]
        )

    trimmed = histogram.groupBy("event_date").applyInPandas(
        trim_outliers, _TRIMMED_KPI_SCHEMA
    )
    return trimmed.withColumn("ctr", ratio("likes", "views"))
