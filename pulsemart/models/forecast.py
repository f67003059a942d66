"""Forecast a week of feed views in 15-minute buckets."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    least,
    lit,
    percentile,
    try_divide,
    weekday,
)

from pulsemart.functions.clock import (
    day_start,
    minute_of_day,
    shift_timestamp,
    timestamp_sequence,
    utc_date,
)
from pulsemart.functions.measures import count_measures
from pulsemart.functions.numbers import ratio
from pulsemart.operators.bands import fences
from pulsemart.operators.metrics import (
    all_buckets,
    with_time_bucket,
    fill_missing_buckets,
)
from pulsemart.periods import DAY, QUARTER_HOUR, WEEK, Period, midnight
from pulsemart.session import materialize
from pulsemart.sources.logs import in_period

# Half-life of the exponential decay used to weight the full history.
HALF_LIFE_WEEKS = 4.0

# Interquartile range multiplier for clipping spikes and outages, applied per time of day.
CLIP_WIDTH = 3.0


def _views_time_series(feed_df: DataFrame, first_day: date) -> DataFrame:
    """Build zero-filled 15-minute view counts for the forecast week (``week`` 0) and its history.

    Before the previous week, only days with data are included, so a bad timestamp adds just one day.
    """
    two_weeks = Period(midnight(first_day) - WEEK, midnight(first_day) + WEEK)
    bucketed_df = with_time_bucket(feed_df.where(in_period(Period(end=two_weeks.end))))
    observed_df = materialize(
        bucketed_df.groupBy("part_time").agg(*count_measures("views"))
    )
    day = utc_date("part_time")
    day_buckets = timestamp_sequence(
        "start", shift_timestamp("start", DAY - QUARTER_HOUR)
    )
    time_spine_df = (
        observed_df.select(day_start(day).alias("start"))
        .distinct()
        .where(Period(end=two_weeks.start).holds("start"))
        .select(explode(day_buckets).alias("part_time"))
        .union(all_buckets(feed_df.sparkSession, two_weeks))
    )
    return (
        fill_missing_buckets(time_spine_df, observed_df)
        .withColumn("week", floor(datediff(day, lit(first_day)) / 7))
        .withColumns(
            {"weekday": weekday(day), "time_of_day": minute_of_day("part_time")}
        )
    )


def _clipped_history(series_df: DataFrame) -> DataFrame:
    """Return prior weeks with outliers clipped. Days with no views are dropped as uninformative."""
    time_of_day_window = Window.partitionBy("time_of_day")
    q25, q75 = (percentile("views", q).over(time_of_day_window) for q in (0.25, 0.75))
    lower_bound, upper_bound = fences(q25, q75, lit(CLIP_WIDTH))
    return (
        series_df.where(col("week") < 0)
        .withColumn(
            "day_views", F.sum("views").over(Window.partitionBy("week", "weekday"))
        )
        .where(col("day_views") > 0)
        .withColumn("views", least(greatest("views", lower_bound), upper_bound))
    )


def _weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * col("weight")), F.sum("weight"))


def _level_and_growth(history_df: DataFrame) -> tuple[float | None, float]:
    """Return weighted mean views and the factor that scales it to the linear trend at week 0."""
    views, week = col("views"), col("week")
    moments = history_df.agg(
        *map(_weighted_mean, (views, week, views * week, week * week))
    ).first()
    level, mean_week, mean_product, mean_square = moments
    if not level or mean_square - mean_week**2 < 1e-3:
        return level, 1.0
    slope = (mean_product - level * mean_week) / (mean_square - mean_week**2)
    return level, max(level - slope * mean_week, 0) / level


def forecast_views(
    feed_df: DataFrame, first_day: date, half_life_weeks: float = HALF_LIFE_WEEKS
) -> DataFrame:
    """Return the ``forecast``, actual and previous-week views for the week starting ``first_day``.

    The forecast is the product of the time-of-day mean, a weekday factor and the growth projected
    by the weekly linear trend. It is fitted on all data before ``first_day`` and nothing later.
    """
    series_df = materialize(_views_time_series(feed_df, first_day))
    weight = F.pow(2.0, col("week") / half_life_weeks)
    history_df = materialize(_clipped_history(series_df).withColumn("weight", weight))
    mean_views = _weighted_mean(col("views"))
    level, growth = _level_and_growth(history_df)
    by_time_df = history_df.groupBy("time_of_day").agg(mean_views.alias("typical"))
    by_weekday_df = history_df.groupBy("weekday").agg(
        ratio(mean_views, lit(level)).alias("factor")
    )

    forecast = coalesce("typical", lit(0.0)) * coalesce("factor", lit(1.0)) * growth
    last_week_df = series_df.select(
        shift_timestamp("part_time", WEEK).alias("part_time"),
        col("views").alias("last_week_views"),
    )
    return (
        series_df.where(col("week") == 0)
        .join(last_week_df, "part_time")
        .join(by_time_df, "time_of_day", "left")
        .join(by_weekday_df, "weekday", "left")
        .select("part_time", "views", "last_week_views", forecast.alias("forecast"))
    )
