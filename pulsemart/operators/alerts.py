"""IQR-based anomaly detection on app metrics, with alert notices and drilldowns for on-call."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    lag,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from pulsemart.functions import text
from pulsemart.functions.clock import (
    floor_time,
    minute_of_day,
    shift_timestamp,
    timestamp_sequence,
)
from pulsemart.functions.measures import count_measures, sum_columns
from pulsemart.operators.audience import user_days
from pulsemart.operators.bands import BANDS, Band, chart_bands, judge
from pulsemart.operators.metrics import (
    app_metrics,
    unpivot_metrics,
    with_time_bucket,
    measure,
    fill_missing_buckets,
)
from pulsemart.periods import DAY, QUARTER_HOUR, WEEK
from pulsemart.session import materialize
from pulsemart.sources.logs import Logs

VERDICT_COLUMNS = ("metric", "part_time", "value", "low", "up", "is_alert")

# Plain row counts, which can be summed across users and segments.
ADDITIVE_METRICS = ("views", "likes", "messages")


def lookback(bands: Mapping[str, Band]) -> int:
    """Return the maximum number of preceding points needed to evaluate a point."""
    return max(band.n + band.n // 2 for band in bands.values())


def evaluate_metrics(logs: Logs, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Evaluate each metric against its band in every monitored time bucket."""
    return judge(unpivot_metrics(app_metrics(logs)), bands)


def gap_filled_verdicts(logs: Logs, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Evaluate every 15-minute bucket in the observed time range, zero-filling empty buckets.

    A single device with a wrong clock can extend the range by decades, so buckets are generated and
    evaluated in weekly partitions. Each partition overlaps the previous one by the lookback.
    """
    bucket_metrics = materialize(
        measure(with_time_bucket(logs.events()), ["part_time"])
    )
    lookback_start = greatest(
        "first", shift_timestamp("week", -lookback(bands) * QUARTER_HOUR)
    )
    week_end = least("last", shift_timestamp("week", WEEK - QUARTER_HOUR))
    time_spine = (
        bucket_metrics.agg(
            F.min("part_time").alias("first"), F.max("part_time").alias("last")
        )
        .withColumn("week", explode(timestamp_sequence("first", "last", WEEK)))
        .repartition(
            bucket_metrics.sparkSession.sparkContext.defaultParallelism, "week"
        )
        .select(
            "week",
            explode(timestamp_sequence(lookback_start, week_end)).alias("part_time"),
        )
    )
    evaluations = judge(
        unpivot_metrics(fill_missing_buckets(time_spine, bucket_metrics)),
        bands,
        by=["week"],
    )
    return evaluations.where(col("part_time") >= col("week")).select(*VERDICT_COLUMNS)


def seasonal_verdicts(logs: Logs, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Evaluate each bucket against the same time of day on earlier dates."""
    series = unpivot_metrics(app_metrics(logs)).withColumn(
        "time_of_day", minute_of_day("part_time")
    )
    return judge(series, bands, by=["time_of_day"]).select(*VERDICT_COLUMNS)


def segment_alerts(logs: Logs, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Return the alerts from evaluating each (os, source) segment independently."""
    segment_cols = ["os", "source"]
    segmented_logs = logs.where(col("os").isNotNull() & col("source").isNotNull())
    evaluations = judge(
        unpivot_metrics(app_metrics(segmented_logs, segment_cols)),
        bands,
        by=segment_cols,
    )
    return (
        evaluations.where(col("is_alert") == 1)
        .select(*segment_cols, *VERDICT_COLUMNS)
        .drop("is_alert")
    )


def user_activity_spikes(logs: Logs, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Find days when a user's views, likes or messages exceed the band of their recent activity."""
    series = unpivot_metrics(user_days(logs).drop("feed_events"), ADDITIVE_METRICS)
    evaluations = judge(
        series.where(col("value") > 0),
        {metric: bands[metric] for metric in ADDITIVE_METRICS},
        by=["user_id"],
        order="event_date",
    )
    return evaluations.where("is_above").select(
        "user_id", "metric", "event_date", "value", "up"
    )


def _chart_start(bucket_col: str) -> Column:
    """Return the start of a bucket's chart window: midnight on the day before the bucket ends."""
    return shift_timestamp(
        floor_time(shift_timestamp(bucket_col, QUARTER_HOUR), DAY), -DAY
    )


def chart_window_verdicts(
    series: DataFrame, bands: Mapping[str, Band] = BANDS
) -> DataFrame:
    """Evaluate each point using only the history in its chart window, as a polling run does."""
    lookback_window = (
        Window.partitionBy("metric")
        .orderBy("part_time")
        .rowsBetween(-lookback(bands), 0)
    )
    visible_history = (
        series.withColumn(
            "recent", collect_list(struct("part_time", "value")).over(lookback_window)
        )
        .select("metric", col("part_time").alias("newest"), "recent")
        .select("metric", "newest", inline("recent"))
        .where(col("part_time") >= _chart_start("newest"))
    )
    return (
        judge(visible_history, bands, by=["newest"]).where("is_latest").drop("newest")
    )


def notice_bands(
    notices: DataFrame, series: DataFrame, bands: Mapping[str, Band] = BANDS
) -> DataFrame:
    """Compute ``chart_bands`` for each notice's metric as of the notice's time bucket."""
    chart_days = timestamp_sequence(_chart_start("period_start"), "period_start", DAY)
    chart_points = (
        notices.select("metric", "period_start", explode(chart_days).alias("day"))
        .join(series.withColumn("day", floor_time("part_time", DAY)), ["metric", "day"])
        .where(col("part_time") <= col("period_start"))
    )
    return chart_bands(chart_points, bands, by=["period_start"])


def alert_notices(
    evaluations: DataFrame, dashboard_url: str, template: str = text.ALERT
) -> DataFrame:
    """Build an outbox notice for each alert in ``evaluations``, linking to ``dashboard_url``."""
    message = text.render_template(
        template,
        metric=text.metric_title(col("metric")),
        value=text.format_fixed_decimals(col("value"), 2),
        deviation=text.format_fixed_decimals(col("deviation") * 100, 2),
        link=lit(dashboard_url),
    )
    return evaluations.where(col("is_alert") == 1).select(
        col("part_time").alias("period_start"),
        "metric",
        "value",
        "deviation",
        lit(dashboard_url).alias("link"),
        message.alias("message"),
    )


def _merge_adjacent(intervals: DataFrame, partition_key: Column) -> DataFrame:
    """Merge adjacent alert intervals within each partition (gaps and islands)."""
    window = Window.partitionBy("lane").orderBy("first_bucket")
    expected_start = shift_timestamp(lag("last_bucket").over(window), QUARTER_HOUR)
    return (
        intervals.withColumn("lane", partition_key)
        .withColumn("opens", ~expected_start.eqNullSafe(col("first_bucket")))
        .withColumn("incident", count_if("opens").over(window))
        .groupBy("lane", "incident")
        .agg(
            F.min("first_bucket").alias("first_bucket"),
            F.max("last_bucket").alias("last_bucket"),
            *sum_columns("buckets", "alerts"),
            array_distinct(flatten(collect_set("metrics"))).alias("metrics"),
        )
    )


def incidents(evaluations: DataFrame) -> DataFrame:
    """Group consecutive buckets with an alert on any metric into incidents.

    Intervals are first merged within each day. Only those that touch midnight are then moved to a
    shared partition and merged across days.
    """
    alert_buckets = (
        evaluations.where(col("is_alert") == 1)
        .groupBy(
            col("part_time").alias("first_bucket"),
            col("part_time").alias("last_bucket"),
        )
        .agg(count("*").alias("alerts"), collect_set("metric").alias("metrics"))
        .withColumn("buckets", lit(1))
    )
    day = floor_time("first_bucket", DAY)
    is_strictly_within_day = (col("first_bucket") > day) & (
        col("last_bucket") < shift_timestamp(day, DAY - QUARTER_HOUR)
    )
    merged = _merge_adjacent(
        _merge_adjacent(alert_buckets, day), when(is_strictly_within_day, day)
    )
    metric_names = array_join(sort_array("metrics"), ",").alias("metrics")
    return merged.select(
        "first_bucket", "last_bucket", "buckets", "alerts", metric_names
    )


def segment_drilldown(logs: Logs, bands: Mapping[str, Band] = BANDS) -> DataFrame:
    """Break down each additive metric alert's change from the previous bucket by os and source."""
    segment_counts = materialize(
        with_time_bucket(logs.events())
        .groupBy("part_time", "os", "source")
        .agg(*count_measures("feed_events", *ADDITIVE_METRICS))
    )
    totals = (
        segment_counts.groupBy("part_time")
        .agg(*sum_columns("feed_events", *ADDITIVE_METRICS))
        .where((col("feed_events") > 0) & (col("messages") > 0))
    )
    previous_bucket = lag("part_time").over(
        Window.partitionBy("metric").orderBy("part_time")
    )
    comparison_buckets = (
        judge(unpivot_metrics(totals, ADDITIVE_METRICS), bands)
        .withColumn("both", array(previous_bucket, "part_time"))
        .where(col("is_alert") == 1)
        .select("metric", "part_time", explode("both").alias("bucket"))
    )
    segment_values = unpivot_metrics(
        segment_counts.withColumnRenamed("part_time", "bucket"), ADDITIVE_METRICS
    )
    is_current = col("bucket") == col("part_time")
    value = col("value")
    return (
        comparison_buckets.join(segment_values.where(value > 0), ["metric", "bucket"])
        .groupBy("metric", "part_time", "os", "source")
        .agg(
            F.sum(when(is_current, value).otherwise(0)).alias("value"),
            F.sum(when(is_current, 0).otherwise(value)).alias("previous_value"),
        )
        .withColumn("delta", value - col("previous_value"))
    )
