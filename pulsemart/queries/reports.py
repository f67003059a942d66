"""Queries for the morning reports and their underlying tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from pulsemart.operators import charts, kpi, segments
from pulsemart.operators.bands import chart_bands
from pulsemart.operators.metrics import unpivot_metrics, metrics_during
from pulsemart.plans import app_report, feed_report, morning
from pulsemart.queries import inputs
from pulsemart.queries.inputs import (
    LAST_WEEK,
    POLL_WINDOW,
    REPORT_CHAT,
    RUN_DATE,
    YESTERDAY,
)
from pulsemart.schemas import CHART_POINTS_SCHEMA, FEED
from pulsemart.session import materialize, new_scratch_path
from pulsemart.sources.logs import LogPaths, Logs, in_period
from pulsemart.sources.parquet import read_table


def _last_week_logs(spark: SparkSession, data_dir: str) -> Logs:
    return inputs.logs(spark, data_dir).during(LAST_WEEK)


def _last_week_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.feed(spark, data_dir).where(in_period(LAST_WEEK))


def feed_kpi_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yesterday's DAU, views, likes and CTR."""
    return kpi.feed_kpi(
        inputs.feed(spark, data_dir).where(in_period(YESTERDAY)), kpi.CTR_PLACES
    )


def feed_kpi_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return DAU, views, likes and CTR for each of the last seven days."""
    return kpi.feed_kpi(_last_week_feed(spark, data_dir)).orderBy("event_date")


def feed_kpi_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format yesterday's feed KPIs as a summary line."""
    kpis = feed_kpi_yesterday(spark, data_dir)
    return kpis.select("event_date", kpi.summary_line().alias("summary"))


def feed_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed KPIs with day-over-day and week-over-week changes."""
    return kpi.kpi_trend(inputs.feed(spark, data_dir))


def ctr_change_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each day's CTR change into rate and mix effects per OS and source."""
    return kpi.decompose_ctr_change(inputs.feed(spark, data_dir))


def feed_kpi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's originally reported feed KPIs with their final values."""
    return kpi.kpi_restatement(inputs.feed(spark, data_dir))


def feed_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day with the highest feed DAU."""
    return kpi.peak_day(inputs.feed(spark, data_dir))


def trimmed_feed_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily feed KPIs, excluding users with unusually high activity."""
    return kpi.trimmed_kpi(inputs.feed(spark, data_dir))


def feed_segments_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's corrected and legacy feed metrics per day, OS and source."""
    return segments.feed_segments(_last_week_logs(spark, data_dir))


def message_segments_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's corrected and legacy messenger metrics per day, OS and source."""
    return segments.message_segments(_last_week_logs(spark, data_dir))


def both_segments_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's corrected and legacy shared-audience metrics per day, OS and source.

    The shared audience consists of users of both services.
    """
    return segments.both_segments(_last_week_logs(spark, data_dir))


def legacy_feed_segments_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's feed segments with only the legacy counts."""
    return segments.use_legacy_counts(feed_segments_week(spark, data_dir))


def legacy_message_segments_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's messenger segments with only the legacy counts."""
    return segments.use_legacy_counts(message_segments_week(spark, data_dir))


def legacy_both_segments_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's shared-audience segments with only the legacy counts."""
    return segments.use_legacy_counts(both_segments_week(spark, data_dir))


def feed_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up last week's feed metrics by day, as in the app report."""
    return segments.feed_rollup(
        segments.feed_segments_without_legacy(_last_week_feed(spark, data_dir))
    )


def message_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up last week's messenger metrics by day, as in the app report."""
    return segments.message_rollup(message_segments_week(spark, data_dir))


def both_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up last week's shared-audience metrics by day, as in the app report."""
    return segments.both_rollup(both_segments_week(spark, data_dir))


def legacy_feed_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up last week's legacy feed metrics by day."""
    return segments.feed_rollup(legacy_feed_segments_week(spark, data_dir))


def legacy_message_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up last week's legacy messenger metrics by day."""
    return segments.message_rollup(legacy_message_segments_week(spark, data_dir))


def legacy_both_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up last week's legacy shared-audience metrics by day."""
    return segments.both_rollup(legacy_both_segments_week(spark, data_dir))


def os_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's feed activity per day and OS."""
    return segments.os_breakdown(
        segments.feed_segments_without_legacy(_last_week_feed(spark, data_dir))
    )


def legacy_os_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's legacy feed metrics per day and OS."""
    return segments.os_breakdown(legacy_feed_segments_week(spark, data_dir))


def os_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot last week's event share, DAU and CTR into columns for each main OS."""
    return segments.os_pivot(os_breakdown(spark, data_dir))


def legacy_os_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot last week's legacy event share, DAU and CTR into columns for each main OS."""
    return segments.os_pivot(legacy_os_breakdown(spark, data_dir))


def report_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line and area chart points for both reports and for all six metrics at poll time."""
    logs = inputs.logs(spark, data_dir)
    week_logs = logs.during(LAST_WEEK)
    segment_metrics = materialize(segments.all_segments(week_logs))
    by_os = segments.os_breakdown(segment_metrics.where(col("audience") == FEED))
    bands = chart_bands(unpivot_metrics(metrics_during(logs, POLL_WINDOW)))
    return (
        charts.feed_report_charts(kpi.feed_kpi(week_logs.feed))
        .unionByName(
            charts.app_report_charts(segments.daily_overview(segment_metrics), by_os)
        )
        .unionByName(charts.alert_charts(bands))
    )


def feed_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feed report job."""
    log_paths = LogPaths.under(data_dir)
    outbox = inputs.create_outbox(spark, REPORT_CHAT)
    return feed_report.run(spark, log_paths, new_scratch_path(spark), outbox, RUN_DATE)


def feed_summary_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue unsent feed summaries."""
    feed = inputs.feed(spark, data_dir)
    receipts = inputs.read_receipts(spark, data_dir)
    outbox = inputs.create_outbox(spark, REPORT_CHAT)
    return feed_report.enqueue_missed_summaries(feed, receipts, outbox, RUN_DATE)


def app_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the app report job."""
    log_paths = LogPaths.under(data_dir)
    outbox = inputs.create_outbox(spark, REPORT_CHAT)
    return app_report.run(spark, log_paths, new_scratch_path(spark), outbox, RUN_DATE)


def legacy_app_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the app report job with the legacy metrics."""
    log_paths = LogPaths.under(data_dir)
    outbox = inputs.create_outbox(spark, REPORT_CHAT)
    overview = app_report.run(
        spark, log_paths, new_scratch_path(spark), outbox, RUN_DATE, legacy=True
    )
    return overview.drop("both_receivers")


def report_delivery_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue both reports and join each notification to its chart titles and points."""
    log_paths = LogPaths.under(data_dir)
    outbox = inputs.create_outbox(spark, REPORT_CHAT)
    feed_dir = new_scratch_path(spark)
    app_dir = new_scratch_path(spark)
    feed_report.run(spark, log_paths, feed_dir, outbox, RUN_DATE)
    app_report.run(spark, log_paths, app_dir, outbox, RUN_DATE)
    feed_charts, app_charts = (
        read_table(spark, f"{path}/charts", CHART_POINTS_SCHEMA)
        for path in (feed_dir, app_dir)
    )
    notifications = outbox.read(spark).select(
        "kind", "message", explode("charts").alias("chart_key")
    )
    return notifications.join(feed_charts.unionByName(app_charts), "chart_key")


def morning_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mart, run both reports and return a summary of each step's output."""
    log_paths = LogPaths.under(data_dir)
    outbox = inputs.create_outbox(spark, REPORT_CHAT)
    return morning.run(spark, log_paths, new_scratch_path(spark), outbox, RUN_DATE)
