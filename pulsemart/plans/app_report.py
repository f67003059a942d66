"""The daily app-wide report: one week of activity, a breakdown by OS, and retention."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from pulsemart.functions.text import APP_GREETING
from pulsemart.operators import retention, segments
from pulsemart.operators.charts import (
    app_report_charts,
    with_chart_metadata,
    retention_heatmaps,
    with_charts,
)
from pulsemart.periods import last_week, yesterday
from pulsemart.plans import first_seen
from pulsemart.schemas import APP_REPORT, FEED
from pulsemart.session import materialize, run_concurrently
from pulsemart.sinks.outbox import Outbox
from pulsemart.sinks.table import write_run_result
from pulsemart.sources.logs import LogPaths, LogSource


def run(
    spark: SparkSession,
    logs: LogSource,
    out: str,
    outbox: Outbox,
    run_date: date,
    legacy: bool = False,
    first_seen_path: str | None = None,
) -> DataFrame:
    """Write the report tables under ``out``, enqueue the report notice and return the overview.

    The tables are ``overview``, ``by_os``, ``charts`` and ``retention``, which holds four matrices,
    one per service (feed, messenger) and source (ads, organic). ``legacy`` reproduces the legacy
    report's inflated counts and cohorts limited to the report week. Users' first-seen dates are
    persisted under ``out`` or at ``first_seen_path``, so only the first run scans all log files.
    """
    week = last_week(run_date)
    event_logs = logs.read(spark)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return write_run_result(df, f"{out}/{name}", run_date=run_date)

    def write_activity() -> tuple[DataFrame, DataFrame]:
        segment_metrics = segments.all_segments(event_logs.during(week))
        segment_metrics = materialize(
            segments.use_legacy_counts(segment_metrics) if legacy else segment_metrics
        )
        by_os = segments.os_breakdown(segment_metrics.where(col("audience") == FEED))
        return write_table(
            "overview", segments.daily_overview(segment_metrics)
        ), write_table("by_os", by_os)

    def count_cohorts() -> DataFrame:
        if legacy:
            return retention.legacy_cohort_counts(event_logs, week)
        if not isinstance(logs, LogPaths):
            return retention.cohort_counts(event_logs, week)
        first_seen_dates = first_seen.update(
            spark, logs, first_seen_path or f"{out}/first_seen"
        )
        return retention.cohort_counts(event_logs, week, first_seen_dates)

    def write_retention() -> DataFrame:
        cohorts = materialize(count_cohorts())
        write_table("retention", retention.retention_matrix(cohorts, week))
        return retention_heatmaps(retention.retention_rates(cohorts))

    (overview, by_os), heatmaps = run_concurrently(
        spark, write_activity, write_retention
    )
    points = app_report_charts(overview, by_os).unionByName(heatmaps)
    points = points.withColumn("period_start", lit(yesterday(run_date).start))
    charts = write_table("charts", with_chart_metadata(points, APP_REPORT))
    greeting = spark.range(1, numPartitions=1).select(
        lit(yesterday(run_date).start).alias("period_start"),
        lit(APP_GREETING).alias("message"),
    )
    outbox.queue(APP_REPORT, with_charts(greeting, charts, f"{out}/charts"))
    return overview
