"""Daily feed report: a summary line for yesterday and three charts covering the last week."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from pulsemart.functions.clock import day_start, utc_date
from pulsemart.operators.charts import (
    with_chart_metadata,
    feed_report_charts,
    with_charts,
)
from pulsemart.operators.kpi import feed_kpi, summary_line
from pulsemart.periods import before, last_week, yesterday
from pulsemart.schemas import FEED_REPORT
from pulsemart.session import materialize
from pulsemart.sinks.outbox import Outbox
from pulsemart.sinks.table import write_run_result
from pulsemart.sources.logs import LogSource, in_period


def _build_notifications(kpi: DataFrame) -> DataFrame:
    return kpi.select(
        day_start("event_date").alias("period_start"), summary_line().alias("message")
    )


def run(
    spark: SparkSession,
    source: LogSource,
    output_dir: str,
    outbox: Outbox,
    run_date: date,
) -> DataFrame:
    """Write the week's chart data to ``output_dir/charts`` and enqueue yesterday's summary.

    The notification is enqueued last so that its charts exist before delivery. Returns the
    week's KPIs ordered by date, with ``summary`` set on yesterday's row.
    """
    daily_kpi = materialize(
        feed_kpi(source.read_feed_during(spark, last_week(run_date)))
    )
    is_yesterday = yesterday(run_date).touches("event_date")
    points = feed_report_charts(daily_kpi).withColumn(
        "period_start", lit(yesterday(run_date).start)
    )
    charts = write_run_result(
        with_chart_metadata(points, FEED_REPORT),
        f"{output_dir}/charts",
        run_date=run_date,
    )
    notification = _build_notifications(daily_kpi.where(is_yesterday))
    outbox.queue(FEED_REPORT, with_charts(notification, charts, f"{output_dir}/charts"))
    return daily_kpi.withColumn("summary", when(is_yesterday, summary_line())).orderBy(
        "event_date"
    )


def enqueue_missed_summaries(
    feed: DataFrame, receipts: DataFrame, outbox: Outbox, run_date: date
) -> DataFrame:
    """Enqueue summaries for completed days with no delivery receipt and return the new entries."""
    report_receipts = receipts.where(col("kind") == FEED_REPORT)
    sent_days = report_receipts.select(
        utc_date("period_start").alias("event_date")
    ).distinct()
    daily_kpi = feed_kpi(feed.where(in_period(before(run_date))))
    unsent_kpi = daily_kpi.join(sent_days, "event_date", "left_anti")
    queued = outbox.queue(FEED_REPORT, _build_notifications(unsent_kpi))
    return queued.select(
        utc_date("period_start").alias("event_date"), col("message").alias("summary")
    )
