"""The 15-minute alert polling job and backfills for unsent alerts."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from pulsemart.functions.clock import month_start
from pulsemart.functions.frames import anti_join
from pulsemart.operators.alerts import (
    VERDICT_COLUMNS,
    alert_notices,
    chart_window_verdicts,
    notice_bands,
)
from pulsemart.operators.bands import BANDS, Band, judge
from pulsemart.operators.charts import alert_charts, with_chart_metadata, chart_key
from pulsemart.operators.metrics import app_metrics, unpivot_metrics, metrics_during
from pulsemart.periods import poll_window
from pulsemart.schemas import ALERT
from pulsemart.session import materialize
from pulsemart.sinks.outbox import Outbox
from pulsemart.sinks.table import Table
from pulsemart.sources.logs import Logs, LogSource


def enqueue_with_charts(
    notices: DataFrame,
    series: DataFrame,
    out: str,
    outbox: Outbox,
    bands: Mapping[str, Band],
) -> tuple[DataFrame, Table]:
    """Write each alert's chart of ``series`` to ``out/charts``, then enqueue its notice.

    Both steps skip existing records. Returns the newly queued notices and the charts table.
    """
    notices = materialize(notices)
    points = with_chart_metadata(
        alert_charts(notice_bands(notices, series, bands)), ALERT
    )
    points = points.withColumn("month", month_start("period_start"))
    charts = Table(points.sparkSession, f"{out}/charts", points.schema, ("month",))
    charts.append_new(points, ["chart_key", "series", "x"])
    chart_refs = {
        "chart_table": lit(charts.path),
        "charts": array(chart_key(ALERT, col("metric"))),
    }
    return outbox.queue(ALERT, notices.withColumns(chart_refs)), charts


def poll(
    spark: SparkSession,
    logs: LogSource,
    out: str,
    outbox: Outbox,
    poll_time: datetime,
    link: str,
    bands: Mapping[str, Band] = BANDS,
    approximate: bool = False,
    fill_gaps: bool = False,
) -> DataFrame:
    """Check the latest complete bucket for anomalies and return the result for each metric.

    For each alerting metric, writes a chart to ``out/charts`` and enqueues one notice with the
    dashboard ``link``. Repeated polls of the same bucket are idempotent.

    By default, buckets in which a service has no events are skipped, so an outage raises no alert.
    ``fill_gaps`` zero-fills those buckets, which triggers an alert if the lower bound is above zero.
    ``approximate`` uses approximate distinct counts for the two user metrics.
    """
    window = poll_window(poll_time)
    buckets = metrics_during(logs.read(spark), window, approximate, fill_gaps)
    series = unpivot_metrics(materialize(buckets))
    latest = materialize(judge(series, bands).where("is_latest"))

    notices = alert_notices(latest, link)
    if not notices.isEmpty():
        enqueue_with_charts(notices, series, out, outbox, bands)
    return latest.select(*VERDICT_COLUMNS, "deviation")


def enqueue_unsent_alerts(
    logs: Logs,
    receipts: DataFrame,
    outbox: Outbox,
    link: str,
    bands: Mapping[str, Band] = BANDS,
) -> DataFrame:
    """Enqueue every historical alert without a delivery receipt and return the newly queued alerts.

    Their charts are written under the outbox path.
    """
    sent = receipts.where(col("kind") == ALERT)
    series = unpivot_metrics(materialize(app_metrics(logs)))
    notices = alert_notices(judge(series, bands), link)
    unsent = anti_join(notices, sent, ["period_start", "metric"])
    queued, _ = enqueue_with_charts(
        unsent, series, f"{outbox.path}/_missed", outbox, bands
    )
    return queued.select(
        "metric", col("period_start").alias("part_time"), "value", "message"
    )


def enqueue_historical_alerts(
    logs: Logs, out: str, outbox: Outbox, link: str, bands: Mapping[str, Band] = BANDS
) -> DataFrame:
    """Backfill alerts and charts for all past polls and return the chart data the notices reference."""
    series = unpivot_metrics(materialize(app_metrics(logs)))
    notices = alert_notices(chart_window_verdicts(series, bands), link)
    _, charts = enqueue_with_charts(notices, series, out, outbox, bands)
    chart_refs = outbox.read(charts.spark).select(
        "metric", explode("charts").alias("chart_key")
    )
    label_columns = ["title", "x_label", "y_label"]
    return (
        chart_refs.join(charts.read(), "chart_key")
        .withColumnsRenamed({"period_start": "alert_time", "x": "part_time"})
        .groupBy("metric", "alert_time", "part_time", *label_columns)
        .pivot("series", ["value", "low", "up"])
        .agg(F.max("y"))
        .select(
            "metric", "alert_time", "part_time", "value", "low", "up", *label_columns
        )
    )
