"""Queries for 15-minute metrics, anomaly alerts and IQR band tuning."""

from pyspark.sql import DataFrame, SparkSession

from pulsemart.models.forecast import forecast_views
from pulsemart.operators import alerts, metrics, tuning
from pulsemart.operators.bands import chart_bands, judge
from pulsemart.operators.replay import compare_with_final_verdicts, replay_polls
from pulsemart.plans.alerts import (
    poll,
    enqueue_historical_alerts,
    enqueue_unsent_alerts,
)
from pulsemart.queries import inputs
from pulsemart.queries.inputs import (
    ALERT_CHAT,
    DASHBOARD,
    LAST_WEEK,
    POLL_TIME,
    POLL_WINDOW,
)
from pulsemart.session import new_scratch_path
from pulsemart.sources.logs import LogPaths


def _metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.unpivot_metrics(metrics.app_metrics(inputs.logs(spark, data_dir)))


def _latest_evaluations(buckets: DataFrame) -> DataFrame:
    return (
        judge(metrics.unpivot_metrics(buckets))
        .where("is_latest")
        .select(*alerts.VERDICT_COLUMNS, "deviation")
    )


def feed_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four feed metrics per 15-minute bucket."""
    return metrics.feed_metrics(inputs.feed(spark, data_dir))


def message_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two messenger metrics per 15-minute bucket."""
    return metrics.message_metrics(inputs.messages(spark, data_dir))


def app_metrics_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all six metrics for each monitored 15-minute bucket, ordered by time."""
    return metrics.format_time_buckets(
        metrics.app_metrics(inputs.logs(spark, data_dir))
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a service, or the whole app, logged no events."""
    return metrics.outages(inputs.logs(spark, data_dir))


def iqr_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metric's quartiles and IQR band over the full history, as shown in charts."""
    return chart_bands(_metric_series(spark, data_dir))


def anomaly_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the poll's latest bucket for anomalies without writing or enqueuing anything."""
    return _latest_evaluations(
        metrics.metrics_during(inputs.logs(spark, data_dir), POLL_WINDOW)
    )


def anomaly_latest_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the poll's latest bucket for anomalies, zero-filling empty buckets.

    An outage then triggers an alert for each count metric whose lower bound is above zero. If
    traffic is so low that the band includes zero, only ``service_outages`` detects the outage.
    """
    logs = inputs.logs(spark, data_dir)
    return _latest_evaluations(
        metrics.metrics_during(logs, POLL_WINDOW, fill_gaps=True)
    )


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest anomaly detection by evaluating each bucket as if it were the latest."""
    return alerts.evaluate_metrics(inputs.logs(spark, data_dir)).select(
        *alerts.VERDICT_COLUMNS
    )


def anomaly_backtest_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest on a gap-filled time series so that outages also trigger alerts."""
    return alerts.gap_filled_verdicts(inputs.logs(spark, data_dir))


def seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each bucket against the same time of day on previous days."""
    return alerts.seasonal_verdicts(inputs.logs(spark, data_dir))


def segment_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalies separately for each OS and source segment."""
    return alerts.segment_alerts(inputs.logs(spark, data_dir))


def user_activity_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each user's daily feed or messenger activity."""
    return alerts.user_activity_spikes(inputs.logs(spark, data_dir))


def alert_notice_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue every historical alert with its titled chart and return the stored charts."""
    outbox = inputs.create_outbox(spark, ALERT_CHAT)
    return enqueue_historical_alerts(
        inputs.logs(spark, data_dir), new_scratch_path(spark), outbox, DASHBOARD
    )


def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive alerts into incidents."""
    return alerts.incidents(alerts.evaluate_metrics(inputs.logs(spark, data_dir)))


def alert_segment_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each alert's metric change by OS and source."""
    return alerts.segment_drilldown(inputs.logs(spark, data_dir))


def alert_poll_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each past poll using only the rows available at poll time."""
    return replay_polls(inputs.logs(spark, data_dir))


def alert_hindsight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replayed polls' confirmed, false and missed alerts against the complete logs."""
    logs = inputs.logs(spark, data_dir)
    return compare_with_final_verdicts(
        replay_polls(logs), alerts.evaluate_metrics(logs)
    )


def band_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical alert rate for each candidate band setting."""
    return tuning.sweep_band_settings(
        _metric_series(spark, data_dir), inputs.band_candidates(spark, data_dir)
    )


def band_multiplier_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the narrowest band that meets the target alert rate for each metric.

    Data before last week is the training set, and the rest is the test set.
    """
    return tuning.fit_band_widths(_metric_series(spark, data_dir), LAST_WEEK.first_day)


def views_forecast_15m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return last week's actual and forecast views per 15-minute bucket."""
    return forecast_views(inputs.feed(spark, data_dir), LAST_WEEK.first_day)


def alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one alert poll."""
    log_paths = LogPaths.under(data_dir)
    outbox = inputs.create_outbox(spark, ALERT_CHAT)
    return poll(spark, log_paths, new_scratch_path(spark), outbox, POLL_TIME, DASHBOARD)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue a message for each unsent alert."""
    logs = inputs.logs(spark, data_dir)
    receipts = inputs.read_receipts(spark, data_dir)
    return enqueue_unsent_alerts(
        logs, receipts, inputs.create_outbox(spark, ALERT_CHAT), DASHBOARD
    )
