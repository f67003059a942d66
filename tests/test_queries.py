"""Compare every named query with its DuckDB reference on realistic, edge-case and empty tables."""

from collections.abc import Callable
from functools import partial

import pytest

from pulsemart.queries import (
    audience,
    audience_sql,
    live,
    live_sql,
    logs,
    logs_sql,
    mart,
    mart_sql,
    messaging,
    messaging_sql,
    monitoring,
    monitoring_sql,
    reports,
    reports_sql,
    retention,
    retention_sql,
)
from pulsemart.queries.catalog import QUERIES
from tests.compare import assert_results_equal, run_sql
from tests.overlap import run_checks_concurrently

REFERENCE_SQL = {
    mart.daily_mart_job: mart_sql.MART_YESTERDAY,
    mart.legacy_daily_mart_job: mart_sql.LEGACY_MART,
    mart.daily_mart_backfill: mart_sql.MART_ALL_DAYS,
    mart.daily_mart_late_refresh: mart_sql.REFRESHED_MART,
    mart.daily_mart_from_snapshots: mart_sql.MART_LAST_TWO_DAYS,
    mart.mart_history_repair: mart_sql.DEDUPLICATED_MART,
    mart.mart_reconciliation: mart_sql.RECONCILIATION,
    mart.daily_dimension_mart: mart_sql.MART_YESTERDAY,
    mart.legacy_daily_dimension_mart: mart_sql.LEGACY_MART,
    mart.slice_gender: mart_sql.GENDER_SLICE,
    mart.legacy_slice_gender: mart_sql.LEGACY_GENDER_SLICE,
    mart.slice_age: mart_sql.AGE_SLICE,
    mart.legacy_slice_age: mart_sql.LEGACY_AGE_SLICE,
    mart.slice_os: mart_sql.OS_SLICE,
    mart.legacy_slice_os: mart_sql.LEGACY_OS_SLICE,
    mart.user_feed_daily: mart_sql.USER_FEED_YESTERDAY,
    mart.user_activity_daily: mart_sql.USER_ACTIVITY,
    mart.legacy_user_activity_daily: mart_sql.LEGACY_USER_ACTIVITY,
    mart.legacy_user_message_daily: mart_sql.LEGACY_USER_MESSAGES,
    mart.feed_dimension_cube: mart_sql.FEED_CUBE,
    reports.feed_report_job: reports_sql.FEED_REPORT,
    reports.feed_summary_outbox: reports_sql.MISSED_SUMMARIES,
    reports.app_report_job: reports_sql.APP_OVERVIEW,
    reports.legacy_app_report_job: reports_sql.LEGACY_APP_OVERVIEW,
    reports.feed_kpi_yesterday: reports_sql.FEED_KPI_YESTERDAY,
    reports.feed_kpi_week: reports_sql.FEED_KPI_WEEK,
    reports.feed_kpi_text: reports_sql.FEED_SUMMARY,
    reports.feed_kpi_trend: reports_sql.KPI_TREND,
    reports.ctr_change_by_segment: reports_sql.CTR_CHANGE,
    reports.feed_kpi_restatement: reports_sql.KPI_RESTATEMENT,
    reports.feed_peak_day: reports_sql.PEAK_DAY,
    reports.trimmed_feed_kpi: reports_sql.TRIMMED_KPI,
    reports.feed_segments_week: reports_sql.FEED_SEGMENTS,
    reports.legacy_feed_segments_week: reports_sql.LEGACY_FEED_SEGMENTS,
    reports.message_segments_week: reports_sql.MESSAGE_SEGMENTS,
    reports.legacy_message_segments_week: reports_sql.LEGACY_MESSAGE_SEGMENTS,
    reports.both_segments_week: reports_sql.BOTH_SEGMENTS,
    reports.legacy_both_segments_week: reports_sql.LEGACY_BOTH_SEGMENTS,
    reports.feed_daily_rollup: reports_sql.FEED_ROLLUP,
    reports.legacy_feed_daily_rollup: reports_sql.LEGACY_FEED_ROLLUP,
    reports.message_daily_rollup: reports_sql.MESSAGE_ROLLUP,
    reports.legacy_message_daily_rollup: reports_sql.LEGACY_MESSAGE_ROLLUP,
    reports.both_daily_rollup: reports_sql.BOTH_ROLLUP,
    reports.legacy_both_daily_rollup: reports_sql.LEGACY_BOTH_ROLLUP,
    reports.os_breakdown: reports_sql.OS_BREAKDOWN,
    reports.legacy_os_breakdown: reports_sql.LEGACY_OS_BREAKDOWN,
    reports.os_pivots: reports_sql.OS_PIVOT,
    reports.legacy_os_pivots: reports_sql.LEGACY_OS_PIVOT,
    retention.cohort_counts_week: retention_sql.COHORT_COUNTS,
    retention.feed_cohort_counts: retention_sql.FEED_COHORT_COUNTS,
    retention.legacy_feed_cohort_counts: retention_sql.LEGACY_FEED_COHORT_COUNTS,
    retention.message_cohort_counts: retention_sql.MESSAGE_COHORT_COUNTS,
    retention.legacy_message_cohort_counts: retention_sql.LEGACY_MESSAGE_COHORT_COUNTS,
    retention.retention_rates: retention_sql.RETENTION_RATES,
    retention.legacy_retention_rates: retention_sql.LEGACY_RETENTION_RATES,
    retention.retention_matrix: retention_sql.RETENTION_MATRIX,
    retention.legacy_retention_matrix: retention_sql.LEGACY_RETENTION_MATRIX,
    retention.retention_curve: retention_sql.RETENTION_CURVE,
    retention.retention_decay_fit: retention_sql.DECAY_FIT,
    retention.user_first_seen_upsert: retention_sql.FIRST_SEEN,
    monitoring.alert_job: monitoring_sql.POLL_EVALUATIONS,
    monitoring.alert_messages: monitoring_sql.UNSENT_ALERTS,
    monitoring.alert_notice_charts: monitoring_sql.ALERT_CHARTS,
    monitoring.alert_incidents: monitoring_sql.INCIDENTS,
    monitoring.alert_segment_drilldown: monitoring_sql.SEGMENT_DRILLDOWN,
    monitoring.alert_poll_replay: monitoring_sql.POLL_REPLAY,
    monitoring.alert_hindsight: monitoring_sql.LIVE_VS_FINAL_ALERTS,
    monitoring.feed_metrics_15m: monitoring_sql.FEED_METRICS,
    monitoring.message_metrics_15m: monitoring_sql.MESSAGE_METRICS,
    monitoring.app_metrics_15m: monitoring_sql.APP_METRICS,
    monitoring.service_outages: monitoring_sql.OUTAGES,
    monitoring.iqr_bands: monitoring_sql.CHART_BANDS,
    monitoring.anomaly_latest: monitoring_sql.POLL_EVALUATIONS,
    monitoring.anomaly_latest_filled: monitoring_sql.GAP_FILLED_POLL_EVALUATIONS,
    monitoring.anomaly_backtest: monitoring_sql.EVALUATIONS,
    monitoring.anomaly_backtest_filled: monitoring_sql.GAP_FILLED_EVALUATIONS,
    monitoring.seasonal_anomalies: monitoring_sql.SEASONAL_EVALUATIONS,
    monitoring.segment_anomalies: monitoring_sql.SEGMENT_ALERTS,
    monitoring.user_activity_anomalies: monitoring_sql.USER_ACTIVITY_SPIKES,
    monitoring.band_settings_sweep: monitoring_sql.SETTINGS_SWEEP,
    monitoring.band_multiplier_fit: monitoring_sql.FITTED_WIDTHS,
    audience.dau_by_service: audience_sql.DAU_BY_SERVICE,
    audience.rolling_active_users: audience_sql.ROLLING_ACTIVE_USERS,
    audience.top_users_daily: audience_sql.TOP_USERS,
    audience.both_audience_backfill: audience_sql.SHARED_AUDIENCE,
    audience.weekly_user_flow: audience_sql.WEEKLY_FLOW,
    audience.messenger_adoption: audience_sql.MESSENGER_ADOPTION,
    audience.user_sessions: audience_sql.SESSIONS,
    audience.user_profile_history: audience_sql.PROFILE_HISTORY,
    messaging.user_message_daily: messaging_sql.USER_MESSAGES,
    messaging.message_pair_daily: messaging_sql.PAIR_TRAFFIC,
    messaging.mart_legacy_gap: messaging_sql.LEGACY_GAP,
    messaging.message_flows_by_age: messaging_sql.FLOWS_BY_AGE,
    messaging.message_reply_times: messaging_sql.REPLY_TIMES,
    messaging.message_components: messaging_sql.COMPONENTS,
    logs.scan_feed_actions: logs_sql.FEED_LOG,
    logs.scan_message_actions: logs_sql.MESSAGE_LOG,
    logs.land_logs_by_day: logs_sql.INVENTORY,
    logs.feed_redelivery_cleanup: logs_sql.DEDUPLICATED_FEED,
    logs.log_quality_audit: logs_sql.AUDIT,
    logs.late_arrival_profile: logs_sql.LATENESS,
    logs.export_quarantine: logs_sql.INVALID_LINES,
    logs.merge_exports_into_feed: logs_sql.EVENTS_MISSING_FROM_FEED,
    live.stream_metrics_15m: live_sql.BUCKET_METRICS,
    live.stream_closed_buckets: live_sql.CLOSED_BUCKETS,
    live.stream_anomaly_alerts: live_sql.CLOSED_BUCKET_EVALUATIONS,
    live.stream_daily_mart: mart_sql.MART_ALL_DAYS,
    live.stream_feed_kpi: reports_sql.FEED_KPI_ALL_DAYS,
    live.stream_dedupe_messages: live_sql.UNIQUE_MESSAGES,
    live.stream_cohort_counts: live_sql.FEED_COHORTS,
    live.stream_both_services: live_sql.CROSS_SERVICE_USERS,
    live.stream_ingest_exports: live_sql.DUMP_LINE_COUNTS,
}

# These queries have no SQL equivalent. They are only smoke-tested here; dedicated tests check their results.
QUERIES_WITHOUT_SQL = {
    reports.morning_run,
    reports.report_chart_series,
    reports.report_delivery_bundle,
    retention.user_return_model,
    monitoring.views_forecast_15m,
    audience.user_activity_clusters,
    audience.approx_users_15m,
    audience.approx_weekly_users,
    audience.approx_return_overlap,
    audience.approx_events_per_user_quantiles,
    messaging.message_influence_rank,
    live.stream_approx_users,
}

# Queries that choose their execution plan based on key skew and data size.
SIZE_DEPENDENT = [
    mart.daily_dimension_mart,
    reports.both_segments_week,
    audience.both_audience_backfill,
    audience.user_profile_history,
    messaging.message_pair_daily,
    messaging.message_flows_by_age,
    messaging.message_components,
    messaging.message_reply_times,
    logs.merge_exports_into_feed,
]

# Queries that derive filters, partition directories or date pairs from the dates in their input.
DATE_DEPENDENT = [
    mart.daily_mart_late_refresh,
    reports.feed_summary_outbox,
    audience.approx_return_overlap,
    logs.land_logs_by_day,
    live.stream_daily_mart,
]


def check(spark, data: str, query: Callable) -> None:
    result_df = query(spark, data)
    if query in QUERIES_WITHOUT_SQL:
        result_df.toArrow()
    else:
        assert_results_equal(result_df, run_sql(REFERENCE_SQL[query], data))


class TestEveryQuery:
    @pytest.fixture(scope="class", params=["small_data", "odd", "empty"])
    @staticmethod
    def checks(request, spark):
        data = request.getfixturevalue(request.param)
        yield from run_checks_concurrently(
            request, "query", partial(check, spark, data)
        )

    @pytest.mark.parametrize("query", QUERIES.values())
    def test_result(self, checks, query):
        checks[query].result()


class TestPlansForHugeTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, odd, crowded):
        yield from run_checks_concurrently(request, "query", partial(check, spark, odd))

    @pytest.mark.parametrize("query", SIZE_DEPENDENT)
    def test_result(self, checks, query):
        checks[query].result()


class TestDaysFromWrongClocks:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, wrong_clocks):
        yield from run_checks_concurrently(
            request, "query", partial(check, spark, wrong_clocks)
        )

    @pytest.mark.parametrize("query", DATE_DEPENDENT)
    def test_result(self, checks, query):
        checks[query].result()
