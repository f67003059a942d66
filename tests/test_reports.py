"""Tests for the morning reports: metrics, stored outputs, queued notifications and resumed runs."""

import pytest
from pyspark.sql import functions as F

from pulsemart.functions.text import APP_CAPTIONS, FEED_CAPTIONS
from pulsemart.operators import kpi, segments
from pulsemart.periods import last_week
from pulsemart.plans import app_report, feed_report, morning
from pulsemart.queries import reports
from pulsemart.schemas import RECEIPTS_SCHEMA
from pulsemart.sinks.outbox import Outbox
from tests.compare import sorted_rows
from tests.events import (
    RUN_DATE,
    YESTERDAY,
    parse_timestamp,
    append_log_files,
    make_df,
    january,
    like,
    make_logs,
    message,
    view,
)
from tests.examples import FOUR_USER_EVENTS
from tests.failures import stopped_at


def test_corrected_and_legacy_overview_for_four_users(spark):
    segment_metrics = segments.all_segments(
        make_logs(spark, FOUR_USER_EVENTS).during(last_week(RUN_DATE))
    )
    feed = (3, 5, 4, 1, 0.25, 1.67)
    messenger = (2, 4, 3, 2.0, 1.5)
    both = (1, 3, 2, 1, 2)
    assert sorted_rows(segments.daily_overview(segment_metrics)) == [
        (YESTERDAY, *feed, *messenger, *both)
    ]

    legacy_df = segments.daily_overview(segments.use_legacy_counts(segment_metrics))
    feed = (3, 11, 8, 3, 0.375, 3.67)
    messenger = (2, 10, 3, 5.0, 1.5)
    both = (1, 9, 6, 3, 2)
    assert sorted_rows(legacy_df) == [(YESTERDAY, *feed, *messenger, *both)]


def test_inactive_day_in_one_service_does_not_shift_other_days(spark):
    logs = make_logs(spark, [message(1, 2, "2024-01-03"), view(2, "2024-01-04")])
    overview_df = segments.daily_overview(segments.all_segments(logs))
    actual_df = overview_df.select(
        "event_date", "feed_dau", "message_dau", "events_per_user"
    )
    assert sorted_rows(actual_df) == [(january(3), 0, 1, None), (january(4), 1, 0, 1.0)]


def test_receiver_count_is_exact_for_user_in_hundreds_of_segments(spark):
    multi_segment_views = [view(1, "10:00", os=f"os {i}") for i in range(200)]
    fan_out_messages = [message(1, receiver, "10:00") for receiver in range(10, 40)]
    other_user_events = [
        view(2, "10:00", os="os 150"),
        message(2, 10, "10:00"),
        message(2, 99, "10:00"),
    ]
    actual_df = segments.both_segments(
        make_logs(spark, multi_segment_views + fan_out_messages + other_user_events)
    )
    expected = {f"os {i}": 31 if i == 150 else 30 for i in range(200)}
    assert dict(sorted_rows(actual_df.select("os", "receivers"))) == expected


def test_ctr_can_drop_from_mix_effect_alone(spark):
    def make_events(date: str, os: str, views: int, likes: int) -> list[dict]:
        return [view(1, date, os=os)] * views + [like(1, date, os=os)] * likes

    before = make_events("2024-01-07", "keen", 10, 5) + make_events(
        "2024-01-07", "cool", 10, 1
    )
    after = make_events("2024-01-08", "keen", 10, 5) + make_events(
        "2024-01-08", "cool", 30, 3
    )
    effects_df = kpi.decompose_ctr_change(make_logs(spark, before + after).feed)
    totals = effects_df.agg(F.sum("rate_effect"), F.sum("mix_effect")).first()
    assert tuple(totals) == pytest.approx((0, 8 / 40 - 6 / 20))


def test_trimming_iterates_until_no_outliers_remain(spark):
    views_per_user = {1: 1, 2: 1, 3: 1, 4: 1, 5: 3, 6: 40}
    events = [
        view(user, "10:00")
        for user, count in views_per_user.items()
        for _ in range(count)
    ]
    assert sorted_rows(kpi.trimmed_kpi(make_logs(spark, events).feed)) == [
        (YESTERDAY, 2, 2, 1, 4, 4, 0, 0)
    ]


def test_feed_report_queues_one_summary_across_reruns(spark, tmp_path, outbox):
    log_paths = append_log_files(tmp_path, FOUR_USER_EVENTS)
    output_dir = f"{tmp_path}/report"
    for _ in range(2):
        feed_report.run(spark, log_paths, output_dir, outbox, RUN_DATE)
    summary = (
        "Аналитическая сводка по ленте новостей за 2024-01-08 : "
        "DAU - 3, Просмотры - 4, Лайки - 1, CTR -  0.25"
    )
    notifications_df = outbox.read(spark).select(
        "kind", "period_start", "chat", "message"
    )
    assert sorted_rows(notifications_df) == [
        ("feed_report", parse_timestamp("00:00"), "test-chat", summary)
    ]
    points_df = spark.read.parquet(f"{output_dir}/charts").select("series", "y")
    assert sorted_rows(points_df) == [
        ("ctr", 0.25),
        ("dau", 3),
        ("likes", 1),
        ("views", 4),
    ]


def test_missed_summaries_are_queued_once_and_pending_until_delivered(spark, outbox):
    def make_receipts_df(*days: str):
        rows = [
            (n, "feed_report", parse_timestamp(day), None, None, parse_timestamp(day))
            for n, day in enumerate(days)
        ]
        return make_df(spark, rows, RECEIPTS_SCHEMA)

    feed_df = make_logs(
        spark, [view(1, f"2024-01-0{day}") for day in (6, 7, 8, 9)]
    ).feed
    first_run, second_run = (
        sorted_rows(
            feed_report.enqueue_missed_summaries(
                feed_df, make_receipts_df("2024-01-07"), outbox, RUN_DATE
            )
        )
        for _ in range(2)
    )
    assert [day for day, _ in first_run] == [
        january(6),
        january(8),
    ] and second_run == []
    assert sorted_rows(
        outbox.pending(make_receipts_df("2024-01-06")).select("period_start")
    ) == [(parse_timestamp("00:00"),)]


def test_interrupted_morning_run_reruns_only_unfinished_step(spark, tmp_path, outbox):
    log_paths = append_log_files(tmp_path, FOUR_USER_EVENTS)
    output_dir = f"{tmp_path}/morning"
    with stopped_at(Outbox, "queue", call=2):
        morning.run(spark, log_paths, output_dir, outbox, RUN_DATE)

    resumed_df = morning.run(spark, log_paths, output_dir, outbox, RUN_DATE)
    assert sorted_rows(resumed_df.select("step", "status", "row_count")) == [
        ("app_report", "ran", 1),
        ("feed_report", "skipped", 1),
        ("mart", "skipped", 10),
    ]
    assert sorted_rows(outbox.read(spark).select("kind")) == [
        ("app_report",),
        ("feed_report",),
    ]
    row_counts = {"overview": 1, "by_os": 2, "retention": 4, "charts": 15 + 4}
    assert {
        name: spark.read.parquet(f"{output_dir}/app_report/{name}").count()
        for name in row_counts
    } == row_counts


@pytest.mark.parametrize(("legacy", "cohort_size"), [(False, 1), (True, 2)])
def test_stored_cohorts_respect_legacy_flag(
    spark, tmp_path, outbox, legacy, cohort_size
):
    returning_user_events = [
        view(1, "2023-12-01", loaded_at="2024-01-09 10:00"),
        view(1, "10:00"),
    ]
    log_paths = append_log_files(tmp_path, [*returning_user_events, view(2, "10:00")])
    output_dir = f"{tmp_path}/report"
    app_report.run(
        spark, log_paths, output_dir, outbox, RUN_DATE, legacy, f"{tmp_path}/first_seen"
    )
    assert sorted_rows(
        spark.read.parquet(f"{output_dir}/retention").select("cohort_size")
    ) == [(cohort_size,)]


def test_delivery_bundle_includes_all_captioned_charts_for_each_report(
    spark, small_data
):
    bundle_df = reports.report_delivery_bundle(spark, small_data)
    assert sorted_rows(
        bundle_df.select("kind", "position", "title", "y_label").distinct()
    ) == [
        (kind, position, *caption)
        for kind, captions in (
            ("app_report", APP_CAPTIONS),
            ("feed_report", FEED_CAPTIONS),
        )
        for position, caption in enumerate(captions.values())
    ]


def test_subsequent_app_report_needs_no_historical_files_by_default(
    spark, tmp_path, outbox
):
    output_dir = f"{tmp_path}/report"
    app_report.run(
        spark,
        append_log_files(tmp_path / "old", [view(1, "2023-12-01")]),
        output_dir,
        outbox,
        RUN_DATE,
    )
    recent_paths = append_log_files(
        tmp_path / "recent", [view(1, "10:00"), view(2, "10:00")]
    )
    app_report.run(spark, recent_paths, output_dir, outbox, RUN_DATE)
    assert sorted_rows(
        spark.read.parquet(f"{output_dir}/retention").select("cohort_size")
    ) == [(1,)]


def test_chart_series_cover_every_chart_and_match_report_metrics(spark, small_data):
    points = sorted_rows(reports.report_chart_series(spark, small_data))
    chart_reports = [report for report, _ in {point[:2] for point in points}]
    assert [
        chart_reports.count(report) for report in ("feed_report", "app_report", "alert")
    ] == [3, 10, 6]
    assert len({point[:4] for point in points}) == len(points)

    plotted_dau = [
        y
        for *series_key, _, y in points
        if series_key == ["app_report", "dau_by_os", "iOS"]
    ]
    pivot_df = reports.os_pivots(spark, small_data).select("event_date", "ios_dau")
    assert plotted_dau == [dau for _, dau in sorted_rows(pivot_df)]
