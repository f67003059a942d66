"""Test alert polling, catch-up, replay and incident grouping."""

import pytest

from pulsemart.operators import alerts
from pulsemart.operators.replay import compare_with_final_verdicts, replay_polls
from pulsemart.plans.alerts import poll, enqueue_unsent_alerts
from pulsemart.schemas import INT, RECEIPTS_SCHEMA, STRING, TIMESTAMP, make_schema
from tests.compare import sorted_rows
from tests.events import parse_timestamp, append_log_files, make_df, make_logs, view
from tests.examples import make_bucket_events

DASHBOARD_URL = "https://bi.example/board"
SURGE_AT_NOON = make_bucket_events("10:00", [8] * 8 + [9])


def get_alerting_metrics(verdicts) -> list[str]:
    return [
        metric
        for (metric,) in sorted_rows(verdicts.where("is_alert = 1").select("metric"))
    ]


@pytest.mark.parametrize("approximate", [False, True])
def test_repeated_polls_of_a_bucket_enqueue_one_notification(
    spark, tmp_path, outbox, approximate
):
    logs_dir = append_log_files(tmp_path, SURGE_AT_NOON)
    output_dir = f"{tmp_path}/alerts"
    for poll_time in ("12:15", "12:29"):
        verdicts = poll(
            spark,
            logs_dir,
            output_dir,
            outbox,
            parse_timestamp(poll_time),
            DASHBOARD_URL,
            approximate=approximate,
        )
        assert get_alerting_metrics(verdicts) == ["views"]

    expected_text = "Метрика views:\nтекущее значение - 9.00\nотклонение от предыдущего значения - 12.50%\n"
    notifications = outbox.read(spark).select(
        "metric", "value", "deviation", "link", "message"
    )
    assert sorted_rows(notifications) == [
        ("views", 9, 0.125, DASHBOARD_URL, expected_text + DASHBOARD_URL)
    ]
    series_counts = (
        spark.read.parquet(f"{output_dir}/charts").groupBy("chart", "series").count()
    )
    assert sorted_rows(series_counts) == [
        ("views", "low", 9),
        ("views", "up", 9),
        ("views", "value", 9),
    ]
    [(chart_path, chart_keys)] = sorted_rows(
        outbox.read(spark).select("chart_table", "charts")
    )
    assert chart_keys == ["alert/2024-01-08/12:00/views"]
    stored_charts = (
        spark.read.parquet(chart_path).select("chart_key", "title").distinct()
    )
    assert sorted_rows(stored_charts) == [(chart_keys[0], "views")]


def test_incomplete_bucket_is_not_evaluated(spark, tmp_path, outbox):
    logs_dir = append_log_files(tmp_path, SURGE_AT_NOON)
    assert (
        get_alerting_metrics(
            poll(
                spark,
                logs_dir,
                f"{tmp_path}/alerts",
                outbox,
                parse_timestamp("12:14:59"),
                DASHBOARD_URL,
            )
        )
        == []
    )
    assert outbox.read(spark).count() == 0


@pytest.mark.parametrize(
    ("fill_gaps", "expected"),
    [(False, []), (True, ["messages", "users_action", "users_mess", "views"])],
)
def test_outage_alerts_only_if_gaps_are_filled(
    spark, tmp_path, outbox, fill_gaps, expected
):
    logs_dir = append_log_files(tmp_path, make_bucket_events("10:00", [8] * 8))
    output_dir = f"{tmp_path}/alerts"
    verdicts = poll(
        spark,
        logs_dir,
        output_dir,
        outbox,
        parse_timestamp("12:15"),
        DASHBOARD_URL,
        fill_gaps=fill_gaps,
    )
    assert get_alerting_metrics(verdicts) == expected


def test_empty_bucket_does_not_alert_when_band_includes_zero(spark, tmp_path, outbox):
    logs_dir = append_log_files(tmp_path, make_bucket_events("10:00", [2, 9] * 4))
    output_dir = f"{tmp_path}/alerts"
    alerting_metrics = get_alerting_metrics(
        poll(
            spark,
            logs_dir,
            output_dir,
            outbox,
            parse_timestamp("12:15"),
            DASHBOARD_URL,
            fill_gaps=True,
        )
    )
    assert "messages" in alerting_metrics and "views" not in alerting_metrics


def test_enqueue_unsent_alerts_is_idempotent(spark, outbox):
    logs = make_logs(spark, SURGE_AT_NOON)
    receipts = make_df(spark, [], RECEIPTS_SCHEMA)
    assert [
        enqueue_unsent_alerts(logs, receipts, outbox, DASHBOARD_URL).count()
        for _ in range(2)
    ] == [1, 0]


def test_late_arriving_event_causes_false_alarm(spark):
    late_event = view(1, "12:01", loaded_at="12:20")
    logs = make_logs(spark, [*make_bucket_events("10:00", [8] * 8 + [7]), late_event])
    comparison_df = compare_with_final_verdicts(
        replay_polls(logs), alerts.evaluate_metrics(logs)
    )
    assert sorted_rows(
        comparison_df.where("false_alarms + confirmed + missed > 0")
    ) == [("views", 9, 0, 1, 0)]


def test_incident_spans_midnight_and_ends_at_first_bucket_without_alerts(spark):
    alert_rows = [
        ("views", "23:30"),
        ("likes", "23:45"),
        ("views", "23:45"),
        ("ctr", "2024-01-09 00:00"),
        ("ctr", "2024-01-09 00:30"),
    ]
    schema = make_schema(metric=STRING, part_time=TIMESTAMP, is_alert=INT)
    verdicts = make_df(
        spark,
        [
            (metric, parse_timestamp(bucket_start), 1)
            for metric, bucket_start in alert_rows
        ],
        schema,
    )
    assert sorted_rows(alerts.incidents(verdicts)) == [
        (
            parse_timestamp("23:30"),
            parse_timestamp("2024-01-09 00:00"),
            3,
            4,
            "ctr,likes,views",
        ),
        (
            parse_timestamp("2024-01-09 00:30"),
            parse_timestamp("2024-01-09 00:30"),
            1,
            1,
            "ctr",
        ),
    ]
