"""Tests for cohorts, retention and audiences over time, against hand-computed values."""

import random
from datetime import timedelta

import pytest

from pulsemart.operators import audience, retention
from pulsemart.periods import last_week
from pulsemart.plans import first_seen
from pulsemart.queries import inputs
from pulsemart.sinks.table import Table
from tests import odd_data
from tests.compare import assert_results_equal, sorted_rows
from tests.events import (
    RUN_DATE,
    parse_timestamp,
    append_log_files,
    january,
    make_logs,
    message,
    view,
)
from tests.failures import stopped_at

WEEK = last_week(RUN_DATE)


@pytest.fixture
def logs(spark):
    """Return logs for five users; user 3 was first seen before the reporting week."""
    active_days_by_paid_user = {1: (2, 3, 5), 2: (2, 5), 3: (1, 2, 3), 4: (3,)}
    visits = [
        view(user, f"2024-01-0{day}")
        for user, days in active_days_by_paid_user.items()
        for day in days
    ]
    return make_logs(
        spark, visits + [view(5, f"2024-01-0{day}", source="organic") for day in (2, 8)]
    )


def test_cohorts_include_only_new_users_and_inactive_days_are_null(logs):
    assert sorted_rows(
        retention.retention_matrix(retention.cohort_counts(logs, WEEK), WEEK)
    ) == [
        ("feed", "ads", january(2), 2, 1, 0.5, None, 1, None, None, None),
        ("feed", "ads", january(3), 1, None, 1, None, None, None, None, None),
        ("feed", "organic", january(2), 1, 1, None, None, None, None, None, 1),
    ]


def test_legacy_cohorts_include_existing_users(logs):
    rates_df = retention.retention_rates(retention.legacy_cohort_counts(logs, WEEK))
    first_cohort_df = rates_df.where(
        "source = 'ads' AND start_date = DATE '2024-01-02'"
    )
    actual = sorted_rows(first_cohort_df.select("day", "row_index", "rate"))
    assert actual == [(0, 0, 1), (1, 1, 2 / 3), (3, 2, 2 / 3)]


def test_first_seen_is_unaffected_by_batching_failures_and_reruns(spark, odd, tmp_path):
    events = odd_data.generate_log_rows()
    table_path = f"{tmp_path}/first_seen"
    random.Random(0).shuffle(events)
    first_seen.update(spark, append_log_files(tmp_path, events[:900]), table_path)
    with stopped_at(Table, "rewrite"):
        first_seen.update(
            spark, append_log_files(tmp_path, events[900:1500]), table_path
        )
    with stopped_at(Table, "replace_partitions", call=2):
        first_seen.update(
            spark, append_log_files(tmp_path, events[1500:2000]), table_path
        )
    log_paths = append_log_files(tmp_path, events[2000:])
    expected_df = retention.first_seen(inputs.logs(spark, odd))
    for _ in range(2):
        assert_results_equal(
            first_seen.update(spark, log_paths, table_path), expected_df
        )


def test_increment_is_applied_exactly_once_regardless_of_arrival_time(spark, tmp_path):
    increments = {
        "a": [view(1, "10:00")],
        "b": [view(2, "10:00"), view(1, "2024-01-03", loaded_at="09:00")],
    }
    for increment_id in "abab":
        first_seen_df = first_seen.apply_increment(
            make_logs(spark, increments[increment_id]), str(tmp_path), increment_id
        )
    actual_df = first_seen_df.select("user_id", "start_date", "events")
    assert sorted_rows(actual_df) == [(1, january(3), 2), (2, january(8), 1)]


def test_sender_stays_in_shared_audience_for_seven_days(spark):
    """Use enough days that at least one message's seven-day window crosses a bitmap word boundary."""
    days = [parse_timestamp("1969-11-01") + timedelta(days=n) for n in range(140)]
    daily_views = [view(1, day) for day in days]
    messages = [message(1, 100 + n, day) for n, day in enumerate(days[:130])]
    actual_df = audience.shared_audience(
        make_logs(spark, daily_views + messages)
    ).select("event_date", "receivers")
    assert [count for _, count in sorted_rows(actual_df)] == [
        *range(1, 7),
        *[7] * 124,
        *range(6, 0, -1),
    ]
