"""Tests for the daily mart's measures (against hand-computed values) and its maintenance jobs."""

from pathlib import Path

from pulsemart.operators import activity
from pulsemart.operators.mart import reconcile, slice_activity
from pulsemart.periods import yesterday
from pulsemart.plans import daily_mart
from pulsemart.queries import inputs
from pulsemart.schemas import MART_SCHEMA
from pulsemart.sinks.table import Table
from tests.compare import assert_results_equal, sorted_rows
from tests.events import (
    RUN_DATE,
    YESTERDAY,
    parse_timestamp,
    append_log_files,
    make_df,
    january,
    make_logs,
    message,
    view,
)
from tests.examples import FOUR_USER_EVENTS
from tests.failures import stopped_at

ZERO_MEASURES = (0, 0, 0, 0, 0, 0)
EMPTY_OLDER_AGE_GROUPS = {
    "35-45": ZERO_MEASURES,
    "45-55": ZERO_MEASURES,
    "55+": ZERO_MEASURES,
}


def get_measures_by_slice(mart_df) -> dict:
    return {row[2]: row[3:] for row in sorted_rows(mart_df)}


def received_by_os(mart_df) -> list[tuple]:
    received_df = mart_df.where("dimension = 'os' AND messages_received > 0")
    return sorted_rows(received_df.select("event_date", "dimension_value"))


def list_data_files(table_path: str) -> set[Path]:
    return set(Path(table_path).glob("event_date=*/*.parquet"))


def make_stale_slice_df(spark, day):
    return make_df(spark, [(day, "os", "Web", *[1.0] * 6)], MART_SCHEMA)


def test_slice_measures_for_four_users(spark):
    activity_df = activity.activity_during(
        make_logs(spark, FOUR_USER_EVENTS), yesterday(RUN_DATE)
    )
    assert get_measures_by_slice(slice_activity(activity_df)) == {
        "male": (3, 1, 1, 3, 1, 2),
        "female": (1, 0, 3, 1, 2, 1),
        "iOS": (3, 1, 2, 3, 2, 2),
        "Android": (1, 0, 2, 1, 1, 1),
        "До 18": (2, 1, 1, 3, 1, 2),
        "18-25": (0, 0, 2, 1, 1, 1),
        "25-35": (1, 0, 1, 0, 1, 0),
        **EMPTY_OLDER_AGE_GROUPS,
    }


def test_legacy_slices_swap_directions_count_contacts_and_drop_receivers(spark):
    activity_df = activity.legacy_user_activity(
        make_logs(spark, FOUR_USER_EVENTS).during(yesterday(RUN_DATE))
    )
    assert get_measures_by_slice(slice_activity(activity_df)) == {
        "male": (3, 1, 2, 1, 2, 1),
        "female": (1, 0, 1, 1, 1, 1),
        "iOS": (3, 1, 2, 1, 2, 1),
        "Android": (1, 0, 1, 1, 1, 1),
        "До 18": (2, 1, 2, 1, 2, 1),
        "18-25": (0, 0, 1, 1, 1, 1),
        "25-35": (1, 0, 0, 0, 0, 0),
        **EMPTY_OLDER_AGE_GROUPS,
    }


def test_receivers_use_latest_profile_as_of_end_of_day(spark):
    history = [
        view(2, "2023-11-01 10:00", os="long ago"),
        view(2, "2024-01-09 00:00", os="too new"),
        view(3, "09:00", os="morning"),
        view(3, "23:00", os="evening"),
        view(4, "10:00", age=None, os="z"),
        view(4, "10:00", age=20, os="wins the tie"),
    ]
    messages = [message(1, receiver, "12:00") for receiver in (2, 3, 4, 5)]
    activity_df = activity.activity_during(
        make_logs(spark, history + messages), yesterday(RUN_DATE)
    )
    receivers_df = activity_df.where("messages_received > 0").select("user_id", "os")
    assert sorted_rows(receivers_df) == [
        (2, "long ago"),
        (3, "evening"),
        (4, "wins the tie"),
        (5, None),
    ]


def test_load_day_is_idempotent_and_preserves_other_partitions(spark, tmp_path):
    log_paths = append_log_files(tmp_path, FOUR_USER_EVENTS)
    mart_path = f"{tmp_path}/mart"
    mart = daily_mart.open_mart(spark, mart_path)
    mart.append(make_stale_slice_df(spark, january(1)))
    other_partition_files = list_data_files(mart_path)
    mart.append(make_stale_slice_df(spark, YESTERDAY))

    first_run, second_run = (
        sorted_rows(daily_mart.load_day(spark, log_paths, mart_path, RUN_DATE))
        for _ in range(2)
    )
    assert first_run == second_run and len(first_run) == 10
    assert mart.read().count() == 11 and other_partition_files < list_data_files(
        mart_path
    )


def test_legacy_load_appends_duplicates_on_rerun(spark, tmp_path):
    log_paths = append_log_files(tmp_path, FOUR_USER_EVENTS)
    mart_path = f"{tmp_path}/mart"
    for _ in range(2):
        assert (
            daily_mart.append_legacy_day(spark, log_paths, mart_path, RUN_DATE).count()
            == 10
        )
    assert daily_mart.open_mart(spark, mart_path).read().count() == 20


def test_profile_snapshots_replace_history_and_include_late_arriving_rows(
    spark, tmp_path
):
    mart_path = f"{tmp_path}/mart"
    profiles_path = f"{tmp_path}/profiles"
    old_events = [
        view(2, "2024-01-01 10:00", os="remembered"),
        view(3, "2024-01-01 10:00", os="outdated"),
    ]
    daily_mart.load_day(
        spark,
        append_log_files(tmp_path / "old", old_events),
        mart_path,
        january(6),
        profiles_path,
    )

    recent_events = [
        view(3, "2024-01-02 10:00", os="arrived late", loaded_at="2024-01-09 05:00"),
        *[message(1, receiver, "12:00") for receiver in (2, 3)],
    ]
    loaded_df = daily_mart.load_day(
        spark,
        append_log_files(tmp_path / "recent", recent_events),
        mart_path,
        RUN_DATE,
        profiles_path,
    )
    assert received_by_os(loaded_df) == [
        (YESTERDAY, "arrived late"),
        (YESTERDAY, "remembered"),
    ]


def test_backfill_writes_only_its_date_range_but_uses_earlier_profiles(spark, tmp_path):
    messages = [message(1, 2, f"2024-01-0{day} 12:00") for day in (2, 3, 4, 5)]
    log_paths = append_log_files(tmp_path, [view(2, "2024-01-01", os="Web"), *messages])
    mart_path = f"{tmp_path}/mart"
    daily_mart.backfill(spark, log_paths, mart_path, january(3), january(4))
    stored_df = daily_mart.open_mart(spark, mart_path).read()
    assert received_by_os(stored_df) == [(january(3), "Web"), (january(4), "Web")]


def test_refresh_rebuilds_only_partitions_with_late_arriving_rows(spark, tmp_path):
    late_events = [
        message(1, 2, f"2024-01-0{day} 12:00", loaded_at="2024-01-09") for day in (2, 6)
    ]
    log_paths = append_log_files(
        tmp_path, [view(2, "2024-01-04", os="Android"), *late_events]
    )
    mart_path = f"{tmp_path}/mart"
    for day in (2, 4):
        daily_mart.open_mart(spark, mart_path).append(
            make_stale_slice_df(spark, january(day))
        )

    refreshed_df = daily_mart.refresh_late_days(
        spark, log_paths, mart_path, parse_timestamp("2024-01-09")
    )
    assert [os for _, os in received_by_os(refreshed_df)] == [
        "unknown",
        "Web",
        "Android",
    ]
    files = list_data_files(mart_path)
    daily_mart.refresh_late_days(
        spark, log_paths, mart_path, parse_timestamp("2024-01-10")
    )
    assert list_data_files(mart_path) == files


def test_deduplication_recovers_from_interruption_and_is_idempotent(
    spark, odd, tmp_path
):
    baseline_path = f"{tmp_path}/whole"
    interrupted_path = f"{tmp_path}/stopped"
    for path in (baseline_path, interrupted_path):
        daily_mart.open_mart(spark, path).append(inputs.mart_history(spark, odd))
    expected_df = daily_mart.deduplicate_mart(spark, baseline_path).drop("copies")

    with stopped_at(Table, "replace_partitions"):
        daily_mart.deduplicate_mart(spark, interrupted_path)
    assert_results_equal(
        daily_mart.open_mart(spark, interrupted_path).read(), expected_df
    )
    files = list_data_files(interrupted_path)
    daily_mart.deduplicate_mart(spark, interrupted_path)
    assert list_data_files(interrupted_path) == files


def test_find_mismatched_days_reports_status_for_each_day(spark, tmp_path):
    log_paths = append_log_files(
        tmp_path, [view(1, f"2024-01-0{day}") for day in range(1, 6)]
    )
    mart_path = f"{tmp_path}/mart"
    loaded_df = daily_mart.backfill(spark, log_paths, mart_path, last_day=january(3))
    duplicate_df = loaded_df.where(loaded_df.event_date == january(2))
    daily_mart.open_mart(spark, mart_path).append(
        duplicate_df.union(make_stale_slice_df(spark, january(4)))
    )
    append_log_files(tmp_path, [view(2, "2024-01-03")])

    mismatches = daily_mart.find_mismatched_days(spark, log_paths, mart_path).collect()
    assert [row.event_date.day for row in mismatches] == [2, 3, 4, 5]
    assert [row.status for row in mismatches] == [
        "repeated",
        "stale",
        "incomplete",
        "missing",
    ]


def test_reconcile_compares_every_slice_and_measure(spark):
    logs = make_logs(spark, [view(1, f"2024-01-0{day}") for day in range(1, 10)])
    stored_rows = [(january(8), "os", "Web", *map(float, ZERO_MEASURES))]
    for day, dimension, value, *measures in sorted_rows(
        slice_activity(activity.contributions(logs))
    ):
        if dimension == "gender" and day.day <= 6:
            measures[day.day - 1] += 1
        if (day.day, value) != (7, "55+"):
            stored_rows.append((day, dimension, value, *measures))
    actual = sorted_rows(
        reconcile(make_df(spark, stored_rows, MART_SCHEMA), logs).drop(
            "slices", "loads"
        )
    )
    assert [row[1:] for row in actual] == [
        *[(0, 0, 1, "stale")] * 6,
        (1, 0, 0, "incomplete"),
        (0, 1, 0, "stale"),
        (0, 0, 0, "sound"),
    ]


def test_incremental_loads_and_refreshes_need_no_historical_files_by_default(
    spark, tmp_path
):
    mart_path = f"{tmp_path}/mart"
    old_events = [view(2, "2024-01-01", os="remembered")]
    daily_mart.load_day(
        spark, append_log_files(tmp_path / "old", old_events), mart_path, january(6)
    )
    messages = [
        message(1, 2, "12:00"),
        message(1, 2, "2024-01-06", loaded_at="2024-01-09"),
    ]
    recent_paths = append_log_files(tmp_path / "recent", messages)
    daily_mart.load_day(spark, recent_paths, mart_path, RUN_DATE)
    refreshed_df = daily_mart.refresh_late_days(
        spark, recent_paths, mart_path, parse_timestamp("2024-01-09")
    )
    assert received_by_os(refreshed_df) == [
        (january(6), "remembered"),
        (YESTERDAY, "remembered"),
    ]
