"""Compare approximate results with exact values, within a tolerance of 5% plus 2."""

import numpy as np
import pytest
from pyspark.sql.functions import explode, sequence, unix_date

from pulsemart.queries import audience, audience_sql, live, live_sql
from pulsemart.sources.logs import LogPaths
from tests.compare import sorted_rows, run_sql
from tests.events import append_log_files, make_logs, message, view


@pytest.fixture(scope="module")
def crowd(spark, tmp_path_factory) -> str:
    """Write logs with far more distinct users per bucket than a sketch has entries."""
    data_dir = str(tmp_path_factory.mktemp("crowd"))
    paths = LogPaths.under(data_dir)
    timestamps = [
        "2024-01-01 10:00",
        "2024-01-01 10:15",
        "2024-01-02 10:00",
        "2024-01-20 10:00",
    ]
    seed_logs = make_logs(
        spark, [row for ts in timestamps for row in (view(1, ts), message(1, 2, ts))]
    )
    first_user_id = unix_date("event_date").cast("bigint") * 4000
    for log_df, path in (
        (seed_logs.feed, paths.feed),
        (seed_logs.messages, paths.messages),
    ):
        exploded_df = log_df.withColumn(
            "user_id", explode(sequence(first_user_id, first_user_id + 60_000))
        )
        exploded_df.drop("event_date").write.parquet(path)
    return data_dir


@pytest.fixture(params=["odd", "crowd"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def about(exact: int, scale: int | None = None):
    return pytest.approx(exact, abs=0.05 * (scale or exact) + 2)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (audience.approx_users_15m, audience_sql.EXACT_BUCKET_USERS),
        (live.stream_approx_users, live_sql.EXACT_HOURLY_USERS),
    ],
    ids=["per bucket", "per live hour"],
)
def test_user_counts_are_approximate_and_event_counts_exact(
    spark, data, query, statement
):
    expected = [
        (*exact_values, about(users))
        for *exact_values, users in sorted_rows(run_sql(statement, data))
    ]
    assert sorted_rows(query(spark, data)) == expected


def test_rolling_users_from_stored_sketches(spark, data):
    exact_rows = sorted_rows(run_sql(audience_sql.ROLLING_ACTIVE_USERS, data))
    expected = [
        (service, day, *map(about, user_counts))
        for service, day, *user_counts, _ in exact_rows
    ]
    assert sorted_rows(audience.approx_weekly_users(spark, data)) == expected


def test_user_overlap_between_days_is_within_tolerance(spark, data):
    exact_rows = sorted_rows(run_sql(audience_sql.EXACT_DAY_OVERLAP, data))
    assert sorted_rows(audience.approx_return_overlap(spark, data)) == [
        (
            first_day,
            second_day,
            (second_day - first_day).days,
            about(users),
            about(overlap_size, union_size),
        )
        for first_day, second_day, users, overlap_size, union_size in exact_rows
    ]


def test_quantiles_are_observed_values_within_rank_tolerance(spark, large_data):
    approx_rows = sorted_rows(
        audience.approx_events_per_user_quantiles(spark, large_data)
    )
    exact_rows = sorted_rows(run_sql(audience_sql.EVENTS_PER_USER, large_data))
    for estimate, (*key, counts) in zip(approx_rows, exact_rows, strict=True):
        assert estimate[:4] == (*key, len(counts), pytest.approx(np.mean(counts)))
        for q, value in zip((0.25, 0.5, 0.75, 0.99), estimate[4:], strict=True):
            assert value in counts
            assert np.mean(np.less(counts, value)) <= q + 0.01
            assert np.mean(np.less_equal(counts, value)) >= q - 0.01


@pytest.mark.parametrize(
    "query", [audience.approx_users_15m, audience.approx_weekly_users]
)
def test_redelivered_file_does_not_change_estimates(spark, tmp_path, query):
    events = [view(user, "10:00") for user in range(20_000)]
    estimates = []
    for _ in range(2):
        append_log_files(tmp_path, events)
        estimates.append(sorted_rows(query(spark, str(tmp_path)).drop("events")))
    assert estimates[0] == estimates[1]
