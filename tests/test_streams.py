"""Tests for streaming queries across multiple micro-batches, restarts and batch replays."""

import random
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pulsemart.plans.landing import land_logs
from pulsemart.queries import live_sql, mart_sql, reports_sql
from pulsemart.schemas import BIGINT, DATE, make_schema
from pulsemart.sinks.outbox import Outbox
from pulsemart.sinks.table import Table
from pulsemart.sources.dumps import stream_dump_files
from pulsemart.sources.logs import LogPaths
from pulsemart.streaming import cohorts, ledger, metrics, users
from pulsemart.streaming.alerts import maintain_evaluations
from pulsemart.streaming.dumps import DumpStore
from pulsemart.streaming.mart import keep_mart
from pulsemart.streaming.messages import start_message_dedup_stream
from pulsemart.streaming.runtime import LiveTable
from tests import odd_data
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.events import (
    parse_timestamp,
    append_log_files,
    make_df,
    january,
    message,
    view,
)
from tests.examples import make_bucket_events
from tests.failures import stopped_at
from tests.overlap import run_checks_concurrently

DASHBOARD_URL = "https://bi.example/board"


def keep_feed_kpi(logs, out):
    return metrics.start_feed_kpi_stream(logs.feed, out)


def keep_cohorts(logs, out):
    return cohorts.start_cohorts_stream(logs.feed, out)


def keep_messages(logs, out):
    return start_message_dedup_stream(logs.messages, out)


def keep_buckets(spark, paths, out):
    return metrics.start_closed_buckets_stream(
        metrics.aggregate_closed_buckets(spark, paths), out
    )


def keep_alerts(spark, paths, out):
    buckets_df = metrics.aggregate_closed_buckets(spark, paths)
    return maintain_evaluations(
        buckets_df, out, Outbox(f"{out}/outbox", "chat"), DASHBOARD_URL
    )


ORDER_INDEPENDENT_STREAMS = {
    keep_mart: mart_sql.MART_ALL_DAYS,
    keep_feed_kpi: reports_sql.FEED_KPI_ALL_DAYS,
    keep_cohorts: live_sql.FEED_COHORTS,
    metrics.keep_metrics: live_sql.BUCKET_METRICS,
    metrics.keep_hourly_users: live_sql.EXACT_HOURLY_USERS,
}
ORDER_DEPENDENT_STREAMS = {
    keep_buckets: live_sql.CLOSED_BUCKETS,
    keep_alerts: live_sql.CLOSED_BUCKET_EVALUATIONS,
    keep_messages: live_sql.UNIQUE_MESSAGES,
    users.keep_users_of_both: live_sql.CROSS_SERVICE_USERS,
}


def delete_last_commit(live: LiveTable) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's last write and its commit."""
    commits_dir = Path(live.table.path, "_checkpoint", "commits")
    last_batch_id = max(int(commit.name) for commit in commits_dir.glob("[0-9]*"))
    for file_name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink()


@contextmanager
def running(live: LiveTable) -> Iterator[None]:
    """Process all available data before and after the block, then stop the query."""
    try:
        live.query.processAllAvailable()
        yield
        live.query.processAllAvailable()
    finally:
        live.query.stop()


def write_dump_file(dump_dir: Path, row: dict, *malformed_lines: str) -> None:
    """Atomically write a dump file containing the row twice, followed by any malformed lines."""
    service, line = odd_data.format_dump_line(row)
    temp_file = dump_dir / f"service={service}" / ".dump.tsv"
    temp_file.parent.mkdir(parents=True)
    temp_file.write_text("\n".join([line, line, *malformed_lines]))
    temp_file.rename(temp_file.with_name("dump.tsv"))


def check_in_three_runs(spark, odd: str, folders: pytest.TempPathFactory, keep) -> None:
    base_dir = folders.mktemp(keep.__name__)
    events = odd_data.generate_log_rows()
    if keep in ORDER_INDEPENDENT_STREAMS:
        random.Random(0).shuffle(events)
    for run_index, batch in enumerate(
        (events[:1100], events[1100:2300], events[2300:])
    ):
        paths = append_log_files(base_dir, batch)
        source_args = (
            (spark, paths)
            if keep in (keep_buckets, keep_alerts)
            else (paths.stream(spark),)
        )
        live = keep(*source_args, f"{base_dir}/table")
        live.query.awaitTermination()
        if run_index == 1:
            delete_last_commit(live)

    expected = run_sql((ORDER_INDEPENDENT_STREAMS | ORDER_DEPENDENT_STREAMS)[keep], odd)
    assert_results_equal(live.result().select(*expected.column_names), expected)


class TestBatchesRestartsAndReplays:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, odd, tmp_path_factory):
        check = partial(check_in_three_runs, spark, odd, tmp_path_factory)
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(ledger, "BATCHES_PER_FOLD", 1)
            yield from run_checks_concurrently(request, "keep", check)

    @pytest.mark.parametrize(
        "keep", [*ORDER_INDEPENDENT_STREAMS, *ORDER_DEPENDENT_STREAMS]
    )
    def test_result_matches_reference_sql(self, checks, keep):
        checks[keep].result()


def test_stream_can_start_with_empty_source_directory(spark, tmp_path):
    paths = LogPaths.under(str(tmp_path))
    Path(paths.feed).mkdir()
    live = metrics.start_feed_kpi_stream(
        paths.stream_feed(spark), f"{tmp_path}/kpi", every="1 second"
    )
    with running(live):
        append_log_files(tmp_path, [view(1, "10:00")])
    assert sorted_rows(live.result().select("dau")) == [(1,)]


def test_stream_counts_each_row_once_across_landing_runs(spark, tmp_path):
    landed_paths = LogPaths.under(f"{tmp_path}/landed")
    for run_count in (1, 2):
        land_logs(
            spark,
            append_log_files(tmp_path, [view(1, "10:00"), message(1, 2, "10:00")]),
            landed_paths,
        )
        buckets_df = metrics.keep_metrics(
            landed_paths.stream(spark), f"{tmp_path}/metrics"
        ).result()
        assert sorted_rows(buckets_df.select("views", "messages")) == [
            (run_count, run_count)
        ]


def test_late_event_reattributes_later_days_and_removes_empty_slice(spark, tmp_path):
    def ingest_and_get_received_by_os(events: list[dict]) -> list[tuple]:
        mart_df = keep_mart(
            append_log_files(tmp_path, events).stream(spark), f"{tmp_path}/mart"
        ).result()
        os_df = mart_df.where(
            (mart_df.event_date == january(8)) & (mart_df.dimension == "os")
        )
        return sorted_rows(os_df.select("dimension_value", "messages_received"))

    assert ingest_and_get_received_by_os([message(1, 2, "10:00")]) == [
        ("iOS", 0),
        ("unknown", 1),
    ]
    assert ingest_and_get_received_by_os([view(2, "2023-12-01", os="Android")]) == [
        ("Android", 1),
        ("iOS", 0),
    ]


def test_bucket_closes_on_ingestion_time_and_ignores_device_clock_skew(spark, tmp_path):
    def ingest_and_get_closed_buckets(*events: dict) -> list[tuple]:
        live = keep_buckets(
            spark, append_log_files(tmp_path, events), f"{tmp_path}/buckets"
        )
        return sorted_rows(live.result().select("part_time", "views"))

    future_event = view(9, "2025-01-08", loaded_at="10:02")
    assert (
        ingest_and_get_closed_buckets(
            view(1, "10:00"), message(1, 2, "10:01"), future_event
        )
        == []
    )
    assert (
        ingest_and_get_closed_buckets(view(2, "10:14", loaded_at="10:29:59.999999"))
        == []
    )
    assert ingest_and_get_closed_buckets(view(None, None, loaded_at="10:30")) == [
        (parse_timestamp("10:00"), 2)
    ]


@pytest.mark.parametrize("keep", [keep_buckets, keep_alerts])
def test_backlog_with_out_of_sync_sources_drops_no_buckets(spark, tmp_path, keep):
    feed_batches = (["10:00", "10:20", "11:00"], ["11:20"], ["12:00"])
    message_batches = (["10:01"], ["10:02"], ["10:21", "11:01"])
    for view_times, message_times in zip(feed_batches, message_batches, strict=True):
        paths = append_log_files(
            tmp_path,
            [view(1, t) for t in view_times]
            + [message(1, 2, t) for t in message_times],
        )
    for _ in range(2):
        live = keep(spark, paths, f"{tmp_path}/out")
        counts_df = live.result().groupBy("part_time").count()
        rows_per_bucket = 6 if keep is keep_alerts else 1
        assert sorted_rows(counts_df) == [
            (parse_timestamp(bucket), rows_per_bucket)
            for bucket in ("10:00", "10:15", "11:00")
        ]
        delete_last_commit(live)


def test_ledger_compaction_preserves_totals_and_bounds_file_count(
    spark, tmp_path, monkeypatch
):
    def sum_by_date(df):
        return df.groupBy("event_date").agg(F.sum("n").alias("n"))

    monkeypatch.setattr(ledger, "BATCHES_PER_FOLD", 2)
    schema = make_schema(event_date=DATE, n=BIGINT)
    counts_ledger = ledger.Ledger(spark, str(tmp_path), schema, sum_by_date)
    for batch_id in (0, 1, 2, 3, 4, 4, 5, 6, 7, 8, 8, 9):
        batch_df = make_df(spark, [] if batch_id == 5 else [(january(8), 1)], schema)
        entries = counts_ledger.enter(batch_df, batch_id).collect()
        assert (
            sum(entry.n for entry in entries) == batch_id + (batch_id < 5)
            and len(entries) <= 3
        )
    assert len(list(tmp_path.rglob("*.parquet"))) <= 6


def test_message_state_is_retained_exactly_for_dedup_window(spark, tmp_path):
    def ingest_and_count_output_and_state(event: dict) -> tuple[int, int]:
        live = keep_messages(
            append_log_files(tmp_path, [event]).stream(spark), f"{tmp_path}/unique"
        )
        return (
            live.result().count(),
            live.query.lastProgress.stateOperators[0].numRowsTotal,
        )

    assert ingest_and_count_output_and_state(message(1, 2, "10:00")) == (1, 1)
    assert ingest_and_count_output_and_state(message(3, 4, "2024-01-10 10:00")) == (
        2,
        2,
    )
    assert ingest_and_count_output_and_state(
        message(1, 2, "10:00", loaded_at="2024-01-10 10:00")
    ) == (2, 2)
    assert ingest_and_count_output_and_state(message(5, 6, "2024-01-10 10:00:01")) == (
        3,
        2,
    )


@pytest.mark.parametrize("keep", [keep_messages, users.keep_users_of_both])
def test_replaying_written_but_uncommitted_batch_is_idempotent(spark, tmp_path, keep):
    def ingest_and_get_user_ids() -> list[tuple]:
        paths = append_log_files(tmp_path, [view(1, "10:00"), message(1, 2, "10:00")])
        return sorted_rows(
            keep(paths.stream(spark), f"{tmp_path}/table").result().select("user_id")
        )

    with stopped_at(Table, "replace_partitions", after=True):
        ingest_and_get_user_ids()
    assert ingest_and_get_user_ids() == [(1,)]


def test_late_event_moves_user_to_earlier_cohort(spark, tmp_path):
    def ingest_and_get_cohort_counts(*days: str) -> list[tuple]:
        paths = append_log_files(tmp_path, [view(1, day) for day in days])
        cohorts_df = keep_cohorts(paths.stream(spark), f"{tmp_path}/cohorts").result()
        return [
            (cohort_date.day, event_date.day, count)
            for cohort_date, event_date, _, count, _ in sorted_rows(cohorts_df)
        ]

    assert ingest_and_get_cohort_counts("2024-01-05", "2024-01-06") == [
        (5, 5, 1),
        (5, 6, 1),
    ]
    assert ingest_and_get_cohort_counts("2024-01-03", "2024-01-06") == [
        (3, 3, 1),
        (3, 5, 1),
        (3, 6, 1),
    ]


def test_alert_is_queued_once_after_crash_between_evaluation_and_notification(
    spark, tmp_path
):
    paths = append_log_files(tmp_path, make_bucket_events("10:00", [8] * 8 + [9, 8, 8]))
    out = f"{tmp_path}/out"
    with stopped_at(Outbox, "queue"):
        keep_alerts(spark, paths, out).result()
    assert keep_alerts(spark, paths, out).result().count() == 9 * 6
    notifications_df = (
        Outbox(f"{out}/outbox", "chat")
        .read(spark)
        .select("metric", "period_start", "link")
    )
    assert sorted_rows(notifications_df) == [
        ("views", parse_timestamp("12:00"), DASHBOARD_URL)
    ]


def test_dumps_are_loaded_exactly_once_after_interrupted_load(spark, tmp_path):
    store = DumpStore(spark, f"{tmp_path}/store")
    dump_dir = tmp_path / "dumps"

    def load_dumps() -> None:
        store.load(stream_dump_files(spark, str(dump_dir))).query.awaitTermination()

    write_dump_file(dump_dir, view(1, "10:00"), "cut off")
    load_dumps()
    write_dump_file(dump_dir, message(1, 2, "10:00"))
    with stopped_at(Table, "replace_partitions", call=3):
        load_dumps()
    load_dumps()
    load_dumps()

    assert sorted_rows(store.logs().events().groupBy("service").count()) == [
        ("feed", 2),
        ("messenger", 2),
    ]
    assert sorted_rows(store.quarantine().select("line", "reason")) == [
        ("cut off", "bad_shape")
    ]
    assert sorted_rows(store.ledger().drop("file_name")) == [(2, 2, 0), (3, 2, 1)]


def test_dump_loader_can_start_with_empty_source_directory(spark, tmp_path):
    store = DumpStore(spark, f"{tmp_path}/store")
    dump_dir = tmp_path / "dumps"
    dump_dir.mkdir()
    with running(store.load(stream_dump_files(spark, str(dump_dir)), every="1 second")):
        write_dump_file(dump_dir, view(1, "10:00"))
    assert sorted_rows(store.ledger().drop("file_name")) == [(2, 2, 0)]
