"""Test the CLI end to end, from argument parsing to written output."""

import shlex
from datetime import UTC, datetime

import pytest

from pulsemart import cli
from tests.compare import sorted_rows
from tests.events import append_log_files, view
from tests.examples import FOUR_USER_EVENTS, make_bucket_events
from tests.odd_data import format_dump_line

POLL_COMMAND = (
    "poll-alerts --logs ~ --out ~/out --link board --poll-time 2024-01-08T12:15"
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns captured stdout."""

    def run_command(line: str) -> str:
        cli.main([arg.replace("~", str(tmp_path)) for arg in shlex.split(line)])
        return capsys.readouterr().out

    return run_command


def test_run_date_defaults_to_today():
    today = datetime.now(UTC).date()
    options = cli.build_parser().parse_args(
        ["load-mart", "--logs", "in", "--mart", "out"]
    )
    assert today <= options.run_date <= datetime.now(UTC).date()


@pytest.mark.parametrize(
    "line",
    [
        "load-mart --logs in",
        "list-pending --out a --chat b --receipts c",
        "query --name nonsense --data in",
        "poll-alerts --logs a --out b --outbox c --chat d --link e --bands veiws:1:5",
        "poll-alerts --logs a --out b --outbox c --chat d --link e --bands views:1:0",
    ],
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(line.split())


def test_mart_lifecycle_commands(spark, tmp_path, run, monkeypatch):
    append_log_files(tmp_path / "raw", FOUR_USER_EVENTS)
    run("land-logs --logs ~/raw --out ~/logs")
    run("load-mart --logs ~/logs --mart ~/mart --run-date 2024-01-09")
    assert "missing" in run("check-mart --logs ~/logs --mart ~/mart")
    run("refresh-mart --logs ~/logs --mart ~/mart --loaded-since 2024-01-09")
    run("load-mart --logs ~/logs --mart ~/mart --run-date 2024-01-09 --legacy")
    run("repair-mart --mart ~/mart")
    run("backfill-mart --logs ~/logs --mart ~/mart --last-day 2024-01-08")
    assert "2024" not in run("check-mart --logs ~/logs --mart ~/mart")

    run("register-mart --mart ~/mart --table registered_mart")
    assert spark.table("registered_mart").count() == 18
    url = "jdbc:derby:memory:published;create=true"
    monkeypatch.setenv("PULSEMART_JDBC_URL", url)
    run("publish-mart --mart ~/mart --table mart --run-date 2024-01-09")
    assert spark.read.jdbc(url, "mart").count() == 10


def test_dump_ingestion_and_jdbc_extraction(spark, tmp_path, run, monkeypatch):
    (tmp_path / "dumps" / "service=feed").mkdir(parents=True)
    (tmp_path / "dumps" / "service=feed" / "one.tsv").write_text(
        format_dump_line(view(5, "10:00"))[1]
    )
    run("load-dumps --dumps ~/dumps --out ~/store")
    append_log_files(tmp_path / "raw", [view(4, "10:00")] * 2)
    run("land-logs --logs ~/raw --out ~/logs")
    run("merge-dumps --dumps ~/dumps --landed ~/logs")
    run("clean-feed --logs ~/logs --out ~/clean")
    clean_df = spark.read.parquet(f"{tmp_path}/clean").select("user_id", "copies")
    assert sorted_rows(clean_df) == [(4, 2), (5, 1)]
    assert "|2024-01-08|  2|  2|  2|" in run(
        "update-sketches --logs ~/logs --out ~/sketches"
    )

    url = "jdbc:derby:memory:extracted;create=true"
    monkeypatch.setenv("PULSEMART_JDBC_URL", url)
    spark.read.parquet(f"{tmp_path}/store/feed").write.jdbc(url, "feed")
    run("extract-feed --table feed --out ~/extract --run-date 2024-01-09")
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/extract").select("user_id", "views")
    ) == [(5, 1)]


@pytest.mark.parametrize(
    ("command", "kinds"),
    [
        ("report-feed --logs ~ --out ~/out --run-date 2024-01-09", ["feed_report"]),
        (
            "report-app --logs ~ --out ~/out --run-date 2024-01-09 --legacy",
            ["app_report"],
        ),
        (
            "run-morning --logs ~ --out ~/out --run-date 2024-01-09",
            ["app_report", "feed_report"],
        ),
        ("queue-missed-summaries --logs ~ --receipts ~/receipts", ["feed_report"]),
        ("queue-missed-alerts --logs ~ --receipts ~/receipts --link board", []),
        (POLL_COMMAND, []),
        (f"{POLL_COMMAND} --bands views:0.5:4", ["alert"]),
        (
            "stream-alerts --live-logs ~ --out ~/out --link board --bands views:0.5:4",
            ["alert"],
        ),
    ],
)
def test_enqueued_notifications_are_listed_as_pending(tmp_path, run, command, kinds):
    append_log_files(tmp_path, make_bucket_events("10:00", [8, 9] * 4 + [11, 9, 9]))
    (tmp_path / "receipts").mkdir()
    run(f"{command} --outbox ~/outbox --chat team")
    output = run("list-pending --outbox ~/outbox --chat team --receipts ~/receipts")
    assert [
        kind for kind in ("alert", "app_report", "feed_report") if kind in output
    ] == kinds


@pytest.mark.parametrize(
    "command",
    [
        "query --name feed_kpi_week --data ~",
        "stream-table --keep feed-kpi --live-logs ~ --max-files 1",
    ],
)
def test_writes_results_to_parquet(spark, tmp_path, run, command):
    append_log_files(tmp_path, [view(1, "10:00")])
    append_log_files(tmp_path, [view(1, "11:00"), view(2, "11:00")])
    run(f"{command} --out ~/out")
    assert sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").select("dau", "views")
    ) == [(2, 3)]
