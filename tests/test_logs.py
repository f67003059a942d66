"""Tests for reading, landing and repairing the logs, and for parsing their text dumps."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from pulsemart import storage
from pulsemart.plans import landing
from pulsemart.schemas import DUMP_LINES_SCHEMA, FEED, FEED_LOG_SCHEMA, SchemaMismatch
from pulsemart.sources.dumps import validate_lines, valid_events
from pulsemart.sources.logs import LogPaths
from tests.compare import assert_results_equal, sorted_rows
from tests.events import (
    make_arrow_table,
    parse_timestamp,
    append_log_files,
    make_df,
    make_logs,
    view,
)
from tests.failures import stopped_at
from tests.odd_data import format_dump_line


def make_feed_log_paths(feed_dir) -> LogPaths:
    return LogPaths(feed=str(feed_dir), messages="unused")


def make_feed_dump_df(spark, lines):
    return make_df(
        spark,
        [(n, "dump", FEED, line) for n, line in enumerate(lines)],
        DUMP_LINES_SCHEMA,
    )


@pytest.mark.parametrize("read", [LogPaths.read_feed, LogPaths.stream_feed])
def test_schema_mismatch_reports_every_invalid_column(spark, tmp_path, read):
    table = make_arrow_table([view(1, "10:00")], FEED_LOG_SCHEMA).drop_columns(
        ["age", "os"]
    )
    pq.write_table(
        table.append_column("age", pa.array(["30"])), tmp_path / "part.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="age should be int but is string; os .* is missing"
    ):
        read(make_feed_log_paths(tmp_path), spark)


def test_extra_columns_are_ignored(spark, tmp_path):
    table = make_arrow_table([view(1, "10:00")], FEED_LOG_SCHEMA).append_column(
        "city", pa.array(["Omsk"])
    )
    pq.write_table(table, tmp_path / "part.parquet")
    assert make_feed_log_paths(tmp_path).read_feed(spark).columns == [
        *FEED_LOG_SCHEMA.names,
        "event_date",
    ]


def test_empty_directory_reads_as_empty_log_but_missing_directory_raises(
    spark, tmp_path
):
    assert make_feed_log_paths(tmp_path).read_feed(spark).count() == 0
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        make_feed_log_paths(tmp_path / "mistyped").read_feed(spark)


def test_landing_is_idempotent(spark, odd, tmp_path):
    source = LogPaths.under(odd)
    target = LogPaths.under(str(tmp_path))
    for _ in range(2):
        landing.land_logs(spark, source, target)
    assert_results_equal(target.read(spark).events(), source.read(spark).events())


def test_landing_rerun_preserves_merged_rows_and_existing_files_after_failure(
    spark, tmp_path
):
    target = LogPaths.under(f"{tmp_path}/landed")
    landing.land_logs(spark, append_log_files(tmp_path, [view(1, "10:00")]), target)
    landing.merge_dumps(
        make_feed_dump_df(spark, [format_dump_line(view(2, "10:00"))[1]]), target.feed
    )
    old_files = set(target.read_feed(spark).inputFiles())

    source = append_log_files(tmp_path, [view(3, "09:00"), view(4, "2024-01-02")])
    for failing_call in (1, 3):
        with stopped_at(storage, "move", failing_call):
            landing.land_logs(spark, source, target)
    feed_df = landing.land_logs(spark, source, target).feed
    assert sorted_rows(feed_df.select("user_id")) == [(1,), (2,), (3,), (4,)]
    assert old_files < set(feed_df.inputFiles())


def test_malformed_lines_get_expected_rejection_reason(spark):
    def make_line(user="1", time="2024-01-08 10:00:00", age="30"):
        return "\t".join([user, time, "view", "1", age, "iOS", "ads"])

    # Deliberately corrupted lines, made up for this test.
    cases = {
        make_line(): None,
        make_line(user=r"\N", time=r"\N"): None,
        make_line(user="-9223372036854775808", age="007"): None,
        make_line(time="2024-02-29 23:59:59"): None,
        None: "bad_shape",
        "": "bad_shape",
        make_line() + "\t": "bad_shape",
        make_line(user="user_id", time="time"): "bad_number",
        make_line(user="9223372036854775808"): "bad_number",
        make_line(age="2147483648"): "bad_number",
        make_line(age="+1"): "bad_number",
        make_line(age="30\n"): "bad_number",
        make_line(age="٣٠"): "bad_number",
        make_line(time="2023-02-29 10:00:00"): "bad_time",
        make_line(time="2024-01-08 24:00:00"): "bad_time",
        make_line(time="2024-01-08 23:59:60"): "bad_time",
        make_line(time="2024-01-08T10:00:00"): "bad_time",
        make_line(time="2024-1-8 10:00:00"): "bad_time",
    }
    assert (
        dict(
            sorted_rows(
                validate_lines(make_feed_dump_df(spark, cases)).select("line", "reason")
            )
        )
        == cases
    )


def test_dump_string_fields_are_preserved_verbatim(spark):
    validated_df = validate_lines(
        make_feed_dump_df(spark, ['1\t2024-01-08 10:00:00\t "View"\t\\N\t30\t\t\\N '])
    )
    assert sorted_rows(valid_events(validated_df, FEED)) == [
        (1, parse_timestamp("10:00"), ' "View"', None, 30, "", "\\N ")
    ]


def test_merge_dumps_inserts_only_missing_events_and_is_idempotent(spark, tmp_path):
    null_time_event = view(None, None, os=None, loaded_at="10:00")
    existing_events = [view(1, "10:00"), view(1, "10:00"), null_time_event]
    new_events = [
        view(1, "10:00", os="iOS "),
        view(2, "0001-01-01 00:00"),
        view(3, "9999-12-31 23:59:59"),
    ]
    landing.land_log(
        make_logs(spark, existing_events).feed, FEED_LOG_SCHEMA, str(tmp_path)
    )
    dump_df = make_feed_dump_df(
        spark,
        [format_dump_line(row)[1] for row in existing_events + new_events + new_events],
    )

    assert [
        row[0] for row in sorted_rows(landing.merge_dumps(dump_df, str(tmp_path)))
    ] == [1, 2, 3]
    assert landing.merge_dumps(dump_df, str(tmp_path)).count() == 0
    assert (
        make_feed_log_paths(tmp_path)
        .read_feed(spark)
        .where("loaded_at IS NOT NULL")
        .count()
        == 6
    )


def test_quarantine_stores_each_line_once(spark, tmp_path):
    landing.quarantine(make_feed_dump_df(spark, ["cut off"]), str(tmp_path))
    quarantined_df = landing.quarantine(
        make_feed_dump_df(spark, ["cut off", "cut off"]), str(tmp_path)
    )
    assert sorted_rows(quarantined_df) == [
        (0, "dump", "cut off", "bad_shape"),
        (1, "dump", "cut off", "bad_shape"),
    ]
