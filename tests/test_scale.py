"""Scalability tests for large logs: scan pruning, skew handling and task sizing."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    repeat,
    spark_partition_id,
    timestamp_micros,
    when,
)

from pulsemart import session
from pulsemart.operators import quality, segments, skew, timelines
from pulsemart.plans import landing
from pulsemart.queries import audience, mart, monitoring, reports, retention
from pulsemart.schemas import DUMP_LINES_SCHEMA, FEED, FEED_LOG_SCHEMA
from pulsemart.sources.logs import LogPaths, Logs
from tests.events import append_log_files, make_df, make_logs, message, view
from tests.examples import FOUR_USER_EVENTS
from tests.odd_data import format_dump_line


@pytest.fixture
def plan(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return 900,000 rows, a third of which belong to one user and fall within one second."""
    is_hot = col("id") % 3 == 0
    return spark.range(900_000).select(
        "id",
        when(is_hot, -1).otherwise(col("id") % 1000).alias("user_id"),
        timestamp_micros(col("id") * when(is_hot, 1).otherwise(10**6)).alias("time"),
    )


@pytest.fixture
def busy_day(spark, tmp_path, monkeypatch) -> Iterator[LogPaths]:
    """Write 12,000 views for one day to 12 task-sized files and simulate a two-core cluster."""
    monkeypatch.setattr(session, "TASK_BYTES", 12_000)
    monkeypatch.setattr(session, "TASK_ROWS", 1000)
    for offset in range(0, 12_000, 1000):
        paths = append_log_files(
            tmp_path, [view(offset + n, "10:00") for n in range(1000)]
        )
    settings = {
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session.lent_settings(spark, settings):
        yield paths


def max_rows_per_group(df: DataFrame, keys: list[str]) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0]


def max_rows_per_file(df: DataFrame) -> int:
    return max_rows_per_group(df.withColumn("file", input_file_name()), ["file"])


def track_max_task_rows(monkeypatch, step_name: str) -> list[int]:
    """Patch a landing step to record the largest partition's row count for each input and output."""
    original_step = getattr(landing, step_name)
    max_row_counts = []

    def tracked_step(*input_dfs: DataFrame) -> DataFrame:
        output_df = original_step(*input_dfs)
        for df in (*input_dfs, output_df):
            max_row_counts.append(
                max_rows_per_group(
                    df.withColumn("task", spark_partition_id()), ["task"]
                )
            )
        return output_df

    monkeypatch.setattr(landing, step_name, tracked_step)
    return max_row_counts


def test_weekly_query_prunes_columns_and_pushes_down_time_filter(
    spark, small_data, plan
):
    plan_text = plan(reports.feed_kpi_week(spark, small_data))
    assert (
        "ReadSchema: struct<user_id:bigint,time:timestamp,action:string>" in plan_text
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(time,.*LessThan\(time,", plan_text
    )


def test_feed_segments_read_only_user_id_and_time_from_messages(
    spark, small_data, plan
):
    plan_text = plan(reports.feed_segments_week(spark, small_data))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp>" in plan_text


def test_app_report_reads_each_message_once(spark, tmp_path):
    logs = append_log_files(tmp_path, FOUR_USER_EVENTS).read(spark)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    tracked_df = logs.messages.mapInArrow(count_rows, logs.messages.schema)
    segments.all_segments(Logs(logs.feed, tracked_df)).collect()
    assert rows_read.value == logs.messages.count() > 0


def test_landed_log_scan_prunes_date_partitions(spark, tmp_path, plan):
    landed_dir = f"{tmp_path}/landed"
    landing.land_logs(
        spark, append_log_files(tmp_path, FOUR_USER_EVENTS), LogPaths.under(landed_dir)
    )
    plan_text = plan(reports.feed_kpi_yesterday(spark, landed_dir))
    assert re.search(r"PartitionFilters: .*>= 2024-01-08.*<= 2024-01-08", plan_text)


def test_top_users_applies_partial_limit_before_shuffle(spark, small_data, plan):
    assert "row_number(), 10, Partial" in plan(
        audience.top_users_daily(spark, small_data)
    )


@pytest.mark.parametrize(
    "query",
    [
        mart.daily_dimension_mart,
        mart.feed_dimension_cube,
        reports.legacy_os_pivots,
        reports.message_segments_week,
        retention.retention_matrix,
        monitoring.anomaly_backtest,
        monitoring.user_activity_anomalies,
        audience.rolling_active_users,
    ],
    ids=lambda query: query.__name__,
)
def test_core_plans_avoid_cross_joins_single_partitions_and_python_udfs(
    spark, small_data, plan, query
):
    plan_text = plan(query(spark, small_data))
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan_text
    )


def test_salting_distributes_hot_key_evenly_and_preserves_rows(skewed):
    salting = skew.Salting.measure(skewed, ["user_id"])
    assert (
        max_rows_per_group(salting.scatter(skewed), salting.on)
        < 1.1 * skew.ROWS_PER_PIECE
    )
    assert salting.join(skewed, skewed.select("user_id").distinct()).count() == 900_000


def test_hot_user_burst_is_split_into_balanced_time_buckets(skewed):
    regular_df, hot_df = skew.split_hot_keys(skewed, "user_id")
    assert (regular_df.count(), hot_df.count()) == (600_000, 300_000)
    assert (
        max_rows_per_group(timelines.with_time_buckets(hot_df), ["lane"])
        < 1.5 * skew.ROWS_PER_PIECE
    )


def test_table_with_few_but_wide_rows_is_not_broadcast(spark):
    def make_labelled_df(label_length: int) -> DataFrame:
        return spark.range(1000).withColumn("label", repeat(lit("x"), label_length))

    assert skew.fits_broadcast(make_labelled_df(10))
    assert not skew.fits_broadcast(make_labelled_df(40_000))


def test_file_backlog_is_landed_in_small_tasks(spark, busy_day, tmp_path):
    feed_df = landing.land_logs(
        spark, busy_day, LogPaths.under(f"{tmp_path}/landed")
    ).feed
    assert (feed_df.count(), max_rows_per_file(feed_df)) == (12_000, 1000)


@pytest.mark.parametrize(
    ("own", "lowered"), [(None, True), ("1g", True), ("1m", False)]
)
def test_task_sizes_are_only_lowered_and_are_restored_after_failure(
    spark, own, lowered
):
    new_session = spark.newSession()
    conf_key = "spark.sql.files.maxPartitionBytes"
    if own:
        new_session.conf.set(conf_key, own)
    with pytest.raises(InterruptedError), session.small_tasks(new_session):
        assert new_session.conf.get(conf_key) == (
            str(session.TASK_BYTES) if lowered else own
        )
        raise InterruptedError
    assert new_session.conf.get(conf_key, None) == own


def test_redeliveries_are_deduplicated_in_small_tasks(
    spark, busy_day, tmp_path, monkeypatch
):
    max_row_counts = track_max_task_rows(monkeypatch, "collapse_redeliveries")
    append_log_files(tmp_path, [view(7, "10:00", loaded_at="11:00")])
    deduped_df = landing.write_deduplicated_feed(
        busy_day.read_feed(spark), f"{tmp_path}/clean"
    )
    assert tuple(deduped_df.agg(count("*"), F.sum("copies")).first()) == (
        12_000,
        12_001,
    )
    assert max(max_row_counts) < 1.2 * session.TASK_ROWS


def test_full_load_writes_large_date_partition_in_small_tasks(
    spark, busy_day, tmp_path
):
    target_paths = LogPaths.under(f"{tmp_path}/landed")
    landing.land_log(busy_day.read_feed(spark), FEED_LOG_SCHEMA, target_paths.feed)
    feed_df = target_paths.read_feed(spark)
    assert feed_df.count() == 12_000
    assert max_rows_per_file(feed_df) <= 2 * session.TASK_ROWS


def test_log_is_prefiltered_even_when_candidates_exceed_broadcast_limit(
    spark, plan, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", -1)
    missing_df = quality.missing_events(spark.range(-5, 1000), spark.range(100_000))
    assert "BroadcastHashJoin LeftSemi" in plan(missing_df)
    assert sorted(row.id for row in missing_df.collect()) == [-5, -4, -3, -2, -1]


def test_dumps_are_merged_in_small_tasks_when_bitmap_filter_is_saturated(
    spark, busy_day, monkeypatch
):
    monkeypatch.setattr(quality, "SCREEN_WORDS", 1)
    max_row_counts = track_max_task_rows(monkeypatch, "missing_events")
    target_path = session.new_scratch_path(spark)
    landing.land_log(busy_day.read_feed(spark), FEED_LOG_SCHEMA, target_path)
    lines = [
        (n, "dump", FEED, format_dump_line(view(n, "10:00"))[1])
        for n in range(9000, 21_000)
    ]
    added_df = landing.merge_dumps(
        make_df(spark, lines, DUMP_LINES_SCHEMA).repartition(12), target_path
    )
    assert sorted(row.user_id for row in added_df.collect()) == list(
        range(12_000, 21_000)
    )
    assert max(max_row_counts) <= 2 * session.TASK_ROWS


def test_audit_groups_only_duplicate_candidates_by_full_row(
    spark, busy_day, tmp_path, monkeypatch
):
    logs = append_log_files(tmp_path, [view(7, "10:00")]).read(spark)
    original_group_by = type(logs.feed).groupBy
    row_counts = []

    def tracked_group_by(df: DataFrame, *keys):
        if "user_id" in map(str, keys):
            row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(logs.feed), "groupBy", tracked_group_by)
    assert quality.audit(logs).select("row_count", "repeats").collect() == [(12_001, 1)]
    assert max(row_counts) < 10


def test_audit_scales_partition_count_with_row_count(
    spark, busy_day, plan, monkeypatch
):
    monkeypatch.setattr(quality, "materialize", plan)
    assert re.search(
        r"hashpartitioning\(user_id.+, 12\)", quality.audit(busy_day.read(spark))
    )


def test_audit_skips_bitmap_filter_for_fully_duplicated_log(spark, plan, monkeypatch):
    logs = make_logs(spark, [view(n, "10:00") for n in range(100)] * 2)
    assert quality.audit(logs).select("row_count", "repeats").collect() == [(200, 100)]
    monkeypatch.setattr(quality, "materialize", plan)
    assert "Broadcast" not in quality.audit(logs)


@pytest.mark.parametrize("screen_words", [quality.SCREEN_WORDS, 1])
def test_audit_counts_only_identical_rows_as_duplicates(
    spark, monkeypatch, screen_words
):
    monkeypatch.setattr(quality, "SCREEN_WORDS", screen_words)
    # Spark's hash skips nulls, so each of these pairs produces a hash collision.
    colliding_rows = [message(1, None, "10:00"), message(None, 1, "10:00")]
    colliding_rows += [
        view(1, "10:00", os=None, source="ads"),
        view(1, "10:00", os="ads", source=None),
    ]
    blank_row = view(
        None, None, loaded_at="10:00", action=None, gender=None, age=None, os=""
    )
    logs = make_logs(
        spark,
        [*colliding_rows, *[blank_row] * 3, *(view(n, "11:00") for n in range(1, 201))],
    )
    audit_df = quality.audit(logs).select(
        "service", "row_count", "bad_user", "missing_os", "repeats"
    )
    assert sorted(audit_df.collect()) == [
        ("feed", 205, 3, 4, 2),
        ("messenger", 2, 1, 0, 0),
    ]
    assert quality.audit(make_logs(spark, [])).isEmpty()
