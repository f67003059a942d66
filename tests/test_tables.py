"""Tests for stored tables and shared storage, with a focus on crash recovery."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from pulsemart import storage
from pulsemart.schemas import BIGINT, DATE, STRING, SchemaMismatch, make_schema
from pulsemart.session import (
    lent_settings,
    materialize,
    new_scratch_path,
    ensure_checkpoint_dir,
)
from pulsemart.sinks.table import Table
from tests.compare import sorted_rows
from tests.events import make_df, january
from tests.failures import stopped_at

COUNTS_SCHEMA = make_schema(event_date=DATE, name=STRING, n=BIGINT)
MONDAY, TUESDAY = january(1), january(2)


@pytest.fixture
def counts(spark):
    return lambda *rows: make_df(spark, rows, COUNTS_SCHEMA)


@pytest.fixture
def table(spark, tmp_path, counts):
    counts_table = Table(spark, f"{tmp_path}/table", COUNTS_SCHEMA)
    counts_table.append(counts((MONDAY, "a", 1), (MONDAY, None, 2), (TUESDAY, "a", 3)))
    return counts_table


def test_replace_partitions_overwrites_only_matching_partitions(table, counts):
    table.replace_partitions(counts((MONDAY, "b", 9)))
    assert sorted_rows(table.read()) == [(MONDAY, "b", 9), (TUESDAY, "a", 3)]


def test_append_rejects_mismatched_schema(table):
    with pytest.raises(SchemaMismatch, match="n should be bigint"):
        table.append(table.read().withColumn("n", lit("many")))


def test_append_new_handles_null_keys_and_null_partitions(table, counts):
    incoming_df = counts((MONDAY, None, 7), (None, "a", 8))
    assert sorted_rows(table.append_new(incoming_df, ["event_date", "name"])) == [
        (None, "a", 8)
    ]
    assert sorted_rows(table.append_new(incoming_df, ["event_date", "name"])) == []
    assert table.read().count() == 4


def test_upsert_replaces_by_key(table, counts):
    table.upsert(counts((MONDAY, None, 5)), ["event_date", "name"])
    assert sorted_rows(table.read()) == [
        (MONDAY, None, 5),
        (MONDAY, "a", 1),
        (TUESDAY, "a", 3),
    ]


@pytest.mark.parametrize(
    "stop",
    [
        (storage, "write_note", 1),
        (Table, "replace_partitions", 1),
        (storage, "write_note", 2),
    ],
    ids=["before the journal counts", "before it is applied", "before that is noted"],
)
def test_named_change_is_applied_exactly_once_after_crash_at_any_step(
    table, counts, stop
):
    changes_df = counts((MONDAY, "a", 10), (MONDAY, None, -2))
    with stopped_at(*stop):
        table.accumulate(changes_df, ["n"], "first")
    for _ in range(2):
        table.accumulate(changes_df, ["n"], "first")
    assert sorted_rows(table.read()) == [(MONDAY, "a", 11), (TUESDAY, "a", 3)]


def test_partition_lost_during_overwrite_is_recovered_from_journal(table, counts):
    with stopped_at(Table, "replace_partitions"):
        table.upsert(counts((MONDAY, "a", 5)), ["name"])
    shutil.rmtree(f"{table.path}/event_date={MONDAY}")
    table.recover()
    assert sorted_rows(table.read()) == [
        (MONDAY, None, 2),
        (MONDAY, "a", 5),
        (TUESDAY, "a", 3),
    ]


def test_empty_rewrite_does_not_replay_previous_rewrite(table, counts):
    table.rewrite(lambda: counts((MONDAY, "old", 1)))
    table.replace_partitions(counts((MONDAY, "new", 1)))
    table.rewrite(counts)
    assert sorted_rows(table.read()) == [(MONDAY, "new", 1), (TUESDAY, "a", 3)]


def test_reregistering_makes_new_partitions_visible_to_sql(spark, table, counts):
    table.register("registered_counts")
    assert sorted_rows(spark.sql("SELECT sum(n) FROM registered_counts")) == [(6,)]
    table.append(counts((january(3), "a", 4)))
    table.register("registered_counts")
    assert sorted_rows(spark.sql("SELECT sum(n) FROM registered_counts")) == [(10,)]


def test_intermediate_files_use_configured_checkpoint_dir(spark, counts):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(counts((MONDAY, "a", 1)))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 1
    assert new_scratch_path(spark).startswith(checkpoint_dir)


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_temporary_settings_preserve_explicit_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("own", "kept")
    with lent_settings(session, {"own": "lent", "other": "lent"}):
        assert (session.conf.get("own"), session.conf.get("other")) == ("kept", "lent")
    assert (session.conf.get("own"), session.conf.get("other", None)) == ("kept", None)
