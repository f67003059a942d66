"""Test sharding against a sequential reference implementation over sorted rows."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from pulsemart.llm import queries
from pulsemart.llm.sharding import assign_shards, stored_order, write_shards
from tests.llm.corpus import assert_columns_preserved, make_documents_df


def assert_matches_sequential_sharding(rows, n_shards):
    total_size = sum(row.size for row in rows)
    start = 0
    rows_per_shard = Counter()
    for row in rows:
        shard = (2 * start + row.size) * n_shards // (2 * total_size)
        assert (row.start, row.shard, row.slot) == (start, shard, rows_per_shard[shard])
        start += row.size
        rows_per_shard[shard] += 1


def test_shards_are_contiguous_and_balanced_after_one_shuffle(spark, capsys):
    rng = random.Random(0)
    docs = make_documents_df(
        spark, ["é" * rng.randrange(200) for _ in range(2000)]
    ).repartition(4)
    sharded_df = assign_shards(docs, 7)
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") - plan.count("BroadcastExchange") == 2

    rows = sorted(sharded_df.collect())
    assert_matches_sequential_sharding(rows, 7)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(7)]
    assert all(
        abs(size - sum(sizes) / 7) <= max(row.size for row in rows) for size in sizes
    )


def test_handles_edge_case_documents_and_more_shards_than_rows(odd_docs):
    sharded_df = assign_shards(odd_docs, 100)
    assert_columns_preserved(sharded_df, odd_docs, ["size", "start", "shard", "slot"])
    rows = sorted(sharded_df.collect(), key=lambda row: row.start)
    assert [row.doc_id for row in rows[:7]] == [None, None, None, -(2**62), 1, 1, 2]
    assert len(rows) == odd_docs.count()
    assert_matches_sequential_sharding(rows, 100)
    with pytest.raises(ValueError):
        assign_shards(odd_docs, 0)


def test_identical_rows_do_not_skew_partitions(spark, tmp_path):
    spark.range(3000).selectExpr("7L AS doc_id", "'same' AS text").write.parquet(
        f"{tmp_path}/docs"
    )
    sharded_df = assign_shards(spark.read.parquet(f"{tmp_path}/docs"), 3)
    rows = sorted(sharded_df.withColumn("task", spark_partition_id()).collect())
    assert_matches_sequential_sharding(rows, 3)
    assert max(Counter(row.task for row in rows).values()) < 2000


def test_checksums_are_computed_from_sharded_texts(spark, odd_corpus, monkeypatch):
    def assign_shards_and_replace_text(*args):
        return assign_shards(*args).withColumn("text", lit("other"))

    monkeypatch.setattr(queries, "assign_shards", assign_shards_and_replace_text)
    rows = queries.document_shards(spark, odd_corpus).collect()
    assert {row.text_crc32 for row in rows} == {zlib.crc32(b"other")}


def test_written_shards_preserve_stored_order(spark, tmp_path):
    ids = random.Random(1).sample(range(500), 500)
    docs = spark.createDataFrame(
        [(i, "x" * i) for i in ids], "doc_id bigint, text string"
    )
    assert stored_order(docs) == []
    docs.write.parquet(f"{tmp_path}/docs")
    stored_df = spark.read.parquet(f"{tmp_path}/docs")
    write_shards(
        assign_shards(stored_df, 5, stored_order(stored_df)), f"{tmp_path}/shards"
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        i for file in files for i in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ] == ids
