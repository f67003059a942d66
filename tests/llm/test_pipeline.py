"""Stage-by-stage and end-to-end tests for the corpus pipeline, with edge-case and empty inputs."""

from pyspark.sql.functions import length

import corpus_pipeline
from pulsemart.session import materialize_as_table
from tests.llm.corpus import assert_columns_preserved


def ids(docs) -> list:
    return sorted((row.doc_id for row in docs.select("doc_id").collect()), key=str)


def test_each_stage_consumes_previous_stage_output(spark, odd_docs, odd_corpus):
    outputs = {}
    docs = odd_docs.where(length("text").isNull() | (length("text") < 60_000))
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == odd_docs.columns
        outputs[name] = docs = materialize_as_table(stage(spark, docs, odd_corpus))

    assert ids(outputs["quality_rules"]) == [1, 1, 15, 2, 3, 4, 4, None, None]
    assert ids(outputs["near_dedup"]) == [1, 15, 4, 4, None]
    assert ids(outputs["decontamination"]) == [1, 4, 4, None]
    assert set(ids(outputs["mixing"])) <= {1, 4, None}
    assert ids(outputs["sharding"]) == ids(outputs["mixing"])
    assert_columns_preserved(
        outputs["sharding"], odd_docs, ["size", "start", "shard", "slot"]
    )


def test_produces_balanced_shards_with_target_mix(spark, small_data):
    rows = corpus_pipeline.run(spark, small_data).collect()
    total_size = sum(row.size for row in rows)
    max_size = max(row.size for row in rows)
    for shard in range(40):
        assert (
            abs(sum(row.size for row in rows if row.shard == shard) - total_size / 40)
            <= max_size
        )
    assert (
        0.1 < sum(row.size for row in rows if row.source == "src0") / total_size < 0.22
    )
    output_ids = [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]
    assert output_ids != sorted(output_ids)


def test_empty_corpus_produces_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
