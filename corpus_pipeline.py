"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a session, the previous stage's output, and the data directory. Intermediate
results are materialized as Parquet, so that losing an executor never recomputes a finished stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from pulsemart.llm.decontamination import drop_leaks
from pulsemart.llm.minhash import MinHash
from pulsemart.llm.mixing import mix_sources, repetition_rates
from pulsemart.llm.near_duplicates import drop_near_duplicates
from pulsemart.llm.quality import filter_by_quality
from pulsemart.llm.queries import N_SHARDS, OTHER_SOURCE_WEIGHT, SOURCE_WEIGHTS, table
from pulsemart.llm.sharding import assign_shards, stored_order, write_shards
from pulsemart.session import build_session, materialize_as_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% similarity on five-word shingles), keeping the lowest id."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build one shuffled epoch at the target source weights, treating null as its own source."""
    rates = repetition_rates(docs, SOURCE_WEIGHTS, OTHER_SOURCE_WEIGHT)
    return mix_sources(docs, rates, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, balancing shards by bytes and keeping the shuffle order."""
    return assign_shards(docs, N_SHARDS, stored_order(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` on the ``documents`` table. An empty table gives an empty result."""
    docs = table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize_as_table(docs) if index else docs, sf_dir)
    return docs


def main() -> None:
    """Run the pipeline and write one directory per shard."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session("corpus pipeline"), args.data), args.out)


if __name__ == "__main__":
    main()
