"""Named queries that run the operators with production settings on a session and data directory."""

import os
import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    zeroifnull,
)

from pulsemart.llm.batches import lengths_to_offsets
from pulsemart.llm.decontamination import flag_leaks
from pulsemart.llm.extraction import extract_text
from pulsemart.llm.minhash import MinHash
from pulsemart.llm.mixing import mix_sources, repetition_rates
from pulsemart.llm.near_duplicates import group_near_duplicates
from pulsemart.llm.quality import assess_quality
from pulsemart.llm.repeats import remove_repeats
from pulsemart.llm.rows import text_bytes
from pulsemart.llm.sharding import assign_shards
from pulsemart.llm.token_counts import count_tokens
from pulsemart.llm.token_files import read_tokens, write_tokens
from pulsemart.llm.urls import ALLOW, BLOCK, UrlClassifier, UrlRule, classify_urls
from pulsemart.session import new_scratch_path

# Relative weights in the training mix, by bytes. Unlisted sources have a weight of 1.
SOURCE_WEIGHTS = {"src0": 4.0, "src1": 2.0, "src2": 2.0}
OTHER_SOURCE_WEIGHT = 1.0

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

N_SHARDS = 40
END_ID = 0
CONTEXT_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory: ``documents``, ``pages`` or ``benchmark``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, pass/fail result and violated rules.

    ``base_failed`` flags texts that are rejected regardless of the rule set: those with fewer than
    ten words or more than 20% repeated words.
    """
    docs_df = table(spark, data_dir, "documents")
    report_df = docs_df.select("doc_id", assess_quality().alias("quality")).select(
        "doc_id", "quality.*"
    )
    base_failed = (col("n_words") < 10) | (
        100 * col("n_repeat_words") > 20 * col("n_words")
    )
    return report_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def mixed_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of documents, with sources resampled to their target weights."""
    docs_df = table(spark, data_dir, "documents")
    return mix_sources(
        docs_df, repetition_rates(docs_df, SOURCE_WEIGHTS, OTHER_SOURCE_WEIGHT)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_text(table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", n_chars
    )


def classify_pages(pages: DataFrame, labeled_df: DataFrame) -> DataFrame:
    """Allow or block each page URL using ``URL_RULES`` and a model trained on ``labeled_df``."""
    result_df = classify_urls(
        pages.select("page_id", "url"), URL_RULES, UrlClassifier.fit(labeled_df)
    )
    return result_df.drop("url")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without duplicate lines and passages, plus the removed spans."""
    deduped_df = remove_repeats(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.withColumn("has_repeats", col("n_removed_chars") > 0)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which benchmark item, if any, each document contains verbatim or with other values."""
    docs_df = table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_leaks(docs_df, table(spark, data_dir, "benchmark")).drop("text")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard the corpus by byte size and return each document's shard, slot and text checksum."""
    checksum = zeroifnull(crc32(col("text").cast("binary")))
    docs_df = table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs_df, N_SHARDS, [col("doc_id"), checksum]).select(
        "doc_id",
        "size",
        checksum.alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "start",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, then read back each one's offset, length and checksum."""

    @arrow_udf("bigint")
    def checksum(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().to_numpy().astype("<i4", copy=False)
        bounds = pairwise(lengths_to_offsets(ids.value_lengths().to_numpy()))
        return pa.array(
            [zlib.crc32(flat_ids[start:end]) for start, end in bounds], pa.int64()
        )

    path = new_scratch_path(spark)
    docs_df = table(spark, data_dir, "documents")
    write_tokens(
        docs_df, path, tokenizer_file("byte_bpe_50k.json"), END_ID, ["lang", "source"]
    )
    ids_crc32 = checksum("ids").alias("ids_crc32")
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", ids_crc32)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 85% Jaccard similarity over three-word shingles."""
    docs_df = table(spark, data_dir, "documents")
    return group_near_duplicates(docs_df, MinHash(shingle_words=3, percent=85))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    docs_df = count_tokens(
        table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json")
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return docs_df.select(
        "doc_id", text_bytes().alias("n_bytes"), "n_tokens", over_limit
    )
