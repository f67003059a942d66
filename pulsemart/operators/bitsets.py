"""Bitset encoding for sets of integers, such as epoch days or segment IDs.

A set is stored as rows of ``word`` and ``mask``: bit ``b`` of the mask represents the integer
``64 * word + b``. A join or shuffle then moves one row instead of up to 64, and set union is a
plain aggregate that supports partial aggregation before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, explode, expr, getbit, lit, sequence

_WORDS = "sequence(first >> 6, last >> 6)"
_MASK = """
    (-1L << int(greatest(first - 64 * word, 0))) & (-1L >>> int(greatest(64 * word + 63 - last, 0)))
"""


def build_bitsets(
    df: DataFrame, keys: Sequence[str], start: Column, length: int = 1
) -> DataFrame:
    """Build a bitset per ``keys`` group. Each row sets ``length`` bits beginning at ``start``."""
    return (
        df.select(*keys, start.alias("first"), (start + (length - 1)).alias("last"))
        .withColumn("word", explode(expr(_WORDS)))
        .groupBy(*keys, "word")
        .agg(bit_or(expr(_MASK)).alias("mask"))
    )


def count_owners(bitsets: DataFrame, owner_col: str) -> DataFrame:
    """For each ``number``, count the distinct ``owner_col`` values whose bitsets contain it."""
    return (
        bitsets.groupBy(owner_col, "word")
        .agg(bit_or("mask").alias("mask"))
        .groupBy("word", "mask")
        .count()
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .where(getbit("mask", "bit") == 1)
        .groupBy((col("word") * 64 + col("bit")).alias("number"))
        .agg(F.sum("count").alias("count"))
    )
