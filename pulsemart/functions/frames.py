"""Null-safe DataFrame helpers."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def anti_join(df: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no null-safe match on ``keys`` in ``existing_df``."""
    join_key = struct(*keys)
    existing_keys = existing_df.select(join_key.alias("known_key")).distinct()
    return df.join(existing_keys, join_key == col("known_key"), "left_anti")
