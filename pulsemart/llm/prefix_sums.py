"""Compute global prefix sums in key order without shuffling the table to a single partition."""

import json
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    from_json,
    get,
    lit,
    row_number,
    sort_array,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from pulsemart.llm.rows import partitions_for

# Limit the data collected on one node to a million sampled keys and one total per partition.
MAX_PARTITIONS = 50_000
SAMPLES_PER_PARTITION = 20


@dataclass(frozen=True)
class Ranges:
    """Range partitioning by ``key``, with the cumulative row count and ``size`` before each range.

    A row's partition is a deterministic function of its key, so totals computed from a narrow
    projection remain valid for the full rows and across task retries.
    """

    partition: Column
    rows_before: list[int]
    size_before: list[int]

    @classmethod
    def measure(cls, df: DataFrame) -> "Ranges":
        """Compute ranges from the ``key`` and ``size`` columns. Scans the input three times."""
        n_rows, total_size = df.agg(F.count("*"), F.sum("size")).first()
        n_partitions = min(
            partitions_for(df.sparkSession, total_size or 0), MAX_PARTITIONS
        )
        partition = _search_bounds(
            col("key"), _range_bounds(df, n_rows, n_partitions), n_partitions
        )
        counts = [0] * n_partitions
        sizes = [0] * n_partitions
        grouped = df.withColumn("partition", partition).groupBy("partition")
        for partition_id, count, size in grouped.agg(
            F.count("*"), F.sum("size")
        ).collect():
            counts[partition_id], sizes[partition_id] = count, size
        return cls(
            partition, [*accumulate(counts, initial=0)], [*accumulate(sizes, initial=0)]
        )

    @property
    def total_size(self) -> int:
        """The total size of all rows."""
        return self.size_before[-1]

    def place(self, df: DataFrame) -> DataFrame:
        """Add each measured row's global index (``rank``) and exclusive prefix sum (``start``)."""
        window = (
            Window.partitionBy("partition")
            .orderBy("key")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        rank = _lookup_by_partition(self.rows_before) + row_number().over(window) - 1
        start = (
            _lookup_by_partition(self.size_before)
            + F.sum("size").over(window)
            - col("size")
        )
        return (
            df.withColumn("partition", self.partition)
            .repartitionById(len(self.rows_before) - 1, col("partition"))
            .withColumns({"rank": rank, "start": start})
            .drop("partition")
        )


def _range_bounds(df: DataFrame, n_rows: int, n_partitions: int) -> Column:
    """Return a sorted constant array of fewer than ``n_partitions`` approximate key quantiles."""
    sample_df = df.sample(
        min(1.0, n_partitions * SAMPLES_PER_PARTITION / max(n_rows, 1)), seed=0
    )
    keys_df = sample_df.agg(sort_array(collect_list("key")).alias("keys"))
    stride = ceil(F.size("keys") / n_partitions)
    bounds = F.filter("keys", lambda _, i: (i > 0) & (i % stride == 0))
    bounds_json = keys_df.select(to_json(bounds)).first()[0]
    return sort_array(from_json(lit(bounds_json), ArrayType(df.schema["key"].dataType)))


def _search_bounds(key: Column, bounds: Column, n_partitions: int) -> Column:
    """Count the ``bounds`` less than or equal to ``key`` using binary search."""
    steps = lit([2**power for power in reversed(range(n_partitions.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(bounds, acc + step - 1) <= key, acc + step
        ).otherwise(acc),
    )


def _lookup_by_partition(values: list[int]) -> Column:
    return from_json(lit(json.dumps(values)), "array<bigint>")[col("partition")]
