"""Split a corpus into contiguous shards of nearly equal size using only built-in functions."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from pulsemart.llm.prefix_sums import Ranges
from pulsemart.llm.rows import doc_key, prefix_columns, stored_size, restore_columns
from pulsemart.operators.skew import broadcast_if_small
from pulsemart.session import materialize_as_table


def stored_order(docs: DataFrame) -> list[Column]:
    """Return sort keys for the physical row order in Parquet, or an empty list for other sources."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
        sort_cols = [file_metadata["file_path"], file_metadata["row_index"]]
        docs.select(*sort_cols)
    except AnalysisException:
        return []
    return sort_cols


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order: Sequence[Column] = (),
    size: Column | None = None,
) -> DataFrame:
    """Assign documents to balanced, contiguous shards, sorted by ``order`` (default: document ID).

    Adds each document's ``size`` (default: stored bytes), global ``start`` offset, zero-based
    ``shard`` and zero-based ``slot`` within the shard, replacing columns of the same name.
    Documents are assigned by their midpoint, so a shard deviates from the target size by at most
    the size of the largest document. A document larger than a shard can leave some shards empty.

    Nulls sort first, and a null size counts as 0. Ties and duplicate rows get consecutive positions,
    smallest first. Empty input produces empty output. ``docs`` is read twice and shuffled once.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = stored_size() if size is None else zeroifnull(size).cast("bigint")
    # Salt the key with the file position so heavily duplicated rows can span partitions.
    sort_cols = [*(order or [doc_key()]), size, xxhash64(size, *stored_order(docs))]
    sort_key = struct(
        *(column.alias(f"part_{i}") for i, column in enumerate(sort_cols))
    )
    keyed_df = prefix_columns(docs, key=sort_key, size=size)

    sizes_df = materialize_as_table(keyed_df.select("key", "size"))
    ranges = Ranges.measure(sizes_df)
    doubled_midpoint = (2 * col("start") + col("size")).cast("decimal(20,0)")
    raw_shard = call_function(
        "div", doubled_midpoint * n_shards, lit(2 * max(ranges.total_size, 1))
    )
    shard = least(raw_shard, lit(n_shards - 1)).cast("int").alias("shard")
    first_ranks_df = (
        ranges.place(sizes_df).groupBy(shard).agg(F.min("rank").alias("first_rank"))
    )

    sharded_df = ranges.place(keyed_df).select("*", shard)
    return restore_columns(
        sharded_df.join(
            broadcast_if_small(materialize_as_table(first_ranks_df)), "shard"
        ),
        size=col("size"),
        start=col("start"),
        shard=col("shard"),
        slot=col("rank") - col("first_rank"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
