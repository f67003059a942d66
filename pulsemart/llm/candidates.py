"""Candidate generation for shingle sets, using bounded-size tiles instead of explicit pairs.

Sets that share a key form a group, whose minimum ``node`` is its leader. Groups with the same
leader are merged into one candidate bucket. Two sets that share any key therefore share a bucket,
and a set appears in a bucket only once, however many keys it shares with the other members.

A tile is the unit of work for one comparison call: a whole bucket, or one or two blocks of a large
one. Its columns are ``leader``, ``tile``, ``node`` and ``label``, where equal labels mark sets that
are known to be connected.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    max_by,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from pulsemart.operators.skew import Salting, fits_broadcast, lookup_join
from pulsemart.session import materialize_as_table

# Approximate block capacity in shingles (8 MB) or in sets, whichever is reached first.
BLOCK_SHINGLES = 1_000_000
BLOCK_SETS = 500

# Caps the list sent to every task at 8 MB.
MAX_COMMON_SHINGLES = 1_000_000


def build_candidate_buckets(keys: DataFrame) -> DataFrame:
    """Return ``leader``, ``node`` and ``n_shingles`` for sets that share a ``key`` with another."""
    key_groups = _aggregate_shared_keys(keys, F.min("node").alias("leader"))
    members = Salting.from_counts(key_groups, ["key"]).join(
        keys, key_groups.drop("count")
    )
    return materialize_as_table(
        members.select("leader", "node", "n_shingles").distinct()
    )


def crowded(buckets: DataFrame) -> DataFrame:
    """Return ``leader`` and ``n_blocks`` for each bucket that needs more than one block."""
    sizes = buckets.groupBy("leader").agg(
        ceil(F.sum(_block_fraction())).alias("n_blocks")
    )
    return materialize_as_table(sizes.where(col("n_blocks") > 1))


def build_leader_tiles(buckets: DataFrame, oversized_buckets: DataFrame) -> DataFrame:
    """Build one tile per block of each bucket, replicating the leader to all of its tiles.

    This fully covers single-block buckets. In oversized buckets (see ``crowded``), it connects
    most of a large near-duplicate cluster in linear time.
    """
    n_blocks = coalesce("n_blocks", lit(1))
    leader_tiles = when(col("node") == col("leader"), sequence(lit(0), n_blocks - 1))
    tile = explode(leader_tiles.otherwise(array(_assign_block(n_blocks))))
    members = lookup_join(
        buckets, oversized_buckets, "leader", fits_broadcast(oversized_buckets)
    )
    return members.select(
        "leader", tile.alias("tile"), "node", col("node").alias("label")
    )


def find_common_shingles(shingle_sets: DataFrame) -> pa.Array:
    """Return up to ``MAX_COMMON_SHINGLES`` of the most frequent shingles, by ascending frequency.

    They only determine the shingle order for prefix filtering. Any order finds the same edges, but
    this one produces the smallest buckets.
    """
    counts = _aggregate_shared_keys(
        shingle_sets.select(explode("shingles").alias("key"))
    )
    log2_count = floor(log2("count"))
    min_level, remaining = 64, MAX_COMMON_SHINGLES
    for level, n_shingles in sorted(
        counts.groupBy(log2_count).count().collect(), reverse=True
    ):
        remaining -= n_shingles
        min_level = level if remaining >= 0 else min_level
    common = counts.where(log2_count >= min_level).toArrow()
    return common.sort_by([("count", "ascending"), ("key", "ascending")])[
        "key"
    ].combine_chunks()


def build_residual_tiles(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Build tiles covering every pair in a bucket, except pairs within its largest component.

    Sets outside that component are residuals. Each residual block is paired with every other
    block, so the cost is O(residuals * members), and zero for a bucket that is already connected.
    """
    members = materialize_as_table(
        buckets.join(components, "node", "left")
        .withColumn("label", coalesce("parent", "node"))
        .drop("parent")
    )
    component_sizes = members.groupBy("leader", "label").agg(
        F.sum(_block_fraction()).alias("room")
    )
    block_counts = materialize_as_table(
        component_sizes.groupBy("leader")
        .agg(
            max_by("label", "room").alias("core"),
            ceil(F.max("room")).alias("n_core"),
            ceil(F.sum("room") - F.max("room")).alias("n_stray"),
        )
        .where(col("n_stray") > 0)
    )
    is_core = col("label") == col("core")
    n_core = col("n_core")
    n_residual = col("n_stray")
    block = when(is_core, n_residual + _assign_block(n_core)).otherwise(
        _assign_block(n_residual)
    )
    n_partners = when(is_core, n_residual).otherwise(n_residual + n_core)
    return (
        lookup_join(members, block_counts, "leader", fits_broadcast(block_counts))
        .where(n_residual.isNotNull())
        .select("*", explode(sequence(lit(0), n_partners - 1)).alias("partner"))
        .where(col("partner") != block)
        .select(
            "leader", sort_array(array(block, "partner")).alias("tile"), "node", "label"
        )
    )


def _aggregate_shared_keys(keys: DataFrame, *aggregates: Column) -> DataFrame:
    counts = keys.groupBy("key").agg(count("*").alias("count"), *aggregates)
    return materialize_as_table(counts.where(col("count") > 1))


def _block_fraction() -> Column:
    """Return the fraction of a block's capacity that a set occupies."""
    return greatest(col("n_shingles") / BLOCK_SHINGLES, lit(1 / BLOCK_SETS))


def _assign_block(n_blocks: Column) -> Column:
    return pmod(xxhash64("leader", "node"), n_blocks)
