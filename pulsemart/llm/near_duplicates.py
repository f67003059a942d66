"""Group near-duplicate documents with MinHash LSH, verifying each edge on the full shingle sets.

1. Sketch each document and collapse documents with identical shingle sets into one node.
2. Bucket nodes that share an LSH band. Only these candidates' sets are stored or shuffled.
3. Compare candidates within each bucket's tiles, emitting a few edges per tile.
4. Run an exact pass over buckets too large for one tile, so no bucket is ever truncated.
5. Compute connected components over the edges to form the groups.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    when,
)

from pulsemart.llm import candidates
from pulsemart.llm.batches import register_pickle_by_value
from pulsemart.llm.components import connected_components
from pulsemart.llm.minhash import EDGE_SCHEMA, PROFILE_SCHEMA, SKETCH_SCHEMA, MinHash
from pulsemart.llm.rows import doc_key, prefix_columns, restore_columns, sanitize_text
from pulsemart.operators.skew import Salting, broadcast_if_small
from pulsemart.session import materialize_as_table


def group_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` per row.

    A group is a connected component of similar documents. ``component_id`` is its lowest id, and
    ``kept`` is true for rows with that id. A null id is chosen only if the group has no other id.
    Documents with null, empty or blank text each form their own group. Rows that share an id are
    still compared by text. Empty input produces empty output.
    """
    component_id = col("keeper.doc_id")
    return _assign_groups(docs, minhash).select(
        "doc.doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc.doc_id")).alias("kept"),
        "group_size",
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row with the lowest id per group, even if that row has exact duplicates.

    All columns are preserved. See ``group_near_duplicates`` for grouping, nulls, empty text and ties.
    """
    duplicates = materialize_as_table(
        _assign_groups(docs, minhash)
        .where(col("group_size") > 1)
        .groupBy("doc", (col("doc") == col("keeper")).alias("stays"))
        .count()
        .where(~col("stays") | (col("count") > 1))
    )
    keyed_docs = prefix_columns(docs, doc=doc_key())
    deduplicated = keyed_docs.join(
        broadcast_if_small(duplicates.select("doc")), "doc", "anti"
    )
    repeated_keys = duplicates.where("stays").select("doc")
    if not repeated_keys.isEmpty():
        representatives = keyed_docs.join(
            broadcast_if_small(repeated_keys), "doc", "semi"
        ).dropDuplicates(["doc"])
        deduplicated = deduplicated.unionByName(representatives)
    return restore_columns(deduplicated)


def _assign_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles``, representative (``keeper``) and group size."""
    register_pickle_by_value()
    texts = docs.select(doc_key().alias("doc"), sanitize_text().alias("text"))
    sketches = _compute_sketches(texts, minhash)
    nulls_last = struct(col("doc.doc_id").isNull().alias("unnamed"), "doc")
    nodes = materialize_as_table(
        sketches.groupBy("digest")
        .agg(
            F.min(nulls_last).alias("first"),
            count("*").alias("count"),
            *(first(name).alias(name) for name in ("n_shingles", "bands")),
        )
        .withColumn("node", monotonically_increasing_id())
    )

    members = nodes.join(
        _find_components(texts, nodes, minhash), "node", "left"
    ).select(coalesce("parent", "node").alias("root"), "digest", "first", "count")
    groups = materialize_as_table(
        members.groupBy("root")
        .agg(F.min("first")["doc"].alias("keeper"), F.sum("count").alias("count"))
        .where(col("count") > 1)
    )
    groups_by_digest = Salting.from_counts(groups, ["root"]).join(
        members.select("root", "digest"), groups
    )
    assignments = Salting.from_counts(nodes, ["digest"]).join(
        sketches.drop("bands"), groups_by_digest, "left"
    )
    return assignments.select(
        "doc",
        "n_shingles",
        coalesce("keeper", "doc").alias("keeper"),
        coalesce("count", lit(1)).alias("group_size"),
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    @arrow_udf(SKETCH_SCHEMA)
    def sketch(batch: pa.Array) -> pa.Array:
        return minhash.sketch(batch)

    sketches = texts.select("doc", sketch("text").alias("sketch")).select(
        "doc", "sketch.*"
    )
    # Empty shingle sets must not match each other, so each gets its own digest and no bands.
    has_words = col("n_shingles") > 0
    digest = when(has_words, col("digest")).otherwise(to_json("doc").cast("binary"))
    bands = when(has_words, col("bands"))
    return materialize_as_table(
        sketches.withColumns({"digest": digest, "bands": bands})
    )


def _find_components(texts: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the similarity graph's connected components as (``node``, ``parent``) rows."""
    bands = nodes.select("node", "n_shingles", explode("bands").alias("key"))
    buckets = candidates.build_candidate_buckets(bands)
    oversized_buckets = candidates.crowded(buckets)
    tiles = candidates.build_leader_tiles(buckets, oversized_buckets)
    profiles = _compute_profiles(
        texts, nodes.join(buckets, "node", "semi"), tiles, minhash
    )
    tile_profiles = profiles.select(inline("tiles"), "shingles", "signature")
    components = connected_components(_find_similar_pairs(tile_profiles, minhash))
    if oversized_buckets.isEmpty():
        return components

    oversized_members = buckets.join(
        broadcast_if_small(oversized_buckets), "leader", "semi"
    ).select("node")
    shingle_sets = materialize_as_table(
        profiles.drop("tiles").join(
            broadcast_if_small(oversized_members), "node", "semi"
        )
    )
    buckets = candidates.build_candidate_buckets(
        _rare_shingle_keys(shingle_sets, minhash)
    )
    tile_profiles = candidates.build_residual_tiles(buckets, components).join(
        shingle_sets, "node"
    )
    return connected_components(
        components.unionByName(_find_similar_pairs(tile_profiles, minhash))
    )


def _compute_profiles(
    texts: DataFrame, nodes: DataFrame, tiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compute ``shingles`` and ``signature`` for each ``node`` from its first document's text.

    ``tiles`` is joined here, while rows are already partitioned by node. Joining it later would
    shuffle the shingle sets, which are larger than the source texts.
    """

    @arrow_udf(PROFILE_SCHEMA)
    def profile(batch: pa.Array) -> pa.Array:
        return minhash.profile(batch)

    representatives = materialize_as_table(nodes.select("node", "first.doc"))
    node_texts = texts.join(broadcast_if_small(representatives), "doc").dropDuplicates(
        ["node"]
    )
    tiles_by_node = tiles.groupBy("node").agg(
        collect_list(struct("leader", "tile", "label")).alias("tiles")
    )
    profiles = node_texts.join(tiles_by_node, "node").withColumn(
        "profile", profile("text")
    )
    return materialize_as_table(profiles.select("node", "tiles", "profile.*"))


def _rare_shingle_keys(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``node``, ``n_shingles`` and a ``key`` per rare shingle, to split oversized buckets."""
    common_shingles = candidates.find_common_shingles(shingle_sets)

    @arrow_udf("array<bigint>")
    def select_rare_shingles(batch: pa.Array) -> pa.Array:
        return minhash.rare_shingles(batch, common_shingles)

    n_shingles = size("shingles").cast("bigint").alias("n_shingles")
    keys = materialize_as_table(
        shingle_sets.select(
            "node", n_shingles, select_rare_shingles("shingles").alias("key")
        )
    )
    return keys.withColumn("key", explode("key"))


def _find_similar_pairs(tile_profiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Compare the profiles within each tile and return edges connecting the similar ones."""
    return tile_profiles.groupBy("leader", "tile").applyInArrow(
        lambda tile: minhash.link(tile), EDGE_SCHEMA
    )
