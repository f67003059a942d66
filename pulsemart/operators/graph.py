"""Connected components and PageRank on the user messaging graph.

Both algorithms are iterative. Each iteration is materialized to shared storage, which keeps query
plans short and limits recomputation after an executor failure to one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pulsemart.functions.frames import union_by_name
from pulsemart.operators.skew import Salting, fits_broadcast, lookup_join
from pulsemart.session import materialize, materialize_as_table

EDGES_PER_TASK = 2_000_000


def _filter_valid_messages(messages: DataFrame) -> DataFrame:
    """Keep messages whose sender and receiver are non-null and different."""
    return messages.where(col("user_id") != col("receiver_id"))


def _undirected_edges(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct undirected edges (``a``, ``b``), excluding self-loops."""
    endpoints = least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias(
        "b"
    )
    return materialize_as_table(
        df.select(*endpoints).where(col("a") != col("b")).distinct()
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``node`` a leader: whichever of itself and its neighbours has the lowest hash."""

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(hash_node("a") < hash_node("b"), col("a")).otherwise(col("b"))
    return materialize(
        edges.select(
            min_hash_node.alias("leader"), explode(array("a", "b")).alias("node")
        )
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )


def _propagate_leaders(
    leaders: DataFrame, next_leaders: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Replace each node's leader with that leader's own leader in ``next_leaders``, if any."""
    joined = lookup_join(
        leaders, next_leaders.toDF("leader", "next"), "leader", use_broadcast
    )
    return joined.select("node", coalesce("next", "leader").alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Return the edges that remain after replacing each node with its leader."""
    partly_contracted = lookup_join(
        edges, leaders.toDF("a", "a_leader"), "a", use_broadcast
    ).drop("a")
    if not use_broadcast:
        partly_contracted = materialize(partly_contracted.distinct())
    return _undirected_edges(
        lookup_join(
            partly_contracted, leaders.toDF("b", "b_leader"), "b", use_broadcast
        ),
        "a_leader",
        "b_leader",
    )


def user_components(messages: DataFrame) -> DataFrame:
    """Return the ID (minimum user ID) and size of each user's connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges nodes into their leaders and is expected to remove at
    least a quarter of them, so iterations get cheaper and their number is logarithmic even for a
    path graph.
    """
    edges = _undirected_edges(
        _filter_valid_messages(messages), "user_id", "receiver_id"
    )
    levels, use_broadcast = [], False
    while not levels or not edges.isEmpty():
        local_leaders = _choose_leaders(edges, seed=len(levels))
        use_broadcast = use_broadcast or fits_broadcast(local_leaders)
        # Two extra hops on the node table are cheap and halve the iterations over the edges.
        leaders = materialize(
            _propagate_leaders(
                _propagate_leaders(local_leaders, local_leaders, use_broadcast),
                local_leaders,
                use_broadcast,
            )
        )
        levels.append((leaders, use_broadcast))
        edges = _contract_edges(edges, leaders, use_broadcast)

    roots, use_broadcast = levels.pop()
    for leaders, can_broadcast_leaders in reversed(levels):
        roots = materialize(_propagate_leaders(leaders, roots, use_broadcast))
        use_broadcast = can_broadcast_leaders

    components = roots.groupBy("leader").agg(
        F.min("node").alias("component_id"), count("*").alias("component_size")
    )
    return lookup_join(roots, components, "leader", use_broadcast).select(
        col("node").alias("user_id"), "component_id", "component_size"
    )


def pagerank(
    messages: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each user's message-weighted PageRank ``score`` and number of distinct ``senders``.

    A score is a uniform base score plus the damped ``inflow`` from incoming edges. Scores sum to 1,
    so the base score is derived from the total inflow and each iteration needs only one join.

    Edges are partitioned once and cached, so only scores are transferred. If the scores of all
    iterations together fit in a broadcast, edges are partitioned by receiver and iterations need
    no shuffle. Otherwise edges are partitioned by sender and joined with a shuffle hash join.
    """
    pair_counts = materialize(
        _filter_valid_messages(messages)
        .groupBy("user_id", "receiver_id")
        .agg(count("*").alias("messages"))
    )
    receivers = pair_counts.select(col("receiver_id").alias("user_id"))
    nodes = materialize(
        union_by_name(pair_counts, receivers)
        .groupBy("user_id")
        .agg(F.sum("messages").alias("sent"))
    )
    num_nodes = max(nodes.count(), 1)

    if fits_broadcast(nodes, times=num_iterations):
        salting = Salting(["user_id"])
        join_strategy = "broadcast"
        partition_cols = ["receiver_id"]
    else:
        salting = Salting.measure(pair_counts, ["user_id"])
        join_strategy = "shuffle_hash"
        partition_cols = salting.on
    # Null-weight self-loops keep users with no incoming edges in every iteration.
    self_loops = nodes.withColumn("receiver_id", col("user_id"))
    edges = salting.scatter(union_by_name(pair_counts, self_loops))
    parallelism = messages.sparkSession.sparkContext.defaultParallelism
    edges = edges.repartition(
        max(pair_counts.count() // EDGES_PER_TASK, parallelism), *partition_cols
    ).persist()

    score_per_message = (col("score") / col("sent")).alias("per_message")
    agg_exprs = [
        coalesce(F.sum(col("messages") * col("per_message")), lit(0.0)).alias("inflow"),
        F.max("sent").alias("sent"),
        count("messages").alias("senders"),
    ]
    scores = nodes.withColumn("score", lit(1 / num_nodes))
    try:
        for _ in range(num_iterations):
            contributions = salting.replicate(
                scores.select("user_id", score_per_message)
            ).hint(join_strategy)
            inflows = materialize(
                edges.join(contributions, salting.on)
                .groupBy("receiver_id")
                .agg(*agg_exprs)
            ).withColumnRenamed("receiver_id", "user_id")
            base_score = (
                1 - damping * inflows.agg(F.sum("inflow")).scalar()
            ) / num_nodes
            scores = inflows.withColumn("score", base_score + damping * col("inflow"))
    finally:
        edges.unpersist()
    return scores.select("user_id", "score", "senders")
