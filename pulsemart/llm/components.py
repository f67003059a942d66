"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither
step increases the edge count, and the number of iterations is logarithmic in component size.
Adjacency lists are never collected: minima are aggregated and joined back with a broadcast or
salted join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from pulsemart.operators.skew import fits_broadcast, lookup_join
from pulsemart.session import materialize_as_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its component's root (the minimum node) as ``parent``.

    ``edges`` has the same two columns and is treated as undirected. Duplicates, self-loops and
    edges with a null endpoint are ignored. Every iteration is materialized, so losing an executor
    recomputes at most one.
    """
    oriented_edges = edges.where(col("node") != col("parent")).select(
        greatest("node", "parent").alias("node"),
        least("node", "parent").alias("parent"),
    )
    edges = materialize_as_table(oriented_edges.distinct())
    while not _is_star_forest(edges):
        use_broadcast = fits_broadcast(edges)
        star_edges = _large_star(edges, use_broadcast)
        star_edges = star_edges if use_broadcast else materialize_as_table(star_edges)
        edges = materialize_as_table(_small_star(star_edges, use_broadcast))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_parents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(edges, min_parents, "parent", use_broadcast)
    return joined.select("node", coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame, use_broadcast: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_parents(edges), "node", use_broadcast)
    node = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return joined.select(node.alias("node"), col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    by_endpoint = edges.unpivot([], ["node", "parent"], "role", "end").groupBy("end")
    is_child = col("role") == "node"
    role_counts = by_endpoint.agg(
        (count_if(is_child) + F.max((~is_child).cast("int"))).alias("n")
    )
    return role_counts.where(col("n") > 1).count() == 0
