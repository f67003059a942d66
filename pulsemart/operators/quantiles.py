"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, when


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute linearly interpolated quantiles by non-null ``keys``, one named column per quantile.

    ``histogram`` must contain ``value_col`` and ``weight``, and is scanned twice. Spark's
    ``percentile`` collects all of a group's distinct values in one buffer. To avoid that, values
    are binned by their floor, and only the few bins that contain a target rank are sorted.
    """
    binned = histogram.withColumn("bin", floor(value_col))
    group_window = Window.partitionBy(*keys)
    bins = (
        binned.groupBy(*keys, "bin")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("total", F.sum("weight").over(group_window))
        .withColumn(
            "ahead", F.sum("weight").over(group_window.orderBy("bin")) - col("weight")
        )
    )

    def has_rank(rank: Column) -> Column:
        return (col("ahead") <= rank) & (rank < col("ahead") + col("weight"))

    def interpolate(position: Column) -> Column:
        lower = F.max(when(has_rank(floor(position)), col(value_col)))
        upper = F.max(when(has_rank(ceil(position)), col(value_col)))
        return lower + (upper - lower) * F.max(position - floor(position))

    positions = {name: (col("total") - 1) * q for name, q in quantiles.items()}
    is_target = reduce(
        or_, [has_rank(floor(p)) | has_rank(ceil(p)) for p in positions.values()]
    )
    bin_window = (
        Window.partitionBy(*keys, "bin")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        binned.join(bins.where(is_target).drop("weight"), [*keys, "bin"])
        .withColumn(
            "ahead", col("ahead") + F.sum("weight").over(bin_window) - col("weight")
        )
        .groupBy(*keys)
        .agg(
            *[interpolate(position).alias(name) for name, position in positions.items()]
        )
    )
