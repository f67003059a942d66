"""State history and as-of joins by ``user_id`` and ``time``, where one user may have a third of all rows.

Each user's window partition runs in one task. That works for regular users, who need only one
shuffle. The few hot keys are processed separately: their rows are split into time buckets of similar
row count (the ``lane`` column), and a second, small window reconciles only the bucket boundaries.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from pulsemart.functions.frames import union_by_name
from pulsemart.operators import skew
from pulsemart.session import materialize


def with_time_buckets(df: DataFrame) -> DataFrame:
    """Add a time-ordered bucket index, ``lane``. Splits are quantiles, so bursts span many buckets."""
    epoch_df = materialize(df).withColumn(
        "position", unix_micros("time").cast("double")
    )
    num_buckets = min(
        epoch_df.count() // skew.ROWS_PER_PIECE + 2, skew.MAX_SALT_BUCKETS
    )
    bounds = epoch_df.approxQuantile(
        "position", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = [-math.inf, *sorted(set(bounds)), math.inf]
    bucketed_df = Bucketizer(
        splits=splits, inputCol="position", outputCol="lane"
    ).transform(epoch_df)
    return bucketed_df.select(*df.columns, col("lane").cast("int"))


def _state_intervals(
    df: DataFrame, state_columns: Sequence[str], partition_keys: Sequence[str]
) -> DataFrame:
    """Collapse consecutive equal states into intervals. The last in each partition has a null ``valid_to``."""
    window = Window.partitionBy(*partition_keys).orderBy(
        "time", *map(desc_nulls_last, state_columns)
    )

    def has_changed(column: Column) -> Column:
        return ~lag(column).over(window).eqNullSafe(column)

    return (
        df.withColumn("holds", has_changed(col("time")))
        .where("holds")
        .withColumn("opens_run", has_changed(struct(*state_columns)))
        .where("opens_run")
        .select(
            *partition_keys,
            col("time").alias("valid_from"),
            lead("time").over(window).alias("valid_to"),
            *state_columns,
        )
    )


def _merge_across_buckets(
    intervals: DataFrame, state_columns: Sequence[str]
) -> DataFrame:
    """Merge intervals across bucket boundaries. Each bucket's interior intervals are already final."""
    window = Window.partitionBy("user_id", "lane").orderBy("valid_from")
    is_last = col("valid_to").isNull()
    is_interior = lag("valid_from").over(window).isNotNull() & ~is_last
    is_continuation = (
        lag(when(is_last, struct(*state_columns)))
        .over(window)
        .eqNullSafe(struct(*state_columns))
    )
    valid_to = coalesce("valid_to", lead("valid_from").over(window))
    return (
        intervals.withColumn("lane", when(is_interior, col("lane")))
        .withColumns({"opens_run": ~is_continuation, "valid_to": valid_to})
        .withColumn("run", count_if("opens_run").over(window))
        .groupBy("user_id", "lane", "run", *state_columns)
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        .drop("lane", "run")
    )


def build_state_history(df: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Build each user's SCD Type 2 history of ``state_columns``, with ``valid_from`` and ``valid_to``.

    Timestamp ties resolve to the greatest state. The current interval has a null ``valid_to``.
    """
    regular_df, hot_df = skew.split_hot_keys(
        df.select("user_id", "time", *state_columns), "user_id"
    )
    regular_intervals = _state_intervals(regular_df, state_columns, ["user_id"])
    if hot_df is None:
        return regular_intervals
    bucket_intervals = _state_intervals(
        with_time_buckets(hot_df.distinct()), state_columns, ["user_id", "lane"]
    )
    return regular_intervals.unionByName(
        _merge_across_buckets(bucket_intervals, state_columns)
    )


def _forward_fill(
    value_col: str, window: WindowSpec, frame_end: int = Window.currentRow
) -> Column:
    frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
    return last(value_col, ignorenulls=True).over(frame)


def _resolve_as_of(
    timeline: DataFrame, value_col: str, partition_keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a null ``value_col``, filled with their partition's value as of their time."""
    window = Window.partitionBy(*partition_keys).orderBy(
        asc_nulls_first("time"), asc_nulls_last(value_col)
    )
    return (
        timeline.withColumns(
            {"asks": isnull(value_col), value_col: _forward_fill(value_col, window)}
        )
        .where("asks")
        .drop("asks")
    )


def _resolve_as_of_bucketed(timeline: DataFrame, value_col: str) -> DataFrame:
    """Resolve the as-of value for each distinct user and time with a null ``value_col``, by time bucket."""
    bucketed_df = with_time_buckets(
        timeline.select("user_id", "time", value_col).distinct()
    )
    last_value = F.max(when(isnotnull(value_col), struct("time", value_col)))[value_col]
    # Seed each bucket with the last value from earlier buckets. Seed rows have a null time and sort first.
    seed_df = (
        bucketed_df.groupBy("user_id", "lane")
        .agg(last_value.alias(value_col))
        .withColumn(
            value_col,
            _forward_fill(value_col, Window.partitionBy("user_id").orderBy("lane"), -1),
        )
        .where(isnotnull(value_col))
    )
    return _resolve_as_of(
        union_by_name(bucketed_df, seed_df), value_col, ["user_id", "lane"]
    ).drop("lane")


def as_of_join(left_df: DataFrame, right_df: DataFrame, value_col: str) -> DataFrame:
    """Join each left row to its user's latest non-null ``value_col`` in ``right_df`` at or before its time.

    Timestamp ties resolve to the greatest value. Duplicate left rows may be collapsed into one,
    so ``copies`` gives the number of input rows that each output row represents.
    """
    updates = right_df.select("user_id", "time", value_col).where(isnotnull(value_col))
    regular_df, hot_df = skew.split_hot_keys(union_by_name(left_df, updates), "user_id")
    regular_result = _resolve_as_of(regular_df, value_col, ["user_id"]).withColumn(
        "copies", lit(1).cast("bigint")
    )
    if hot_df is None:
        return regular_result
    hot_left_df = (
        hot_df.where(isnull(value_col))
        .groupBy(*left_df.columns)
        .agg(count("*").alias("copies"))
    )
    hot_values = _resolve_as_of_bucketed(hot_df, value_col)
    return regular_result.unionByName(
        skew.salted_join(materialize(hot_left_df), hot_values, ["user_id", "time"])
    )
