"""Definitions of measures such as views, likes and messages, shared by every job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lit,
)

from pulsemart.schemas import APP, FEED, MESSENGER

_MEASURE_CONDITIONS = {
    "events": "true",
    "views": "action <=> 'view'",
    "likes": "action <=> 'like'",
    "feed_events": f"service = '{FEED}'",
    "messages": f"service = '{MESSENGER}'",
}

# 2 ** 14 HLL registers give a standard error of 0.8%, and near-exact counts at low cardinality.
LOG2_SKETCH_ENTRIES = 14


def measure_condition(measure: str) -> Column:
    """Return the predicate for log rows that count toward a measure."""
    return expr(_MEASURE_CONDITIONS[measure])


def count_measures(*measures: str) -> list[Column]:
    """Return one conditional count aggregate per named measure."""
    return [count_if(measure_condition(measure)).alias(measure) for measure in measures]


def sum_columns(*columns: str) -> list[Column]:
    """Return one sum aggregate per column, keeping its name and defaulting to 0."""
    return [coalesce(F.sum(column), lit(0)).alias(column) for column in columns]


def user_sketch(user_col: Column | str = "user_id") -> Column:
    """Aggregate a group's users into a HyperLogLog sketch of at most 16 KB."""
    return hll_sketch_agg(user_col, LOG2_SKETCH_ENTRIES)


def sketch_estimate(sketch: Column) -> Column:
    """Estimate a sketch's distinct user count, independent of row order and duplicates.

    An unmerged sketch's estimate depends on update order. The self-union forces the estimate to
    use only the registers, which depend only on the set of users.
    """
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_distinct_users(user_col: Column | str = "user_id") -> Column:
    """Return an aggregate for a group's approximate distinct user count."""
    return sketch_estimate(user_sketch(user_col))


def explode_service_and_app() -> Column:
    """Explode each row into one for its own service and one for the app-wide rollup."""
    return explode(array("service", lit(APP)))
