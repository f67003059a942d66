"""A cube of feed metrics over user attributes, with exact distinct user counts."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, grouping, when

from pulsemart.functions.labels import age_group
from pulsemart.functions.measures import count_measures, sum_columns
from pulsemart.sources.logs import filter_valid_events

DIMENSIONS = ("gender", "age_group", "os", "source")


def feed_cube(feed: DataFrame) -> DataFrame:
    """Compute daily ``dau``, ``views`` and ``likes`` for all 16 grouping sets of the dimensions.

    ``sliced_by`` identifies a row's grouping set. A plain cube with a distinct count would shuffle
    every user 16 times. Most users have the same attributes all day, so their counts are additive
    and can be pre-aggregated. Only the remaining users go through the cube by user ID.
    """
    has_multiple_segments = (
        count("*").over(Window.partitionBy("event_date", "user_id")) > 1
    )
    pre_aggregated = (
        filter_valid_events(feed)
        .withColumn("age_group", age_group(col("age")))
        .groupBy("event_date", "user_id", *DIMENSIONS)
        .agg(*count_measures("views", "likes"))
        .withColumn("varying_user", when(has_multiple_segments, col("user_id")))
        .groupBy("event_date", "varying_user", *DIMENSIONS)
        .agg(count("*").alias("users"), *sum_columns("views", "likes"))
    )

    base_keys = ["event_date", "varying_user"]
    grouping_sets = [
        [*base_keys, *subset]
        for size in range(len(DIMENSIONS) + 1)
        for subset in combinations(DIMENSIONS, size)
    ]
    grouping_label = concat_ws(
        ",", *[when(grouping(name) == 0, name) for name in DIMENSIONS]
    )
    return (
        pre_aggregated.groupingSets(grouping_sets, *base_keys, *DIMENSIONS)
        .agg(
            when(grouping_label == "", "total")
            .otherwise(grouping_label)
            .alias("sliced_by"),
            F.sum("users").alias("users"),
            *sum_columns("views", "likes"),
        )
        .withColumn(
            "dau", when(col("varying_user").isNull(), col("users")).otherwise(1)
        )
        .groupBy("event_date", "sliced_by", *DIMENSIONS)
        .agg(*sum_columns("dau", "views", "likes"))
    )
