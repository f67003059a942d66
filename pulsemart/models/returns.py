"""Predict the probability that each user returns within the next seven days."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from pulsemart.operators.audience import user_days
from pulsemart.periods import WEEK, before
from pulsemart.session import materialize
from pulsemart.sources.logs import Logs

_FEATURE_COLUMNS = (
    "active_days",
    "idle_days",
    "known_days",
    "days_last_week",
    "days_last_fortnight",
)


def _activity_features(logs: Logs, cutoffs: Sequence[date]) -> DataFrame:
    """Compute user features before each ``cutoff`` and a ``returned`` label for the week it starts."""
    days_ago = col("days_ago")
    return (
        user_days(logs.during(before(max(cutoffs) + WEEK)))
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .withColumn("days_ago", datediff("cutoff", "event_date"))
        .groupBy("user_id", "cutoff")
        .agg(
            count_if(days_ago > 0).cast("int").alias("active_days"),
            F.min(when(days_ago > 0, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("known_days"),
            count_if(days_ago.between(1, 7)).alias("days_last_week"),
            count_if(days_ago.between(1, 14)).alias("days_last_fortnight"),
            bool_or(days_ago.between(-6, 0)).cast("int").alias("returned"),
        )
        .where(col("active_days") > 0)
    )


def _feature_vector() -> Column:
    activity_rate = col("active_days") / col("known_days")
    log_missed_visits = log1p((col("idle_days") - 1) * activity_rate)
    return array_to_vector(
        array(
            *[log1p(name) for name in _FEATURE_COLUMNS],
            activity_rate,
            log_missed_visits
        )
    )


def return_probability(logs: Logs, cutoff: date) -> DataFrame:
    """Predict each previously active user's return ``probability`` for the week starting ``cutoff``.

    A logistic regression is trained on features as of a week earlier and labels from the week
    before the cutoff, so no later data leaks in. ``returned`` holds the actual outcome for
    evaluation. Identical examples are aggregated into one weighted row, so duplicates add no
    training cost. If there is no training data, every user gets a probability of 0.5.
    """
    features_df = materialize(_activity_features(logs, [cutoff - WEEK, cutoff]))
    counts_df = (
        features_df.where(col("cutoff") < cutoff)
        .groupBy(*_FEATURE_COLUMNS, "returned")
        .count()
    )
    # Sort so that floating-point rounding, and therefore the model, is the same across runs.
    train_df = materialize(counts_df.orderBy(*counts_df.columns)).withColumn(
        "features", _feature_vector()
    )
    users_df = features_df.where(col("cutoff") == cutoff).withColumn(
        "features", _feature_vector()
    )

    if train_df.isEmpty():
        scored_df = users_df.withColumn("probability", lit(0.5))
    else:
        model = LogisticRegression(
            labelCol="returned",
            weightCol="count",
            probabilityCol="odds",
            regParam=1e-3,
            tol=1e-5,
        ).fit(train_df)
        scored_df = model.transform(users_df).withColumn(
            "probability", vector_to_array("odds")[1]
        )
    return scored_df.select(
        "user_id", "active_days", "idle_days", "returned", "probability"
    )
