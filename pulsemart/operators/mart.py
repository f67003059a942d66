"""The daily mart: six activity measures summed by gender, age group and operating system."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from pulsemart.functions.labels import AGE_GROUPS, gender_label, or_unknown
from pulsemart.functions.measures import sum_columns
from pulsemart.operators.activity import contributions
from pulsemart.schemas import MART_KEY, MART_MEASURES
from pulsemart.sources.logs import Logs

DIMENSIONS = ("gender", "age", "os")


def _slice(dimension: str, value: Column, weight: int = 1) -> Column:
    return struct(
        lit(dimension).alias("dimension"),
        value.alias("dimension_value"),
        lit(weight).alias("weight"),
    )


def slice_activity(
    activity: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Aggregate per-user activity into mart rows.

    Activity is pre-aggregated once by day, gender, age group and os, and the small result is rolled
    up by each dimension. Every age group appears on every day, zero-filled if necessary.
    Users without an age group are excluded from the age slices only.
    """
    labels = {
        "gender": or_unknown(gender_label(col("gender"))),
        "age": col("age_group"),
        "os": or_unknown("os"),
    }
    slices = [_slice(dimension, labels[dimension]) for dimension in dimensions]
    if "age" in dimensions:
        slices += [_slice("age", lit(group), weight=0) for group in AGE_GROUPS]
    totals = [
        F.sum(col(measure) * col("weight")).cast("double").alias(measure)
        for measure in MART_MEASURES
    ]
    return (
        activity.groupBy("event_date", "gender", "age_group", "os")
        .agg(*sum_columns(*MART_MEASURES))
        .select("event_date", *MART_MEASURES, inline(array(*slices)))
        .where(col("dimension_value").isNotNull())
        .groupBy(*MART_KEY)
        .agg(*totals)
    )


def deduplicate_loads(mart: DataFrame) -> DataFrame:
    """Deduplicate the mart by day and slice, recording the original row count in ``copies``.

    Later loads include more events, so the row with the highest measures is kept. Measures are
    compared in the mart's column order.
    """
    return (
        mart.groupBy(*MART_KEY)
        .agg(F.max(struct(*MART_MEASURES)).alias("fullest"), count("*").alias("copies"))
        .select(*MART_KEY, "fullest.*", "copies")
    )


def reconcile(mart: DataFrame, logs: Logs) -> DataFrame:
    """Compare the stored mart with slices recomputed from the logs, for each day in the logs.

    ``status`` indicates the action required. Days that are ``missing``, ``incomplete`` (a slice is
    absent) or ``stale`` (a slice is extra or has a mismatched measure) need a backfill. Days that
    are ``repeated`` (duplicate loads only) need a repair. All other days are ``sound``.
    """
    measures = array(*MART_MEASURES)
    expected = slice_activity(contributions(logs)).select(
        *MART_KEY, measures.alias("logged")
    )
    stored = deduplicate_loads(mart).select(
        *MART_KEY, measures.alias("stored"), "copies"
    )
    status = (
        when(col("loads") == 0, "missing")
        .when(col("missing_slices") > 0, "incomplete")
        .when(col("extra_slices") + col("wrong_slices") > 0, "stale")
        .when(col("loads") > 1, "repeated")
        .otherwise("sound")
    )
    return (
        expected.join(stored, list(MART_KEY), "full")
        .groupBy("event_date")
        .agg(
            count("logged").alias("slices"),
            count_if(isnull("stored")).alias("missing_slices"),
            count_if(isnull("logged")).alias("extra_slices"),
            count_if(col("logged") != col("stored")).alias("wrong_slices"),
            zeroifnull(F.max("copies")).alias("loads"),
        )
        .where(col("slices") > 0)
        .withColumn("status", status)
    )
