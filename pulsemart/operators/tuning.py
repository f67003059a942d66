"""Tune alert band settings by backtesting their alert rates on historical data."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from pulsemart.functions.numbers import ratio, sorted_quantile
from pulsemart.operators.bands import BANDS, Band, fences, is_outside
from pulsemart.operators.metrics import METRICS
from pulsemart.periods import before

# Upper bound of the band width search, in tenths of the interquartile range.
MAX_WIDTH_TENTHS = 200


def _trailing_window(num_rows: Column) -> WindowSpec:
    """Return a variable-length window of ``num_rows`` rows, ending at the current row.

    Row frames require constant bounds, so this uses a range frame and scales positions to fit
    ``num_rows`` of them in a range of 1. A half-position margin each way guards against rounding.
    """
    scaled_position = col("position") / (num_rows - 0.5)
    return (
        Window.partitionBy("metric", "n")
        .orderBy(scaled_position)
        .rangeBetween(-1, Window.currentRow)
    )


def _points_with_quartiles(series: DataFrame, settings: DataFrame) -> DataFrame:
    """Return non-null points with smoothed quartiles for each ``metric`` and ``n`` in ``settings``.

    The quartiles don't depend on band width, so the result can be reused for any number of widths.
    """
    metric_window = Window.partitionBy("metric").orderBy("part_time")
    n = col("n")
    history = sort_array(collect_list("previous").over(_trailing_window(n)))
    has_full_history = size("history") == n
    smoothing_window = _trailing_window(floor(n / 2) + 1)
    return (
        series.withColumn("position", row_number().over(metric_window))
        .withColumn("previous", lag("value").over(metric_window))
        .join(settings.select("metric", "n").distinct(), "metric")
        .repartition(series.sparkSession.sparkContext.defaultParallelism, "metric", "n")
        .withColumn("history", history)
        .withColumn("q25", when(has_full_history, sorted_quantile("history", 0.25)))
        .withColumn("q75", when(has_full_history, sorted_quantile("history", 0.75)))
        .withColumns(
            {name: avg(name).over(smoothing_window) for name in ("q25", "q75")}
        )
        .select("metric", "n", "part_time", "value", "q25", "q75")
        .dropna()
    )


def _is_alert_at_width(width: Column) -> Column:
    return is_outside(col("value"), *fences(col("q25"), col("q75"), width))


def sweep_band_settings(series: DataFrame, candidates: DataFrame) -> DataFrame:
    """Compute the historical alert rate of each candidate setting, skipping invalid candidates."""
    width = col("a")
    valid_candidates = candidates.where(
        col("metric").isin(*METRICS)
        & (width >= 0)
        & (width < float("inf"))
        & (col("n") >= 1)
    )
    setting_keys = ["metric", "a", "n"]
    alert_counts = (
        _points_with_quartiles(series, valid_candidates)
        .join(valid_candidates.select(*setting_keys).distinct(), ["metric", "n"])
        .groupBy(*setting_keys)
        .agg(
            count("*").alias("judged"),
            count_if(_is_alert_at_width(width)).alias("alerts"),
        )
    )
    return (
        valid_candidates.join(alert_counts, setting_keys, "left")
        .select(*candidates.columns, "judged", "alerts")
        .fillna({"judged": 0, "alerts": 0})
        .withColumn("alert_rate", ratio("alerts", "judged"))
    )


def fit_band_widths(
    series: DataFrame,
    test_from: date,
    bands: Mapping[str, Band] = BANDS,
    max_percent: int = 1,
) -> DataFrame:
    """Find each metric's narrowest band that alerts on at most ``max_percent`` of training points.

    Each metric keeps its history length. Points from ``test_from`` onward are held out and used
    only for evaluation. Falls back to the maximum width if none meets the target alert rate.
    """
    history_lengths = create_map(
        *[lit(x) for metric, band in bands.items() for x in (metric, band.n)]
    )
    settings = series.sparkSession.tvf.explode(history_lengths).toDF("metric", "n")
    is_train = before(test_from).holds("part_time")
    width_tenths = col("tenths")
    is_alert = _is_alert_at_width(width_tenths / 10)
    trials = (
        _points_with_quartiles(series, settings)
        # A placeholder row keeps each metric in the result even if it has no points to evaluate.
        .unionByName(settings, allowMissingColumns=True)
        .withColumn("tenths", explode(sequence(lit(1), lit(MAX_WIDTH_TENTHS))))
        .groupBy("metric", "n", "tenths")
        .agg(
            count_if(is_train).alias("train_judged"),
            count_if(is_train & is_alert).alias("train_alerts"),
            count_if(~is_train).alias("test_judged"),
            count_if(~is_train & is_alert).alias("test_alerts"),
        )
    )
    meets_target = col("train_alerts") * 100 <= col("train_judged") * max_percent
    trial_result = struct(
        (width_tenths / 10).alias("a"), *trials.drop("metric", "tenths").columns
    )
    return (
        trials.where(meets_target | (width_tenths == MAX_WIDTH_TENTHS))
        .groupBy("metric")
        .agg(F.min(trial_result).alias("narrowest"))
        .select("metric", "narrowest.*")
    )
