"""Time series anomaly detection using rolling interquartile range (IQR) bands.

A point's Tukey fences lie ``a`` IQRs beyond the quartiles of the preceding ``n`` points. Its band,
``low`` to ``up``, is a moving average of those fences. Windows are row-based, not time-based.

A series is a long-format table with ``metric`` and ``value`` columns, an ordering column and
optional partition columns that identify separate series.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    get,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from pulsemart.functions.labels import map_lookup
from pulsemart.functions.numbers import abs_relative_change, sorted_quantile

# Margin allowed outside the band, so that floating-point error does not trigger alerts.
TOLERANCE = 1e-9
BAND_PLACES = 6


@dataclass(frozen=True)
class Band:
    """Band parameters: the IQR multiplier ``a`` and the window size ``n``, in points."""

    a: float
    n: int

    def __post_init__(self) -> None:
        if not 0 <= self.a < float("inf") or self.n < 1:
            raise ValueError(
                f"{self} needs a finite a of at least 0 and an n of at least 1"
            )


# Default alert settings for each monitored metric.
BANDS = {
    "users_action": Band(a=4, n=5),
    "views": Band(a=3.8, n=5),
    "likes": Band(a=3.8, n=5),
    "ctr": Band(a=6.5, n=3),
    "users_mess": Band(a=4, n=4),
    "messages": Band(a=3.8, n=5),
}


def fences(q25: Column, q75: Column, iqr_multiplier: Column) -> tuple[Column, Column]:
    """Return the lower and upper Tukey fences."""
    margin = iqr_multiplier * (q75 - q25)
    return q25 - margin, q75 + margin


def is_outside(value: Column, lower: Column, upper: Column) -> Column:
    """Check whether a value lies outside a band. Return false if the value or band is null."""
    return coalesce(
        (lower - value > TOLERANCE) | (value - upper > TOLERANCE), lit(False)
    )


def _with_band(
    series: DataFrame, bands: Mapping[str, Band], window: WindowSpec, look_ahead: bool
) -> DataFrame:
    """Add ``q25``, ``q75``, ``low`` and ``up``. All windows share one shuffle and one sort."""
    window_sizes = {band.n for band in bands.values()}
    lagged_values = array(
        *[lag("value", offset + 1).over(window) for offset in range(max(window_sizes))]
    )
    window_size = map_lookup(
        "metric", {metric: band.n for metric, band in bands.items()}
    )
    iqr_multiplier = map_lookup(
        "metric", {metric: float(band.a) for metric, band in bands.items()}
    )

    # Nulls sort first, so the history is complete if its first element is non-null.
    has_full_history = get("history", 0).isNotNull()
    quartiles = {
        "q25": when(has_full_history, sorted_quantile("history", 0.25)),
        "q75": when(has_full_history, sorted_quantile("history", 0.75)),
    }

    # Frame bounds must be constants, so each window size needs its own frame. Fences are linear in
    # the quartiles, so averaging the quartiles is equivalent to averaging the fences.
    def smooth_quartile(quartile: str) -> Column:
        moving_averages = {
            n: avg(quartile).over(
                window.rowsBetween(-(n // 2), (n - 1) // 2 * look_ahead)
            )
            for n in window_sizes
        }
        return map_lookup("n", moving_averages)

    lower, upper = fences(col("mean_q25"), col("mean_q75"), iqr_multiplier)
    return (
        series.where(col("metric").isin(*bands))
        .withColumn("n", window_size)
        .withColumn("history", sort_array(F.slice(lagged_values, 1, col("n"))))
        .withColumns(quartiles)
        .withColumns(
            {"mean_q25": smooth_quartile("q25"), "mean_q75": smooth_quartile("q75")}
        )
        .select(*series.columns, "q25", "q75", lower.alias("low"), upper.alias("up"))
    )


def _round_band_columns(*columns: str) -> list[Column]:
    return [F.round(column, BAND_PLACES).alias(column) for column in columns]


def chart_bands(
    series: DataFrame,
    bands: Mapping[str, Band] = BANDS,
    by: Sequence[str] = (),
    order: str = "part_time",
) -> DataFrame:
    """Compute each point's quartiles and a band for plotting, smoothed with a centred window.

    Do not use these bands for anomaly detection: a spike widens the fences of later points, and the
    look-ahead leaks that into its own band.
    """
    window = Window.partitionBy(*by, "metric").orderBy(order)
    return (
        _with_band(series, bands, window, look_ahead=True)
        .withColumn("iqr", col("q75") - col("q25"))
        .select(
            *by,
            "metric",
            order,
            "value",
            *_round_band_columns("q25", "q75", "iqr", "low", "up"),
        )
    )


def judge(
    series: DataFrame,
    bands: Mapping[str, Band] = BANDS,
    by: Sequence[str] = (),
    order: str = "part_time",
) -> DataFrame:
    """Evaluate each point against a band computed from preceding points only.

    Adds ``low``, ``up``, ``is_alert``, ``deviation`` (absolute relative change from the previous
    point), ``is_above`` (exceeds the upper bound) and ``is_latest`` (last point in its series).
    """
    window = Window.partitionBy(*by, "metric").orderBy(order)
    value = col("value")
    lower = col("low")
    upper = col("up")
    return _with_band(series, bands, window, look_ahead=False).select(
        *series.columns,
        *_round_band_columns("low", "up"),
        is_outside(value, lower, upper).cast("int").alias("is_alert"),
        abs_relative_change(value, lag(value).over(window)).alias("deviation"),
        (value - upper > TOLERANCE).alias("is_above"),
        lead(order).over(window).isNull().alias("is_latest"),
    )
