"""Test IQR anomaly detection against hand-computed values and a reference implementation."""

import random

import numpy as np
import pytest

from pulsemart.operators.bands import BANDS, Band, chart_bands, judge
from pulsemart.schemas import DOUBLE, INT, STRING, make_schema
from tests.compare import sorted_rows
from tests.events import make_df

POINTS_SCHEMA = make_schema(metric=STRING, part_time=INT, value=DOUBLE)


def make_series_df(spark, **values):
    points = [
        (metric, *point)
        for metric, series in values.items()
        for point in enumerate(series)
    ]
    return make_df(spark, points, POINTS_SCHEMA)


def reference_band(values: list, position: int, band: Band) -> tuple:
    """Return the mean IQR fences over a window centred on ``position``, clipped to the series."""
    fences = []
    for i in range(position - band.n // 2, position + (band.n - 1) // 2 + 1):
        history = values[i - band.n : i] if band.n <= i < len(values) else [None]
        if None not in history:
            q25, q75 = np.quantile(history, [0.25, 0.75])
            fences.append((q25 - band.a * (q75 - q25), q75 + band.a * (q75 - q25)))
    return tuple(np.mean(fences, axis=0)) if fences else (None, None)


def test_spike_alerts_as_latest_point_but_falls_within_smoothed_chart_band(spark):
    points = make_series_df(spark, users_mess=[20, 24, 22, 26, 24, 22, 24, 31, 24])
    alerts = judge(points).where("is_alert = 1").select("part_time", "low", "up")
    assert sorted_rows(alerts) == [(7, 17, 30.5)]
    chart_df = (
        chart_bands(points).where("part_time = 7").select("q25", "q75", "low", "up")
    )
    assert sorted_rows(chart_df) == [(23.5, 24.5, 16.375, 31.5625)]


def test_constant_history_alerts_on_any_change_but_not_on_null(spark):
    history = [0.1] * 8
    points = make_series_df(
        spark, views=[*history, 0.1], likes=[*history, 0.11], ctr=[*history, None]
    )
    latest_df = judge(points).where("is_latest").select("metric", "is_alert")
    assert dict(sorted_rows(latest_df)) == {"views": 0, "likes": 1, "ctr": 0}


@pytest.mark.parametrize("operator", [judge, chart_bands])
def test_bands_match_reference_on_random_series_with_nulls(spark, operator):
    rng = random.Random(0)
    bands = {**BANDS, "short": Band(a=0, n=1), "even": Band(a=1.5, n=8)}
    values = {
        metric: [None if rng.random() < 0.05 else rng.randrange(50) for _ in range(80)]
        for metric in bands
    }
    bands_df = operator(make_series_df(spark, **values), bands)
    actual = sorted_rows(bands_df.select("metric", "part_time", "low", "up"))
    assert len(actual) == 80 * len(bands)
    for metric, position, *bounds in actual:
        known_values = (
            values[metric][: position + 1] if operator is judge else values[metric]
        )
        assert bounds == pytest.approx(
            reference_band(known_values, position, bands[metric]), abs=1e-6
        )


@pytest.mark.parametrize(
    ("a", "n"), [(-1, 5), (float("nan"), 5), (float("inf"), 5), (1, 0)]
)
def test_rejects_invalid_band_parameters(a, n):
    with pytest.raises(ValueError):
        Band(a, n)
