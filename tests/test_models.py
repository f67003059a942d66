"""Tests for model accuracy on holdout data and for data leakage."""

import numpy as np
import pytest

from pulsemart.models.clusters import FEATURE_COLUMNS, activity_clusters
from pulsemart.models.forecast import forecast_views
from pulsemart.models.returns import return_probability
from pulsemart.periods import before
from pulsemart.queries import (
    audience,
    audience_sql,
    inputs,
    monitoring,
    retention,
    retention_sql,
)
from tests.compare import assert_results_equal, sorted_rows, run_sql
from tests.events import january, make_logs, view

CUTOFF = january(2)


@pytest.fixture(params=["small_data", "large_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_forecast_beats_seasonal_naive_baseline(spark, data):
    forecast_pdf = monitoring.views_forecast_15m(spark, data).toArrow().to_pandas()
    assert len(forecast_pdf) == 672 and (forecast_pdf.forecast >= 0).all()
    mae = (
        forecast_pdf[["forecast", "last_week_views"]]
        .sub(forecast_pdf.views, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast < mae.last_week_views


def test_forecast_trains_on_old_weeks_and_tolerates_outlier_timestamps(spark):
    old_events = [view(1, "2023-10-03 10:00"), view(1, "0001-01-03 12:00")]
    forecast_df = forecast_views(make_logs(spark, old_events).feed, CUTOFF).where(
        "forecast > 0"
    )
    assert [(ts.hour, ts.minute) for ts, *_ in sorted_rows(forecast_df)] == [
        (10, 0)
    ] * 7


def test_return_probabilities_have_high_auc_and_are_calibrated(spark, data):
    scored_df = retention.user_return_model(spark, data)
    assert_results_equal(
        scored_df.drop("probability"), run_sql(retention_sql.RETURN_OUTCOMES, data)
    )

    users_pdf = scored_df.toPandas()
    positive_scores, negative_scores = (
        users_pdf.probability[users_pdf.returned == label].to_numpy()
        for label in (1, 0)
    )
    assert np.mean(positive_scores[:, None] > negative_scores) >= 0.8
    assert users_pdf.probability.mean() == pytest.approx(
        users_pdf.returned.mean(), abs=0.1
    )


def test_clusters_are_compact_and_numbered_by_activity(spark, data):
    clustered_df = audience.user_activity_clusters(spark, data)
    assert_results_equal(
        clustered_df.drop("cluster"), run_sql(audience_sql.USER_TOTALS, data)
    )

    users_pdf = clustered_df.toPandas()
    features = np.log1p(users_pdf[list(FEATURE_COLUMNS)])
    centroids = features.groupby(users_pdf.cluster).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == users_pdf.cluster) >= 0.95
    total_sum_of_squares = ((features - features.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[users_pdf.index, users_pdf.cluster].sum()
        <= 0.35 * total_sum_of_squares
    )


def test_holdout_week_does_not_leak_into_predictions(spark, odd):
    def predict(logs) -> list[float]:
        forecast_df = forecast_views(logs.feed, CUTOFF).select("part_time", "forecast")
        probability_df = return_probability(logs, CUTOFF).select(
            "user_id", "probability"
        )
        return [
            value for _, value in sorted_rows(forecast_df) + sorted_rows(probability_df)
        ]

    logs = inputs.logs(spark, odd)
    assert predict(logs) == pytest.approx(
        predict(logs.during(before(CUTOFF))), abs=1e-9
    )


@pytest.mark.parametrize(
    "days", [["2024-01-01"], ["2023-12-20"], ["2023-12-20", "2024-01-01"]]
)
def test_models_handle_single_user(spark, days):
    logs = make_logs(spark, [view(1, day) for day in days])
    assert 0 <= return_probability(logs, CUTOFF).first().probability <= 1
    assert activity_clusters(logs).first().cluster == 0
    one_view_each_midnight = ([1] + [0] * 95) * 7
    forecast = [row[-1] for row in sorted_rows(forecast_views(logs.feed, CUTOFF))]
    assert forecast == pytest.approx(one_view_each_midnight)
