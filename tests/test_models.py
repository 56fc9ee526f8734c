"""Evaluate the models against simple baselines on holdout data and check for data leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from pagetide.models.forecast import forecast_project_hits
from pagetide.models.page_return import predict_page_return
from pagetide.models.page_size import predict_page_size
from pagetide.models.rhythm import cluster_projects_by_daily_profile
from pagetide.sources.tables import read_table
from tests.comparison import assert_same_rows, collect_rows
from tests.samples import make_df, hour


@pytest.fixture
def feed(spark, data_dir):
    return read_table(spark, data_dir, "hourly_views")


@pytest.fixture
def dated_rows(feed):
    return collect_rows(
        feed.select("project_code", "page_title", "page_hits", "log_hour").dropna()
    )


@pytest.fixture
def last_midnight(dated_rows):
    return max(ts for *_, ts in dated_rows).replace(hour=0)


def test_forecast_beats_hourly_mean_baseline(feed, dated_rows, last_midnight):
    train_hits, actual_hits = Counter(), Counter()
    for code, _, hits, ts in dated_rows:
        if ts < last_midnight:
            train_hits[code] += hits
        else:
            actual_hits[code, ts] += hits
    forecast_hours = [last_midnight + timedelta(hours=n) for n in range(24)]
    train_hours = (last_midnight - min(ts for *_, ts in dated_rows)) / timedelta(
        hours=1
    )

    forecast = collect_rows(forecast_project_hits(feed))
    expected = [
        (code, ts, actual_hits[code, ts])
        for code in train_hits
        for ts in forecast_hours
    ]
    assert_same_rows([row[:3] for row in forecast], expected)
    assert all(0 <= predicted < math.inf for *_, predicted in forecast)
    error = sum(abs(hits - predicted) for _, _, hits, predicted in forecast)
    baseline = sum(
        abs(hits - train_hits[code] / train_hours) for code, _, hits, _ in forecast
    )
    assert error <= 0.6 * baseline


def test_forecast_has_no_leakage_from_holdout_day(feed, last_midnight):
    hits = F.when(F.col("log_hour") >= last_midnight, 999).otherwise(F.col("page_hits"))
    altered_df = forecast_project_hits(feed.withColumn("page_hits", hits))
    assert_same_rows(
        altered_df.drop("actual_hits"), forecast_project_hits(feed).drop("actual_hits")
    )


def test_forecast_includes_long_inactive_projects_and_excludes_new_ones(spark):
    rows = [
        ("old", "Oak", -5, 1, hour(23), hour(24)),
        ("new", "Oak", 5, 1, hour(2400), hour(2401)),
    ]
    forecast_df = forecast_project_hits(make_df(spark, rows, "hourly_views"))
    assert_same_rows(forecast_df, [("old", hour(2400 + n), 0, 0.0) for n in range(24)])


def test_two_month_old_history_affects_both_daily_models(spark):
    rng = random.Random(0)

    def generate_traffic(days, rate, max_hits):
        timestamps = [hour(24 * day + n) for day in days for n in range(0, 24, 2)]
        return [
            ("en", f"P{page}", rng.randint(1, max_hits), 1, ts, ts)
            for ts in timestamps
            for page in range(30)
            if rng.random() < rate * page / 30
        ]

    recent_rows = generate_traffic(range(25, 70), 0.2, 9)
    low_traffic_df, high_traffic_df = (
        make_df(
            spark, generate_traffic(range(25), rate, hits) + recent_rows, "hourly_views"
        )
        for rate, hits in [(0.02, 1), (0.9, 999)]
    )
    for model in (forecast_project_hits, predict_page_return):
        low_mean, high_mean = (
            fmean(row[-1] for row in collect_rows(model(df)))
            for df in (low_traffic_df, high_traffic_df)
        )
        assert low_mean != pytest.approx(high_mean, rel=0.001)


def test_size_model_beats_geometric_mean_baseline_on_holdout(spark, data_dir):
    views_df = read_table(spark, data_dir, "page_views")
    valid_rows = [
        row for row in collect_rows(views_df) if None not in row[:3] and row[2] > 0
    ]

    def is_training_row(row):
        return (row[3] or 0) > 0 and len(row[1]) % 5 != 0

    predictions = collect_rows(predict_page_size(views_df))
    assert_same_rows(
        [row[:4] for row in predictions],
        [row for row in valid_rows if not is_training_row(row)],
    )
    assert all(0 < predicted < math.inf for *_, predicted in predictions)
    mean_log_size = fmean(
        math.log(row[3]) for row in valid_rows if is_training_row(row)
    )
    log_sizes = np.log([row[3:] for row in predictions if (row[3] or 0) > 0])
    error = fmean(abs(actual - predicted) for actual, predicted in log_sizes)
    assert error <= 0.5 * fmean(abs(actual - mean_log_size) for actual, _ in log_sizes)


def test_size_model_uses_site_type_for_unseen_project_without_target_leakage(spark):
    train_rows = [
        (f"{code}.m", f"Oak_{n}", 1, 100) for code in "abc" for n in range(10, 60)
    ]
    train_rows += [
        (code, f"Oak_{n}", 1, 10_000) for code in "abc" for n in range(10, 60)
    ]
    holdout_rows = [("new.m", "Oak", 3, None), ("new.m", "Birch", 3, 10**9)]
    predictions = collect_rows(
        predict_page_size(make_df(spark, train_rows + holdout_rows, "page_views"))
    )
    assert [row[4] for row in predictions] == [pytest.approx(300, rel=0.1)] * 2


def test_size_model_is_robust_to_heavily_duplicated_rows(spark):
    train_rows = [
        ("de", f"Oak_{n}", 1 + n % 9, 5000 * (1 + n % 9)) for n in range(100, 700)
    ]
    rows = [*train_rows, *[("de", "Odd", 40, 77)] * 300, ("de", "Elm", 4, None)]
    predictions = collect_rows(predict_page_size(make_df(spark, rows, "page_views")))
    assert [row[4] for row in predictions] == [pytest.approx(20_000, rel=0.05)]


def test_return_probabilities_beat_base_rate(feed, dated_rows, last_midnight):
    pages_by_day = defaultdict(set)
    for code, title, _, ts in dated_rows:
        pages_by_day[(ts - last_midnight).days].add((code, title))

    predictions = collect_rows(predict_page_return(feed))
    assert_same_rows(
        [row[:3] for row in predictions],
        [(*p, p in pages_by_day[0]) for p in pages_by_day[-1]],
    )
    assert all(0 <= probability <= 1 for *_, probability in predictions)
    base_rate = fmean(label for *_, label, _ in predictions)
    brier_score = fmean(
        (label - probability) ** 2 for *_, label, probability in predictions
    )
    assert brier_score <= 0.85 * base_rate * (1 - base_rate)


def test_return_probabilities_have_no_leakage_from_holdout_day(
    spark, feed, last_midnight
):
    new_page_df = make_df(
        spark, [("xx", "New", 1, 1, last_midnight, last_midnight)], "hourly_views"
    )
    altered_df = feed.filter(F.col("log_hour") < last_midnight).unionByName(new_page_df)
    original_probs, altered_probs = (
        {
            (code, title): prob
            for code, title, _, prob in collect_rows(predict_page_return(df))
        }
        for df in (feed, altered_df)
    )
    assert original_probs == pytest.approx(altered_probs, abs=1e-9)


def test_return_probability_defaults_to_half_without_training_labels(spark):
    rows = [("en", "Oak", 1, 1, hour(n), hour(n + 1)) for n in (0, 24)]
    predictions_df = predict_page_return(make_df(spark, rows, "hourly_views"))
    assert collect_rows(predictions_df) == [("en", "Oak", True, 0.5)]


def test_projects_are_assigned_to_nearest_of_four_centroids(feed, dated_rows):
    hits_by_hour = defaultdict(lambda: np.zeros(24, int))
    for code, _, hits, ts in dated_rows:
        hits_by_hour[code][ts.hour] += max(hits, 0)
    eligible_hits = {
        code: hits for code, hits in hits_by_hour.items() if hits.sum() >= 100
    }

    actual = collect_rows(cluster_projects_by_daily_profile(feed))
    expected = [
        (code, hits.sum(), hits.argmax()) for code, hits in eligible_hits.items()
    ]
    assert_same_rows([row[:3] for row in actual], expected)
    profiles = np.array([eligible_hits[code] / total for code, total, *_ in actual])
    clusters, actual_distances = (
        np.array([row[column] for row in actual]) for column in (3, 4)
    )
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert actual_distances == pytest.approx(
        distances[np.arange(len(actual)), clusters], abs=1e-6
    )
    assert actual_distances == pytest.approx(distances.min(axis=1), abs=1e-6)


@pytest.mark.parametrize(
    "peaks, clusters", [([3, 3, 9], 2), ([0] * 200 + [1, 2, 3, 4], 4)]
)
def test_cluster_count_is_distinct_profile_count_capped_at_four(spark, peaks, clusters):
    rows = [
        (f"p{i}", "Oak", 100 + i, 1, hour(peak), hour(30))
        for i, peak in enumerate(peaks)
    ]
    actual = collect_rows(
        cluster_projects_by_daily_profile(make_df(spark, rows, "hourly_views"))
    )
    assert {row[3] for row in actual} == set(range(clusters))
