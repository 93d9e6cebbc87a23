"""Test models for holdout accuracy and data leakage, and sketches against their error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.building import utc_time, make_bronze_df, make_bronze_row
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    collect_records,
    collect_rows,
    query_export,
)
from trendlake.analytics import sketches
from trendlake.functions.times import timestamp_or_now
from trendlake.models.categories import classify_video_category
from trendlake.models.curves import (
    cluster_growth_curves,
    fit_growth_curves,
    similar_growth_videos,
)
from trendlake.models.forecast import forecast_views
from trendlake.models.likes import estimate_hidden_likes
from trendlake.models.retention import predict_still_trending
from trendlake.models.topics import NO_TOPIC, title_topics
from trendlake.plans.estimates import runs as estimates
from trendlake.plans.sql import render_statement
from trendlake.sources.export import Export

CUTOFF = utc_time("11 00:00")


@pytest.fixture
def sample(spark, sample_export):
    return Export(spark, sample_export)


@pytest.fixture
def large_sample(spark, data_dir):
    return Export(spark, f"{data_dir}/sf0.1")


@pytest.mark.parametrize("export", ["odd_export", "sample_export"])
@pytest.mark.parametrize(
    ("run", "cases"),
    [
        (estimates.forecast_views, "forecast_cases"),
        (estimates.predict_still_trending, "still_trending_cases"),
        (estimates.estimate_hidden_likes, "hidden_like_cases"),
        (estimates.classify_video_category, "category_cases"),
    ],
)
def test_models_score_exactly_the_expected_rows(spark, request, export, run, cases):
    export_dir = request.getfixturevalue(export)
    scored_df = run(spark, export_dir)
    *case_cols, score_col = scored_df.columns
    assert (
        assert_matches_sql(
            scored_df.filter(F.col(score_col).isNotNull()).select(case_cols),
            export_dir,
            render_statement(cases),
        )
        > 0
    )


def test_forecasts_beat_naive_baseline_without_leakage(sample):
    forecasts = collect_records(forecast_views(sample.bronze, CUTOFF))
    assert all(0 <= row["predicted_views"] < math.inf for row in forecasts)

    def median_absolute_error(prediction_col):
        labelled_rows = (row for row in forecasts if row["actual_views"] is not None)
        return np.median(
            [abs(row[prediction_col] - row["actual_views"]) for row in labelled_rows]
        )

    assert median_absolute_error("predicted_views") < 0.3 * median_absolute_error(
        "views"
    )

    no_lookahead_df = forecast_views(
        sample.bronze.filter("ingested_at < '2024-03-11 01'"), CUTOFF
    )
    first_hour_forecasts = [
        (row["video_id"], row["predicted_views"])
        for row in forecasts
        if row["hour"] == CUTOFF
    ]
    assert_rows(
        no_lookahead_df.select("video_id", "predicted_views"), first_hour_forecasts
    )


def test_still_trending_predictions_have_high_auc_without_leakage(sample):
    predictions = collect_rows(
        predict_still_trending(
            sample.bronze, CUTOFF.date(), utc_time("13 00:00").date()
        )
    )
    video_days = set(
        query_export(
            sample.folder,
            f"SELECT video_id, obs_date FROM ({render_statement('observations')})",
        )
    )
    expected = [
        (video_id, day, (video_id, day + timedelta(1)) in video_days)
        for video_id, day in video_days
        if 11 <= day.day <= 13
    ]
    assert sorted(row[:3] for row in predictions) == sorted(expected)

    positive_scores, negative_scores = (
        np.array([row[3] for row in predictions if row[2] == label])
        for label in (True, False)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.9

    no_lookahead_df = predict_still_trending(
        sample.bronze.filter("ingested_at < '2024-03-12'"), CUTOFF.date(), CUTOFF.date()
    )
    assert_rows(
        no_lookahead_df.select("video_id", "probability"),
        [(row[0], row[3]) for row in predictions if row[1].day == 11],
    )


def test_like_estimates_beat_global_rate_without_target_leakage(sample):
    videos = collect_records(estimate_hidden_likes(sample.bronze, CUTOFF))
    holdout = [video for video in videos if video["role"] == "holdout"]
    assert 100 < len(holdout) < len(videos)
    assert all(
        (video["role"] == "holdout") == ((video["likecount"] or 0) > 0)
        for video in videos
    )
    log_rates = np.log([video["likecount"] / video["viewcount"] for video in holdout])
    log_errors = np.log(
        [video["estimated_likes"] / video["likecount"] for video in holdout]
    )
    assert (
        np.abs(log_errors).mean()
        < 0.8 * np.abs(log_rates - np.median(log_rates)).mean()
    )

    is_scored = F.col("video_id").isin([video["video_id"] for video in videos])
    tripled_likes_df = sample.bronze.withColumn(
        "likecount", F.col("likecount") * F.when(is_scored, 3).otherwise(1)
    )
    assert_rows(
        estimate_hidden_likes(tripled_likes_df, CUTOFF).select(
            "video_id", "estimated_likes"
        ),
        [(video["video_id"], video["estimated_likes"]) for video in videos],
    )


def test_category_classifier_is_accurate_on_holdout_without_leakage(large_sample):
    videos = collect_rows(
        classify_video_category(
            large_sample.polls, large_sample.bronze, utc_time("05 00:00")
        )
    )
    expected = query_export(large_sample.folder, render_statement("category_cases"))
    assert Counter(video[:3] for video in videos) == Counter(expected)
    assert (
        np.mean([label == predicted for _, _, label, predicted in videos if label])
        > 0.65
    )

    training_polls_df = large_sample.polls.filter(
        F.col("fetched_at") < timestamp_or_now(utc_time("05 00:00"))
    )
    no_lookahead_df = classify_video_category(
        training_polls_df, large_sample.bronze, utc_time("05 00:00")
    )
    no_lookahead_categories = dict(
        collect_rows(no_lookahead_df.select("video_id", "predicted_category"))
    )
    assert (
        np.mean(
            [
                no_lookahead_categories[video_id] == predicted
                for video_id, *_, predicted in videos
            ]
        )
        > 0.99
    )


def test_growth_curve_fit_recovers_exact_power_law(spark):
    published = {"published_at": "2024-03-02T00:00:00Z"}
    rows = [
        make_bronze_row("square", f"02 {hour:02}:00", 3 * hour**2, **published)
        for hour in range(7)
    ]
    rows += [
        make_bronze_row("flat", f"02 {hour:02}:00", 9, **published) for hour in range(6)
    ]
    rows += [
        make_bronze_row("short", f"02 {hour:02}:00", hour, **published)
        for hour in (1, 2, 3, 4, 4)
    ]
    fits_df = fit_growth_curves(make_bronze_df(spark, *rows))
    assert_rows(
        fits_df,
        [("square", 6, 2.0, math.log(3), 1.0), ("flat", 5, 0.0, math.log(9), None)],
    )


def test_clusters_explain_most_of_the_variance(sample):
    clustered_df = cluster_growth_curves(sample.bronze)
    assert_matches_sql(
        clustered_df.drop("cluster_id"), sample.folder, render_statement("early_curves")
    )
    labelled_points = np.array([row[1:] for row in collect_rows(clustered_df)])
    clusters = [
        labelled_points[labelled_points[:, 3] == cluster_id, :3]
        for cluster_id in range(4)
    ]
    assert sum(map(len, clusters)) == len(labelled_points)
    total_sse, *cluster_sse = (
        points.var(axis=0).sum() * len(points)
        for points in (labelled_points[:, :3], *clusters)
    )
    assert sum(cluster_sse) < 0.3 * total_sse
    assert np.all(np.diff([cluster.mean() for cluster in clusters]) > 0)


@pytest.mark.parametrize("export", ["odd_export", "sample_export"])
def test_similar_videos_match_brute_force_nearest_neighbours(spark, request, export):
    export_dir = request.getfixturevalue(export)
    curves = {
        video_id: np.array(shares)
        for video_id, *shares in query_export(
            export_dir, render_statement("early_curves")
        )
    }
    expected = []
    for video_id, curve in curves.items():
        neighbours = sorted(
            (math.sqrt(((curve - curves[other_id]) ** 2).sum()), other_id)
            for other_id in set(curves) - {video_id}
        )
        expected += [
            (video_id, rank, other_id, distance)
            for rank, (distance, other_id) in enumerate(neighbours[:5], 1)
        ]
    assert_rows(similar_growth_videos(Export(spark, export_dir).bronze), expected)


def test_synthetic_topics_are_recovered_despite_title_boilerplate(spark):
    random = Random(5)
    vocabularies = [
        [prefix + letter for letter in "abcdefghijklmnopqrstuvwxyz"]
        for prefix in ("food", "game", "song")
    ]
    rows = []
    for i in range(600):
        title = "Why the {} is no {}".format(*random.sample(vocabularies[i % 3], 2))
        day = "02" if i < 300 or i % 3 == 0 else "03"
        rows.append(
            make_bronze_row(
                f"v{i}", f"{day} 10:00", 1, title=title, channel=f"c{i % 60}"
            )
        )
    untitled_rows = [make_bronze_row("untitled", "03 10:00", 1, title=None)] * 200
    topics = collect_records(
        title_topics(make_bronze_df(spark, *rows, *untitled_rows), topics=3)
    )

    def get_topic_prefix(row):
        (prefix,) = (
            {None}
            if row["topic_id"] == NO_TOPIC
            else {term[:4] for term in row["top_terms"].split(", ")}
        )
        return prefix

    assert {
        (row["obs_date"].day, get_topic_prefix(row)): (row["videos"], row["slot_share"])
        for row in topics
    } == {
        (2, "food"): (200, 0.5),
        (2, "game"): (100, 0.25),
        (2, "song"): (100, 0.25),
        (3, "game"): (100, 0.25),
        (3, "song"): (100, 0.25),
        (3, None): (1, 0.5),
    }


@pytest.fixture(params=["odd", "large"])
def sketched(request, spark, odd_export, large_sample):
    return Export(spark, odd_export) if request.param == "odd" else large_sample


def count_per_day(export_dir, column):
    values_by_day = defaultdict(list)
    for day, value in query_export(
        export_dir,
        f"SELECT obs_date, {column} FROM ({render_statement('observations')}) ORDER BY 2",
    ):
        values_by_day[day].append(value)
    return dict(values_by_day)


def test_approx_distinct_videos_are_within_error_bounds(spark, sketched):
    videos_by_day = count_per_day(sketched.folder, "video_id")
    actual = collect_rows(estimates.approx_distinct_videos(spark, sketched.folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (day, len(videos)) for day, videos in videos_by_day.items()
    )
    for day, _, daily_estimate, weekly_estimate in actual:
        weekly_videos = set().union(
            *(videos_by_day.get(day - timedelta(offset), ()) for offset in range(7))
        )
        assert (daily_estimate, weekly_estimate) == pytest.approx(
            (len(set(videos_by_day[day])), len(weekly_videos)), rel=0.03, abs=1
        )


def test_approx_view_quantiles_are_within_error_bounds(sketched):
    views_by_day = count_per_day(sketched.folder, "viewcount")
    actual = collect_rows(
        sketches.approx_view_quantiles(sketched.bronze.repartition(5))
    )
    expected = [
        (day, percentile, len(views_by_day[day]))
        for day in sorted(views_by_day)
        for percentile in (10, 50, 90, 99)
    ]
    assert sorted(row[:3] for row in actual) == expected
    for day, percentile, row_count, views in actual:
        min_rank = bisect_left(views_by_day[day], views) + 1
        max_rank = bisect_right(views_by_day[day], views)
        tolerance = 0.002 * row_count + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= row_count * percentile / 100
            <= max_rank + tolerance
        )


def test_dominant_channels_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    channel = (
        F.when(row_id < 60_000, F.floor(F.sqrt(row_id / 50)))
        .when(row_id < 200_000, row_id)
        .cast("string")
    )
    bronze_df = spark.range(210_000).select(channel.alias("channel")).repartition(3)
    exact_counts = dict(collect_rows(bronze_df.dropna().groupBy("channel").count()))
    actual = collect_rows(sketches.approx_dominant_channels(bronze_df))
    assert {name for name, row_count in exact_counts.items() if row_count >= 800} <= {
        name for name, *_ in actual
    }
    for name, estimate, total in actual:
        assert (
            total == 200_000
            and exact_counts[name] >= 400
            and abs(estimate - exact_counts[name]) <= 200
        )
