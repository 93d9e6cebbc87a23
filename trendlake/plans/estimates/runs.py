"""Runs of the models and sketches on an export. Models are evaluated on days held out from training."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.analytics import sketches
from trendlake.jobs.gold import store_report
from trendlake.models import categories, curves, forecast, likes, retention, topics
from trendlake.plans.trial import create_empty_lake, march_midnight
from trendlake.sources.export import Export


def forecast_views(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast views six hours ahead for each hour from March 11 onward."""
    return forecast.forecast_views(
        Export(spark, folder).bronze, train_until=march_midnight(11)
    )


def predict_still_trending(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that a video is still trending the next day, for March 11 to 13."""
    return retention.predict_still_trending(
        Export(spark, folder).bronze,
        march_midnight(11).date(),
        march_midnight(13).date(),
    )


def estimate_hidden_likes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate likes for videos that hide them and for holdout videos first seen on or after March 11."""
    return likes.estimate_hidden_likes(
        Export(spark, folder).bronze, holdout_from=march_midnight(11)
    )


def classify_video_category(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each Bronze video's category with a model trained on titles archived before March 5."""
    export = Export(spark, folder)
    return categories.classify_video_category(
        export.polls, export.bronze, train_until=march_midnight(5)
    )


def fit_growth_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a power law of views against age for each video."""
    return curves.fit_growth_curves(Export(spark, folder).bronze)


def cluster_growth_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Group the growth curves for the first twelve trending hours into four clusters."""
    return curves.cluster_growth_curves(Export(spark, folder).bronze)


def similar_growth_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Find each video's five nearest neighbours by growth in the first twelve trending hours."""
    return curves.similar_growth_videos(Export(spark, folder).bronze)


def title_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Extract ten topics from video titles and return their daily share of the charts."""
    return topics.title_topics(Export(spark, folder).bronze)


def approx_view_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate percentiles of each day's view counts."""
    return sketches.approx_view_quantiles(Export(spark, folder).bronze)


def approx_dominant_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the channels with the most chart slots (heavy hitters), with approximate counts."""
    return sketches.approx_dominant_channels(Export(spark, folder).bronze)


def approx_distinct_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch of each day's videos, and estimate daily and weekly distinct counts from the stored sketches."""
    daily_sketches = sketches.daily_video_sketches(Export(spark, folder).bronze)
    return sketches.distinct_video_estimates(
        store_report(create_empty_lake(spark), "daily_video_sketches", daily_sketches)
    )
