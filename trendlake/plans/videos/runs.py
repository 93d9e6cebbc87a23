"""Runners that build video reports from an export."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.analytics import gold, growth, lifecycle, silver, titles
from trendlake.plans.trial import march_midnight
from trendlake.sources.export import Export
from trendlake.sources.scratch import materialize


def trending_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Select the display columns for every Silver row."""
    return gold.trending_leaderboard(Export(spark, folder).silver)


def top_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten Silver rows, ranked by view count."""
    return gold.top_videos(Export(spark, folder).silver)


def hourly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return the maximum view count in Silver by publication hour and video."""
    return gold.hourly_growth(Export(spark, folder).silver)


def publish_slot_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean and median views by publication weekday and hour, with subtotals."""
    return gold.publish_slot_performance(Export(spark, folder).silver)


def state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's latest observation as of the start of March 8."""
    return materialize(
        silver.state_as_of(Export(spark, folder).bronze, march_midnight(8))
    )


def hourly_view_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's view count and view delta per observed hour."""
    return growth.hourly_view_delta(Export(spark, folder).bronze)


def hourly_views_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's hourly views, interpolating gaps of up to a day."""
    return growth.hourly_views_filled(Export(spark, folder).bronze)


def growth_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the hours in which a video's view gain exceeded three times its recent median."""
    return growth.growth_spikes(Export(spark, folder).bronze)


def counter_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Find the observations in which a video's view count decreased."""
    return growth.counter_drops(Export(spark, folder).bronze)


def daily_top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten fastest-growing videos per day, with their previous day's rank."""
    return growth.daily_top_gainers(Export(spark, folder).bronze)


def video_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's time to trend, trending duration and number of trending sessions."""
    return lifecycle.video_lifecycle(Export(spark, folder).bronze)


def views_at_age(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's view count 6, 24 and 72 hours after publication."""
    return lifecycle.views_at_age(Export(spark, folder).bronze)


def trending_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cohort retention: the share of each day's new videos still trending on later days."""
    return lifecycle.trending_cohorts(Export(spark, folder).bronze)


def rising_title_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty fastest-rising title terms per day."""
    return titles.rising_title_terms(Export(spark, folder).bronze)


def title_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the views gained in the three hours before and after each title change."""
    return titles.title_change_impact(Export(spark, folder).bronze)


def trending_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the survival curve: the share of trending sessions lasting longer than each number of hours."""
    return lifecycle.trending_survival(Export(spark, folder).bronze)
