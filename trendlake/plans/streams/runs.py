"""Runners for the streaming jobs. Each streams an export table to completion and returns the output table."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.plans.trial import create_empty_lake
from trendlake.schemas import POSITION_COLUMNS
from trendlake.sources.export import Export
from trendlake.streaming import audit, channels, ingest, videos


def _read_bronze_stream(spark: SparkSession, folder: str) -> DataFrame:
    return Export(spark, folder).stream("bronze_observations")


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the topic's deduplicated messages that have a video ID."""
    lake = create_empty_lake(spark)
    ingest.dedup_messages(Export(spark, folder).topic, lake).awaitTermination()
    return ingest.unique_messages_table(lake).read()


def stream_late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the messages routed to the late-messages table for lagging their partition by over an hour."""
    lake = create_empty_lake(spark)
    ingest.divert_late_messages(Export(spark, folder).topic, lake).awaitTermination()
    return (
        ingest.late_messages_table(lake)
        .read()
        .select(*POSITION_COLUMNS, "observed_at", "seconds_behind")
    )


def stream_silver_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the topic's messages and return the latest one for each video."""
    lake = create_empty_lake(spark)
    videos.upsert_current_videos(Export(spark, folder).topic, lake).awaitTermination()
    return videos.current_videos_table(lake).read()


def stream_new_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return the videos in the topic that are in neither Bronze nor Silver."""
    export = Export(spark, folder)
    lake = create_empty_lake(spark)
    videos.announce_new_videos(
        export.topic, [export.bronze, export.silver], lake
    ).awaitTermination()
    return videos.new_videos_table(lake).read()


def stream_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the videos from each API response that reached the topic within an hour."""
    export = Export(spark, folder)
    lake = create_empty_lake(spark)
    audit.audit_deliveries(
        export.stream("api_responses"), export.topic, lake
    ).awaitTermination()
    return audit.delivery_audit_table(lake).read().drop("fetched_at")


def stream_hourly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Return the min/max counter values per video and hour."""
    lake = create_empty_lake(spark)
    videos.maintain_hourly_views(
        _read_bronze_stream(spark, folder), lake
    ).awaitTermination()
    return videos.hourly_views_table(lake).read()


def stream_view_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return when each video reached 100 thousand, 1 million and 10 million views."""
    lake = create_empty_lake(spark)
    videos.maintain_milestones(
        _read_bronze_stream(spark, folder), lake
    ).awaitTermination()
    return videos.milestones_table(lake).read()


def stream_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most viewed videos for each hour."""
    lake = create_empty_lake(spark)
    videos.maintain_leaderboard(
        _read_bronze_stream(spark, folder), lake
    ).awaitTermination()
    return videos.leaderboard_table(lake).read()


def stream_trending_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each video's trending sessions (continuous periods on the charts)."""
    lake = create_empty_lake(spark)
    videos.maintain_spells(_read_bronze_stream(spark, folder), lake).awaitTermination()
    return videos.spells_table(lake).read()


def stream_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute channel performance from each video's latest counters."""
    lake = create_empty_lake(spark)
    channels.maintain_channel_performance(
        _read_bronze_stream(spark, folder), lake
    ).awaitTermination()
    return channels.channel_performance_table(lake).read()


def stream_channel_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each channel's chart activity over six-hour windows that slide by two hours."""
    lake = create_empty_lake(spark)
    channels.maintain_channel_activity(
        _read_bronze_stream(spark, folder), lake
    ).awaitTermination()
    return channels.channel_activity_table(lake).read()
