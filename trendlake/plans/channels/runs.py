"""Channel reports for an export."""

from pyspark.sql import DataFrame, SparkSession

from trendlake.analytics import channels, charts, gold, network
from trendlake.sources.export import Export


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's maximum views, mean likes and video count in Silver."""
    return gold.channel_performance(Export(spark, folder).silver)


def channel_performance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return channel performance as of each past Silver run."""
    return gold.channel_performance_history(Export(spark, folder).silver)


def channel_top_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's three most viewed videos and their share of its views."""
    return channels.channel_top_videos(Export(spark, folder).bronze)


def channel_daily_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's view growth per day and per trailing week."""
    return channels.channel_daily_growth(Export(spark, folder).bronze)


def channel_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels by likes per view, excluding hidden likes."""
    return channels.channel_engagement(Export(spark, folder).bronze)


def channel_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find channels that share a display name."""
    return charts.channel_name_collisions(Export(spark, folder).polls)


def channel_alias_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group channel display names that are linked by shared videos."""
    return network.channel_alias_groups(Export(spark, folder).bronze)


def co_trending_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Find channels that appeared on the same chart at the same time."""
    return network.co_trending_channels(Export(spark, folder).polls)


def channel_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's PageRank in the co-trending graph."""
    return network.channel_centrality(Export(spark, folder).polls)


def channel_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities of channels in the co-trending graph."""
    return network.channel_communities(Export(spark, folder).polls)


def resolve_channel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the stable channel ID of each Bronze video that has an unambiguous match in the poll archive."""
    export = Export(spark, folder)
    return network.resolve_channel_ids(export.bronze, export.polls)
