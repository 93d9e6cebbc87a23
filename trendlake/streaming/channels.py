"""Live tables of channel-level aggregates.

Both tables need a two-level aggregation, by video and then by channel, which a single streaming query cannot do in
update mode. The query aggregates by video and writes its updates to a state table. The channel aggregates are then
recomputed from that table for the affected partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.analytics.gold import channel_performance
from trendlake.analytics.observations import get_observations
from trendlake.sources.lake import Lake
from trendlake.sources.live import LiveTable
from trendlake.sources.staging import WriteId
from trendlake.streaming.sinks import process_stream


def channel_performance_table(lake: Lake) -> LiveTable:
    """Return the channel performance table, based on each video's latest observation rather than its first."""
    schema = "channel STRING, max_views BIGINT, avg_likes DOUBLE, video_count BIGINT"
    return lake.bucketed("gold", "live_channel_performance", schema, "channel")


def maintain_channel_performance(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `channel_performance_table`. A video that changes channel is removed from the old one.

    The streaming state tracks every channel name seen for each video, so the buckets affected by a batch are known
    without scanning the stored counters.
    """
    schema = "video_id STRING, viewcount BIGINT, likecount BIGINT, channel STRING"
    state_table = lake.bucketed("state", "video_counters", schema, "channel")

    def process_batch(updates_df: DataFrame, write_id: WriteId) -> None:
        buckets = state_table.partitions_of(updates_df.select(F.inline("names")))
        unchanged_df = state_table.read(buckets).join(
            updates_df, "video_id", "left_anti"
        )
        state_table.replace(
            unchanged_df.unionByName(updates_df.drop("names")), buckets, write_id
        )
        channel_performance_table(lake).replace(
            channel_performance(state_table.read(buckets)), buckets, write_id
        )

    latest_df = (
        get_observations(bronze)
        .groupBy("video_id")
        .agg(
            F.max(F.struct("observed_at", "viewcount", "likecount", "channel")).alias(
                "newest"
            ),
            F.collect_set(F.struct("channel")).alias("names"),
        )
        .select(
            "video_id",
            "newest.viewcount",
            "newest.likecount",
            "newest.channel",
            "names",
        )
    )
    return process_stream(
        latest_df, process_batch, lake.checkpoint("live_channel_performance"), every
    )


def channel_activity_table(lake: Lake) -> LiveTable:
    """Return the table of observation count, distinct video count and maximum views per channel and sliding window."""
    schema = "channel STRING, window_start TIMESTAMP, observations BIGINT, videos BIGINT, max_views BIGINT"
    return lake.dated("gold", "channel_activity", schema, "window_start")


def maintain_channel_activity(
    bronze: DataFrame,
    lake: Lake,
    every: str | None = None,
    length: str = "6 hours",
    slide: str = "2 hours",
) -> StreamingQuery:
    """Incrementally update `channel_activity_table`, with an exact distinct count of videos."""
    group_keys = ["channel", "window_start"]
    schema = "channel STRING, window_start TIMESTAMP, video_id STRING, observations BIGINT, max_views BIGINT"
    state_table = lake.dated("state", "video_presence", schema, "window_start")

    def process_batch(updates_df: DataFrame, write_id: WriteId) -> None:
        state_table.upsert(updates_df, [*group_keys, "video_id"], write_id)
        dates = state_table.partitions_of(updates_df)
        channel_activity_df = (
            state_table.read(dates)
            .groupBy(*group_keys)
            .agg(
                F.sum("observations").alias("observations"),
                F.count("*").alias("videos"),
                F.max("max_views").alias("max_views"),
            )
        )
        channel_activity_table(lake).replace(channel_activity_df, dates, write_id)

    video_activity_df = (
        get_observations(bronze.filter(F.col("channel").isNotNull()))
        .withColumn("window_start", F.window("observed_at", length, slide)["start"])
        .groupBy(*group_keys, "video_id")
        .agg(F.count("*").alias("observations"), F.max("viewcount").alias("max_views"))
    )
    return process_stream(
        video_activity_df, process_batch, lake.checkpoint("channel_activity"), every
    )
