"""Channel reports built from the observation history and keyed by channel display name."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.growth import view_change
from trendlake.analytics.observations import (
    get_latest_observations,
    get_observations,
    observed_hour,
)
from trendlake.functions.counters import overflow_safe_sum
from trendlake.functions.times import utc_date
from trendlake.operators.ranking import top_k_per_group, with_rank
from trendlake.sources.scratch import materialize


def channel_top_videos(bronze: DataFrame, k: int = 3) -> DataFrame:
    """Return each channel's top `k` videos by peak views, with their share of the channel's total peak views."""
    peaks_df = (
        bronze.filter(
            "video_id IS NOT NULL AND channel IS NOT NULL AND viewcount IS NOT NULL"
        )
        .groupBy("channel", "video_id")
        .agg(F.max("viewcount").alias("peak_views"))
    )
    totals_df = peaks_df.groupBy("channel").agg(
        overflow_safe_sum("peak_views").alias("total")
    )
    top_df = top_k_per_group(
        peaks_df, ["channel"], [F.desc("peak_views"), "video_id"], k
    )
    share = F.when(F.col("total") > 0, F.col("peak_views") / F.col("total"))
    return top_df.join(totals_df, "channel").select(
        "channel", "rank", "video_id", "peak_views", share.alias("view_share")
    )


def channel_daily_growth(bronze: DataFrame) -> DataFrame:
    """Return the views gained per channel per day, with a rolling 7-day total.

    All of a video's gains are attributed to its latest channel name, so a renamed channel keeps its history.
    """
    timestamped_channel = F.when(
        F.col("channel").isNotNull(), F.struct("last_seen", "channel")
    )
    hourly_df = (
        get_observations(bronze)
        .groupBy("video_id", observed_hour(), "channel")
        .agg(F.max("viewcount").alias("views"), F.max("observed_at").alias("last_seen"))
        .groupBy("video_id", "hour")
        .agg(
            F.max("views").alias("views"), F.max(timestamped_channel).alias("named_at")
        )
    )
    latest_channel = F.max("named_at").over(Window.partitionBy("video_id"))["channel"]
    window_7d = (
        Window.partitionBy("channel")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-6, 0)
    )
    return (
        hourly_df.withColumns(
            {"gain": F.zeroifnull(view_change()), "channel": latest_channel}
        )
        .filter(F.col("channel").isNotNull())
        .groupBy("video_id", "channel", utc_date("hour").alias("obs_date"))
        .agg(F.sum("gain").alias("gain"))
        .groupBy("channel", "obs_date")
        .agg(F.count("*").alias("videos"), F.sum("gain").alias("views_gained"))
        .withColumn("views_gained_7d", F.sum("views_gained").over(window_7d))
    )


def channel_engagement(bronze: DataFrame) -> DataFrame:
    """Rank channels by likes per view, using the latest observation of each video.

    Hidden like counts are reported as 0, so the rate only includes videos with positive view and like counts.
    """
    is_rated = (F.col("viewcount") > 0) & (F.col("likecount") > 0)
    likes, views = (
        overflow_safe_sum(F.when(is_rated, F.col(counter)))
        for counter in ("likecount", "viewcount")
    )
    videos_df = get_latest_observations(
        get_observations(bronze), "likecount", "channel"
    ).filter(F.col("channel").isNotNull())
    channels_df = videos_df.groupBy("channel").agg(
        F.count("*").alias("videos"),
        F.count_if(is_rated).alias("rated_videos"),
        F.sum("viewcount").alias("total_views"),
        (likes / views).alias("like_rate"),
    )
    return with_rank(materialize(channels_df), "like_rate")
