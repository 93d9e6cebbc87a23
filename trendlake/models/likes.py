"""Estimate like counts for videos that hide them.

Likes per view vary much more between channels than within a channel. Each video is assigned its channel's mean log
rate, shrunk towards the global mean; channels with fewer videos are shrunk more. The shrinkage strength is the ratio
of within-channel to between-channel variance, both estimated from the training videos.
"""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.observations import get_observations
from trendlake.functions.times import timestamp_or_now
from trendlake.operators.joins import skew_join
from trendlake.sources.scratch import materialize, materialize_with_metrics

# Fallback used only when there are no videos with visible likes to train on.
_PRIOR_LIKES_PER_VIEW = 0.03


def _get_latest_videos(bronze: DataFrame, holdout_from: datetime) -> DataFrame:
    """Return the latest counters and channel for each video with views. `role` is null for training videos."""
    timestamped_channel = F.when(
        F.col("channel").isNotNull(), F.struct("observed_at", "channel")
    )
    is_holdout = F.col("first_seen") >= timestamp_or_now(holdout_from)
    role = F.when(F.zeroifnull("likecount") <= 0, "hidden").when(is_holdout, "holdout")
    return (
        get_observations(bronze)
        .groupBy("video_id")
        .agg(
            F.max(F.struct("observed_at", "viewcount", "likecount")).alias("newest"),
            F.max(timestamped_channel)["channel"].alias("channel"),
            F.min("observed_at").alias("first_seen"),
        )
        .select(
            "video_id", "channel", "first_seen", "newest.viewcount", "newest.likecount"
        )
        .filter(F.col("viewcount") > 0)
        .withColumn("role", role)
    )


def _estimate_log_rates(training_df: DataFrame) -> tuple[DataFrame, float]:
    """Return each channel's shrunken `log_rate` and the default for channels without training videos."""
    log_rate = F.log(F.col("likecount") / F.col("viewcount"))
    video_count = F.col("videos")
    channel_mean = F.col("mean")
    channel_stats, metrics = materialize_with_metrics(
        training_df.groupBy("channel").agg(
            F.count("*").alias("videos"),
            F.avg(log_rate).alias("mean"),
            F.var_pop(log_rate).alias("variance"),
        ),
        mean=F.coalesce(F.avg(channel_mean), F.lit(math.log(_PRIOR_LIKES_PER_VIEW))),
        between=F.var_pop(channel_mean),
        within=F.try_divide(
            F.sum(video_count * F.col("variance")), F.sum(video_count - 1)
        ),
    )
    prior_weight = (
        metrics["within"] / metrics["between"]
        if metrics["within"] and metrics["between"]
        else 0.0
    )
    shrunken_mean = (video_count * channel_mean + prior_weight * metrics["mean"]) / (
        video_count + prior_weight
    )
    return (
        channel_stats.filter(F.col("channel").isNotNull()).select(
            "channel", shrunken_mean.alias("log_rate")
        ),
        metrics["mean"],
    )


def estimate_hidden_likes(bronze: DataFrame, holdout_from: datetime) -> DataFrame:
    """Compute `estimated_likes` for videos without visible likes, which have the `role` "hidden".

    Videos first seen at or after `holdout_from` are excluded from training and also scored, with the role "holdout",
    so that the estimation error can be measured.
    """
    videos = materialize(_get_latest_videos(bronze, holdout_from))
    channel_rates, default_log_rate = _estimate_log_rates(
        videos.filter(F.col("role").isNull())
    )
    estimated_likes = F.col("viewcount") * F.exp(
        F.coalesce("log_rate", F.lit(default_log_rate))
    )
    scoring_df = skew_join(
        videos.filter(F.col("role").isNotNull()), channel_rates, ["channel"], "left"
    )
    return scoring_df.select(
        "video_id",
        "role",
        "viewcount",
        "likecount",
        estimated_likes.alias("estimated_likes"),
    )
