"""Shared transformations that expose Bronze as a time series per video.

The data is skewed: a popular video can account for a large share of all rows. Reports therefore aggregate observations
by hour or day before applying a per-video window, which bounds partition size by time range instead of row count.
Reports that need per-second granularity partition by video and day.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trendlake.functions.columns import evaluate_once
from trendlake.functions.times import HOUR, hour_bucket, parse_ingested_at, utc_date
from trendlake.operators.dedup import keep_max_by_key
from trendlake.operators.joins import broadcast_if_small
from trendlake.sources.scratch import materialize


def with_observed_at(df: DataFrame) -> DataFrame:
    """Add `observed_at` by parsing `ingested_at`. Invalid timestamps become null."""
    return df.withColumn("observed_at", evaluate_once(parse_ingested_at("ingested_at")))


def get_timestamped_rows(bronze: DataFrame) -> DataFrame:
    """Return rows with a video id and a valid timestamp, adding `observed_at` and `obs_date`."""
    valid_rows = with_observed_at(bronze.filter(F.col("video_id").isNotNull())).filter(
        F.col("observed_at").isNotNull()
    )
    return valid_rows.withColumn("obs_date", utc_date("observed_at"))


def get_observations(bronze: DataFrame) -> DataFrame:
    """Return the rows from `get_timestamped_rows` that also have a view count."""
    return get_timestamped_rows(bronze.filter(F.col("viewcount").isNotNull()))


def observed_hour() -> Column:
    """Return `observed_at` truncated to the hour, aliased as `hour`."""
    return hour_bucket("observed_at").alias("hour")


def hourly_views(observations: DataFrame) -> DataFrame:
    """Return the maximum `views` per video and observed `hour`."""
    return observations.groupBy("video_id", observed_hour()).agg(
        F.max("viewcount").alias("views")
    )


def get_view_snapshots(observations: DataFrame) -> DataFrame:
    """Return the maximum `views` per video and observed second."""
    per_second = observations.groupBy("video_id", "observed_at").agg(
        F.max("viewcount").alias("views")
    )
    return per_second.withColumn("obs_date", utc_date("observed_at"))


def join_daily_view_snapshots(
    observations: DataFrame, video_days: DataFrame
) -> DataFrame:
    """Join `video_days` to the output of `get_view_snapshots` on `video_id` and `obs_date`.

    A semi join drops other days before aggregation. Each join key has at most one snapshot per second of the day.
    """
    days = broadcast_if_small(materialize(video_days))
    join_keys = ["video_id", "obs_date"]
    return get_view_snapshots(observations.join(days, join_keys, "left_semi")).join(
        days, join_keys
    )


def get_latest_observations(observations: DataFrame, *columns: str) -> DataFrame:
    """Return `observed_at`, `viewcount` and `columns` from each video's latest row, breaking ties by higher values."""
    order_by = ["observed_at", "viewcount", *columns]
    return materialize(
        keep_max_by_key(
            observations.select("video_id", *order_by), ["video_id"], order_by
        )
    )


def video_hour_window() -> WindowSpec:
    """Return a window partitioned by video and ordered by ascending hour."""
    return Window.partitionBy("video_id").orderBy("hour")


def video_hour_range_window(start: int, end: int) -> WindowSpec:
    """Return a per-video range window from `start` to `end` hours after the current row; negative offsets look back."""
    return (
        Window.partitionBy("video_id")
        .orderBy(F.unix_seconds("hour"))
        .rangeBetween(start * HOUR, end * HOUR)
    )
