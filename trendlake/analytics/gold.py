"""Reports on the Silver table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlake.functions.counters import overflow_safe_sum
from trendlake.functions.times import HOUR, hour_bucket, second_of_day, utc_date
from trendlake.operators.dedup import keep_max_by_key
from trendlake.operators.ranking import exact_median, top_k
from trendlake.operators.totals import ensure_grand_total


def channel_performance(silver: DataFrame) -> DataFrame:
    """Compute maximum views, mean likes and video count per channel name. Hidden likes count as 0."""
    return silver.groupBy("channel").agg(
        F.max("viewcount").alias("max_views"),
        (overflow_safe_sum("likecount") / F.nullifzero(F.count("likecount"))).alias(
            "avg_likes"
        ),
        F.count("video_id").alias("video_count"),
    )


def trending_leaderboard(silver: DataFrame) -> DataFrame:
    """Select the dashboard columns for every video, unsorted. See `top_videos` for a ranked result."""
    return silver.select(
        "video_id", "title", "channel", "viewcount", "likecount", "published_at"
    )


def hourly_growth(silver: DataFrame) -> DataFrame:
    """Compute maximum views per publication hour and video. See `growth.hourly_view_delta` for views over time."""
    by_hour = silver.groupBy(hour_bucket("published_at").alias("hour"), "video_id")
    return by_hour.agg(F.max("viewcount").alias("max_views_hour"))


def top_videos(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` leaderboard rows by views, then likes, ranked from 1."""
    order_by = [
        *map(F.desc_nulls_last, ("viewcount", "likecount")),
        *map(F.asc_nulls_last, ("video_id", "title", "channel", "published_at")),
    ]
    return top_k(trending_leaderboard(silver), order_by, k)


def channel_performance_history(silver: DataFrame) -> DataFrame:
    """Reconstruct `channel_performance` for each channel as of every Silver run that inserted rows for it.

    Silver is insert-only, so a run's snapshot consists of the rows up to its `ingestion_time`.
    """
    run_stats = silver.groupBy(
        "channel", F.col("ingestion_time").alias("run_time")
    ).agg(
        F.max("viewcount").alias("views"),
        overflow_safe_sum("likecount").alias("likes"),
        F.count("likecount").alias("with_likes"),
        F.count("video_id").alias("videos"),
    )
    running_window = Window.partitionBy("channel").orderBy("run_time")
    return run_stats.select(
        "channel",
        "run_time",
        F.max("views").over(running_window).alias("max_views"),
        F.try_divide(
            F.sum("likes").over(running_window),
            F.sum("with_likes").over(running_window),
        ).alias("avg_likes"),
        F.sum("videos").over(running_window).alias("video_count"),
    )


def publish_slot_performance(silver: DataFrame) -> DataFrame:
    """Compute mean and median views by publication weekday (1 is Monday) and hour. Null keys mark subtotals.

    Videos are deduplicated by keeping the row with the most views, breaking ties by earliest publication time.
    """
    valid_rows = silver.select("video_id", "viewcount", "published_at").dropna()
    videos = keep_max_by_key(
        valid_rows.withColumn("earliness", -F.unix_micros("published_at")),
        ["video_id"],
        ["viewcount", "earliness"],
    )
    weekday = F.weekday(utc_date("published_at")) + 1
    hour = F.floor(second_of_day("published_at") / HOUR).cast("int")
    slots = videos.select(
        F.explode(F.array(weekday, F.lit(None))).alias("publish_weekday"),
        F.explode(F.array(hour, F.lit(None))).alias("publish_hour"),
        "viewcount",
    )
    keys = ["publish_weekday", "publish_hour"]
    return ensure_grand_total(
        exact_median(slots, keys, "viewcount"), keys, size=0
    ).withColumnsRenamed(
        {"size": "videos", "mean": "avg_views", "median": "median_views"}
    )
