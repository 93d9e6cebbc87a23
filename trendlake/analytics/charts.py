"""Reports on the archived polls, which include chart positions, stable channel ids, categories and tags."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import video_hour_range_window
from trendlake.functions.counters import cast_counter
from trendlake.functions.text import normalise_tag
from trendlake.functions.times import HOUR, hour_bucket, seconds_between, utc_date
from trendlake.operators.dedup import dedup_by_key
from trendlake.operators.joins import skew_join
from trendlake.operators.ranking import exact_median, top_k_per_group
from trendlake.operators.running import (
    RunningAggregate,
    earlier,
    later,
    with_running_aggregates,
)
from trendlake.operators.totals import ensure_grand_total

_CHART_ITEM_FIELDS = {
    "video_id": "id",
    "title": "snippet.title",
    "channel": "snippet.channeltitle",
    "channel_id": "snippet.channelid",
    "category": "snippet.categoryid",
    "tags": "snippet.tags",
    "viewcount": "statistics.viewcount",
}


def explode_chart_items(polls: DataFrame, *fields: str) -> DataFrame:
    """Explode polls into one row per item with a `video_id`, including its `chart_position` and the given fields.

    Selecting fields before the explode allows nested column pruning. Exploding whole items would always read titles
    and tags.
    """
    arrays = (
        F.col(f"chart_items.{_CHART_ITEM_FIELDS[name]}").alias(name)
        for name in ("video_id", *fields)
    )
    items = polls.select(
        "chart_id",
        "fetched_at",
        F.posexplode(F.arrays_zip(*arrays)).alias("index", "item"),
    )
    flattened = items.select(
        "chart_id", "fetched_at", (F.col("index") + 1).alias("chart_position"), "item.*"
    )
    return flattened.filter(F.col("video_id").isNotNull())


def _polls_with_window_aggregates(
    polls: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Return non-empty polls with an array of video `ids` and running aggregates over their chart's other polls."""
    poll_videos = polls.select(
        "chart_id", "fetched_at", "poll_id", F.col("chart_items.id").alias("ids")
    )
    non_empty_polls = poll_videos.filter(F.array_max("ids").isNotNull())
    return with_running_aggregates(
        non_empty_polls, ["chart_id"], ["fetched_at", "poll_id"], **aggregates
    )


def _position_in(ids_column: str) -> Column:
    """Return the first 1-based position of `video_id` in an array column, or null if it is absent."""
    return F.nullifzero(F.array_position(ids_column, F.col("video_id"))).cast("int")


def chart_movements(polls: DataFrame) -> DataFrame:
    """Build a change feed of videos that entered, left, or moved up or down since their chart's previous poll."""
    paired = _polls_with_window_aggregates(
        polls, previous=earlier(F.max, F.struct("fetched_at", "poll_id", "ids"))
    )
    old = F.col("old_position")
    new = F.col("new_position")
    movement = (
        F.when(old.isNull(), "entered")
        .when(new.isNull(), "left")
        .when(new < old, "up")
        .otherwise("down")
    )
    return (
        paired.filter(F.col("ids") != F.col("previous.ids"))
        .withColumn("video_id", F.explode(F.array_union("ids", "previous.ids")))
        .withColumns(
            {
                "old_position": _position_in("previous.ids"),
                "new_position": _position_in("ids"),
            }
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "poll_id",
            "video_id",
            "chart_id",
            "fetched_at",
            old,
            new,
            movement.alias("movement"),
        )
    )


def chart_tenure(polls: DataFrame, max_poll_seconds: int = 2 * HOUR) -> DataFrame:
    """Compute time on chart and position statistics per chart and video.

    Polls are unevenly spaced, so each is weighted by the time until the next, capped at `max_poll_seconds`.
    """
    duration = F.least(
        F.zeroifnull(seconds_between("fetched_at", "next_at")), F.lit(max_poll_seconds)
    )
    position = F.col("position")
    return (
        _polls_with_window_aggregates(polls, next_at=later(F.min, "fetched_at"))
        .select(
            "chart_id",
            "ids",
            duration.alias("seconds"),
            F.explode(F.array_distinct("ids")).alias("video_id"),
        )
        .filter(F.col("video_id").isNotNull())
        .withColumn("position", _position_in("ids"))
        .groupBy("chart_id", "video_id")
        .agg(
            F.count("*").alias("polls"),
            F.min(position).alias("best_position"),
            F.sum("seconds").alias("listed_seconds"),
            F.sum(F.when(position == 1, F.col("seconds")).otherwise(0)).alias(
                "top_seconds"
            ),
            F.try_divide(F.sum(position * F.col("seconds")), F.sum("seconds")).alias(
                "mean_position"
            ),
        )
    )


def chart_spread(polls: DataFrame) -> DataFrame:
    """Count the videos that trended first on one chart and then reached another, with the median lag per chart pair."""
    first_seen = (
        explode_chart_items(polls)
        .groupBy("video_id", "chart_id")
        .agg(F.unix_seconds(F.min("fetched_at")).alias("at"))
    )
    origins = dedup_by_key(first_seen, ["video_id"], ["at", "chart_id"]).toDF(
        "video_id", "origin_chart", "origin_at"
    )
    lags = (
        skew_join(
            first_seen.withColumnRenamed("chart_id", "reached_chart"),
            origins,
            ["video_id"],
        )
        .filter(F.col("reached_chart") != F.col("origin_chart"))
        .withColumn("lag", F.col("at") - F.col("origin_at"))
    )
    return exact_median(lags, ["origin_chart", "reached_chart"], "lag").select(
        "origin_chart",
        "reached_chart",
        F.col("size").alias("videos"),
        F.col("median").alias("median_lag_seconds"),
    )


def chart_position_growth(polls: DataFrame) -> DataFrame:
    """Compute the median next-hour view growth rate, grouped by a video's best hourly position on any chart."""
    hourly_stats = (
        explode_chart_items(polls, "viewcount")
        .withColumn("views", cast_counter("viewcount"))
        .filter(F.col("views") > 0)
        .groupBy("video_id", hour_bucket("fetched_at").alias("hour"))
        .agg(
            F.min("chart_position").alias("chart_position"),
            F.max("views").alias("views"),
        )
        .withColumn(
            "growth",
            F.max("views").over(video_hour_range_window(1, 1)) / F.col("views") - 1,
        )
    )
    return exact_median(hourly_stats, ["chart_position"], "growth").select(
        "chart_position",
        F.col("size").alias("video_hours"),
        F.col("median").alias("median_growth"),
    )


def category_share(polls: DataFrame) -> DataFrame:
    """Count chart slots, videos and channels per category and day. Null keys mark daily and grand totals."""
    slot_counts = (
        explode_chart_items(polls, "category", "channel_id")
        .fillna({"category": "unknown"})
        .groupBy(
            utc_date("fetched_at").alias("poll_date"),
            "category",
            "video_id",
            "channel_id",
        )
        .count()
    )
    totals = slot_counts.rollup("poll_date", "category").agg(
        F.sum("count").alias("slots"),
        F.count_distinct("video_id").alias("videos"),
        F.count_distinct("channel_id").alias("channels"),
    )
    shares = totals.withColumn(
        "slot_share",
        F.col("slots") / F.max("slots").over(Window.partitionBy("poll_date")),
    )
    return ensure_grand_total(
        shares, ["poll_date", "category"], slots=0, videos=0, channels=0, slot_share=1.0
    )


def category_top_tags(polls: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` tags per category by video count, ignoring case and surrounding whitespace."""
    videos = explode_chart_items(polls, "category", "tags").filter(
        F.col("category").isNotNull()
    )
    category_counts = videos.groupBy("category").agg(
        F.count_distinct("video_id").alias("category_videos")
    )
    tag_counts = (
        videos.select("category", "video_id", F.explode("tags").alias("tag"))
        .withColumn("tag", normalise_tag("tag"))
        .filter(F.col("tag").isNotNull())
        .groupBy("category", "tag")
        .agg(F.count_distinct("video_id").alias("videos"))
    )
    return (
        top_k_per_group(tag_counts, ["category"], [F.desc("videos"), "tag"], k)
        .join(category_counts, "category")
        .select(
            "category",
            "rank",
            "tag",
            "videos",
            (F.col("videos") / F.col("category_videos")).alias("video_share"),
        )
    )


def channel_name_collisions(polls: DataFrame) -> DataFrame:
    """Find distinct channels that share a display name and are therefore reported as one channel in Gold."""
    channel_stats = (
        explode_chart_items(polls, "channel", "channel_id")
        .dropna(subset=["channel", "channel_id"])
        .groupBy("channel", "channel_id")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    name_counts = channel_stats.groupBy("channel").agg(
        F.count("*").alias("sharing_channels")
    )
    return skew_join(
        channel_stats, name_counts.filter(F.col("sharing_channels") > 1), ["channel"]
    )
