"""Reports on video titles: trending terms and the impact of title changes on views."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import (
    get_observations,
    observed_hour,
    video_hour_range_window,
)
from trendlake.functions.text import title_terms
from trendlake.operators.ranking import top_k_per_group


def rising_title_terms(bronze: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` title terms per day by day-over-day increase in video count."""
    previous_day_window = (
        Window.partitionBy("term").orderBy(F.unix_date("obs_date")).rangeBetween(-1, -1)
    )
    increase = F.col("videos") - F.col("previous_videos")
    rising_terms = (
        get_observations(bronze.filter(F.col("title").isNotNull()))
        .select("obs_date", "video_id", "title")
        .distinct()
        .withColumn("term", F.explode(title_terms("title")))
        .groupBy("obs_date", "term")
        .agg(F.count_distinct("video_id").alias("videos"))
        .withColumn(
            "previous_videos", F.zeroifnull(F.max("videos").over(previous_day_window))
        )
        .filter(increase > 0)
    )
    ranked = top_k_per_group(rising_terms, ["obs_date"], [increase.desc(), "term"], k)
    return ranked.select("obs_date", "rank", "term", "videos", "previous_videos")


def title_change_impact(bronze: DataFrame, span_hours: int = 3) -> DataFrame:
    """Compare the views gained in the `span_hours` before and after each change in a video's end-of-hour title.

    The hour of the change is excluded from both spans. A gain is null unless both ends of its span were observed, and
    `lift` is the ratio of the gain after to the gain before.
    """

    def value_at(column: str, offset_hours: int) -> Column:
        return F.max(column).over(video_hour_range_window(offset_hours, offset_hours))

    timestamped_title = F.when(
        F.col("title").isNotNull(), F.struct("last_seen", "title")
    )
    return (
        get_observations(bronze)
        .groupBy("video_id", observed_hour(), "title")
        .agg(F.max("viewcount").alias("views"), F.max("observed_at").alias("last_seen"))
        .groupBy("video_id", "hour")
        .agg(
            F.max("views").alias("views"),
            F.max(timestamped_title)["title"].alias("title"),
        )
        .select(
            "video_id",
            "hour",
            value_at("title", -1).alias("old_title"),
            F.col("title").alias("new_title"),
            (value_at("views", -1) - value_at("views", -1 - span_hours)).alias(
                "gain_before"
            ),
            (value_at("views", span_hours) - F.col("views")).alias("gain_after"),
        )
        .filter(F.col("old_title") != F.col("new_title"))
        .withColumn(
            "lift",
            F.when(
                F.col("gain_before") > 0, F.col("gain_after") / F.col("gain_before")
            ),
        )
    )
