"""Hourly and daily view growth metrics for observed videos."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import (
    hourly_views,
    get_observations,
    observed_hour,
    get_view_snapshots,
    get_timestamped_rows,
    video_hour_window,
    video_hour_range_window,
)
from trendlake.functions.counters import array_median
from trendlake.functions.times import HOUR, add_seconds, hours_between, utc_date
from trendlake.operators.joins import skew_join, broadcast_if_small
from trendlake.operators.ranking import top_k_per_group
from trendlake.operators.running import earlier, with_running_aggregates
from trendlake.sources.scratch import materialize


def view_change(views_column: str = "views") -> Column:
    """Return the view delta since the video's previous observed hour, or null for its first hour."""
    return F.col(views_column) - F.lag(views_column).over(video_hour_window())


def hours_elapsed() -> Column:
    """Return the number of hours since the video's previous observed hour, or null for its first hour."""
    return hours_between(F.lag("hour").over(video_hour_window()), "hour")


def hourly_view_delta(bronze: DataFrame) -> DataFrame:
    """Compute views and their delta per video and observed hour. Gaps are not filled and negative deltas are kept."""
    return hourly_views(get_timestamped_rows(bronze)).select(
        "video_id",
        "hour",
        F.col("views").alias("max_views_hour"),
        view_change().alias("view_delta"),
        hours_elapsed().alias("hours_elapsed"),
    )


def compute_growth_updates(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the growth table rows to upsert for the `incoming` hourly views, labelled with their `outcome`.

    `existing` must include the stored rows for the incoming hours and their neighbours on both sides, because a
    late-arriving hour changes the next hour's delta. Other hours may be omitted.
    """
    old_values = F.struct("max_views_hour", "view_delta").alias("before")
    is_incoming = F.bool_or(F.isnull("before"))
    return (
        existing.select(
            "video_id", "hour", F.col("max_views_hour").alias("views"), old_values
        )
        .unionByName(incoming, allowMissingColumns=True)
        .repartition("video_id")
        .groupBy("video_id", "hour")
        .agg(
            F.max("views").alias("max_views_hour"),
            F.max("before").alias("before"),
            is_incoming.alias("arrived"),
        )
        .withColumn("view_delta", view_change("max_views_hour"))
        .withColumn(
            "concerned", F.max("arrived").over(video_hour_window().rowsBetween(-1, 0))
        )
        .filter(
            F.col("concerned")
            & ~F.struct("max_views_hour", "view_delta").eqNullSafe(F.col("before"))
        )
        .withColumn(
            "outcome", F.when(F.col("before").isNull(), "inserted").otherwise("updated")
        )
        .drop("before", "arrived", "concerned")
    )


def hourly_views_filled(bronze: DataFrame, max_gap_hours: int = 24) -> DataFrame:
    """Build an hourly series per video for plotting, linearly interpolating gaps of up to `max_gap_hours`."""
    gap = hours_between("hour", F.lead("hour").over(video_hour_window()))
    segments = hourly_views(get_observations(bronze)).withColumns(
        {
            "length": F.when(gap <= max_gap_hours, gap).otherwise(1),
            "rise": F.zeroifnull(
                F.lead("views").over(video_hour_window()) - F.col("views")
            ).cast("double"),
        }
    )
    step = F.col("step")
    return segments.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    ).select(
        "video_id",
        add_seconds("hour", step * HOUR).alias("hour"),
        (F.col("views") + F.col("rise") * step / F.col("length")).alias("views"),
        (step > 0).alias("interpolated"),
    )


def growth_spikes(
    bronze: DataFrame, factor: float = 3, lookback_hours: int = 12, min_history: int = 6
) -> DataFrame:
    """Find the hours in which a video's view gain exceeded `factor` times its rolling median hourly gain.

    Only gains between consecutive clock hours count, and the lookback window must contain at least `min_history`.
    """
    return (
        hourly_views(get_observations(bronze))
        .withColumn("gain", F.when(hours_elapsed() == 1, view_change()))
        .withColumn(
            "history",
            F.collect_list("gain").over(video_hour_range_window(-lookback_hours, -1)),
        )
        .withColumn(
            "baseline",
            F.when(F.size("history") >= min_history, array_median("history")),
        )
        .filter((F.col("baseline") > 0) & (F.col("gain") > F.col("baseline") * factor))
        .select("video_id", "hour", "gain", "baseline")
    )


def counter_drops(bronze: DataFrame) -> DataFrame:
    """Find view count decreases between a video's consecutive snapshots, which indicate audits or stale responses."""
    with_previous = with_running_aggregates(
        get_view_snapshots(get_observations(bronze)),
        ["video_id"],
        ["observed_at"],
        F.col("obs_date"),
        previous=earlier(F.max, F.struct("observed_at", "views")),
        earlier_peak=earlier(F.max, "views"),
    )
    return with_previous.filter(F.col("views") < F.col("previous.views")).select(
        "video_id",
        "observed_at",
        "views",
        F.col("previous.observed_at").alias("previous_at"),
        F.col("previous.views").alias("previous_views"),
        "earlier_peak",
    )


def daily_top_gainers(bronze: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` videos per day by views gained, with their rank among all videos on the previous day.

    To avoid ranking a whole day, the previous rank is computed as one plus the number of higher-ranked videos.
    """
    previous_day_window = (
        Window.partitionBy("video_id")
        .orderBy(F.unix_date("obs_date"))
        .rangeBetween(-1, -1)
    )
    daily_gains = (
        hourly_views(get_observations(bronze))
        .withColumn("gain", F.zeroifnull(view_change()))
        .groupBy("video_id", utc_date("hour").alias("obs_date"))
        .agg(F.sum("gain").alias("views_gained"))
    )
    top_gainers = top_k_per_group(
        daily_gains.withColumn(
            "previous_gain", F.max("views_gained").over(previous_day_window)
        ),
        ["obs_date"],
        [F.desc("views_gained"), "video_id"],
        k,
    )
    previous_day_gains = daily_gains.select(
        F.date_add("obs_date", 1).alias("obs_date"),
        F.col("video_id").alias("rival_id"),
        F.col("views_gained").alias("rival_gain"),
    )
    is_outranked = (F.col("rival_gain") > F.col("previous_gain")) | (
        (F.col("rival_gain") == F.col("previous_gain"))
        & (F.col("rival_id") < F.col("video_id"))
    )
    previous_ranks = (
        skew_join(
            previous_day_gains,
            top_gainers.filter(F.col("previous_gain").isNotNull()),
            ["obs_date"],
        )
        .groupBy("obs_date", "rank")
        .agg((F.count_if(is_outranked) + 1).alias("previous_rank"))
    )
    return top_gainers.join(previous_ranks, ["obs_date", "rank"], "left").drop(
        "previous_gain"
    )


def dashboard_sample(bronze: DataFrame, per_cohort: int = 20) -> DataFrame:
    """Sample `per_cohort` videos per first-seen date and return their full hourly series.

    Videos are selected by the hash of their id, so the sample is deterministic. `sample_weight` scales it up to the
    cohort size.
    """
    videos = (
        get_observations(bronze)
        .groupBy("video_id")
        .agg(F.min("obs_date").alias("cohort_date"))
    )
    weights = videos.groupBy("cohort_date").agg(
        F.greatest(F.count("*") / per_cohort, F.lit(1)).alias("sample_weight")
    )
    sample = top_k_per_group(
        videos, ["cohort_date"], [F.sha2("video_id", 256)], per_cohort
    )
    weighted_sample = broadcast_if_small(
        materialize(sample.join(weights, "cohort_date"))
    )
    return (
        get_observations(skew_join(bronze, weighted_sample, ["video_id"]))
        .groupBy("video_id", observed_hour(), "cohort_date", "sample_weight")
        .agg(F.max("viewcount").alias("max_views_hour"))
        .select("video_id", "hour", "max_views_hour", "cohort_date", "sample_weight")
    )
