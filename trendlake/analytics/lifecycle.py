"""Video lifecycle analytics: time to trend, trending duration and metadata history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlake.analytics.observations import (
    get_observations,
    observed_hour,
    get_timestamped_rows,
    join_daily_view_snapshots,
)
from trendlake.functions.times import (
    HOUR,
    add_seconds,
    hours_between,
    parse_published_at,
    seconds_between,
    time_bucket,
    utc_date,
)
from trendlake.operators.dedup import keep_max_by_key
from trendlake.operators.intervals import merge_intervals
from trendlake.operators.running import earlier, later, with_running_aggregates
from trendlake.sources.scratch import materialize, materialize_with_metrics

# A trending session ("spell" in column names) ends when a video is not observed for this long.
SESSION_GAP = 3 * HOUR


def earliest_published_at() -> Column:
    """Return an aggregate expression for the earliest valid publication time in a group of Bronze rows."""
    return F.min(parse_published_at("published_at")).alias("published_at")


def spell_pieces(observed: DataFrame, *aggregates: Column) -> DataFrame:
    """Pre-aggregate observations into one partial session per video and time bucket.

    Buckets are `SESSION_GAP` wide, so a session break cannot occur within one.
    """
    partial_sessions = observed.groupBy(
        "video_id", time_bucket("observed_at", SESSION_GAP).alias("bucket")
    ).agg(
        F.min("observed_at").alias("spell_start"),
        F.max("observed_at").alias("spell_end"),
        F.count("*").alias("observations"),
        F.max("viewcount").alias("peak_views"),
        *aggregates,
    )
    return partial_sessions.drop("bucket")


def merge_sessions(sessions: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge partial or previously computed sessions into continuous trending sessions."""
    base_aggs = (
        F.sum("observations").alias("observations"),
        F.max("peak_views").alias("peak_views"),
    )
    return merge_intervals(
        sessions,
        ["video_id"],
        "spell_start",
        "spell_end",
        SESSION_GAP,
        *base_aggs,
        *aggregates,
    )


def video_lifecycle(bronze: DataFrame) -> DataFrame:
    """Summarize each video's first and last observation, session count, total duration, peak views and time to trend."""
    partial_sessions = spell_pieces(get_observations(bronze), earliest_published_at())
    sessions = merge_sessions(
        partial_sessions, F.min("published_at").alias("published_at")
    )
    return sessions.groupBy("video_id").agg(
        F.min("spell_start").alias("first_seen"),
        F.max("spell_end").alias("last_seen"),
        F.count("*").alias("spells"),
        F.sum(seconds_between("spell_start", "spell_end")).alias("trending_seconds"),
        F.max("peak_views").alias("peak_views"),
        seconds_between(F.min("published_at"), F.min("spell_start")).alias(
            "seconds_to_trend"
        ),
    )


def trending_survival(bronze: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier survival curve for trending session duration, in whole `hours`.

    A simple average would underestimate duration because some sessions are still open. These are `censored`: they count
    as at risk while observed, but never as ended. Sessions that may have started before the observation period are
    excluded. The period ends at the last observation, with each timestamp capped at its `processing_time` because some
    pollers' clocks run ahead.
    """
    partial_sessions = spell_pieces(
        get_observations(bronze),
        F.max(F.least("observed_at", "processing_time")).alias("watched_to"),
    )
    sessions, time_bounds = materialize_with_metrics(
        merge_sessions(
            partial_sessions, F.max("watched_to").alias("watched_to")
        ).select("spell_start", "spell_end", "watched_to"),
        start=F.zeroifnull(F.unix_seconds(F.min("spell_start"))),
        end=F.zeroifnull(F.unix_seconds(F.max("watched_to"))),
    )
    has_ended = F.unix_seconds("spell_end") + SESSION_GAP <= time_bounds["end"]
    # The unpartitioned windows process at most one row per hour of the observation period.
    return (
        sessions.filter(
            F.unix_seconds("spell_start") - SESSION_GAP >= time_bounds["start"]
        )
        .groupBy(hours_between("spell_start", "spell_end").alias("hours"))
        .agg(
            F.count_if(has_ended).alias("ended"),
            F.count_if(~has_ended).alias("censored"),
        )
        .withColumn(
            "at_risk",
            F.sum(F.col("ended") + F.col("censored")).over(
                Window.orderBy(F.desc("hours"))
            ),
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("ended") / F.col("at_risk")).over(
                Window.orderBy("hours")
            ),
        )
    )


def views_at_age(
    bronze: DataFrame, ages: Sequence[int] = (6, 24, 72), tolerance_hours: int = 3
) -> DataFrame:
    """Return each video's view count at fixed ages in hours, so that old and new videos can be compared.

    The value is the latest snapshot within `tolerance_hours` before that age, or null if there is none.
    """
    observed = get_observations(bronze)
    publish_times = materialize(
        observed.groupBy("video_id").agg(earliest_published_at()).dropna()
    )
    targets = publish_times.withColumn("age_hours", F.explode(F.lit(list(ages))))
    window_end = add_seconds("published_at", F.col("age_hours") * HOUR)
    window_start = add_seconds(window_end, -tolerance_hours * HOUR)
    target_days = targets.withColumn(
        "obs_date", F.explode(F.sequence(utc_date(window_start), utc_date(window_end)))
    )
    snapshots_in_window = (
        join_daily_view_snapshots(observed, target_days)
        .filter(F.col("observed_at").between(window_start, window_end))
        .select("video_id", "age_hours", "observed_at", "views")
    )
    latest_snapshots = keep_max_by_key(
        snapshots_in_window, ["video_id", "age_hours"], ["observed_at"]
    )
    return targets.join(latest_snapshots, ["video_id", "age_hours"], "left").drop(
        "published_at"
    )


def trending_cohorts(bronze: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts of videos grouped by first observation date."""
    return (
        get_observations(bronze)
        .select("video_id", "obs_date")
        .distinct()
        .withColumn(
            "cohort_date", F.min("obs_date").over(Window.partitionBy("video_id"))
        )
        .groupBy(
            "cohort_date", F.datediff("obs_date", "cohort_date").alias("days_later")
        )
        .agg(F.count("*").alias("active_videos"))
        .withColumn(
            "cohort_size",
            F.max("active_videos").over(Window.partitionBy("cohort_date")),
        )
        .withColumn("retention", F.col("active_videos") / F.col("cohort_size"))
    )


def _get_change_candidates(bronze: DataFrame) -> DataFrame:
    """Return each video's title and channel at the timestamps where they may have changed.

    An hour with a single title and channel keeps only its earliest timestamp. Grouping by hour bounds the size of each
    collected timestamp set.
    """
    has_single_version = F.count("*").over(Window.partitionBy("video_id", "hour")) == 1
    candidates = (
        get_timestamped_rows(
            bronze.filter(F.col("title").isNotNull() & F.col("channel").isNotNull())
        )
        .groupBy("video_id", observed_hour(), "title", "channel")
        .agg(F.collect_set("observed_at").alias("times"))
        .withColumn(
            "times",
            F.when(has_single_version, F.array(F.array_min("times"))).otherwise(
                F.col("times")
            ),
        )
        .select(
            "video_id",
            "hour",
            F.explode("times").alias("valid_from"),
            "title",
            "channel",
        )
    )
    return keep_max_by_key(
        candidates, ["video_id", "hour", "valid_from"], ["title", "channel"]
    ).drop("hour")


def video_metadata_history(bronze: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title and channel, with version numbers and validity intervals."""
    window_args = (["video_id"], ["valid_from"], utc_date("valid_from"))
    metadata = F.struct("title", "channel")
    previous = earlier(F.max, F.struct("valid_from", metadata.alias("names")))
    with_previous = with_running_aggregates(
        _get_change_candidates(bronze), *window_args, previous=previous
    )
    changes = with_previous.filter(~metadata.eqNullSafe(F.col("previous.names"))).drop(
        "previous"
    )
    versions = with_running_aggregates(
        changes,
        *window_args,
        older=earlier(F.sum, F.lit(1)),
        valid_to=later(F.min, "valid_from"),
    )
    return versions.select(
        "video_id",
        (F.zeroifnull("older") + 1).alias("version_no"),
        "title",
        "channel",
        "valid_from",
        "valid_to",
    )
