"""Streaming jobs for the live video tables. Final results do not depend on batch boundaries or late arrival."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.analytics.lifecycle import SESSION_GAP, merge_sessions, spell_pieces
from trendlake.analytics.observations import get_observations, observed_hour
from trendlake.analytics.silver import current_state
from trendlake.functions.times import add_seconds
from trendlake.operators.dedup import keep_max_by_key
from trendlake.operators.ranking import top_k_per_group
from trendlake.sources.lake import Lake
from trendlake.sources.live import LiveTable
from trendlake.sources.messages import decode_messages
from trendlake.sources.staging import WriteId
from trendlake.sources.tables import empty_dataframe
from trendlake.sources.topics import Topic
from trendlake.streaming.sinks import process_stream, upsert_stream

VIEW_COUNT_MILESTONES = (100_000, 1_000_000, 10_000_000)


def current_videos_table(lake: Lake) -> LiveTable:
    """Return the table holding the latest message for each video, with typed columns."""
    schema = """
        video_id STRING, title STRING, channel STRING, published_at TIMESTAMP,
        viewcount BIGINT, likecount BIGINT, observed_at TIMESTAMP
    """
    return lake.bucketed("silver", "current_videos", schema, "video_id")


def upsert_current_videos(
    topic: Topic, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert from the topic into `current_videos_table`. Late messages never overwrite newer records."""
    checkpoint = lake.checkpoint("current_videos")
    latest_records = current_state(decode_messages(topic.stream(checkpoint)))
    return upsert_stream(
        latest_records, current_videos_table(lake), ["video_id"], checkpoint, every
    )


def new_videos_table(lake: Lake) -> LiveTable:
    """Return the table of videos that were unknown when they first appeared in the topic."""
    schema = "video_id STRING, first_message_at TIMESTAMP, messages BIGINT"
    return lake.bucketed("gold", "new_videos", schema, "video_id")


def announce_new_videos(
    topic: Topic, known: Sequence[DataFrame], lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert videos absent from all `known` tables into `new_videos_table`, with their message counts.

    Known IDs are snapshotted on the first run, so a video still counts as new after it is added to those tables.
    """
    checkpoint = lake.checkpoint("new_videos")
    known_ids = lake.table("state", "known_videos")
    ids = (df.select("video_id") for df in known)
    known_ids.create_if_absent(
        reduce(
            DataFrame.union, ids, empty_dataframe(lake.spark, "video_id STRING")
        ).distinct()
    )
    message_stats = (
        decode_messages(
            topic.stream(checkpoint), "video_id STRING", keep=["msg_timestamp"]
        )
        .filter(F.col("video_id").isNotNull())
        .groupBy("video_id")
        .agg(
            F.min("msg_timestamp").alias("first_message_at"),
            F.count("*").alias("messages"),
        )
    )

    def upsert_new_videos(videos: DataFrame, write_id: WriteId) -> None:
        new_videos = videos.join(
            known_ids.read("video_id STRING"), "video_id", "left_anti"
        )
        new_videos_table(lake).upsert(new_videos, ["video_id"], write_id)

    return process_stream(message_stats, upsert_new_videos, checkpoint, every)


def hourly_views_table(lake: Lake) -> LiveTable:
    """Return the table of observation counts, min/max views and max likes per video and hour."""
    schema = """
        video_id STRING, hour TIMESTAMP, observations BIGINT, min_views BIGINT, max_views BIGINT, max_likes BIGINT
    """
    return lake.dated("gold", "hourly_views", schema, "hour")


def maintain_hourly_views(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Incrementally update `hourly_views_table` from a stream of Bronze rows."""
    by_video_hour = get_observations(bronze).groupBy("video_id", observed_hour())
    hourly_stats = by_video_hour.agg(
        F.count("*").alias("observations"),
        F.min("viewcount").alias("min_views"),
        F.max("viewcount").alias("max_views"),
        F.max("likecount").alias("max_likes"),
    )
    checkpoint = lake.checkpoint("hourly_views")
    return upsert_stream(
        hourly_stats, hourly_views_table(lake), ["video_id", "hour"], checkpoint, every
    )


def milestones_table(lake: Lake) -> LiveTable:
    """Return the table recording when each video was first observed at or above each view count milestone.

    `seen_below` is true if the video was previously observed below the milestone.
    """
    schema = "video_id STRING, milestone BIGINT, reached_at TIMESTAMP, views BIGINT, seen_below BOOLEAN"
    return lake.bucketed("gold", "view_milestones", schema, "video_id")


def maintain_milestones(
    bronze: DataFrame,
    lake: Lake,
    every: str | None = None,
    milestones: Sequence[int] = VIEW_COUNT_MILESTONES,
) -> StreamingQuery:
    """Incrementally update `milestones_table`. State holds one row per video and is corrected by late data."""
    ordering_key = F.struct(
        (-F.unix_seconds("observed_at")).alias("earliness"),
        F.col("observed_at").alias("reached_at"),
        F.col("viewcount").alias("views"),
    )
    crossings_by_milestone = F.map_from_arrays(
        F.lit(list(milestones)).cast("array<bigint>"),
        F.array(
            *(
                F.max(F.when(F.col("viewcount") >= milestone, ordering_key))
                for milestone in milestones
            )
        ),
    )
    reached_milestones = (
        get_observations(bronze)
        .groupBy("video_id")
        .agg(
            F.min("observed_at").alias("first_seen"),
            crossings_by_milestone.alias("crossings"),
        )
        .select(
            "video_id",
            "first_seen",
            F.explode("crossings").alias("milestone", "crossing"),
        )
        .filter(F.col("crossing").isNotNull())
        .select("*", "crossing.reached_at", "crossing.views")
        .withColumn("seen_below", F.col("first_seen") < F.col("reached_at"))
    )
    checkpoint = lake.checkpoint("view_milestones")
    return upsert_stream(
        reached_milestones,
        milestones_table(lake),
        ["video_id", "milestone"],
        checkpoint,
        every,
    )


def leaderboard_table(lake: Lake) -> LiveTable:
    """Return the table of the most viewed videos per hour."""
    schema = "hour TIMESTAMP, rank BIGINT, video_id STRING, title STRING, viewcount BIGINT, likecount BIGINT"
    return lake.dated("gold", "hourly_leaderboard", schema, "hour")


def _get_hourly_top_videos(df: DataFrame, k: int) -> DataFrame:
    order_cols = ["viewcount", "likecount", "title"]
    deduped = keep_max_by_key(
        df.select("hour", "video_id", *order_cols), ["video_id", "hour"], order_cols
    )
    return top_k_per_group(
        deduped,
        ["hour"],
        [F.desc("viewcount"), F.desc_nulls_last("likecount"), "video_id"],
        k,
    )


def maintain_leaderboard(
    bronze: DataFrame, lake: Lake, every: str | None = None, k: int = 10
) -> StreamingQuery:
    """Maintain the top `k` videos per hour in `leaderboard_table`.

    A video's hourly maximum never decreases, so it can only re-enter the top `k` with a higher-ranking observation.
    The stored top `k` rows are therefore the only state required.
    """
    table = leaderboard_table(lake)

    def update_leaderboard(candidates: DataFrame, write_id: WriteId) -> None:
        partitions = table.partitions_of(candidates)
        table.replace(
            _get_hourly_top_videos(table.read(partitions).unionByName(candidates), k),
            partitions,
            write_id,
        )

    stream = get_observations(bronze).select(
        observed_hour(), "video_id", "title", "viewcount", "likecount"
    )
    checkpoint = lake.checkpoint("hourly_leaderboard")
    return process_stream(
        stream,
        update_leaderboard,
        checkpoint,
        every,
        reduce_batch=lambda df: _get_hourly_top_videos(df, k),
    )


def spells_table(lake: Lake) -> LiveTable:
    """Return the table of each video's trending sessions (continuous periods on the charts), including open ones."""
    schema = "video_id STRING, spell_start TIMESTAMP, spell_end TIMESTAMP, observations BIGINT, peak_views BIGINT"
    return lake.dated("gold", "trending_spells", schema, "spell_end")


def maintain_spells(
    bronze: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Incrementally sessionize observations into `spells_table`.

    Spark's session windows emit a session only after the watermark closes it. Merging each micro-batch with the
    stored sessions also exposes open sessions, and lets an arbitrarily late row extend a session or merge two.
    The table is partitioned by session end date, so a batch reads and rewrites only the partitions from
    `SESSION_GAP` before its earliest row onward.
    """
    table = spells_table(lake)

    def merge_batch(partial_sessions: DataFrame, write_id: WriteId) -> None:
        partitions = table.partitions_from(
            partial_sessions.select(
                add_seconds("spell_start", -SESSION_GAP).alias("spell_end")
            )
        )
        table.replace(
            merge_sessions(table.read(partitions).unionByName(partial_sessions)),
            partitions,
            write_id,
        )

    stream = get_observations(bronze).select("video_id", "observed_at", "viewcount")
    return process_stream(
        stream,
        merge_batch,
        lake.checkpoint("trending_spells"),
        every,
        reduce_batch=spell_pieces,
    )
