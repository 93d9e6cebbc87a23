"""Channel graph analytics: chart co-occurrence and alias resolution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.operators.communities import detect_communities
from trendlake.operators.components import connected_components
from trendlake.operators.joins import skew_join
from trendlake.operators.pagerank import pagerank
from trendlake.sources.scratch import materialize


def _count_channel_sets(polls: DataFrame) -> DataFrame:
    """Count the `polls` per chart and distinct sorted set of `channels`."""
    channels = F.sort_array(
        F.array_except("chart_items.snippet.channelid", F.array(F.lit(None)))
    )
    return polls.groupBy("chart_id", channels.alias("channels")).agg(
        F.count("*").alias("polls")
    )


def _count_polls_by_channel(channel_sets: DataFrame) -> DataFrame:
    exploded = channel_sets.select(F.explode("channels").alias("node"), "polls")
    return exploded.groupBy("node").agg(F.sum("polls").alias("polls"))


def _explode_channel_pairs(channel_sets: DataFrame) -> DataFrame:
    """Explode each channel set into unordered pairs. Fan-out is bounded by chart length: 45 rows for a top ten."""
    exploded = channel_sets.select(
        "*", F.posexplode("channels").alias("index", "channel_a")
    )
    remaining_channels = F.slice("channels", F.col("index") + 2, F.size("channels"))
    return exploded.select(
        "chart_id",
        "polls",
        "channel_a",
        F.explode(remaining_channels).alias("channel_b"),
    )


def _build_cooccurrence_graph(polls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all channel nodes and the bidirectional edges between them, weighted by the number of shared polls."""
    channel_sets = materialize(_count_channel_sets(polls))
    pairs = materialize(
        _explode_channel_pairs(channel_sets)
        .groupBy("channel_a", "channel_b")
        .agg(F.sum("polls").alias("weight"))
    )
    edges = pairs.union(pairs.select("channel_b", "channel_a", "weight")).toDF(
        "src", "dst", "weight"
    )
    return _count_polls_by_channel(channel_sets).select("node"), edges


def co_trending_channels(polls: DataFrame) -> DataFrame:
    """Return channel pairs that co-occur in a poll, with their shared poll and chart counts and Jaccard index."""
    channel_sets = _count_channel_sets(polls)
    pairs = (
        _explode_channel_pairs(channel_sets)
        .groupBy("channel_a", "channel_b")
        .agg(
            F.sum("polls").alias("shared_polls"),
            F.count_distinct("chart_id").alias("shared_charts"),
        )
    )
    for side in ("channel_a", "channel_b"):
        pairs = skew_join(
            pairs,
            _count_polls_by_channel(channel_sets).toDF(side, f"{side}_polls"),
            [side],
        )
    union_size = (
        F.col("channel_a_polls") + F.col("channel_b_polls") - F.col("shared_polls")
    )
    return pairs.withColumn("jaccard", F.col("shared_polls") / union_size).drop(
        "channel_a_polls", "channel_b_polls"
    )


def channel_centrality(polls: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each channel's PageRank in the co-occurrence graph."""
    return pagerank(*_build_cooccurrence_graph(polls), iterations).withColumnRenamed(
        "node", "channel_id"
    )


def channel_communities(polls: DataFrame) -> DataFrame:
    """Detect communities of channels that co-occur more often than expected from their overall frequency.

    A community is identified by its minimum channel id. An isolated channel forms its own community.
    """
    nodes, edges = _build_cooccurrence_graph(polls)
    members = nodes.join(detect_communities(edges), "node", "left").select(
        F.col("node").alias("channel_id"),
        F.coalesce("community", "node").alias("community"),
    )
    communities = members.groupBy("community").agg(
        F.min("channel_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(members, communities, ["community"]).drop("community")


def channel_alias_groups(bronze: DataFrame) -> DataFrame:
    """Group the display names of renamed channels by transitively linking names that share a video."""
    video_channels = materialize(
        bronze.select("video_id", "channel").dropna().distinct()
    )
    # Linking each of a video's channel names to the minimum name is enough to connect them all.
    anchors = video_channels.groupBy("video_id").agg(F.min("channel").alias("anchor"))
    edges = materialize(
        skew_join(video_channels, anchors, ["video_id"])
        .groupBy("channel", "anchor")
        .count()
    )
    roots = connected_components(
        edges.select(F.col("channel").alias("src"), F.col("anchor").alias("dst"))
    )

    anchor_video_count = F.sum(
        F.when(F.col("channel") == F.col("anchor"), F.col("count"))
    )
    aliases = (
        edges.groupBy("channel")
        .agg(anchor_video_count.alias("videos"))
        .join(roots.withColumnRenamed("node", "channel"), "channel", "left")
        .select("channel", F.coalesce("root", "channel").alias("group_name"), "videos")
    )
    groups = aliases.groupBy("group_name").agg(
        F.count("*").alias("group_size"), F.sum("videos").alias("group_videos")
    )
    return skew_join(aliases.drop("videos"), groups, ["group_name"])


def _find_channel_candidates(
    videos: DataFrame, lookup: DataFrame, join_key: str, rule: str
) -> DataFrame:
    """Return the count and minimum of the candidate channel ids for each video that matches `lookup` on `join_key`."""
    ids = skew_join(
        videos, lookup.select(join_key, "channel_id").distinct(), [join_key]
    ).select("video_id", "channel_id")
    matches = (
        ids.distinct()
        .groupBy("video_id")
        .agg(F.min("channel_id").alias("least"), F.count("*").alias("candidates"))
    )
    return matches.withColumn("matched_by", F.lit(rule))


def resolve_channel_ids(bronze: DataFrame, polls: DataFrame) -> DataFrame:
    """Resolve each Bronze video's stable `channel_id` from the poll archive, as messages only carry a display name.

    Matching rules are tried in order, and `matched_by` records the first that finds any `candidates`: "video" matches
    on video id, "name" on any channel name the video has had, and "alias" on an alias from `channel_alias_groups`.
    Unmatched videos get "none". The id is null unless there is exactly one candidate.
    """
    items = polls.select(F.explode("chart_items").alias("item")).select(
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.channeltitle").alias("channel"),
        F.col("item.snippet.channelid").alias("channel_id"),
    )
    lookup = materialize(items.filter(F.col("channel_id").isNotNull()).distinct())
    bronze_pairs = materialize(
        bronze.select("video_id", "channel")
        .filter(F.col("video_id").isNotNull())
        .distinct()
    )
    videos = bronze_pairs.select("video_id").distinct()
    video_channels = bronze_pairs.dropna()
    groups = materialize(
        channel_alias_groups(video_channels).select("channel", "group_name")
    )

    by_video = _find_channel_candidates(videos, lookup, "video_id", "video")
    by_name = _find_channel_candidates(
        video_channels.join(by_video, "video_id", "left_anti"),
        lookup,
        "channel",
        "name",
    )
    direct_matches = materialize(by_video.union(by_name))
    unmatched = skew_join(
        video_channels.join(direct_matches, "video_id", "left_anti"),
        groups,
        ["channel"],
    )
    by_alias = _find_channel_candidates(
        unmatched, skew_join(lookup, groups, ["channel"]), "group_name", "alias"
    )
    return videos.join(direct_matches.union(by_alias), "video_id", "left").select(
        "video_id",
        F.when(F.col("candidates") == 1, F.col("least")).alias("channel_id"),
        F.coalesce("matched_by", F.lit("none")).alias("matched_by"),
        F.zeroifnull("candidates").alias("candidates"),
    )
