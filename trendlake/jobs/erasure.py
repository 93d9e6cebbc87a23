"""Handle requests to erase a channel from the lake."""

from pyspark.sql import functions as F

from trendlake.jobs.gold import GOLD_TABLES, refresh_gold
from trendlake.sources.lake import Lake
from trendlake.sources.scratch import materialized


def erase_channel(lake: Lake, channel: str) -> list[str]:
    """Delete a channel from Bronze and Silver, and rebuild the Gold tables without it.

    Deletes every row that exactly matches the display name, plus all rows that share a video ID with a match in either
    table, regardless of their channel name. Rows matching the name are deleted last because they identify the videos.
    Rerunning therefore completes an interrupted request without having to retain a list of erased videos.

    The topic, stored reports and live tables are not modified.

    Returns:
        The `retired_folders` of the five tables. Erasure is permanent once those have been deleted.
    """
    matches_channel = F.col("channel").eqNullSafe(channel)
    bronze_df, silver_df = (
        table.read("video_id STRING, channel STRING")
        for table in (lake.bronze, lake.silver)
    )
    ids_df = (
        bronze_df.union(silver_df)
        .filter(matches_channel)
        .select(F.col("video_id").alias("erased_id"))
        .distinct()
    )
    with materialized(lake.spark, ids_df) as erased_ids_df:
        # EXISTS treats a null ID as a non-match, which lets Spark use a regular join.
        matches_video_id = erased_ids_df.filter(
            F.col("erased_id") == F.col("video_id").outer()
        ).exists()
        lake.bronze.delete(matches_video_id & ~matches_channel)
        lake.silver.delete(matches_video_id | matches_channel)
    lake.bronze.delete(matches_channel)
    refresh_gold(lake)
    tables = (lake.bronze, lake.silver, *map(lake.gold, GOLD_TABLES))
    return [folder for table in tables for folder in table.retired_folders()]
