"""Shared helpers for the export runners: scratch lakes and the fixed dates used as the current time."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.times import timestamp_or_now
from trendlake.sources.export import Export
from trendlake.sources.lake import Lake
from trendlake.sources.scratch import create_scratch_folder
from trendlake.sources.topics import FolderTopic


def march_midnight(day: int) -> datetime:
    """Return 00:00 UTC on the given day of March 2024, the runners' reference month."""
    return datetime(2024, 3, day, tzinfo=timezone.utc)


def split_messages(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Split the export's messages into those before March 16 and those on or after it."""
    messages = Export(spark, folder).messages
    is_before_cutoff = F.col("msg_timestamp") < timestamp_or_now(march_midnight(16))
    return messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)


def create_empty_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in a scratch directory."""
    return Lake(spark, create_scratch_folder(spark))


def create_empty_topic(lake: Lake) -> FolderTopic:
    """Create a file-backed topic under a newly created lake."""
    return FolderTopic(lake.spark, lake.path("topics", lake.dataset), lake.dataset)


def create_lake_with_bronze(spark: SparkSession, folder: str) -> Lake:
    """Create a lake that reads the export's Bronze table in place."""
    return Lake(
        spark,
        create_scratch_folder(spark),
        bronze_path=Export(spark, folder).path("bronze_observations"),
    )


def create_lake_with_silver(spark: SparkSession, folder: str) -> Lake:
    """Create a lake using `create_lake_with_bronze` and add a writable copy of the export's Silver table."""
    lake = create_lake_with_bronze(spark, folder)
    lake.silver.append(Export(spark, folder).silver)
    return lake


def create_lake_with_copies(spark: SparkSession, folder: str) -> Lake:
    """Create a lake with writable copies of the export's Bronze and Silver tables."""
    export = Export(spark, folder)
    lake = create_empty_lake(spark)
    lake.bronze.append(export.bronze)
    lake.silver.append(export.silver)
    return lake
