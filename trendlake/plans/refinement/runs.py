"""Runs that refine Bronze into Silver and Gold, and that maintain those tables."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.analytics import growth, lifecycle
from trendlake.analytics.silver import STATE_COLUMNS
from trendlake.functions.times import timestamp_or_now
from trendlake.jobs import daily, erasure, gold, maintenance, operations, silver
from trendlake.jobs.progress import get_max_timestamp
from trendlake.plans.trial import (
    create_empty_lake,
    create_empty_topic,
    create_lake_with_bronze,
    create_lake_with_copies,
    create_lake_with_silver,
    march_midnight,
)
from trendlake.schemas import BRONZE
from trendlake.sources.export import Export
from trendlake.sources.lake import AnyTable


def create_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Run the initial Silver load on March 15, creating the table from each video's first observation."""
    lake = create_lake_with_bronze(spark, folder)
    silver.refresh_silver(lake, march_midnight(15))
    return lake.silver.read()


def refresh_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh an existing Silver table on March 15, inserting the videos it is missing."""
    lake = create_lake_with_silver(spark, folder)
    silver.refresh_silver(lake, march_midnight(15))
    return lake.silver.read()


def incremental_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh Silver incrementally on March 14 and 15. The second run reads only rows ingested since the first."""
    bronze = Export(spark, folder).bronze
    lake = create_empty_lake(spark)
    before_cutoff = F.col("processing_time") < timestamp_or_now(march_midnight(14))
    for batch_filter, run_time in (
        (before_cutoff, march_midnight(14)),
        (~before_cutoff, march_midnight(15)),
    ):
        lake.bronze.append(bronze.filter(batch_filter))
        silver.refresh_silver_incrementally(lake, run_time)
    return lake.silver.read()


def merge_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    """Run the plain insert-only merge on March 15 and 16. Each run inserts one malformed row."""
    lake = create_lake_with_silver(spark, folder)
    silver.refresh_silver_unordered(lake, march_midnight(15))
    silver.refresh_silver_unordered(lake, march_midnight(16))
    return lake.silver.read()


def silver_catch_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill Silver in a single pass, with the same result as one run after each day of Bronze data."""
    lake = create_lake_with_bronze(spark, folder)
    max_processing_time = get_max_timestamp(
        lake.bronze, "processing_time"
    ) or march_midnight(14)
    silver.catch_up_silver(lake, max_processing_time + timedelta(days=1))
    return lake.silver.read()


def upsert_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each video's latest observation into Silver, and return its state and merge outcome."""
    return silver.upsert_silver(
        create_lake_with_silver(spark, folder), march_midnight(15)
    ).select(*STATE_COLUMNS, "outcome")


def refresh_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the three Gold tables and return their union, with each row's source table in `gold_table`."""
    lake = create_lake_with_silver(spark, folder)
    gold.refresh_gold(lake)
    dfs = (
        lake.gold(name).read().select(F.lit(name).alias("gold_table"), "*")
        for name in gold.GOLD_TABLES
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def read_gold_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold and read the table that a dashboard calls "Trending Leaderboard"."""
    lake = create_lake_with_silver(spark, folder)
    gold.refresh_gold(lake)
    return gold.read_gold(lake, "Trending Leaderboard")


def refresh_all(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily refresh of Silver and then Gold on March 15. Returns the channel performance table."""
    lake = create_lake_with_silver(spark, folder)
    daily.refresh_all(lake, march_midnight(15))
    return gold.read_gold(lake, "Channel Performance")


def responses_to_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Process the raw API responses through every layer of an empty lake. Returns the hourly growth table."""
    lake = create_empty_lake(spark)
    daily.responses_to_gold(Export(spark, folder).stream("api_responses"), lake)
    return gold.read_gold(lake, "Hourly Growth")


def incremental_hourly_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Write hourly growth up to March 14, merge in the rows ingested since, and return the changed rows."""
    bronze = Export(spark, folder).bronze
    lake = create_empty_lake(spark)
    before_cutoff = F.col("processing_time") < timestamp_or_now(march_midnight(14))
    gold.merge_observed_growth(lake, bronze.filter(before_cutoff))
    return gold.merge_observed_growth(lake, bronze.filter(~before_cutoff))


def video_metadata_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the version history of each video's title and channel name."""
    history = lifecycle.video_metadata_history(Export(spark, folder).bronze)
    return gold.store_report(
        create_empty_lake(spark), "video_metadata_history", history
    )


def dashboard_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Write the hourly time series for a sample of twenty videos per first-seen date."""
    sample = growth.dashboard_sample(Export(spark, folder).bronze)
    return gold.store_report(create_empty_lake(spark), "dashboard_sample", sample)


def compact_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite Bronze partitioned by observation date, deduplicating redelivered messages."""
    lake = create_lake_with_bronze(spark, folder)
    compacted_table = lake.table("bronze", "compacted")
    maintenance.compact_bronze(lake.bronze, compacted_table)
    return compacted_table.read(f"{BRONZE}, copies BIGINT, obs_date DATE")


def expire_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Write a Bronze table without the rows ingested before March 8, and return a summary of the expired rows."""
    lake = create_lake_with_bronze(spark, folder)
    maintenance.expire_bronze(
        lake.bronze,
        lake.expired,
        march_midnight(8),
        retained=lake.table("bronze", lake.dataset),
    )
    return maintenance.expired_summary(lake.expired)


def operate_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily pipeline on copies of Bronze and Silver on March 16, 17 and 18, and return the run log."""
    messages = Export(spark, folder).messages
    lake = create_lake_with_copies(spark, folder)
    topic = create_empty_topic(lake)
    sent_at = F.col("msg_timestamp")
    run_day = (
        F.when(sent_at < timestamp_or_now(march_midnight(16)), 16)
        .when(sent_at < timestamp_or_now(march_midnight(17)), 17)
        .otherwise(18)
    )
    for day in (16, 17, 18):
        topic.mirror(messages.filter(run_day == day))
        operations.run_lake(topic, lake, march_midnight(day))
    return operations.run_log(lake).read()


def erase_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Erase Silver's largest channel from copies of the tables, and count each video's erased and remaining rows."""
    export = Export(spark, folder)
    lake = create_lake_with_copies(spark, folder)
    gold.refresh_gold(lake)
    channel_counts = (
        export.silver.filter(F.col("channel").isNotNull()).groupBy("channel").count()
    )
    if largest := channel_counts.orderBy(F.desc("count"), "channel").first():
        erasure.erase_channel(lake, largest["channel"])

    def read_video_ids(table: AnyTable) -> DataFrame:
        return table.read("video_id STRING")

    remaining_dfs = {
        "bronze_kept": read_video_ids(lake.bronze),
        "silver_kept": read_video_ids(lake.silver),
        "leaderboard_kept": read_video_ids(lake.gold("trending_leaderboard")),
    }
    dfs = {
        "bronze_before": export.bronze,
        "silver_before": export.silver,
        **remaining_dfs,
    }
    labelled_dfs = (
        df.select("video_id", F.lit(name).alias("origin")) for name, df in dfs.items()
    )
    unioned = reduce(DataFrame.union, labelled_dfs)
    counts = unioned.groupBy("video_id").agg(
        *(F.count_if(F.col("origin") == name).alias(name) for name in dfs)
    )
    erased_counts = (
        F.expr(f"{layer}_before - {layer}_kept AS {layer}_erased")
        for layer in ("bronze", "silver")
    )
    return counts.select("video_id", *erased_counts, *remaining_dfs)
