"""Bronze compaction and retention jobs."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.observations import with_observed_at
from trendlake.functions.times import (
    as_utc,
    timestamp_or_now,
    parse_ingested_at,
    with_run_timestamp,
    utc_date,
)
from trendlake.jobs.checks import require_row_count
from trendlake.session import small_tasks
from trendlake.sources.lake import BRONZE_LAYOUT, AnyTable

# Maps each column of the expired-row summary to the aggregate that merges its partial results.
_SUMMARY_AGGREGATES = {
    "expired_rows": F.sum,
    "first_seen": F.min,
    "last_seen": F.max,
    "min_views": F.min,
    "max_views": F.max,
    "max_likes": F.max,
}


def compact_bronze(bronze: AnyTable, compacted: AnyTable) -> None:
    """Deduplicate Bronze into a table partitioned by `obs_date`, counting each message's occurrences in `copies`.

    Files are sorted by video, which compresses well and lets a single-video lookup skip most row groups.
    """
    source_df = bronze.read()
    deduped_df = (
        source_df.groupBy(
            *(name for name in source_df.columns if name != "processing_time")
        )
        .agg(
            F.min("processing_time").alias("processing_time"),
            F.count("*").alias("copies"),
        )
        .withColumn("obs_date", utc_date(parse_ingested_at("ingested_at")))
    )
    # Unlike a repartition, a rebalance splits a skewed date partition across as many tasks as needed.
    sorted_df = deduped_df.hint("rebalance", "obs_date").sortWithinPartitions(
        "obs_date", "video_id", "ingested_at"
    )
    with small_tasks(source_df):
        compacted.overwrite(sorted_df, partition_by=["obs_date"])
    (total_copies,) = (
        compacted.read("copies BIGINT").select(F.zeroifnull(F.sum("copies"))).first()
    )
    require_row_count("Copies in the compacted table", total_copies, source_df.count())


def _combine_summaries(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    aggs = (
        agg_func(name).alias(name) for name, agg_func in _SUMMARY_AGGREGATES.items()
    )
    return partials_df.groupBy("video_id", "obs_date").agg(*aggs, *extra_aggs)


def _summarise(bronze_df: DataFrame) -> DataFrame:
    partials_df = with_observed_at(bronze_df).withColumns(
        {
            "obs_date": utc_date("observed_at"),
            "expired_rows": F.lit(1),
            "first_seen": F.col("observed_at"),
            "last_seen": F.col("observed_at"),
            "min_views": F.col("viewcount"),
            "max_views": F.col("viewcount"),
            "max_likes": F.col("likecount"),
        }
    )
    return _combine_summaries(partials_df, F.max("written_at").alias("written_at"))


def _is_summarised(summary: AnyTable) -> Column:
    """Return a predicate for rows that a previous run already summarised.

    A row matches if it landed before that run's cutoff and its file already existed at the time.
    """
    if not summary.exists():
        return F.lit(False)
    runs_df = summary.read("written_at TIMESTAMP, cutoff TIMESTAMP")
    # Collect epoch microseconds, because PySpark converts timestamps to the driver's local time zone.
    (last_run,) = runs_df.select(
        F.max(F.array(F.unix_micros("written_at"), F.unix_micros("cutoff")))
    ).first()
    if last_run is None:
        return F.lit(False)
    return (F.unix_micros("written_at") <= last_run[0]) & (
        F.unix_micros("processing_time") < last_run[1]
    )


def expire_bronze(
    bronze: AnyTable,
    summary: AnyTable,
    cutoff: datetime,
    retained: AnyTable | None = None,
) -> list[str]:
    """Replace rows that landed before `cutoff` with a summary per video and day; see `expired_summary`.

    Only date partitions up to the cutoff are read, and only files that were read are replaced, so the Bronze stream can
    keep running. The summary is written first and records a high-water mark, so retrying an interrupted run neither
    loses nor double-counts rows.

    Args:
        retained: Optional target table for unexpired rows. If given, `bronze` is left unchanged.

    Returns:
        The table's `retired_folders`. Deleting them reclaims the storage used by the expired rows.
    """
    if as_utc(cutoff) > datetime.now(timezone.utc):
        raise ValueError(
            f"Rows can still land before {cutoff}; the cutoff must be in the past"
        )
    is_expired = F.col("processing_time") < timestamp_or_now(cutoff)
    candidates_df = bronze.read(
        partitions=F.col(BRONZE_LAYOUT.name) <= utc_date(timestamp_or_now(cutoff))
    )

    expired_df = candidates_df.withColumn(
        "written_at", F.col("_metadata.file_modification_time")
    ).filter(is_expired)
    unsummarised_df = expired_df.filter(~_is_summarised(summary))
    if not summary.exists() or not unsummarised_df.isEmpty():
        with small_tasks(candidates_df):
            summary.append(
                with_run_timestamp(_summarise(unsummarised_df), "cutoff", cutoff)
            )
    if retained:
        retained.overwrite(bronze.read().filter(~is_expired))
    else:
        bronze.delete(is_expired, among=candidates_df)
    return (retained or bronze).retired_folders()


def expired_summary(summary: AnyTable) -> DataFrame:
    """Return expired row counts and min/max values per video and observation date, across all `expire_bronze` runs."""
    return _combine_summaries(summary.read())
