"""Jobs that write the Silver table."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.silver import (
    RECENCY_ORDER,
    get_first_day_observations,
    get_first_observations,
    get_video_observations,
    cast_to_silver_types,
    upsert_latest,
)
from trendlake.functions.times import (
    DAY,
    timestamp_or_now,
    with_run_timestamp,
    time_bucket,
)
from trendlake.jobs.progress import get_max_timestamp
from trendlake.operators.dedup import dedup_by_key
from trendlake.operators.joins import skew_join, broadcast_if_small, find_unmatched_rows
from trendlake.schemas import BRONZE, SILVER, SILVER_COLUMNS
from trendlake.session import small_splits, small_tasks, repartition_by_key
from trendlake.sources.lake import AnyTable, Lake
from trendlake.sources.scratch import materialize, materialized
from trendlake.streaming.sinks import start_stream


def merge_insert_only(
    source_df: DataFrame, target: AnyTable, keys: Sequence[str]
) -> None:
    """Insert source rows whose key is not in the target, creating it if needed. Existing rows are never updated.

    Null keys never match, so those rows are inserted on every merge.
    """
    if not target.create_if_absent(source_df):
        target.insert_unmatched(source_df, keys)


def _small_merge_tasks(
    bronze_df: DataFrame, lake: Lake
) -> AbstractContextManager[None]:
    """Return a `small_tasks` context for a merge, which may shuffle as many videos as Bronze and Silver have rows."""
    return (
        small_tasks(bronze_df, lake.silver.read(SILVER))
        if lake.silver.exists()
        else small_tasks(bronze_df)
    )


def _insert_videos(videos_df: DataFrame, lake: Lake, clock: datetime | None) -> None:
    merge_insert_only(
        with_run_timestamp(videos_df, "ingestion_time", clock),
        lake.silver,
        ["video_id"],
    )


def _insert_first_observations(
    bronze_df: DataFrame, lake: Lake, clock: datetime | None
) -> None:
    """Insert the first observations of new videos, filtering by id first so only their rows are cast and compared."""
    if not lake.silver.exists():
        with small_tasks(bronze_df):
            _insert_videos(get_first_observations(bronze_df), lake, clock)
        return
    bronze_ids_df = bronze_df.select("video_id").dropna().distinct()
    unmatched_df = find_unmatched_rows(
        bronze_ids_df, lake.silver.read("video_id STRING"), ["video_id"]
    )
    with _small_merge_tasks(bronze_df, lake), materialized(
        lake.spark, unmatched_df
    ) as new_ids_df:
        new_rows_df = skew_join(
            bronze_df, broadcast_if_small(new_ids_df), ["video_id"], "left_semi"
        )
        videos_df = with_run_timestamp(
            get_first_observations(new_rows_df), "ingestion_time", clock
        )
        if lake.table_format == "delta":
            # Delta allows concurrent runs, so use a merge to guard against duplicate inserts.
            lake.silver.insert_unmatched(videos_df, ["video_id"])
        else:
            lake.silver.append(videos_df)


def refresh_silver(lake: Lake, clock: datetime | None = None) -> None:
    """Insert the first observation of each Bronze video that is not yet in Silver. Idempotent."""
    _insert_first_observations(lake.bronze.read(BRONZE), lake, clock)


def refresh_silver_incrementally(lake: Lake, clock: datetime | None = None) -> None:
    """Refresh Silver from only the Bronze files that previous incremental runs have not processed.

    The result matches `refresh_silver`, since every video in the processed files is already in Silver, but the cost
    scales with the new rows instead of the full history.
    """
    with small_splits(lake.spark):
        start_stream(
            lake.bronze.stream(BRONZE, batch_bytes=None),
            lambda batch_df, _: _insert_first_observations(batch_df, lake, clock),
            lake.checkpoint(f"{lake.dataset}_to_silver"),
        ).awaitTermination()


def refresh_silver_unordered(lake: Lake, clock: datetime | None = None) -> None:
    """Insert one arbitrary row per new video, without the ordering or filtering of `refresh_silver`.

    Each run therefore adds another row with a null video id for as long as Bronze contains malformed rows.
    """
    bronze_df = lake.bronze.read(BRONZE)
    with _small_merge_tasks(bronze_df, lake):
        _insert_videos(
            cast_to_silver_types(dedup_by_key(bronze_df, ["video_id"])), lake, clock
        )


def catch_up_silver(lake: Lake, clock: datetime | None = None) -> None:
    """Backfill all midnight runs due since the last catch-up in a single pass."""
    progress_table = lake.table("silver", f"{lake.dataset}_catch_up")
    last_midnight = time_bucket(
        timestamp_or_now(clock or datetime.now(timezone.utc)), DAY
    )
    watermark = get_max_timestamp(progress_table, "caught_up_to")
    bronze_df = lake.landed_since(watermark) if watermark else lake.bronze.read(BRONZE)
    pending_df = bronze_df.filter(F.col("processing_time") < last_midnight)
    with _small_merge_tasks(pending_df, lake):
        merge_insert_only(
            get_first_day_observations(pending_df), lake.silver, ["video_id"]
        )
    progress_table.append(
        lake.spark.range(1, numPartitions=1).select(last_midnight.alias("caught_up_to"))
    )


def upsert_silver(lake: Lake, clock: datetime | None = None) -> DataFrame:
    """Overwrite Silver with the latest row for each video across Silver and Bronze.

    Returns the written rows with their `observed_at` and an `outcome`: "inserted", "updated" or "kept". Only the ids
    and hashes of the previous rows are materialized to determine the outcome.
    """
    bronze_df = lake.bronze.read(BRONZE)
    source_df = with_run_timestamp(
        cast_to_silver_types(bronze_df), "ingestion_time", clock
    )
    target_df = lake.silver.read(SILVER) if lake.silver.exists() else source_df.limit(0)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*RECENCY_ORDER, *map(F.isnull, RECENCY_ORDER))
    with _small_merge_tasks(bronze_df, lake):
        old_hashes_df = materialize(
            get_video_observations(target_df)
            .groupBy("video_id")
            .agg(F.collect_set(row_hash).alias("digests"))
        )
        lake.silver.overwrite(upsert_latest(target_df, source_df))

    is_unchanged = F.array_contains("digests", row_hash)
    outcome = (
        F.when(F.isnull("digests"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    written_df = get_video_observations(
        repartition_by_key(lake.silver.read(SILVER), "video_id")
    ).join(old_hashes_df, "video_id", "left")
    return written_df.select(*SILVER_COLUMNS, "observed_at", outcome.alias("outcome"))
