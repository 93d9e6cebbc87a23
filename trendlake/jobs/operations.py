"""The full daily pipeline as a single job, with an audit log of each run."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.times import as_utc, timestamp_or_now
from trendlake.jobs.checks import require_row_count
from trendlake.jobs.daily import refresh_all
from trendlake.jobs.maintenance import expire_bronze
from trendlake.jobs.progress import get_max_timestamp
from trendlake.sources.lake import AnyTable, Lake
from trendlake.sources.staging import WriteId
from trendlake.sources.topics import Topic
from trendlake.streaming.ingest import ingest_bronze

_ROW_COUNT_COLUMNS = ("bronze_rows", "silver_rows", "summarised_rows")


def run_log(lake: Lake) -> AnyTable:
    """Return the run log table, which has one row per completed `run_lake`."""
    return lake.table("state", "run_log")


def _aggregate_or_zero(table: AnyTable, schema: str, aggregate: Column) -> Column:
    return (
        F.zeroifnull(table.read(schema).agg(aggregate).scalar())
        if table.exists()
        else F.lit(0).cast("long")
    )


def _get_row_counts(lake: Lake, run_time: datetime) -> DataFrame:
    """Return a single-row DataFrame with `run_time` and the `_ROW_COUNT_COLUMNS` of the stored tables."""
    return lake.spark.range(1, numPartitions=1).select(
        timestamp_or_now(run_time).alias("run_time"),
        _aggregate_or_zero(lake.bronze, "video_id STRING", F.count("*")).alias(
            "bronze_rows"
        ),
        _aggregate_or_zero(lake.silver, "video_id STRING", F.count("*")).alias(
            "silver_rows"
        ),
        _aggregate_or_zero(
            lake.expired, "expired_rows BIGINT", F.sum("expired_rows")
        ).alias("summarised_rows"),
    )


def run_lake(
    topic: Topic,
    lake: Lake,
    run_time: datetime | None = None,
    retention_days: float = 7,
) -> None:
    """Ingest new messages, refresh Silver and Gold, expire old Bronze rows, and append a row to the `run_log`.

    Messages land with their broker timestamp, so retention does not depend on when the stream ran. Logged deltas use
    baseline row counts persisted on the first attempt, so retrying an interrupted run with the same `run_time` logs the
    same metrics as an uninterrupted run. A run at or before the last logged `run_time` is a no-op.
    """
    run_time = as_utc(run_time or datetime.now(timezone.utc))
    if (
        last_run_time := get_max_timestamp(run_log(lake), "run_time")
    ) and run_time <= last_run_time:
        return
    baseline_table = lake.table("state", "run_openings")
    baseline_table.append(
        _get_row_counts(lake, run_time),
        WriteId("run", round(run_time.timestamp() * 1e6)),
    )

    ingest_bronze(topic, lake, clock="broker").awaitTermination()
    refresh_all(lake, run_time)
    expire_bronze(lake.bronze, lake.expired, run_time - timedelta(days=retention_days))

    gold_count_expr = _aggregate_or_zero(
        lake.gold("channel_performance"), "video_count BIGINT", F.sum("video_count")
    )
    silver_count_expr = _aggregate_or_zero(
        lake.silver, "video_id STRING", F.count("video_id")
    )
    baseline_df = baseline_table.read().filter(
        F.col("run_time") == timestamp_or_now(run_time)
    )
    *baselines, gold_videos, silver_videos = baseline_df.select(
        *_ROW_COUNT_COLUMNS, gold_count_expr, silver_count_expr
    ).first()
    require_row_count("Videos in Gold", gold_videos, silver_videos)

    bronze_delta, inserted, expired = (
        F.col(name) - baseline for name, baseline in zip(_ROW_COUNT_COLUMNS, baselines)
    )
    run_log(lake).append(
        _get_row_counts(lake, run_time).select(
            "run_time",
            (bronze_delta + expired).alias("landed_rows"),
            inserted.alias("inserted_videos"),
            expired.alias("expired_rows"),
            "bronze_rows",
            "silver_rows",
            F.lit(gold_videos).cast("long").alias("gold_videos"),
        )
    )
