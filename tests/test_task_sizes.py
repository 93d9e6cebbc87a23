"""Tests that no task sorts or aggregates a large share of Bronze, even with single-partition session settings."""

import shutil
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.measuring import recorded_stages
from trendlake import session
from trendlake.jobs.maintenance import expire_bronze
from trendlake.operators import joins
from trendlake.plans.catalog import RUNS
from trendlake.plans.trial import create_lake_with_bronze, march_midnight

NUM_ROWS = 12_000
JOBS = [
    "append_stream",
    "backfill_bronze",
    "incremental_silver",
    "bronze_quality_report",
    "dedup_by_key",
    "channel_engagement",
    "merge_insert_only",
    "upsert_latest",
    "compact_bronze",
    "silver_catch_up",
    "operate_lake",
    "create_silver",
]
JOBS_BY_VIDEO = [
    "merge_insert_only",
    "upsert_latest",
    "silver_catch_up",
    "operate_lake",
    "create_silver",
]


def observation(number):
    """Build a synthetic Bronze row."""
    observed_at = march_midnight(12) + timedelta(seconds=10 * number)
    return {
        "video_id": f"video {number % 50}",
        "title": "Title",
        "channel": "Channel",
        "published_at": "2024-03-01T00:00:00Z",
        "viewcount": number,
        "likecount": 0,
        "ingested_at": f"{observed_at:%Y-%m-%d %H:%M:%S}",
        "processing_time": observed_at,
    }


@pytest.fixture
def long_export(odd_export, tmp_path, settings, monkeypatch):
    settings(
        {"spark.sql.files.minPartitionNum": "1", "spark.sql.shuffle.partitions": "1"}
    )
    export_dir = shutil.copytree(
        odd_export,
        tmp_path / "export",
        ignore=shutil.ignore_patterns("bronze_observations*"),
    )
    bronze_path = export_dir / "bronze_observations.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(map(observation, range(NUM_ROWS)))),
        bronze_path,
        row_group_size=NUM_ROWS // 20,
    )
    monkeypatch.setattr(
        session, "SPLIT_BYTES", bronze_path.stat().st_size // 4, raising=False
    )
    return str(export_dir)


@pytest.fixture
def many_videos(long_export, settings):
    """Return `long_export` with a unique video ID per row, and configure Spark to treat it as a large table."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rows = [
        observation(number) | {"video_id": f"video {number}"}
        for number in range(NUM_ROWS)
    ]
    pq.write_table(
        pa.Table.from_pylist(rows),
        f"{long_export}/bronze_observations.parquet",
        row_group_size=NUM_ROWS // 20,
    )
    return long_export


def max_shuffle_records_per_task(stages):
    return max(
        stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages
    )


@pytest.mark.parametrize("name", JOBS)
def test_buffering_tasks_scan_small_splits(spark, long_export, name):
    with recorded_stages(spark) as stages:
        RUNS[name](spark, long_export).write.format("noop").save(mode="append")
    rows_per_task = [
        stage.inputRecords() / stage.numTasks()
        for stage in stages
        if stage.peakExecutionMemory()
    ]
    assert (
        sum(stage.inputRecords() for stage in stages) >= NUM_ROWS
        and max(rows_per_task, default=0) < NUM_ROWS / 3
    )


@pytest.mark.parametrize("name", ["bronze_quality_report", "compact_bronze"])
def test_distinct_parallelism_matches_scan_parallelism(
    spark, long_export, settings, name
):
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    with recorded_stages(spark) as stages:
        RUNS[name](spark, long_export).write.format("noop").save(mode="append")
    assert (
        0
        < max(stage.shuffleReadRecords() / max(stage.numTasks(), 1) for stage in stages)
        < NUM_ROWS / 3
    )


@pytest.mark.parametrize("name", JOBS_BY_VIDEO)
def test_high_cardinality_merge_parallelism_matches_scan_parallelism(
    spark, many_videos, name
):
    with recorded_stages(spark) as stages:
        RUNS[name](spark, many_videos).write.format("noop").save(mode="append")
    assert 0 < max_shuffle_records_per_task(stages) < NUM_ROWS / 3


def test_new_videos_above_broadcast_limit_are_joined_in_parallel(
    spark, many_videos, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", NUM_ROWS // 2)
    with recorded_stages(spark) as stages:
        silver_df = RUNS["refresh_silver"](spark, many_videos)
    join_input_rows = 2 * NUM_ROWS
    assert 0 < max_shuffle_records_per_task(stages) < join_input_rows / 3
    assert silver_df.filter("video_id LIKE 'video %'").count() == NUM_ROWS


def test_expiring_videos_are_aggregated_in_parallel(spark, many_videos):
    lake = create_lake_with_bronze(spark, many_videos)
    with recorded_stages(spark) as stages:
        expire_bronze(
            lake.bronze,
            lake.expired,
            march_midnight(15),
            retained=lake.table("bronze", "retained"),
        )
    assert (
        0 < max_shuffle_records_per_task(stages) < NUM_ROWS / 3
        and lake.expired.read().count() == NUM_ROWS
    )


@pytest.mark.parametrize(
    ("own", "inside"), [(None, 2**24), ("1g", 2**24), ("1m", 2**20)]
)
def test_small_splits_caps_and_restores_max_partition_bytes(
    spark, settings, own, inside
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    settings({conf_key: own} if own else {})
    with session.small_splits(spark):
        with session.small_splits(spark):
            assert int(spark.conf.get(conf_key)) == inside
        assert int(spark.conf.get(conf_key)) == inside
    assert spark.conf.get(conf_key, None) == own
