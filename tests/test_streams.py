"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.building import (
    utc_time,
    make_bronze_df,
    make_envelopes_df,
    make_message,
    make_bronze_row,
)
from tests.comparing import assert_matches_sql, assert_rows
from tests.failing import interrupted_after_each_write, interrupted_before_write
from trendlake.plans.sql import render_statement
from trendlake.schemas import BRONZE, RESPONSE, WIDE_MESSAGE
from trendlake.sources.export import Export
from trendlake.sources.messages import decode_messages
from trendlake.streaming import audit, channels, ingest, videos


def split_into_batches(spark, export_dir, table_name, shuffle=True):
    """Split an exported table into three DataFrames, randomizing the row order by default."""
    table = pq.read_table(f"{export_dir}/{table_name}.parquet")
    indices = (
        Random(0).sample(range(len(table)), len(table))
        if shuffle
        else list(range(len(table)))
    )
    size = len(indices) // 3 + 1
    return [
        spark.createDataFrame(table.take(indices[start : start + size]))
        for start in range(0, len(indices), size)
    ]


def run_to_completion(start_query, interrupted=False):
    """Process all available input. If `interrupted`, fail and restart the query after every write."""
    if not interrupted:
        start_query().awaitTermination()
        return
    restarts = 0
    with interrupted_after_each_write():
        while True:
            try:
                start_query().awaitTermination()
                break
            except StreamingQueryException as error:
                restarts += 1
                assert "interrupted by the test" in str(error) and restarts < 5
    assert restarts > 0


def feed_batches(batches, write_batch, start_query):
    """Write each batch to the source and rerun the query, injecting failures during the second batch."""
    for index, batch in enumerate(batches):
        write_batch(batch)
        run_to_completion(start_query, interrupted=index == 1)


@pytest.mark.parametrize(
    ("job", "table", "expected"),
    [
        (
            videos.maintain_hourly_views,
            videos.hourly_views_table,
            "stream_hourly_views",
        ),
        (videos.maintain_milestones, videos.milestones_table, "stream_view_milestones"),
        (videos.maintain_leaderboard, videos.leaderboard_table, "stream_leaderboard"),
        (videos.maintain_spells, videos.spells_table, "trending_spells"),
        (
            channels.maintain_channel_performance,
            channels.channel_performance_table,
            "stream_channel_performance",
        ),
        (
            channels.maintain_channel_activity,
            channels.channel_activity_table,
            "stream_channel_activity",
        ),
    ],
)
def test_bronze_stream_outputs_match_reference_sql(
    spark, odd_export, lake, job, table, expected
):
    batches = split_into_batches(spark, odd_export, "bronze_observations")
    invalid_df = make_bronze_df(spark, make_bronze_row(None, "02 10:00", None))
    feed_batches(
        [*batches, invalid_df],
        lake.bronze.append,
        lambda: job(lake.bronze.stream(BRONZE), lake),
    )
    assert_matches_sql(table(lake).read(), odd_export, render_statement(expected))


def test_backlog_is_split_into_micro_batches_without_leaving_stale_files(
    spark, odd_export, lake
):
    table = videos.spells_table(lake)
    backlog = lake.table("landing", "backlog")
    backlog.append(Export(spark, odd_export).bronze.repartition(4))
    query = videos.maintain_spells(backlog.stream(BRONZE, batch_bytes=1), lake)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 3 and not table.table.retired_folders()
    assert_matches_sql(
        spark.read.parquet(table.table.path).drop("date"),
        odd_export,
        render_statement("trending_spells"),
    )


def test_new_videos(spark, odd_export, lake, topic):
    export = Export(spark, odd_export)
    batches = split_into_batches(spark, odd_export, "topic_messages")
    feed_batches(
        batches,
        topic.mirror,
        lambda: videos.announce_new_videos(topic, [export.bronze, export.silver], lake),
    )
    assert_matches_sql(
        videos.new_videos_table(lake).read(),
        odd_export,
        render_statement("stream_new_videos"),
    )


def test_delivery_audit_is_independent_of_arrival_order(spark, odd_export, lake, topic):
    responses = lake.table("landing", "responses")

    def write_batches(batch_pair):
        responses.append(batch_pair[0])
        topic.mirror(batch_pair[1])

    batches = zip(
        split_into_batches(spark, odd_export, "api_responses"),
        split_into_batches(spark, odd_export, "topic_messages"),
    )
    feed_batches(
        batches,
        write_batches,
        lambda: audit.audit_deliveries(responses.stream(RESPONSE), topic, lake),
    )
    audit_df = audit.delivery_audit_table(lake).read().drop("fetched_at")
    assert_matches_sql(audit_df, odd_export, render_statement("stream_delivery_audit"))


def test_streamed_responses_are_published_exactly_once(spark, odd_export, lake, topic):
    responses = lake.table("landing", "responses")
    batches = split_into_batches(spark, odd_export, "api_responses")
    feed_batches(
        batches,
        responses.append,
        lambda: ingest.publish_response_stream(responses.stream(RESPONSE), topic, lake),
    )
    assert_matches_sql(
        decode_messages(topic.read()),
        odd_export,
        render_statement("publish_chart_messages"),
    )


def send_message(topic, offset, video_id, **fields):
    topic.mirror(
        make_envelopes_df(
            topic.spark,
            [make_message(make_bronze_row(video_id, "02 10:00", 1), **fields)],
            first=offset,
        )
    )


def test_interrupted_batch_is_committed_once_without_rewriting_files(lake, topic):
    send_message(topic, 0, "a", commentCount=3)
    ingest.ingest_bronze(topic, lake).awaitTermination()
    assert "commentcount" not in lake.bronze.read().columns
    original_mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(lake.bronze.path).rglob("*.parquet")
    }

    send_message(topic, 1, "b", commentCount=4)
    with interrupted_before_write(1), pytest.raises(StreamingQueryException):
        ingest.ingest_bronze(topic, lake, schema=WIDE_MESSAGE).awaitTermination()
    assert lake.bronze.read().count() == 1
    ingest.ingest_bronze(topic, lake, schema=WIDE_MESSAGE).awaitTermination()
    assert_rows(
        lake.bronze.read().select("video_id", "commentcount"), [("a", None), ("b", 4)]
    )
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("latest", "latest", "c"),
        ({0: 1}, "earliest", "bc"),
        ("earliest", {0: 9}, "abc"),
    ],
)
def test_checkpoint_overrides_starting_offsets(lake, topic, first, second, expected):
    send_message(topic, 0, "a")
    send_message(topic, 1, "b")
    ingest.ingest_bronze(topic, lake, start=first).awaitTermination()
    send_message(topic, 2, "c")
    ingest.ingest_bronze(topic, lake, start=second).awaitTermination()
    assert_rows(
        lake.bronze.read().select("video_id"), [(video_id,) for video_id in expected]
    )


def test_processing_time_trigger_keeps_query_running(lake, topic):
    query = ingest.ingest_bronze(topic, lake, every="100 milliseconds", start="latest")
    try:
        for offset, video_id in enumerate("ab"):
            send_message(topic, offset, video_id)
            # The first call can return on a trigger that listed the topic just before the message arrived.
            query.processAllAvailable()
            query.processAllAvailable()
            assert lake.bronze.read().count() == offset + 1
    finally:
        query.stop()


def test_late_row_merges_two_trending_spells(spark, lake):
    def ingest_and_read_spells(*times):
        lake.bronze.append(
            make_bronze_df(spark, *(make_bronze_row("a", time, 1) for time in times))
        )
        videos.maintain_spells(lake.bronze.stream(BRONZE), lake).awaitTermination()
        return videos.spells_table(lake).read().select("spell_start", "observations")

    assert_rows(
        ingest_and_read_spells("02 10:00", "02 13:00"),
        [(utc_time("02 10:00"), 1), (utc_time("02 13:00"), 1)],
    )
    assert_rows(
        ingest_and_read_spells("02 10:00:01", "02 07:00:01"),
        [(utc_time("02 07:00:01"), 4)],
    )


def test_channel_without_videos_is_deleted(spark, lake):
    def ingest_and_read_channels(*rows):
        lake.bronze.append(make_bronze_df(spark, *rows))
        channels.maintain_channel_performance(
            lake.bronze.stream(BRONZE), lake
        ).awaitTermination()
        return (
            channels.channel_performance_table(lake)
            .read()
            .select("channel", "max_views", "video_count")
        )

    initial_rows = [
        make_bronze_row("a", "02 10:00", 90),
        make_bronze_row("b", "02 10:00", 5),
        make_bronze_row("c", "02 10:00", 7, channel=None),
    ]
    assert_rows(
        ingest_and_read_channels(*initial_rows), [("north", 90, 2), (None, 7, 1)]
    )
    updated_rows = [
        make_bronze_row("a", "02 11:00", 80, channel="south"),
        make_bronze_row("c", "02 11:00", 8, channel="south"),
    ]
    assert_rows(
        ingest_and_read_channels(*updated_rows, make_bronze_row("b", "02 09:00", 99)),
        [("north", 5, 1), ("south", 80, 2)],
    )


@pytest.mark.parametrize(
    "job",
    [
        videos.maintain_hourly_views,
        videos.maintain_leaderboard,
        videos.maintain_spells,
        channels.maintain_channel_activity,
        channels.maintain_channel_performance,
    ],
)
def test_micro_batch_prunes_unaffected_partitions(spark, lake, job):
    lake.bronze.append(
        make_bronze_df(spark, make_bronze_row("a", "02 10:00", 1, channel="north"))
    )
    job(lake.bronze.stream(BRONZE), lake).awaitTermination()
    unaffected_files = [
        file
        for layer in ("gold", "state")
        for file in Path(lake.base, layer).rglob("*.parquet")
    ]
    for file in unaffected_files:
        file.write_text("made up to fail any job that reads it")
    lake.bronze.append(
        make_bronze_df(spark, make_bronze_row("b", "09 10:00", 1, channel="west"))
    )
    job(lake.bronze.stream(BRONZE), lake).awaitTermination()
    assert unaffected_files and all(file.exists() for file in unaffected_files)
