"""Streaming jobs that publish to the topic and ingest from it into the Bronze tables."""

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.analytics.observations import with_observed_at
from trendlake.functions.times import (
    HOUR,
    timestamp_or_now,
    seconds_between,
    with_run_timestamp,
)
from trendlake.operators.running import earlier, with_running_aggregates
from trendlake.schemas import MESSAGE, MESSAGE_COLUMNS, POSITION_COLUMNS
from trendlake.sources.lake import AnyTable, Lake
from trendlake.sources.messages import decode_messages, encode_messages
from trendlake.sources.responses import flatten_items, explode_response_items
from trendlake.sources.scratch import materialized
from trendlake.sources.staging import WriteId
from trendlake.sources.tables import Table, empty_dataframe
from trendlake.sources.topics import StartOffsets, Topic, offset_block
from trendlake.streaming.sinks import append_stream, process_stream, start_stream


def publish_response_stream(
    responses: DataFrame, topic: Topic, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Publish one message per video in a stream of raw API responses."""

    def publish_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        topic.publish(encode_messages(batch_df), write_id)

    return start_stream(
        flatten_items(explode_response_items(responses)),
        publish_batch,
        lake.checkpoint("publish"),
        every,
    )


def ingest_bronze(
    topic: Topic,
    lake: Lake,
    every: str | None = None,
    *,
    start: StartOffsets = "earliest",
    schema: str = MESSAGE,
    keep: Sequence[str] = (),
    clock: datetime | Literal["broker"] | None = None,
) -> StreamingQuery:
    """Ingest every message into Bronze exactly once, including duplicate, late and malformed messages.

    Args:
        start: Starting offsets for the first run. Later runs resume from the checkpoint.
        schema: Message fields to store. Restart with additional fields to evolve the Bronze schema; the new
            columns are null for existing rows.
        keep: Envelope columns to store alongside the message fields.
        clock: Override for `processing_time`: a fixed timestamp, or "broker" for each message's broker timestamp.
            Defaults to the micro-batch timestamp.
    """
    checkpoint = lake.checkpoint(lake.dataset)
    processing_time = (
        F.col("msg_timestamp") if clock == "broker" else timestamp_or_now(clock)
    )
    messages = topic.stream(checkpoint, start).withColumn("landing", processing_time)
    bronze_rows = decode_messages(messages, schema, ["landing", *keep]).withColumn(
        "processing_time", F.col("landing")
    )
    return append_stream(bronze_rows.drop("landing"), lake.bronze, checkpoint, every)


def unique_messages_table(lake: Lake) -> AnyTable:
    """Return the table of deduplicated messages with a non-null `video_id`."""
    return lake.table("bronze", "unique_messages")


def dedup_messages(
    topic: Topic, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Deduplicate messages into `unique_messages_table`, with no limit on the time between duplicates.

    `dropDuplicates` would shuffle all duplicates of a message to one task, whereas an aggregation combines them
    before the shuffle. A message is new if all its occurrences so far have the same micro-batch timestamp.
    """
    checkpoint = lake.checkpoint("unique_messages")
    new_messages = (
        with_run_timestamp(decode_messages(topic.stream(checkpoint)), "batch_clock")
        .filter(F.col("video_id").isNotNull())
        .groupBy(*MESSAGE_COLUMNS)
        .agg((F.min("batch_clock") == F.max("batch_clock")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return append_stream(new_messages, unique_messages_table(lake), checkpoint, every)


def timely_messages_table(lake: Lake) -> AnyTable:
    """Return the table of on-time messages written by `divert_late_messages`."""
    return lake.table("bronze", "timely_messages")


def late_messages_table(lake: Lake) -> AnyTable:
    """Return the table of late messages written by `divert_late_messages`, with their lag in `seconds_behind`."""
    return lake.table("bronze", "late_messages")


def _find_late_positions(
    messages: DataFrame, progress: DataFrame, max_seconds_behind: int
) -> DataFrame:
    """Return the position and lag of each late message.

    `progress` summarizes all previous messages in one row per partition.
    """
    with_running_max = with_running_aggregates(
        messages.select(*progress.columns).unionByName(progress),
        ["msg_partition"],
        ["msg_offset"],
        offset_block("msg_offset"),
        newest=earlier(F.max, "observed_at"),
    )
    lags = with_running_max.select(
        *POSITION_COLUMNS,
        seconds_between("observed_at", "newest").alias("seconds_behind"),
    )
    return lags.filter(F.col("seconds_behind") > max_seconds_behind)


def divert_late_messages(
    topic: Topic, lake: Lake, every: str | None = None, max_seconds_behind: int = HOUR
) -> StreamingQuery:
    """Route each message to the timely or late table by its event-time lag behind earlier messages in its partition.

    A watermark would drop late rows, and which rows it dropped would depend on micro-batch boundaries. Here late
    rows are retained, and the classification depends only on offset order.
    """
    checkpoint = lake.checkpoint("late_messages")
    progress_schema = "msg_partition BIGINT, msg_offset BIGINT, observed_at TIMESTAMP"
    progress = Table(lake.spark, lake.path("state", "partition_progress"))

    def route_batch(messages: DataFrame, write_id: WriteId) -> None:
        previous = (
            progress.read(progress_schema)
            if progress.exists()
            else empty_dataframe(lake.spark, progress_schema)
        )
        with materialized(
            lake.spark, _find_late_positions(messages, previous, max_seconds_behind)
        ) as late_positions:
            late_messages_table(lake).append(
                messages.join(late_positions, list(POSITION_COLUMNS)), write_id
            )
            timely_messages_table(lake).append(
                messages.join(late_positions, list(POSITION_COLUMNS), "left_anti"),
                write_id,
            )
        # Save progress last so that a retried batch is classified against the same state.
        grouped = (
            messages.select(*previous.columns)
            .unionByName(previous)
            .groupBy("msg_partition")
        )
        progress.overwrite(
            grouped.agg(*(F.max(c).alias(c) for c in ("msg_offset", "observed_at"))),
            once=write_id,
        )

    decoded = with_observed_at(
        decode_messages(topic.stream(checkpoint, in_order=True), keep=POSITION_COLUMNS)
    )
    return process_stream(decoded, route_batch, checkpoint, every)
