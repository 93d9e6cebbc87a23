"""Streaming audit that checks whether the videos fetched by the pollers reached the topic on time.

A stream-stream outer join requires a watermark, which would drop late messages and delay results. It would also
fan out on popular videos, matching every response with every message for that video in the same second. Instead,
both sides are pre-aggregated into a ledger table, and each micro-batch recomputes the affected responses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendlake.analytics.observations import get_timestamped_rows
from trendlake.functions.times import HOUR, add_seconds, time_bucket
from trendlake.operators.joins import skew_join, broadcast_if_small
from trendlake.sources.lake import Lake
from trendlake.sources.live import LiveTable
from trendlake.sources.messages import decode_messages
from trendlake.sources.responses import explode_response_items
from trendlake.sources.scratch import materialized
from trendlake.sources.staging import WriteId
from trendlake.sources.topics import Topic
from trendlake.streaming.sinks import process_stream

_OBSERVATION_KEYS = ["video_id", "observed_at"]
_REQUEST_COLUMNS = ["response_id", "chart_id", "fetched_at"]

# Rows with a `response_id` represent expected messages; rows without one represent received messages.
_LEDGER_SCHEMA = """
    video_id STRING, observed_at TIMESTAMP, response_id BIGINT, chart_id BIGINT, fetched_at TIMESTAMP,
    sent_before TIMESTAMP, sent_after TIMESTAMP
"""


def delivery_audit_table(lake: Lake) -> LiveTable:
    """Return the table of expected, delivered (on time) and undelivered video counts per response."""
    schema = """
        response_id BIGINT, chart_id BIGINT, fetched_at TIMESTAMP, expected BIGINT, delivered BIGINT, undelivered BIGINT
    """
    return lake.dated("gold", "delivery_audit", schema, "fetched_at")


def _build_ledger_entries(responses: DataFrame, messages: DataFrame) -> DataFrame:
    expected_df = explode_response_items(responses).select(
        F.col("item.id").alias("video_id"),
        time_bucket("fetched_at", 1).alias("observed_at"),
        *_REQUEST_COLUMNS,
    )
    sent_at = F.col("msg_timestamp")
    received_df = get_timestamped_rows(
        decode_messages(
            messages, "video_id STRING, ingested_at STRING", ["msg_timestamp"]
        )
    ).select(
        *_OBSERVATION_KEYS,
        F.when(sent_at <= F.col("observed_at"), sent_at).alias("sent_before"),
        F.when(sent_at > F.col("observed_at"), sent_at).alias("sent_after"),
    )
    return expected_df.unionByName(received_df, allowMissingColumns=True)


def _keep_nearest_messages(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the nearest message timestamp before and after each observation, as only these affect the audit result."""
    aggregations = (
        F.max("sent_before").alias("sent_before"),
        F.min("sent_after").alias("sent_after"),
    )
    return entries.groupBy(*keys).agg(*aggregations)


def _compute_audit_rows(
    ledger_df: DataFrame, updates_df: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Compute audit rows for the responses fetched in any `observed_at` second present in `updates_df`."""
    affected_seconds = broadcast_if_small(updates_df.select("observed_at").distinct())
    affected_df = skew_join(
        ledger_df.filter(F.col("video_id").isNotNull()),
        affected_seconds,
        ["observed_at"],
        "left_semi",
    )
    expected_df = (
        affected_df.filter(F.col("response_id").isNotNull())
        .select(*_OBSERVATION_KEYS, *_REQUEST_COLUMNS)
        .distinct()
    )
    received_df = _keep_nearest_messages(
        affected_df.filter(F.col("response_id").isNull()), _OBSERVATION_KEYS
    )
    is_on_time = (
        F.col("sent_before") >= add_seconds("fetched_at", -tolerance_seconds)
    ) | (F.col("sent_after") <= add_seconds("fetched_at", tolerance_seconds))
    return (
        skew_join(expected_df, received_df, _OBSERVATION_KEYS, "left")
        .groupBy(*_REQUEST_COLUMNS)
        .agg(F.count("*").alias("expected"), F.count_if(is_on_time).alias("delivered"))
        .withColumn("undelivered", F.col("expected") - F.col("delivered"))
    )


def audit_deliveries(
    responses: DataFrame,
    topic: Topic,
    lake: Lake,
    every: str | None = None,
    tolerance_seconds: int = HOUR,
) -> StreamingQuery:
    """Incrementally update `delivery_audit_table` from a stream of raw responses and the topic.

    A video counts as delivered if a message matching its ID and fetch time (to the second) reached the topic within
    `tolerance_seconds` of the fetch. Either stream may lag the other by any amount.
    """
    checkpoint = lake.checkpoint("delivery_audit")
    ledger = lake.dated("state", "delivery_ledger", _LEDGER_SCHEMA, "observed_at")

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        ledger.table.append(batch_df, write_id)
        ledger_df = ledger.read(ledger.partitions_of(batch_df))
        with materialized(
            lake.spark, _compute_audit_rows(ledger_df, batch_df, tolerance_seconds)
        ) as audit_df:
            delivery_audit_table(lake).upsert(audit_df, ["response_id"], write_id)

    stream = _build_ledger_entries(responses, topic.stream(checkpoint))
    return process_stream(
        stream,
        process_batch,
        checkpoint,
        every,
        lambda batch_df: _keep_nearest_messages(
            batch_df, _OBSERVATION_KEYS + _REQUEST_COLUMNS
        ),
    )
