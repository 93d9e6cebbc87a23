"""Runners for individual pipeline steps, used to inspect the output of a single step on an export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.analytics.gold import channel_performance
from trendlake.functions import columns, counters, json, times
from trendlake.jobs import gold, publish, replay
from trendlake.operators import dedup
from trendlake.plans.trial import (
    create_empty_lake,
    create_empty_topic,
    create_lake_with_bronze,
    create_lake_with_silver,
    march_midnight,
    split_messages,
)
from trendlake.schemas import POSITION_COLUMNS, WIDE_MESSAGE
from trendlake.sources import responses, topics
from trendlake.sources.export import Export
from trendlake.sources.messages import decode_messages, encode_messages
from trendlake.sources.scratch import materialize
from trendlake.streaming import sinks


def _decode_message_text(messages: DataFrame) -> DataFrame:
    return messages.select(
        *POSITION_COLUMNS, json.decode_utf8("msg_value").alias("text")
    )


def _read_item_counters(spark: SparkSession, folder: str) -> DataFrame:
    return responses.explode_poll_items(Export(spark, folder).polls).select(
        "poll_id", "chart_position", "item.statistics.*"
    )


def scan_api_items(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw API responses to files and read them back as one row per item, leaving values as strings."""
    landing_path = create_empty_lake(spark).path("landing", "responses")
    responses.save_bodies(Export(spark, folder).responses, landing_path)
    items = responses.scan_api_items(spark, landing_path).select(
        "chart_position", "item.*"
    )
    return columns.expand_struct(columns.expand_struct(items, "snippet"), "statistics")


def flatten_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each poll item into the seven message fields."""
    return responses.flatten_items(
        responses.explode_poll_items(Export(spark, folder).polls)
    )


def counter_or_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each poll item's counters to numbers, defaulting missing values to 0."""
    items = _read_item_counters(spark, folder)
    return items.withColumns(
        {name: counters.counter_or_zero(name) for name in ("viewcount", "likecount")}
    )


def cast_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Cast each poll item's counters to numbers, leaving missing values null."""
    items = _read_item_counters(spark, folder)
    return items.withColumns(
        {name: counters.cast_counter(name) for name in ("viewcount", "likecount")}
    )


def format_ingested_at(spark: SparkSession, folder: str) -> DataFrame:
    """Format each response's fetch time as the `ingested_at` value of its messages."""
    ingested_at = times.format_ingested_at("fetched_at").alias("ingested_at")
    return Export(spark, folder).responses.select("response_id", ingested_at)


def encode_json(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each poll item to its JSON message text."""
    return encode_messages(flatten_items(spark, folder)).select(
        json.decode_utf8("msg_value").alias("text")
    )


def publish_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all poll items to a topic, then read back the decoded messages."""
    topic = create_empty_topic(create_empty_lake(spark))
    publish.publish_messages(flatten_items(spark, folder), topic)
    return replay.replay_messages(topic)


def decode_utf8(spark: SparkSession, folder: str) -> DataFrame:
    """Decode each message to a string, or null if it is not valid UTF-8."""
    return _decode_message_text(Export(spark, folder).messages)


def parse_message(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each message into columns, with a `readable` flag for whether parsing succeeded."""
    parsed = Export(spark, folder).messages.select(
        *POSITION_COLUMNS, json.parse_message("msg_value").alias("message")
    )
    return columns.expand_struct(
        parsed.withColumn("readable", F.col("message").isNotNull()), "message"
    )


def expand_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each poll item's snippet into columns, serializing its tags as a JSON array."""
    items = responses.explode_poll_items(Export(spark, folder).polls)
    snippets = columns.expand_struct(
        items.select("poll_id", "chart_position", "item.snippet"), "snippet"
    )
    return snippets.withColumn("tags", F.to_json("tags"))


def replay_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic from the earliest offsets and return the decoded messages."""
    return replay.replay_messages(Export(spark, folder).topic)


def stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Subscribe to the topic and append the text of each message to a table."""
    lake = create_empty_lake(spark)
    table = lake.table("bronze", "texts")
    checkpoint = lake.checkpoint("texts")
    sinks.append_stream(
        _decode_message_text(Export(spark, folder).topic.stream(checkpoint)),
        table,
        checkpoint,
    ).awaitTermination()
    return table.read()


def start_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages starting at the committed offsets of the "archiver" consumer group."""
    export = Export(spark, folder)
    offsets = topics.get_committed_offsets(
        export.commits.filter(F.col("group_name") == "archiver")
    )
    return _decode_message_text(topics.start_from_offsets(export.messages, offsets))


def append_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the Bronze table into a new table."""
    lake = create_empty_lake(spark)
    bronze_stream = Export(spark, folder).stream("bronze_observations")
    sinks.append_stream(
        bronze_stream, lake.bronze, lake.checkpoint("copy")
    ).awaitTermination()
    return lake.bronze.read()


def resume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the text of messages from before March 16, then resume from the checkpoint to ingest the rest."""
    lake = create_empty_lake(spark)
    topic = create_empty_topic(lake)
    table = lake.table("bronze", "texts")
    checkpoint = lake.checkpoint("texts")
    for messages in split_messages(spark, folder):
        topic.mirror(messages)
        sinks.append_stream(
            _decode_message_text(topic.stream(checkpoint)), table, checkpoint
        ).awaitTermination()
    return table.read()


def append_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Append with schema evolution: seven columns for messages before March 16 and nine for the rest."""
    table = create_empty_lake(spark).bronze
    earlier_messages, later_messages = split_messages(spark, folder)
    table.append(decode_messages(earlier_messages))
    table.append(decode_messages(later_messages, WIDE_MESSAGE))
    return table.read()


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the Bronze table by path, inferring the schema from its files."""
    return create_lake_with_bronze(spark, folder).bronze.read()


def create_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Create a table from Silver. A second attempt with Bronze rows is a no-op because the table exists."""
    export = Export(spark, folder)
    table = create_empty_lake(spark).silver
    table.create_if_absent(export.silver)
    table.create_if_absent(export.bronze)
    return table.read()


def overwrite_table(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the data and schema of a copy of Silver with the channel performance computed from it."""
    table = create_lake_with_silver(spark, folder).silver
    table.overwrite(channel_performance(table.read()))
    return table.read()


def read_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold and read the table that a dashboard calls "Hourly Growth"."""
    lake = create_lake_with_silver(spark, folder)
    gold.refresh_gold(lake)
    return gold.read_gold(lake, "Hourly Growth")


def parse_published_at(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw and parsed publication timestamp of each Bronze row."""
    published = times.parse_published_at("published_at").alias("published")
    return Export(spark, folder).bronze.select("video_id", "published_at", published)


def hour_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Truncate each Silver row's publication timestamp to the hour."""
    hour = times.hour_bucket("published_at").alias("hour")
    return Export(spark, folder).silver.select("video_id", "published_at", hour)


def stamp_time(spark: SparkSession, folder: str) -> DataFrame:
    """Add a March 15 run timestamp to Bronze as `ingestion_time`."""
    return times.with_run_timestamp(
        Export(spark, folder).bronze, "ingestion_time", march_midnight(15)
    )


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate Bronze by `video_id`, keeping the earliest row by `processing_time`. Null IDs form one group."""
    return materialize(
        dedup.dedup_by_key(
            Export(spark, folder).bronze, ["video_id"], ["processing_time"]
        )
    )
