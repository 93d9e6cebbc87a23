"""Runs that move data from API responses to the topic and from the topic to Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.times import timestamp_or_now
from trendlake.jobs import publish, replay
from trendlake.plans.trial import (
    create_empty_lake,
    create_empty_topic,
    march_midnight,
    split_messages,
)
from trendlake.schemas import MESSAGE_COLUMNS, POSITION_COLUMNS, WIDE_MESSAGE
from trendlake.sources.export import Export
from trendlake.sources.responses import save_bodies, save_polls
from trendlake.sources.topics import get_end_offsets
from trendlake.streaming import ingest


def publish_chart_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish one message per video in the raw API responses, and return the topic's decoded messages."""
    topic = create_empty_topic(create_empty_lake(spark))
    publish.publish_responses(Export(spark, folder).responses, topic)
    return replay.replay_messages(topic)


def flatten_chart_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Save the polls as JSON files and load those into a flat, typed table with chart positions."""
    lake = create_empty_lake(spark)
    landing_path = lake.path("landing", "polls")
    positions_table = lake.table("silver", "chart_positions")
    save_polls(Export(spark, folder).polls, landing_path)
    publish.flatten_saved_polls(landing_path, positions_table)
    return positions_table.read()


def load_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Save the raw API responses as files and load their videos into a table, quarantining malformed responses."""
    lake = create_empty_lake(spark)
    landing_path = lake.path("landing", "responses")
    videos_table = lake.table("bronze", "listed_videos")
    save_bodies(Export(spark, folder).responses, landing_path)
    publish.load_response_files(
        landing_path, videos_table, lake.table("bronze", "rejected_responses")
    )
    return videos_table.read()


def ingest_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the whole topic into an empty Bronze table."""
    lake = create_empty_lake(spark)
    ingest.ingest_bronze(Export(spark, folder).topic, lake).awaitTermination()
    return lake.bronze.read()


def ingest_bronze_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Bronze stream on March 16, 17 (no new data) and 18. Each message is ingested exactly once."""
    lake = create_empty_lake(spark)
    topic = create_empty_topic(lake)
    first_batch, second_batch = split_messages(spark, folder)
    topic.mirror(first_batch)
    ingest.ingest_bronze(topic, lake, clock=march_midnight(16)).awaitTermination()
    ingest.ingest_bronze(topic, lake, clock=march_midnight(17)).awaitTermination()
    topic.mirror(second_batch)
    ingest.ingest_bronze(topic, lake, clock=march_midnight(18)).awaitTermination()
    return lake.bronze.read()


def ingest_from_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Start the Bronze stream from the end offsets as of March 15, keeping each message's partition and offset."""
    export = Export(spark, folder)
    lake = create_empty_lake(spark)
    skipped_messages = export.messages.filter(
        F.col("msg_timestamp") < timestamp_or_now(march_midnight(15))
    )
    # Collects only one offset per partition, which is also the format a Kafka client expects.
    starting_offsets = dict(get_end_offsets(skipped_messages).collect())
    ingest.ingest_bronze(
        export.topic, lake, start=starting_offsets, keep=POSITION_COLUMNS
    ).awaitTermination()
    return lake.bronze.read().select(*POSITION_COLUMNS, *MESSAGE_COLUMNS)


def bronze_schema_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Restart the Bronze stream on March 16 with two new message fields, which are null for existing rows."""
    lake = create_empty_lake(spark)
    topic = create_empty_topic(lake)
    first_batch, second_batch = split_messages(spark, folder)
    topic.mirror(first_batch)
    ingest.ingest_bronze(topic, lake).awaitTermination()
    topic.mirror(second_batch)
    ingest.ingest_bronze(topic, lake, schema=WIDE_MESSAGE).awaitTermination()
    return lake.bronze.read().drop("processing_time")


def replay_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the messages that the "console" consumer group has not consumed yet, then commit its offsets."""
    export = Export(spark, folder)
    lake = create_empty_lake(spark)
    commits_table = lake.table("state", "consumer_commits")
    output_table = lake.table("consumed", "console")
    commits_table.append(export.commits)
    replay.consume(export.topic, "console", commits_table, output_table)
    return output_table.read().drop("after_commit")


def backfill_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill a copy of Bronze with the topic messages it is missing, and return the added rows."""
    export = Export(spark, folder)
    lake = create_empty_lake(spark)
    lake.bronze.append(export.bronze)
    return replay.backfill_bronze(export.topic, lake)


def quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Split the topic into accepted and quarantined messages, and return the latter with their rejection reasons."""
    lake = create_empty_lake(spark)
    quarantine_table = lake.table("bronze", "quarantined_messages")
    replay.quarantine_messages(
        Export(spark, folder).topic,
        lake.table("bronze", "accepted_messages"),
        quarantine_table,
    )
    return quarantine_table.read().select(*POSITION_COLUMNS, "reason")
