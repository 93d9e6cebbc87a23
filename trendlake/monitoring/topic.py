"""Topic monitoring: message validation, schema drift, offset gaps and consumer lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trendlake.functions.json import decode_utf8, infer_field_types, parse_message
from trendlake.functions.times import parse_ingested_at, parse_published_at
from trendlake.operators.running import earlier, later, with_running_aggregates
from trendlake.schemas import MESSAGE
from trendlake.sources.scratch import materialize
from trendlake.sources.topics import offset_block, get_committed_offsets


def first_field_error(message: Column) -> Column:
    """Return the first field validation error of a parsed message, or null if it is valid."""
    counters_valid = (message["viewCount"] >= 0) & (message["likeCount"] >= 0)
    return (
        F.when(F.zeroifnull(F.length(message["video_id"])) == 0, "no_video_id")
        .when(~counters_valid.eqNullSafe(True), "bad_counter")
        .when(parse_ingested_at(message["ingested_at"]).isNull(), "bad_ingested_at")
        .when(parse_published_at(message["published_at"]).isNull(), "bad_published_at")
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Add the parsed `message` and its first rejection `reason`, which is null for valid messages."""
    reason = (
        F.when(F.zeroifnull(F.length("msg_value")) == 0, "empty")
        .when(F.col("message").isNull(), "malformed")
        .otherwise(first_field_error(F.col("message")))
    )
    return messages.withColumn("message", parse_message("msg_value")).withColumn(
        "reason", reason
    )


def message_schema_drift(messages: DataFrame, schema: str = MESSAGE) -> DataFrame:
    """Report each top-level key and JSON type, when it was first and last seen, and whether the key is in `schema`."""
    first_seen = F.min("msg_timestamp").alias("first_seen")
    last_seen = F.max("msg_timestamp").alias("last_seen")
    return (
        messages.groupBy(infer_field_types(decode_utf8("msg_value")).alias("shape"))
        .agg(F.count("*").alias("messages"), first_seen, last_seen)
        .select("*", F.inline(F.array_distinct("shape")))
        .groupBy("json_key", "json_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "in_schema", F.col("json_key").isin(StructType.fromDDL(schema).names)
        )
    )


def topic_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the messages before and after each gap."""
    messages_with_previous = with_running_aggregates(
        messages.select("msg_partition", "msg_offset", "msg_timestamp"),
        ["msg_partition"],
        ["msg_offset"],
        offset_block("msg_offset"),
        previous=earlier(F.max, F.struct("msg_offset", "msg_timestamp")),
    )
    gaps = messages_with_previous.select(
        "msg_partition",
        (F.col("previous.msg_offset") + 1).alias("first_missing"),
        (F.col("msg_offset") - 1).alias("last_missing"),
        (F.col("msg_offset") - F.col("previous.msg_offset") - 1).alias("missing_count"),
        F.col("previous.msg_timestamp").alias("before_at"),
        F.col("msg_timestamp").alias("after_at"),
    )
    return gaps.filter(F.col("missing_count") > 0)


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Report the committed offset, pending message count and oldest pending timestamp per consumer group and partition.

    Messages are pre-aggregated once per offset block. Only blocks containing a committed offset are counted row by row.
    """
    message_offsets = messages.select(
        "msg_partition",
        "msg_offset",
        "msg_timestamp",
        offset_block("msg_offset").alias("block"),
    )
    pending_aggs = (
        F.count("*").alias("pending"),
        F.min("msg_timestamp").alias("oldest_pending_at"),
    )
    end_offset = (F.max("msg_offset") + 1).alias("end_offset")
    block_stats = materialize(
        message_offsets.groupBy("msg_partition", "block").agg(*pending_aggs, end_offset)
    )
    committed_offsets = materialize(
        get_committed_offsets(commits).withColumn("block", offset_block("next_offset"))
    )

    # Committed offset rows have a non-null `group_name`, so they sort after the summary row of their own block.
    later_blocks = with_running_aggregates(
        block_stats.unionByName(committed_offsets, allowMissingColumns=True),
        ["msg_partition"],
        ["block", "group_name"],
        offset_block("block"),
        pending=later(F.sum, "pending"),
        oldest_pending_at=later(F.min, "oldest_pending_at"),
    ).filter(F.col("group_name").isNotNull())
    partial_blocks = (
        message_offsets.join(committed_offsets, ["msg_partition", "block"])
        .filter(F.col("msg_offset") >= F.col("next_offset"))
        .groupBy("group_name", "msg_partition", "next_offset")
        .agg(*pending_aggs)
    )
    backlog = F.struct(
        F.zeroifnull(F.sum("pending")).alias("pending"),
        F.min("oldest_pending_at").alias("oldest_pending_at"),
    )
    pending_blocks = later_blocks.unionByName(partial_blocks, allowMissingColumns=True)
    group_lag = pending_blocks.groupBy(
        "group_name", "msg_partition", "next_offset"
    ).agg(backlog.alias("unread"))

    # Also report each group's lag on partitions where it has never committed an offset.
    return (
        block_stats.groupBy("msg_partition")
        .agg(F.max("end_offset").alias("end_offset"), backlog.alias("everything"))
        .withColumn(
            "group_names",
            committed_offsets.select(F.collect_set("group_name")).scalar(),
        )
        .withColumn("group_name", F.explode("group_names"))
        .join(group_lag, ["group_name", "msg_partition"], "left")
        .withColumn("backlog", F.coalesce("unread", "everything"))
        .select("group_name", "msg_partition", "next_offset", "end_offset", "backlog.*")
    )
