"""Jobs that read the topic as a bounded batch."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import expand_struct
from trendlake.functions.times import (
    timestamp_or_now,
    parse_ingested_at,
    with_run_timestamp,
)
from trendlake.jobs.checks import require_row_count
from trendlake.monitoring.topic import validate_messages
from trendlake.operators.joins import find_missing_rows
from trendlake.schemas import BRONZE, COMMIT, POSITION_COLUMNS
from trendlake.session import small_tasks
from trendlake.sources.lake import AnyTable, Lake
from trendlake.sources.messages import decode_messages
from trendlake.sources.scratch import materialize, materialized
from trendlake.sources.staging import WriteId
from trendlake.sources.topics import Topic, get_end_offsets, get_committed_offsets

_MAX_TIME_RANGES = 32


def replay_messages(topic: Topic, envelope_columns: Sequence[str] = ()) -> DataFrame:
    """Decode all messages retained in the topic, keeping the given `envelope_columns`."""
    return decode_messages(topic.read(), keep=envelope_columns)


def consume(
    topic: Topic,
    group: str,
    commits: AnyTable,
    output: AnyTable,
    clock: datetime | None = None,
) -> bool:
    """Decode a consumer group's unread messages, append them to `output`, then commit the group's offsets.

    Each run writes one `after_commit` partition, keyed by the commit it started from, and derives the new offsets from
    that partition alone. If a run fails between the write and the commit, the next completes it without duplicates.

    Returns whether there were any unread messages.
    """
    offsets = None
    last_commit_id = 0
    last_group_commit_id = 0
    if commits.exists():
        commits_df = commits.read(COMMIT)
        in_group = F.col("group_name") == group
        offsets = get_committed_offsets(commits_df.filter(in_group))
        last_commit_id, last_group_commit_id = commits_df.select(
            F.zeroifnull(F.max("commit_id")),
            F.zeroifnull(F.max(F.when(in_group, F.col("commit_id")))),
        ).first()
    unread_df = topic.read(offsets)
    after_commit = F.lit(last_group_commit_id).cast("long")
    decoded_df = decode_messages(unread_df, keep=POSITION_COLUMNS).withColumn(
        "after_commit", after_commit
    )
    if unread_df.isEmpty():
        if not output.exists():
            output.append(decoded_df.limit(0), partition_by=["after_commit"])
        return False

    output.append(
        decoded_df, WriteId(group, last_group_commit_id), partition_by=["after_commit"]
    )
    written_df = output.read(
        "msg_partition BIGINT, msg_offset BIGINT, after_commit BIGINT"
    )
    commits.append(
        get_end_offsets(
            written_df.filter(F.col("after_commit") == last_group_commit_id)
        ).select(
            (F.col("msg_partition") + last_commit_id + 1).alias("commit_id"),
            F.lit(group).alias("group_name"),
            "msg_partition",
            "next_offset",
            timestamp_or_now(clock).alias("committed_at"),
        )
    )
    return True


def _build_time_range_filter(messages_df: DataFrame) -> Column:
    """Build a data-skipping predicate that matches every `ingested_at` string in `messages_df`.

    Valid timestamps get one range per day and invalid ones get one per first character, so an outlier timestamp does
    not widen the other ranges. Adjacent ranges are merged if there are more than `_MAX_TIME_RANGES`.
    """
    ingested_at = F.col("ingested_at")
    prefix = F.left(
        ingested_at,
        F.when(parse_ingested_at(ingested_at).isNull(), 1).otherwise(len("2024-03-01")),
    )
    ranges_df = (
        messages_df.filter(ingested_at.isNotNull())
        .groupBy(prefix)
        .agg(F.min(ingested_at), F.max(ingested_at))
    )
    ranges = sorted((low, high) for _, low, high in ranges_df.collect())
    chunk_size = max(-(-len(ranges) // _MAX_TIME_RANGES), 1)
    chunks = (
        ranges[start : start + chunk_size]
        for start in range(0, len(ranges), chunk_size)
    )
    return reduce(
        or_,
        (
            ingested_at.between(chunk[0][0], max(high for _, high in chunk))
            for chunk in chunks
        ),
        ingested_at.isNull(),
    )


def backfill_bronze(
    topic: Topic, lake: Lake, clock: datetime | None = None
) -> DataFrame:
    """Append the messages missing from Bronze, deduplicated, and return them.

    Bronze does not store offsets, so messages are matched on their fields. Messages with a null video id are skipped.
    """
    with materialized(
        lake.spark, replay_messages(topic).filter(F.col("video_id").isNotNull())
    ) as messages_df:
        # Prune the scan, since Bronze retains much more history than the topic.
        bronze_df = (
            lake.bronze.read(BRONZE)
            .filter(_build_time_range_filter(messages_df))
            .select(*messages_df.columns)
        )
        with small_tasks(messages_df.union(bronze_df)):
            missing_df = materialize(find_missing_rows(messages_df, bronze_df))
    lake.bronze.append(with_run_timestamp(missing_df, "processing_time", clock))
    return missing_df


def quarantine_messages(topic: Topic, accepted: AnyTable, quarantine: AnyTable) -> None:
    """Overwrite `accepted` with parsed valid messages and `quarantine` with raw invalid ones and a failure reason."""
    is_valid = F.col("reason").isNull()
    validated_df = validate_messages(topic.read()).select(
        *POSITION_COLUMNS,
        "msg_timestamp",
        "reason",
        "message",
        F.when(~is_valid, F.col("msg_value")).alias("msg_value")
    )
    # Write both tables from one snapshot, since the topic may grow between the writes.
    with materialized(topic.spark, validated_df) as messages_df:
        accepted.overwrite(
            expand_struct(
                messages_df.filter(is_valid).drop("reason", "msg_value"), "message"
            )
        )
        quarantine.overwrite(messages_df.filter(~is_valid).drop("message"))
        written_df = accepted.read("msg_offset BIGINT").union(
            quarantine.read("msg_offset BIGINT")
        )
        require_row_count(
            "Accepted and quarantined messages", written_df.count(), messages_df.count()
        )
