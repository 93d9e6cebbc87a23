"""Message topics backed by Kafka or by a Parquet folder with the same envelope schema."""

import json
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby
from operator import and_
from pathlib import PurePosixPath
from typing import Literal
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators.joins import skew_join
from trendlake.schemas import ENVELOPE
from trendlake.sources import files
from trendlake.sources.staging import WriteId
from trendlake.sources.tables import DEFAULT_BATCH_BYTES, Table

# Starting offsets for a stream's first run. A mapping gives the first offset to read in each partition.
StartOffsets = Literal["earliest", "latest"] | Mapping[int, int]

# Maximum number of offset predicates to push down to a scan.
_MAX_OFFSET_BOUNDS = 64
# The `msg_timestamp_type` for LogAppendTime: the timestamp is set by the topic rather than the producer.
_APPEND_TIME = 1
# `monotonically_increasing_id` stores the row index within a task in its lower 33 bits.
_ROW_BITS = 33
# Kafka's sentinel value for the earliest offset of a partition.
_KAFKA_EARLIEST = -2


def offset_block(offset_column: str) -> Column:
    """Bucket offsets into blocks of 16,384 to split up arbitrarily large partitions."""
    return F.shiftright(offset_column, 14)


def get_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per consumer group and partition, even if an earlier one was higher."""
    return commits.groupBy("group_name", "msg_partition").agg(
        F.max_by("next_offset", "commit_id").alias("next_offset")
    )


def get_end_offsets(messages: DataFrame) -> DataFrame:
    """Return the `next_offset` for each partition: its highest offset in `messages` plus one."""
    return messages.groupBy("msg_partition").agg(
        (F.max("msg_offset") + 1).alias("next_offset")
    )


def _offsets_to_dict(offsets_df: DataFrame) -> dict[int, int]:
    """Collect a partition-to-offset mapping, the same representation a Kafka client keeps."""
    return dict(offsets_df.select("msg_partition", "next_offset").collect())


def _offsets_to_dataframe(spark: SparkSession, offsets: Mapping[int, int]) -> DataFrame:
    offsets_df = spark.tvf.explode(
        F.from_json(F.lit(json.dumps(dict(offsets))), "MAP<STRING, BIGINT>")
    )
    return offsets_df.select(
        F.col("key").cast("long").alias("msg_partition"),
        F.col("value").alias("next_offset"),
    )


def _build_offset_predicates(offsets: Mapping[int, int]) -> Iterator[Column]:
    """Yield data-skipping predicates that bound each range of consecutive partitions by its minimum offset."""
    partition = F.col("msg_partition")
    range_size = -(-len(offsets) // _MAX_OFFSET_BOUNDS)
    partition_ranges = groupby(
        enumerate(sorted(offsets)),
        key=lambda entry: (entry[1] - entry[0], entry[0] // range_size),
    )
    for _, (_, partition_range) in zip(range(_MAX_OFFSET_BOUNDS), partition_ranges):
        partition_ids = [partition_id for _, partition_id in partition_range]
        outside_range = (
            partition != partition_ids[0]
            if range_size == 1
            else (partition < partition_ids[0]) | (partition > partition_ids[-1])
        )
        yield outside_range | (
            F.col("msg_offset") >= min(map(offsets.get, partition_ids))
        )


def start_from_offsets(messages: DataFrame, offsets_df: DataFrame) -> DataFrame:
    """Filter to messages at or after their partition's `next_offset`. Partitions without an offset are not filtered.

    Offset lower bounds are pushed down to the scan to skip files that were already consumed. When several partitions
    share a bound, a join applies their exact offsets to the remaining rows.
    """
    saved_offsets = _offsets_to_dict(offsets_df)
    offset = F.col("msg_offset")
    filtered_df = messages.filter(
        reduce(and_, _build_offset_predicates(saved_offsets), F.lit(True))
    )
    if len(saved_offsets) <= _MAX_OFFSET_BOUNDS:
        return filtered_df
    joined_df = skew_join(
        filtered_df,
        _offsets_to_dataframe(messages.sparkSession, saved_offsets),
        ["msg_partition"],
        "left",
    )
    return joined_df.filter(offset >= F.coalesce("next_offset", offset)).drop(
        "next_offset"
    )


@dataclass(frozen=True)
class FolderTopic:
    """A folder-backed topic. Named topics can share a folder; without a `name`, the whole folder is one topic."""

    spark: SparkSession
    path: str
    name: str | None = None

    def publish(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append each `msg_value` as an unkeyed message, without reading existing messages.

        A message's partition is the partition ID of the task that wrote it. Its offset encodes the publish sequence
        number and the row index within the task, so offsets increase monotonically but have gaps between calls.
        """
        publish_id = WriteId("publish", self._table.last_sequence("publish") + 1)
        row_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
        messages = df.select(
            F.spark_partition_id().cast("long").alias("msg_partition"),
            (row_index + (publish_id.sequence << _ROW_BITS)).alias("msg_offset"),
            F.lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            F.current_timestamp().alias("msg_timestamp"),
            F.lit(_APPEND_TIME).alias("msg_timestamp_type"),
        )
        self.mirror(messages, write_id, publish_id)

    def mirror(self, messages: DataFrame, *write_ids: WriteId | None) -> None:
        """Append messages that already have envelope columns, such as those read from another topic."""
        self._table.append(
            messages.withColumn(
                "topic", F.lit(self.name or PurePosixPath(self.path).name)
            ),
            *write_ids,
        )

    def read(self, offsets_df: DataFrame | None = None) -> DataFrame:
        """Read the topic as a batch, applying `start_from_offsets` if offsets are given."""
        messages = self._own(self._table.read(ENVELOPE))
        return (
            messages if offsets_df is None else start_from_offsets(messages, offsets_df)
        )

    def stream(
        self,
        checkpoint: str,
        start_offsets: StartOffsets = "earliest",
        in_order: bool = False,
    ) -> DataFrame:
        """Read the topic as a stream.

        Args:
            start_offsets: Saved with the checkpoint on the first run and ignored on restarts.
            in_order: Guarantee per-partition offset order across micro-batches. Files carry no ordering
                information, so each micro-batch then reads all available files.
        """
        offsets_table = Table(self.spark, f"{checkpoint}/start_offsets")
        has_started = offsets_table.exists() or files.exists(
            self.spark, f"{checkpoint}/metadata"
        )
        if not has_started and start_offsets != "earliest":
            offsets_table.append(self._positions(start_offsets))
        messages = self._own(
            self._table.stream(ENVELOPE, None if in_order else DEFAULT_BATCH_BYTES)
        )
        if not offsets_table.exists():
            return messages
        return start_from_offsets(
            messages, offsets_table.read("msg_partition BIGINT, next_offset BIGINT")
        )

    @property
    def _table(self) -> Table:
        return Table(self.spark, self.path)

    def _own(self, messages: DataFrame) -> DataFrame:
        return (
            messages
            if self.name is None
            else messages.filter(F.col("topic") == self.name)
        )

    def _positions(self, start_offsets: StartOffsets) -> DataFrame:
        if start_offsets == "latest":
            return (
                get_end_offsets(self.read())
                if self._table.exists()
                else self._positions({})
            )
        return _offsets_to_dataframe(self.spark, start_offsets)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath; `options` are passed through to it."""

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Send each `msg_value` as an unkeyed message. Delivery is at-least-once, as `write_id` is ignored."""
        writer = df.select(F.col("msg_value").alias("value")).write.format("kafka")
        writer.options(**self._options(topic=self.name)).save(mode="append")

    def read(self, offsets_df: DataFrame | None = None) -> DataFrame:
        """Read the topic as a batch, starting each partition at its `next_offset` if given, else at the earliest."""
        offsets_option = "earliest"
        if saved_offsets := (
            _offsets_to_dict(offsets_df) if offsets_df is not None else {}
        ):
            # The connector requires an offset for every partition and fails on offsets expired by retention.
            start_offsets = {
                partition_id: (
                    saved_offsets[partition_id]
                    if saved_offsets.get(partition_id, earliest) > earliest
                    else _KAFKA_EARLIEST
                )
                for partition_id, earliest in self.oldest_offsets().items()
            }
            offsets_option = json.dumps({self.name: start_offsets})
        return self._envelopes(
            self.spark.read.format("kafka")
            .options(**self._reader_options(offsets_option))
            .load()
        )

    def oldest_offsets(self) -> dict[int, int]:
        """Fetch each partition's earliest offset from the brokers, using the connector's bundled Kafka client."""
        kafka = self.spark._jvm.org.apache.kafka
        config = {
            key[len("kafka.") :]: value
            for key, value in self._options().items()
            if key.startswith("kafka.")
        }
        deserializer = kafka.common.serialization.ByteArrayDeserializer()
        consumer = kafka.clients.consumer.KafkaConsumer(
            config, deserializer, deserializer
        )
        try:
            partition_ids = (
                partition_info.partition()
                for partition_info in consumer.partitionsFor(self.name)
            )
            partitions = [
                kafka.common.TopicPartition(self.name, partition_id)
                for partition_id in partition_ids
            ]
            return {
                partition.partition(): offset
                for partition, offset in consumer.beginningOffsets(partitions).items()
            }
        finally:
            consumer.close()

    def stream(
        self,
        checkpoint: str,
        start_offsets: StartOffsets = "earliest",
        in_order: bool = False,
    ) -> DataFrame:
        """Read the topic as a stream, always in offset order.

        The connector checkpoints `start_offsets` and requires an explicit mapping to cover every partition.
        """
        offsets_option = (
            start_offsets
            if isinstance(start_offsets, str)
            else json.dumps({self.name: dict(start_offsets)})
        )
        options = self._reader_options(offsets_option)
        return self._envelopes(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    def _reader_options(self, start_offsets: str) -> dict[str, str]:
        # Without a limit, the connector reads each partition in a single task regardless of its size.
        return self._options(
            subscribe=self.name,
            startingOffsets=start_offsets,
            maxRecordsPerPartition="2000000",
        )

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            **extra_options,
            **self.options,
        }

    @staticmethod
    def _envelopes(records: DataFrame) -> DataFrame:
        return records.select(
            F.col("partition").cast("long").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            "topic",
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.col("timestamp").alias("msg_timestamp"),
            F.col("timestampType").alias("msg_timestamp_type"),
        )


Topic = FolderTopic | KafkaTopic


def open_topic(spark: SparkSession, location: str, name: str | None = None) -> Topic:
    """Open a Kafka topic for `kafka://host:port[,host:port][?option=value&...]`, or a folder topic otherwise."""
    if not location.startswith("kafka://"):
        return FolderTopic(spark, location, name)
    if name is None:
        raise ValueError("A Kafka source needs a topic name")
    servers, _, query_string = location.removeprefix("kafka://").partition("?")
    return KafkaTopic(spark, servers, name, dict(parse_qsl(query_string)))
