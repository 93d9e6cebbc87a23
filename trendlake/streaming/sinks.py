"""Helpers for starting streaming queries that write to tables.

Spark replays a micro-batch if the query stops before committing it. To keep writes idempotent, each one carries a
`WriteId` made of the query ID and batch ID, and tables skip writes that are already committed.

All streams accept `every`, a trigger interval such as "1 minute". If it is omitted, they process the available data
and stop, which suits scheduled jobs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from trendlake.session import default_settings
from trendlake.sources.lake import AnyTable
from trendlake.sources.live import LiveTable
from trendlake.sources.scratch import materialized
from trendlake.sources.staging import WriteId

# Rows may arrive arbitrarily late, so state is never evicted. Store it in RocksDB with changelog checkpointing.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[DataFrame, WriteId], bool | None]


def start_stream(
    stream: DataFrame, write_fn: BatchWriter, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start a query that calls `write_fn` with the new or updated rows of each micro-batch.

    `write_fn` should evaluate the batch once, or return False without evaluating it if it is already committed.
    """
    spark = stream.sparkSession

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (
            write_fn(
                batch_df,
                WriteId(
                    spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                    batch_id,
                ),
            )
            is False
        ):
            # Force evaluation, since streaming state only advances when the batch is computed.
            batch_df.write.format("noop").save(mode="append")

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    with default_settings(spark, _STATE_STORE_CONFIG):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def append_stream(
    stream: DataFrame, table: AnyTable, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append every row of a stream to a table exactly once, resuming from the checkpoint on restart."""
    return start_stream(stream, table.append, checkpoint, every)


def process_stream(
    stream: DataFrame,
    write_fn: BatchWriter,
    checkpoint: str,
    every: str | None = None,
    reduce_batch: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingQuery:
    """Apply `reduce_batch` to each micro-batch, materialize the result and pass it to `write_fn`.

    The batch is computed once and read back in the caller's session, so `write_fn` can reuse it and join it with
    tables. In that session its size is known, and adaptive query execution, which Spark disables in stateful streams,
    can split skewed joins. Spark cannot push column pruning from `reduce_batch` into the stream, so `stream` should
    contain only the required columns.
    """

    def write_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        with materialized(
            stream.sparkSession, reduce_batch(batch_df)
        ) as materialized_df:
            write_fn(materialized_df, write_id)

    return start_stream(stream, write_batch, checkpoint, every)


def upsert_stream(
    aggregates: DataFrame,
    table: LiveTable,
    keys: Sequence[str],
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""
    return process_stream(
        aggregates,
        lambda df, write_id: table.upsert(df, keys, write_id),
        checkpoint,
        every,
    )
