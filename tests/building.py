"""Factories for small test inputs. All videos, titles and channels in the tests are synthetic."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendlake.schemas import BRONZE, ENVELOPE, POLL


def utc_time(text: str) -> datetime:
    """Parse a day and time such as "02 10:30" into a naive UTC datetime in March 2024."""
    return datetime.fromisoformat(f"2024-03-{text}")


def make_arrow_table(rows: Iterable[tuple | dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows. Timestamps are treated as UTC, and missing dict keys become null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Build a DataFrame from rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_bronze_row(
    video_id: str | None, observation_time: str, views: int | None, **fields
) -> dict:
    """Build a Bronze row. `observation_time` uses the `utc_time` format and is also the default processing time."""
    return {
        "video_id": video_id,
        "title": "Title",
        "channel": "north",
        "published_at": "2024-03-01T08:15:00Z",
        "viewcount": views,
        "likecount": 1,
        "ingested_at": str(utc_time(observation_time)),
        "processing_time": utc_time(observation_time),
        **fields,
    }


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a Bronze DataFrame from `make_bronze_row` rows."""
    return make_df(spark, rows, BRONZE)


def make_message(row: dict, **extra) -> bytes:
    """Serialize a Bronze row as the JSON message that would produce it."""
    field_mapping = {"viewcount": "viewCount", "likecount": "likeCount"}
    fields = {
        field_mapping.get(name, name): value
        for name, value in row.items()
        if name != "processing_time"
    }
    return json.dumps({**fields, **extra}).encode()


def make_envelopes_df(
    spark: SparkSession,
    values: Sequence[bytes | None],
    partition: int = 0,
    first: int = 0,
) -> DataFrame:
    """Build message envelopes for one partition, with consecutive offsets starting at `first`."""
    rows = [
        (partition, first + i, "charts", None, value, utc_time("02 10:00"), 1)
        for i, value in enumerate(values)
    ]
    return make_df(spark, rows, ENVELOPE)


def make_polls_df(
    spark: SparkSession, channels_per_poll: Iterable[Sequence[str | None]]
) -> DataFrame:
    """Build polls of a single chart, each listing one video per given channel id."""
    items_per_poll = (
        [{"id": channel, "snippet": {"channelid": channel}} for channel in channels]
        for channels in channels_per_poll
    )
    return make_df(
        spark,
        [(i, 1, utc_time("01 00:00"), items) for i, items in enumerate(items_per_poll)],
        POLL,
    )
