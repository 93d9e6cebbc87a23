"""Deduplication to one row per video.

Observation timestamps have second precision and can tie, so every deduplication uses a total ordering. This keeps
the result deterministic regardless of how rows are split across files, tasks or retries.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.analytics.observations import with_observed_at
from trendlake.functions.counters import cast_counter
from trendlake.functions.times import (
    end_of_day,
    format_ingested_at,
    timestamp_or_now,
    parse_published_at,
)
from trendlake.operators.dedup import dedup_by_key, keep_max_by_key
from trendlake.schemas import BRONZE_COLUMNS, SILVER_COLUMNS

# Oldest observation first. Counters only increase, so lower values within the same second are treated as older.
RECENCY_ORDER = (
    "observed_at",
    "viewcount",
    "likecount",
    "title",
    "channel",
    "published_at",
)
_OBSERVATION_ORDER = (*RECENCY_ORDER, "processing_time", "ingested_at")

STATE_COLUMNS = (
    "video_id",
    "title",
    "channel",
    "published_at",
    "viewcount",
    "likecount",
    "observed_at",
)


def cast_to_silver_types(messages: DataFrame) -> DataFrame:
    """Cast message columns to their Silver types. Values that cannot be cast become null."""
    return messages.withColumns(
        {
            "published_at": parse_published_at("published_at"),
            "viewcount": cast_counter("viewcount"),
            "likecount": cast_counter("likecount"),
        }
    )


def get_video_observations(typed_rows: DataFrame) -> DataFrame:
    """Filter typed rows to those with a video id and add `observed_at`."""
    return with_observed_at(typed_rows.filter(F.col("video_id").isNotNull()))


def get_first_observations(bronze: DataFrame) -> DataFrame:
    """Return each video's earliest row, cast to Silver types. Rows without a video id are excluded."""
    candidates = get_video_observations(
        cast_to_silver_types(bronze.select(*BRONZE_COLUMNS))
    )
    return dedup_by_key(candidates, ["video_id"], _OBSERVATION_ORDER).select(
        *BRONZE_COLUMNS
    )


def get_first_day_observations(bronze: DataFrame) -> DataFrame:
    """Return the Silver rows that a daily midnight run would have inserted.

    Each run only sees data that has already landed, so an older observation that arrives on a later day is ignored.
    """
    candidates = get_video_observations(
        cast_to_silver_types(
            bronze.select(
                *BRONZE_COLUMNS, end_of_day("processing_time").alias("ingestion_time")
            )
        )
    )
    return dedup_by_key(
        candidates, ["video_id"], ["ingestion_time", *_OBSERVATION_ORDER]
    ).select(*SILVER_COLUMNS)


def current_state(messages: DataFrame) -> DataFrame:
    """Return each video's latest row, cast to Silver types. Also supports streaming in update mode."""
    return keep_max_by_key(
        get_video_observations(cast_to_silver_types(messages)).select(*STATE_COLUMNS),
        ["video_id"],
        RECENCY_ORDER,
    )


def state_as_of(bronze: DataFrame, at: datetime) -> DataFrame:
    """Return each video's latest row observed at or before `at`, regardless of processing time."""
    # Valid timestamp strings sort chronologically, and filtering on the string lets predicate pushdown skip row groups.
    history = get_video_observations(
        cast_to_silver_types(
            bronze.filter(
                F.col("ingested_at") <= format_ingested_at(timestamp_or_now(at))
            )
        )
    )
    return keep_max_by_key(
        history.filter(F.col("observed_at").isNotNull()).select(*STATE_COLUMNS),
        ["video_id"],
        RECENCY_ORDER,
    )


def upsert_latest(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return each video's latest Silver row across `target` and `source`, keeping the target row on an exact tie."""
    combined = target.select(*SILVER_COLUMNS, F.lit(True).alias("stored")).unionByName(
        source.select(*SILVER_COLUMNS, F.lit(False).alias("stored"))
    )
    return keep_max_by_key(
        get_video_observations(combined), ["video_id"], [*RECENCY_ORDER, "stored"]
    ).select(*SILVER_COLUMNS)
