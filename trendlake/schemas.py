"""Fixed schemas for API responses, messages and tables, as Spark DDL strings.

JSON keys are case-sensitive and camelCase. Stored column names are lowercase.
"""

# An element of `items` in a chart API response, limited to the fields that are published.
API_ITEM = """
    id STRING,
    snippet STRUCT<title: STRING, channelTitle: STRING, publishedAt: STRING>,
    statistics STRUCT<viewCount: STRING, likeCount: STRING>
"""

# A chart API request and its raw response body.
RESPONSE = "response_id BIGINT, chart_id BIGINT, fetched_at TIMESTAMP, http_status INT, response_body STRING"

# A successful request, with the response stored as nested structs.
POLL = """
    poll_id BIGINT,
    chart_id BIGINT,
    fetched_at TIMESTAMP,
    chart_items ARRAY<STRUCT<
        id: STRING,
        snippet: STRUCT<title: STRING, channeltitle: STRING, publishedat: STRING,
                        channelid: STRING, categoryid: STRING, tags: ARRAY<STRING>>,
        statistics: STRUCT<viewcount: STRING, likecount: STRING>>>
"""

# The JSON message payload: a video's cumulative counters from a single poll.
MESSAGE = """
    video_id STRING, title STRING, channel STRING, published_at STRING,
    viewCount BIGINT, likeCount BIGINT, ingested_at STRING
"""
MESSAGE_COLUMNS = (
    "video_id",
    "title",
    "channel",
    "published_at",
    "viewcount",
    "likecount",
    "ingested_at",
)

# `MESSAGE` plus the two fields added by newer pollers.
WIDE_MESSAGE = f"{MESSAGE}, commentCount BIGINT, chart_id BIGINT"

# A raw topic record: key, value and metadata.
ENVELOPE = """
    msg_partition BIGINT, msg_offset BIGINT, topic STRING, msg_key BINARY, msg_value BINARY,
    msg_timestamp TIMESTAMP, msg_timestamp_type INT
"""
POSITION_COLUMNS = ("msg_partition", "msg_offset")

# An offset committed by a consumer group.
COMMIT = "commit_id BIGINT, group_name STRING, msg_partition BIGINT, next_offset BIGINT, committed_at TIMESTAMP"

BRONZE = """
    video_id STRING, title STRING, channel STRING, published_at STRING,
    viewcount BIGINT, likecount BIGINT, ingested_at STRING, processing_time TIMESTAMP
"""
BRONZE_COLUMNS = (*MESSAGE_COLUMNS, "processing_time")

SILVER = """
    video_id STRING, title STRING, channel STRING, published_at TIMESTAMP,
    viewcount BIGINT, likecount BIGINT, ingested_at STRING, processing_time TIMESTAMP, ingestion_time TIMESTAMP
"""
SILVER_COLUMNS = (*BRONZE_COLUMNS, "ingestion_time")
