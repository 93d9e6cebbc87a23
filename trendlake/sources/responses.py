"""Read and write chart API responses, raw or nested, and extract their video items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.functions.columns import ColumnOrName, bind_once
from trendlake.functions.counters import counter_or_zero
from trendlake.functions.json import parse_object
from trendlake.functions.times import format_ingested_at
from trendlake.schemas import API_ITEM, MESSAGE_COLUMNS, POLL

HTTP_OK = 200

# Files above this size are split across tasks if they are detected as line-delimited JSON.
MAX_BODY_BYTES = 16 * 2**20

# Spark's default JSON timestamp format only has millisecond precision.
_JSON_FILE_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def parse_response_body(item_type: str = "STRING") -> Column:
    """Parse `response_body` into a struct with `items` (JSON strings by default), or null if not a valid JSON object."""
    return parse_object("response_body", f"STRUCT<items: ARRAY<{item_type}>>")


def _parse_items() -> Column:
    # A single non-object element nulls the whole typed array. Fall back to per-element parsing only in that case.
    return F.coalesce(
        parse_response_body(f"STRUCT<{API_ITEM}>")["items"],
        F.transform(
            parse_response_body()["items"],
            lambda item: parse_object(item, f"STRUCT<{API_ITEM}>"),
        ),
    )


def is_json_object(text: Column) -> Column:
    """Check whether a string is exactly one JSON object."""
    return parse_object(text, "STRUCT<kind: STRING>").isNotNull()


def explode_response_items(responses: DataFrame) -> DataFrame:
    """Explode successful, parseable raw responses into one row per `item`."""
    successful_df = responses.filter(F.col("http_status") == HTTP_OK)
    return successful_df.select(
        "response_id", "chart_id", "fetched_at", F.explode(_parse_items()).alias("item")
    )


def save_bodies(responses: DataFrame, path: str) -> None:
    """Append each `response_body` to a folder verbatim: one per line, or one per file for multiline bodies."""
    bodies = responses.select("response_body").dropna()
    is_multiline = F.col("response_body").rlike(r"[\r\n]")
    bodies.filter(~is_multiline).write.mode("append").text(path)
    bodies.filter(is_multiline).write.mode("append").option(
        "maxRecordsPerFile", 1
    ).text(path)


def read_bodies(
    spark: SparkSession, path: str, max_body_bytes: int = MAX_BODY_BYTES
) -> DataFrame:
    """Read the `file` and `response_body` of every response under a path, including malformed ones.

    Each file is read as a single body, unless the file is not a JSON object but one of its unindented lines is. In that
    case, each non-blank line is a body. Files larger than `max_body_bytes` are pre-scanned so that line-delimited ones
    can be split across tasks. The threshold does not affect the result.
    """

    def is_json_line(line: Column) -> Column:
        return line.startswith("{") & is_json_object(line)

    def split_bodies(text: Column) -> Column:
        lines = F.split(text, r"\r\n?|\n")
        is_line_delimited = ~is_json_object(text) & F.exists(lines, is_json_line)
        return F.when(is_line_delimited, lines).otherwise(
            F.array(F.rtrim(text, F.lit("\r\n")))
        )

    files_df, lines_df = (
        spark.read.text(path, wholetext=flag, recursiveFileLookup=True)
        for flag in (True, False)
    )
    file_path = F.col("_metadata.file_path")
    text = F.ltrim("value", F.lit("\N{BYTE ORDER MARK}"))
    is_large = F.col("_metadata.file_size") > max_body_bytes
    # Within an enclosing object, each object line is followed by a line starting with a comma or closing bracket.
    # A file with too few of these continuation lines therefore cannot be a single JSON object.
    excess_objects = F.count_if(is_json_line(F.col("value"))) - F.count_if(
        F.col("value").rlike(r"^\s*[,\]}]")
    )
    ambiguous_df = (
        lines_df.filter(is_large)
        .groupBy(file_path.alias("file"))
        .agg(excess_objects.alias("surplus"))
        .filter("surplus <= 1")
    )
    is_splittable = is_large & ~file_path.isin(
        [row["file"] for row in ambiguous_df.collect()]
    )

    bodies = files_df.filter(~is_splittable).select(
        file_path, F.explode(bind_once(text, split_bodies))
    )
    bodies = bodies.union(lines_df.filter(is_splittable).select(file_path, "value"))
    return bodies.toDF("file", "response_body").filter(
        F.col("response_body").rlike(r"\S")
    )


def explode_body_items(bodies: DataFrame) -> DataFrame:
    """Explode each parseable `response_body` into one row per `item`, with a 1-based `chart_position`."""
    items = bodies.select(F.posexplode(_parse_items()).alias("index", "item"))
    return items.select((F.col("index") + 1).alias("chart_position"), "item")


def scan_api_items(spark: SparkSession, path: str) -> DataFrame:
    """Read the responses under a path and apply `explode_body_items`. Missing or empty `items` produce no rows."""
    return explode_body_items(read_bodies(spark, path))


def explode_poll_items(polls: DataFrame) -> DataFrame:
    """Explode nested polls into one row per `item`, with a 1-based `chart_position`."""
    items = polls.select(
        "poll_id",
        "chart_id",
        "fetched_at",
        F.posexplode("chart_items").alias("index", "item"),
    )
    return items.select(
        "poll_id",
        (F.col("index") + 1).alias("chart_position"),
        "chart_id",
        "fetched_at",
        "item",
    )


def save_polls(polls: DataFrame, path: str) -> None:
    """Append polls to a folder as line-delimited JSON."""
    polls.write.options(**_JSON_FILE_OPTIONS).json(path, mode="append")


def scan_poll_items(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder written by `save_polls` and apply `explode_poll_items`."""
    return explode_poll_items(
        spark.read.schema(POLL).options(**_JSON_FILE_OPTIONS).json(path)
    )


def select_item_fields(
    items: DataFrame, keep: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Select the `keep` columns and the six `item` fields. Missing strings are null; missing counters default to 0."""
    return items.select(
        *keep,
        F.col("item.id").alias("video_id"),
        F.col("item.snippet.title").alias("title"),
        F.col("item.snippet.channelTitle").alias("channel"),
        F.col("item.snippet.publishedAt").alias("published_at"),
        counter_or_zero("item.statistics.viewCount").alias("viewcount"),
        counter_or_zero("item.statistics.likeCount").alias("likecount"),
    )


def flatten_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns and the seven message fields of each `item`, including incomplete items.

    The observation time is the fetch time rather than the processing time, so old responses can be backfilled.
    """
    fields_df = select_item_fields(
        items, [*keep, format_ingested_at("fetched_at").alias("ingested_at")]
    )
    return fields_df.select(*keep, *MESSAGE_COLUMNS)
